"""The specification of a classification dataset: its feature order, label column and classes."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from classiflora.functions.columns import quoted


@dataclass(frozen=True)
class DatasetSpec:
    """A dataset's columns and classes. A class's code is its 0-based index in `classes`, regardless of frequency."""

    features: tuple[str, ...]
    label: str
    classes: tuple[str, ...]
    display_names: tuple[str, ...]

    def __post_init__(self) -> None:
        for names in (self.features, self.classes):
            if not names or len(set(names)) != len(names):
                raise ValueError(f"Expected one or more distinct names, got {names}.")
        if len(self.display_names) != len(self.classes):
            raise ValueError("Every class needs exactly one display name.")

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.features, self.label)

    @property
    def request_fields(self) -> tuple[str, ...]:
        """The camelCase feature names used in JSON requests: `sepal_length` becomes `sepalLength`."""
        name_parts = (name.split("_") for name in self.features)
        return tuple(
            first + "".join(word.capitalize() for word in rest)
            for first, *rest in name_parts
        )

    def label_code(self) -> Column:
        """Encode the label column as a class code, or null if no class name matches exactly."""
        map_args = [
            F.lit(item)
            for code, class_name in enumerate(self.classes)
            for item in (class_name, code)
        ]
        return F.try_element_at(F.create_map(*map_args), F.col(quoted(self.label)))

    def display_name(self, code: Column) -> Column:
        """Return the display name for a class code, or null if the code is unknown."""
        return F.get(F.lit(list(self.display_names)), code)

    def feature_columns(self) -> list[Column]:
        """Unpack the `features` array into one named column per feature."""
        return [
            F.col("features")[position].alias(name)
            for position, name in enumerate(self.features)
        ]

    def to_dict(self) -> dict:
        return {
            name: value if name == "label" else list(value)
            for name, value in asdict(self).items()
        }

    @classmethod
    def from_dict(cls, values: dict) -> DatasetSpec:
        """Build a spec from a dict. Display names default to the class names."""
        display_names = values.get("display_names", values["classes"])
        return cls(
            tuple(values["features"]),
            values["label"],
            tuple(values["classes"]),
            tuple(display_names),
        )


# The Iris dataset: four flower measurements, and the labels and display names of three species.
FLOWERS = DatasetSpec(
    features=("sepal_length", "sepal_width", "petal_length", "petal_width"),
    label="species",
    classes=("Iris-setosa", "Iris-versicolor", "Iris-virginica"),
    display_names=("Iris-Setosa", "Iris-Versicolour", "Iris-Virginica"),
)
