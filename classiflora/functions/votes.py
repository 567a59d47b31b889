"""Convert votes and probabilities to class predictions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vote_shares(labels: Column, num_classes: int) -> Column:
    """Return each class's fraction of the votes in `labels`, by class index; null if there are no votes."""
    total = F.size(labels)
    fractions = (
        (total - F.size(F.array_remove(labels, class_index))) / total
        for class_index in range(num_classes)
    )
    return F.when(total > 0, F.array(*fractions))


def top_class(scores: Column) -> Column:
    """Return the argmax of `scores`, breaking ties by lowest class index."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")
