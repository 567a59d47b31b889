"""Parse CSV lines with any number of fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Commas inside quotes are not delimiters."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def field_text(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes; return null if it is empty."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.like('"%"'), unquoted)
        .otherwise(field)
    )
