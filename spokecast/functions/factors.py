"""Factors: categorical string columns whose ordered levels are stored in column metadata."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, concat, lit, when
from pyspark.sql.types import StructField

from spokecast.functions.columns import quoted_col


def collapse_level(code: Column, old: object, new: object) -> Column:
    """Replace the category code ``old`` with ``new``."""
    return when(code == old, lit(new)).otherwise(code)


def label_factor(name: str, labels: Sequence[tuple[object, str]]) -> Column:
    """Map codes to a factor with the given (code, label) levels; other codes become null."""
    code = quoted_col(name)
    label_col = when(code == labels[0][0], labels[0][1])
    for value, label in labels[1:]:
        label_col = label_col.when(code == value, label)
    return label_col.alias(name, metadata={"levels": [label for _, label in labels]})


def as_factor(name: str, levels: Sequence[str]) -> Column:
    """Cast a column to a string factor with the given levels; other values become null."""
    string_col = quoted_col(name).cast("string")
    return when(string_col.isin(list(levels)), string_col).alias(
        name, metadata={"levels": list(levels)}
    )


def get_factor_levels(field: StructField) -> list[str] | None:
    """Return the ordered levels of a factor, or None if the column is not a factor."""
    return field.metadata.get("levels")


def indicator_array(position: Column, level_count: Column) -> Column:
    """One-hot encode the level at the 1-based ``position``, dropping the first level."""
    zero = lit(0)
    one_hot = concat(
        array_repeat(zero, (position - 1).cast("int")),
        array(lit(1)),
        array_repeat(zero, (level_count - position).cast("int")),
    )
    return F.slice(one_hot, 2, level_count.cast("int"))
