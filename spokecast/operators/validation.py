"""Schema validation and single-pass data quality checks."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, lit, struct, when
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from spokecast.operators.frames import require_columns


class ColumnCheck(NamedTuple):
    """A data quality check that reports ``problem`` for a column where ``applies`` is true."""

    column_name: str
    problem: str
    applies: Column


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    for type_family in (IntegralType, NumericType, (TimestampType, TimestampNTZType)):
        if isinstance(expected, type_family):
            return isinstance(actual, type_family)
    return actual == expected


def validate_schema(df: DataFrame, schema: StructType) -> None:
    """Raise an error if any column of ``schema`` is missing or has an incompatible type."""
    require_columns(df, schema.names)
    mismatches = [
        f"{field.name} is {actual.simpleString()}, not {field.dataType.simpleString()}"
        for field in schema
        if not _is_compatible_type(
            actual := df.schema[field.name].dataType, field.dataType
        )
    ]
    if mismatches:
        raise TypeError("; ".join(mismatches))


def find_invalid_rows(df: DataFrame, checks: Sequence[ColumnCheck]) -> DataFrame:
    """Return rows that fail any check, with their ``problems`` as (column_name, problem) structs."""
    violations = [
        when(
            condition,
            struct(lit(name).alias("column_name"), lit(problem).alias("problem")),
        )
        for name, problem, condition in checks
    ]
    invalid_df = df.filter(coalesce(*violations).isNotNull())
    return invalid_df.withColumn("problems", array_compact(array(*violations)))
