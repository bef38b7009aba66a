"""Scalar column expressions for numbers, dates and timestamps."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    dayofmonth,
    expr,
    floor,
    least,
    lit,
    log,
    month,
    raise_error,
    substring_index,
    when,
    year,
)
from pyspark.sql.types import DoubleType, FloatType, StructField


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return the column with exactly this name, treating special characters literally."""
    return col(quoted(name))


def all_finite(columns: Sequence[str]) -> Column:
    """Return true where all given columns are finite, otherwise false or null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return expr(
        " AND ".join(f"abs(double({quoted(name)})) < double('inf')" for name in columns)
    )


def finite(name: str) -> Column:
    """Replace NaN and infinite values in a column with null."""
    return when(all_finite([name]), quoted_col(name))


def missing_to_null(field: StructField) -> Column:
    """Replace non-finite floating-point values with null, leaving other column types unchanged."""
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return finite(field.name)
    return quoted_col(field.name)


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine columns into one array of doubles, which is faster to transfer to Python."""
    return expr(
        "array(" + ", ".join(f"double({quoted(name)})" for name in columns) + ")"
    )


def strict_log(value: Column) -> Column:
    """Compute the natural logarithm. Non-positive values fail the job instead of returning null."""
    message = concat(lit("no logarithm for the value "), value.cast("string"))
    return when(value <= 0, raise_error(message)).otherwise(log(value))


def clamp_min(value: Column, lower_bound: float) -> Column:
    """Clamp values to at least ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    return when(value < lower_bound, lit(lower_bound)).otherwise(value)


def format_timestamp(value: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, including the time at midnight.

    ``date_format`` would convert a wall-clock time through the session time zone, shifting
    timestamps that fall in the daylight saving gap.
    """
    return substring_index(value.cast("string"), ".", 1)


def month_number(value: Column) -> Column:
    """Return the calendar month of a date or timestamp as the integer ``yyyyMM``."""
    return year(value) * 100 + month(value)


def day_number(value: Column) -> Column:
    """Return the calendar day of a date or timestamp as the integer ``yyyyMMdd``."""
    return month_number(value) * 100 + dayofmonth(value)


def equal_width_bin(value: Column, low: Column, high: Column, num_bins: int) -> Column:
    """Return the 1-based bin of a value in ``[low, high]``. The last bin includes the maximum."""
    raw_bin = floor(num_bins * (value - low) / (high - low)) + 1
    bin_number = when(high == low, 1).otherwise(least(raw_bin, lit(num_bins)))
    return when(value.isNotNull(), bin_number).cast("int")
