"""Parse and validate CSV content in a string column, line by line, using built-in expressions.

Spark's CSV reader reports neither line numbers nor which field is malformed, and it accepts
values such as ``1e3``. This dialect is simple: lines end in LF or CRLF, every comma is a delimiter,
fields are trimmed of spaces and then unquoted, and empty fields and ``NA`` are null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    length,
    posexplode,
    posexplode_outer,
    regexp_extract,
    size,
    split,
    substring,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StructType, TimestampNTZType

from spokecast.functions.columns import quoted_col
from spokecast.sources.csv_files import NULL_VALUE

# Patterns for well-formed values. Unlike $, \z does not match before a trailing line break.
INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
)

LINE_ENDING_PATTERN = r"\r?\n"
FIRST_LINE_PATTERN = r"(?s)^\uFEFF?(.*?)(?:\r?\n|\z)"


def _unquote_field(raw: Column) -> Column:
    text = trim(raw)
    return when(text.like('"%"'), substring(text, 2, length(text) - 2)).otherwise(text)


def _null_if_missing(text: Column) -> Column:
    return when(~text.isin("", NULL_VALUE), text)


def _try_cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, returning null if it is malformed or overflows."""
    value = text.try_cast(data_type)
    if isinstance(data_type, TimestampNTZType):
        return when(text.rlike(TIMESTAMP_PATTERN), value)
    if isinstance(data_type, IntegralType):
        return when(text.rlike(INTEGER_PATTERN), value)
    return when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def explode_data_lines(files_df: DataFrame, text: str) -> DataFrame:
    """Explode the ``text`` column into ``line_no`` and ``line``, skipping header and empty lines.

    Line numbers are 1-based and include the skipped lines.
    """
    lines = posexplode(split(quoted_col(text), LINE_ENDING_PATTERN)).alias(
        "line_no", "line"
    )
    return (
        files_df.select("*", lines)
        .drop(text)
        .filter("line_no > 0 AND line <> ''")
        .withColumn("line_no", col("line_no") + 1)
    )


def parse_lines(lines_df: DataFrame, schema: StructType, width: Column) -> DataFrame:
    """Parse each ``line`` into typed columns, with ``reason`` and ``bad_column`` for invalid lines.

    A line must contain exactly the first ``width`` fields of ``schema``, which are integers, doubles
    or ``timestamp_ntz``. ``reason`` is null for a valid line, ``field_count`` for the wrong number
    of fields, or ``bad_value``, in which case ``bad_column`` names the first malformed field.
    """
    fields = transform(split("line", ","), _unquote_field)
    field_texts = [get("_fields", position) for position in range(len(schema))]
    typed_df = lines_df.withColumn(
        "_fields", transform(fields, _null_if_missing)
    ).withColumns(
        {
            field.name: _try_cast_field(text, field.dataType)
            for field, text in zip(schema, field_texts)
        }
    )
    malformed_columns = [
        when(text.isNotNull() & quoted_col(name).isNull(), name)
        for name, text in zip(schema.names, field_texts)
    ]
    field_count_matches = size("_fields") == width
    reason = when(~field_count_matches, "field_count").when(
        col("bad_column").isNotNull(), "bad_value"
    )
    return (
        typed_df.withColumn(
            "bad_column", when(field_count_matches, coalesce(*malformed_columns))
        )
        .withColumn("reason", reason)
        .drop("_fields")
    )


def _fields(df: DataFrame, keys: Sequence[str], line: Column) -> DataFrame:
    """Explode lines into one row per field, with ``text``, ``position`` and the line's ``width``."""
    split_df = df.select(*keys, split(line, ",").alias("fields"))
    exploded_fields = posexplode_outer("fields").alias("offset", "raw")
    return split_df.select(
        *keys, size("fields").alias("width"), exploded_fields
    ).select(
        *keys,
        "width",
        (col("offset") + 1).alias("position"),
        _null_if_missing(_unquote_field(col("raw"))).alias("text"),
    )


def extract_header_fields(
    files_df: DataFrame, keys: Sequence[str], text: str
) -> DataFrame:
    """Extract each file's header fields, ignoring any byte-order mark and skipping empty headers."""
    header = regexp_extract(quoted_col(text), FIRST_LINE_PATTERN, 1)
    return _fields(files_df.filter(header != ""), keys, header)


def infer_column_types(
    header_df: DataFrame, lines_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Infer each ``extract_header_fields`` column's type from its file's ``explode_data_lines`` rows.

    Lines whose field count differs from the header's are ignored. ``guessed_type`` is ``empty``,
    ``number``, ``timestamp`` or ``text``; ``n_values`` and ``n_missing`` count non-nulls and nulls.
    """
    text = col("text")
    join_keys = [*keys, "width", "position"]
    count_exprs = {
        "n_values": count(text),
        "n_missing": count_if(text.isNull()),
        "numbers": count_if(text.rlike(DECIMAL_PATTERN)),
        "times": count(_try_cast_field(text, TimestampNTZType())),
    }
    column_stats = _fields(lines_df, keys, col("line")).groupBy(join_keys)
    column_stats = column_stats.agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    inferred_type = (
        when(col("n_values") == 0, "empty")
        .when(col("n_values") == col("numbers"), "number")
        .when(col("n_values") == col("times"), "timestamp")
        .otherwise("text")
    )
    columns_df = header_df.join(column_stats, join_keys, "left").fillna(
        0, list(count_exprs)
    )
    name_and_type = text.alias("column_name"), inferred_type.alias("guessed_type")
    return columns_df.select(*keys, "position", *name_and_type, "n_values", "n_missing")
