"""Read and write CSV files with a header row, treating empty fields and ``NA`` as null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, lit, raise_error, when
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from spokecast.functions.columns import quoted_col
from spokecast.sources.storage import require_replaceable

NULL_VALUE = "NA"
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_VALUE,
}


def _to_timestamp_ntz(field: StructField) -> StructField:
    is_timestamp = isinstance(field.dataType, TimestampType)
    return StructField(field.name, TimestampNTZType()) if is_timestamp else field


def _needs_cast(field: StructField) -> bool:
    """Return whether the field must be read as a string and then cast.

    A cast accepts both ``Inf`` and ``inf``, and timestamps with or without ``Z``; the CSV parser
    accepts only one form of each.
    """
    return isinstance(field.dataType, (FloatType, DoubleType, TimestampNTZType))


def _cast_from_text(field: StructField) -> Column:
    text = quoted_col(field.name)
    error_prefix = f"{field.name} is no {field.dataType.simpleString()}: "
    cast_error = raise_error(concat(lit(error_prefix), text))
    return coalesce(text.try_cast(field.dataType), when(text.isNotNull(), cast_error))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    optional: Sequence[str] = (),
    delimiter: str = ",",
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file or a directory of CSV files.

    With a ``schema``, columns are matched by name and extra columns are ignored. The read fails on
    a missing column that is not ``optional``, or on a value that does not match its type. Without
    a schema, types are inferred from all rows in an extra pass, and timestamps have no time zone.

    ``multiline`` allows line breaks in quoted fields, but each file is then read by a single task.
    """
    reader = spark.read.options(
        **CSV_OPTIONS,
        sep=delimiter,
        emptyValue=NULL_VALUE,
        mode="FAILFAST",
        enforceSchema=False,
    )
    if multiline:
        # Set lineSep explicitly: auto-detection also rewrites line endings inside quoted fields.
        reader = reader.options(multiLine=True, lineSep="\n")
    if schema is None:
        inferred_schema = reader.csv(path, inferSchema=True).schema
        return reader.csv(
            path,
            schema=StructType([_to_timestamp_ntz(field) for field in inferred_schema]),
        )

    header = reader.csv(path).columns
    missing_columns = [
        name for name in schema.names if name not in header and name not in optional
    ]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {missing_columns}")
    read_types = {
        field.name: field.dataType for field in schema if not _needs_cast(field)
    }
    read_fields = [
        StructField(name, read_types.get(name, StringType())) for name in header
    ]
    output_columns = [
        (
            _cast_from_text(field).alias(field.name)
            if _needs_cast(field)
            else quoted_col(field.name)
        )
        for field in schema
        if field.name in header
    ]
    return reader.csv(path, schema=StructType(read_fields)).select(output_columns)


def write_csv(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), delimiter: str = ","
) -> None:
    """Write a DataFrame as a directory of CSV files, overwriting any previous output.

    For a sorted DataFrame, reading the files in name order preserves the row order.
    """
    require_replaceable(df.sparkSession, path)
    timestamp_columns = [
        name for name, data_type in df.dtypes if data_type == "timestamp_ntz"
    ]
    df = df.withColumns(
        {name: quoted_col(name).cast("string") for name in timestamp_columns}
    )
    df.write.options(
        **CSV_OPTIONS,
        sep=delimiter,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).partitionBy(list(partition_by)).csv(path, mode="overwrite")
