"""Helpers for Parquet I/O, saving models and building small DataFrames from Python values."""

import contextlib
import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokecast.sources.storage import (
    require_replaceable,
    new_scratch_path,
    working_folder,
)

Materializer = Callable[[DataFrame], DataFrame]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet, overwriting earlier output, and read it back."""
    require_replaceable(df.sparkSession, path)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_model(spark: SparkSession, model: MLWritable, path: str) -> None:
    """Save a fitted model or preprocessing pipeline, overwriting earlier output."""
    require_replaceable(spark, path)
    model.write().overwrite().save(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch storage to truncate its lineage; the copy survives executor loss."""
    return write_table(df, new_scratch_path(df.sparkSession, label))


@contextlib.contextmanager
def working_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    counter = itertools.count()
    with working_folder(spark, label) as folder:
        yield lambda df: write_table(df, f"{folder}/{next(counter)}")


def to_arrow_batches(
    rows: Iterable[Sequence], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert rows of Python values to Arrow record batches, mapping NaN to null."""
    for chunk in itertools.batched(rows, 4096):
        columns = zip(zip(*chunk), schema.types)
        arrays = [
            pa.array(values, dtype, from_pandas=True) for values, dtype in columns
        ]
        yield pa.record_batch(arrays, schema=schema)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as model coefficients, from local rows and a DDL schema."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)
    batches = list(to_arrow_batches(rows, arrow_schema))
    table = pa.Table.from_batches(batches) if batches else arrow_schema.empty_table()
    return spark.createDataFrame(table, schema)
