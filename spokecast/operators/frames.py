"""Validated projections, one-to-one joins and row numbering."""

import functools
import itertools
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from spokecast.functions.columns import quoted
from spokecast.operators.skew import join_lookup_table
from spokecast.sources.tables import materialize, create_small_dataframe

# The JVM won't JIT-compile methods over this many bytes; codegen hits that at about 24 columns.
METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
COMPILED_BYTES = 8000
WIDE_ROW = 24


def allow_wide_rows(spark: SparkSession, width: int) -> None:
    """Cap the codegen method size for wide rows, unless the session already sets a limit."""
    if width > WIDE_ROW and spark.conf.get(METHOD_LIMIT, None) is None:
        spark.conf.set(METHOD_LIMIT, COMPILED_BYTES)


def require_columns(frame: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of the named columns is missing."""
    missing = [name for name in names if name not in frame.columns]
    if missing:
        raise ValueError(f"the columns {missing} are not among {frame.columns}")


def keep_columns(frame: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order."""
    require_columns(frame, names)
    return frame.select([quoted(name) for name in names])


def drop_columns(frame: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``drop``, raise on unknown names so that a typo cannot leak a column."""
    require_columns(frame, names)
    return frame.drop(*names)


def rename_columns(frame: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns, keeping their order. Raise if an old name is missing or a new one clashes."""
    require_columns(frame, new_names)
    names = [new_names.get(name, name) for name in frame.columns]
    if len({name.lower() for name in names}) < len(names):
        raise ValueError(f"renaming would repeat a column name: {names}")
    return frame.toDF(*names)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching the columns by name."""
    return functools.reduce(lambda acc, frame: acc.unionByName(frame), frames)


def collect_bounded(frame: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a small DataFrame to the driver as an Arrow table, raising above ``max_rows``."""
    table = frame.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"there are more than {max_rows:,} {description}")
    return table


def fingerprint(frame: DataFrame) -> str:
    """Return a short content hash that is independent of row order and partitioning."""
    # xxhash64 skips nulls, so hash each column's null flag as well.
    hash_args = ", ".join(
        f"{name}, {name} IS NULL" for name in map(quoted, frame.columns)
    )
    row_hash = expr(f"xxhash64({hash_args})").cast("decimal(20, 0)")
    num_rows, hash_sum = frame.agg(count("*"), F.sum(row_hash)).first()
    return f"{num_rows}x{int(hash_sum or 0) % 2**64:016x}"


def bind_columns(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join two DataFrames on ``key``, raising unless their rows match one to one."""
    tagged_keys = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    violation = (
        tagged_keys.groupBy(key)
        .agg(
            count_if("is_left").alias("n_left"),
            count_if(~col("is_left")).alias("n_right"),
        )
        .filter(col(key).isNull() | (col("n_left") != 1) | (col("n_right") != 1))
        .first()
    )
    if violation:
        raise ValueError(
            f"rows do not pair one to one, for example {violation.asDict()}"
        )
    return left.join(right, key)


def add_running_total(
    frame: DataFrame, order_by: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of an integer ``value`` without a single-partition sort.

    Rows are range-partitioned on ``order_by``, which must be unique, and materialized. A row's
    total is its running sum within its range plus the sums of all preceding ranges. There is one
    range per shuffle partition.
    """
    partitioned = frame.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    range_sums = dict(sorted(partitioned.groupBy("_range").agg(F.sum(value)).collect()))
    prefix_sums = itertools.accumulate(range_sums.values(), initial=0)
    offsets = create_small_dataframe(
        frame.sparkSession, zip(range_sums, prefix_sums), "_range int, _earlier long"
    )
    local_sum = F.sum(value).over(Window.partitionBy("_range").orderBy(*order_by))
    return (
        partitioned.join(broadcast(offsets), "_range")
        .withColumn(output_col, col("_earlier") + local_sum)
        .drop("_range", "_earlier")
    )


def add_row_number(
    frame: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number ordered by ``order_by``, which must be unique."""
    return add_running_total(frame, order_by, lit(1), output_col)


def add_file_row_number(scan: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number across a scan's files in path order, without shuffling the rows.

    Each file block is read in order by a single task, so only block row counts need accumulating.
    """
    block = struct("_metadata.file_path", "_metadata.file_block_start")
    indexed = scan.withColumns(
        {"_block": block, "_line": monotonically_increasing_id()}
    )
    indexed = materialize(indexed, "lines")
    blocks = indexed.groupBy("_block").agg(
        F.max("_line").alias("last"), count("*").alias("size")
    )
    block_ends = add_running_total(blocks, ["_block"], col("size"), "end")
    offsets = block_ends.selectExpr("_block", "end - last AS _shift")
    numbered = join_lookup_table(indexed, offsets, ["_block"]).withColumn(
        output_col, expr("_line + _shift")
    )
    return numbered.drop("_block", "_line", "_shift")
