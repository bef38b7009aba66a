"""Repartitioning, salting and join helpers for small inputs and skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

BROADCAST_THRESHOLD_BYTES = 32 * 2**20
SMALL_SCAN_BYTES_PER_CORE = 32 * 2**20
ROWS_PER_SALT = 250_000
MIN_ROWS_PER_SALT = 12_500

# Any key ranked beyond this limit holds less than a millionth of the rows.
MAX_HOT_KEYS = 1_000_000


def _is_underpartitioned(df: DataFrame) -> bool:
    """Return whether the input is small and has fewer files than there are cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    plan_leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    size_estimates = (
        plan_leaves.apply(i).computeStats().sizeInBytes()
        for i in range(plan_leaves.size())
    )
    total_bytes = sum(int(str(estimate)) for estimate in size_estimates)
    return (
        total_bytes <= num_cores * SMALL_SCAN_BYTES_PER_CORE
        and len(df.inputFiles()) < num_cores
    )


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small scan across all cores. Leave a large one unchanged to avoid a shuffle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores, *keys) if _is_underpartitioned(df) else df


class HotKeys:
    """Detects and salts keys that have too many rows for one task.

    Grouping by the keys and ``salt`` gives groups of about ``rows_per_salt`` rows at most, or of
    as few as ``MIN_ROWS_PER_SALT`` if cores would otherwise be idle. All other keys get
    salt 0, so small groups are not split.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], rows_per_salt: int = ROWS_PER_SALT
    ):
        spark = rows.sparkSession
        self._key = struct(*keys)
        counts_df = rows.groupBy(*keys).agg(count("*").alias("_rows"))
        min_rows = min(rows_per_salt, MIN_ROWS_PER_SALT)
        counts_df = counts_df.filter(f"_rows > {min_rows}").select(
            self._key.alias("_hot_key"), "_rows"
        )
        top_keys = counts_df.orderBy(desc("_rows")).limit(MAX_HOT_KEYS).toArrow()
        num_cores = spark.sparkContext.defaultParallelism
        rows_per_core = math.ceil(top_keys["_rows"].to_numpy().sum() / num_cores)
        num_salts_expr = f"ceil(_rows / {min(rows_per_salt, max(min_rows, rows_per_core))}) AS _salts"
        self._hot = spark.createDataFrame(top_keys, counts_df.schema).selectExpr(
            "_hot_key", num_salts_expr
        )

    def deal(self, rows: DataFrame) -> DataFrame:
        """Assign each row a salt by hashing its ``row_id``, or all columns if there is none."""
        hash_input = rows["row_id" if "row_id" in rows.columns else "*"]
        return self._with_salt(
            rows, pmod(xxhash64(hash_input), coalesce("_salts", lit(1)))
        )

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each row once for every salt of its key."""
        salts = sequence(lit(0).cast("long"), coalesce("_salts", lit(1)) - 1)
        return self._with_salt(table, explode(salts))

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(broadcast(self._hot), self._key == col("_hot_key"), "left")
        return joined_df.withColumn("salt", salt).drop("_hot_key", "_salts")


def colocate_small_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Shuffle each small group into one partition, and spread hot keys across several.

    The shuffle pays off for high-cardinality keys, where a partition holds only a few rows per
    group and the partial aggregates would be larger than the rows themselves.
    """
    salted_df = HotKeys(rows, keys).deal(rows)
    return salted_df.repartition(*keys, "salt").drop("salt")


def _measured_bytes(table: DataFrame) -> int:
    return table.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0


def hint_join_strategy(table: DataFrame) -> DataFrame:
    """Hint a broadcast join if the table's measured size is small, otherwise a sort-merge join.

    Intended for the smaller side of a join without hot keys.
    """
    return (
        broadcast(table)
        if _measured_bytes(table) <= BROADCAST_THRESHOLD_BYTES
        else table.hint("merge")
    )


def join_lookup_table(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join a large DataFrame to a materialized lookup table that has few rows per key.

    The table's size is measured first. A small table is broadcast; a large one uses a shuffle
    join in which the hot keys of ``rows`` are salted.
    """
    if _measured_bytes(table) <= broadcast_bytes:
        return rows.join(broadcast(table), list(keys), how)
    hot_keys = HotKeys(rows, keys, rows_per_salt)
    return (
        hot_keys.deal(rows)
        .join(hot_keys.replicate(table), [*keys, "salt"], how)
        .drop("salt")
    )
