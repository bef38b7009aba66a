"""Tests for validated projections, one-to-one joins, row numbering and skew-safe joins."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from spokecast.operators import frames
from spokecast.operators.skew import HotKeys, join_lookup_table, repartition_small_scan
from tests.support import assert_same_rows, values


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third a null key."""
    return spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize(
    "operation", [frames.keep_columns, frames.drop_columns, frames.rename_columns]
)
def test_unknown_column_raises(skewed, operation):
    with pytest.raises(ValueError, match="kye"):
        operation(skewed, {"kye": "k"})


def test_rename_columns_preserves_order_and_rejects_duplicate_names(skewed):
    assert frames.rename_columns(skewed, {"id": ".pred"}).columns == [".pred", "key"]
    with pytest.raises(ValueError, match="repeat"):
        frames.rename_columns(skewed, {"id": "KEY"})


def test_bind_columns_joins_by_key_not_position(spark):
    left_df = spark.range(3)
    right_df = spark.range(2, -1, -1).selectExpr("id", "10 * id AS tens")
    assert sorted(values(frames.bind_columns(left_df, right_df, "id"))) == [
        (0, 0),
        (1, 10),
        (2, 20),
    ]


@pytest.mark.parametrize("ids", [[1, 3], [1, 2, 2], [1]])
def test_bind_columns_requires_one_to_one_keys(spark, ids):
    right_df = spark.range(1).select(explode(lit(ids)).alias("id"))
    with pytest.raises(ValueError, match="one to one"):
        frames.bind_columns(spark.range(1, 3), right_df, "id")


def test_row_numbers_are_consecutive_across_range_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = frames.add_row_number(
        spark.range(5000).selectExpr("-id AS v"), ["v"], "position"
    )
    assert sorted(values(numbered_df)) == [(v, v + 5000) for v in range(-4999, 1)]


def test_fingerprint_depends_only_on_content(skewed):
    assert frames.fingerprint(skewed) == frames.fingerprint(skewed.repartition(5))
    assert frames.fingerprint(skewed) != frames.fingerprint(skewed.fillna(0))


def test_collect_bounded_raises_above_row_limit(skewed):
    with pytest.raises(ValueError, match="more than 10 rows"):
        frames.collect_bounded(skewed, 10, "rows")


def test_only_hot_keys_are_salted(skewed):
    salt_counts_df = (
        HotKeys(skewed, ["key"], rows_per_salt=100)
        .deal(skewed)
        .groupBy("key", "salt")
        .count()
    )
    assert values(salt_counts_df.agg(F.sum("count"), F.max("count") < 150)) == [
        (3000, True)
    ]
    assert salt_counts_df.filter("key > 0 AND salt > 0").isEmpty()


def test_salted_join_above_broadcast_threshold_matches_left_join(
    spark, skewed, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup_df = spark.range(2000).selectExpr("id AS key", "-id AS label")
    joined_df = join_lookup_table(
        skewed, lookup_df, ["key"], broadcast_bytes=100, rows_per_salt=100
    )
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", "left"))


def test_only_small_scans_are_repartitioned(spark):
    small_df = spark.range(0, 100, 1, 1)
    large_df = spark.range(10**12)
    assert (
        repartition_small_scan(small_df, "id").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert repartition_small_scan(large_df, "id") is large_df
