"""Incremental upserts of late, duplicate and corrected station-hours into the training table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from spokecast.functions.columns import month_number
from spokecast.sources.keyed_table import KeyedTable
from spokecast.sources.storage import children

STATION_HOUR_KEYS = ["station_id", "datetime"]
NON_NULL_KEY_FILTER = "station_id IS NOT NULL AND datetime IS NOT NULL"


def station_hour_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    period: Callable[[Column], Column],
) -> KeyedTable:
    """Return a table of the latest received row per station-hour; ties go to the higher ``row_id``.

    An upsert rewrites each ``period`` that it touches, so a period should span about one batch.
    """
    bucket = period(col("datetime"))
    return KeyedTable(
        spark, path, schema, STATION_HOUR_KEYS, ["received_at", "row_id"], bucket
    )


def _upsert_deliveries(
    history: KeyedTable, deliveries_dir: str, names: list[str], quarantine_dir: str
) -> None:
    spark = history.spark
    paths = [f"{deliveries_dir}/delivery={name}" for name in names]
    read_schema = StructType(list(history.schema)).add("delivery", "string")
    rows = (
        spark.read.schema(read_schema)
        .option("basePath", deliveries_dir)
        .parquet(*paths)
    )
    quarantine_writer = rows.filter(f"NOT ({NON_NULL_KEY_FILTER})").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    quarantine_writer.parquet(quarantine_dir, mode="overwrite", partitionBy="delivery")

    by_delivery = rows.filter(NON_NULL_KEY_FILTER).groupBy("delivery")
    months_by_delivery = dict(by_delivery.agg(collect_set(history.bucket)).collect())
    for name, path in zip(names, paths):
        delivery_df = (
            spark.read.schema(history.schema).parquet(path).filter(NON_NULL_KEY_FILTER)
        )
        history.upsert(delivery_df, name, months_by_delivery.get(name))


def merge_deliveries(
    spark: SparkSession, deliveries_dir: str, output_dir: str
) -> DataFrame:
    """Upsert each new ``<deliveries_dir>/delivery=<name>`` into ``<output_dir>/history``.

    A delivery must be complete when its directory appears. Merging is idempotent and
    order-independent, and an interrupted run resumes from the first unfinished delivery.
    Rows with a null station or timestamp go to ``<output_dir>/quarantine``. Returns the history.
    """
    partitions = [
        name for name in children(spark, deliveries_dir) if name.startswith("delivery=")
    ]
    if not partitions:
        raise FileNotFoundError(f"{deliveries_dir} holds no delivery=<name> folders")
    schema = spark.read.parquet(f"{deliveries_dir}/{partitions[0]}").schema
    history = station_hour_table(spark, f"{output_dir}/history", schema, month_number)
    merged = history.batches()
    if pending := [
        name
        for dirname in partitions
        if (name := dirname.partition("=")[2]) not in merged
    ]:
        _upsert_deliveries(history, deliveries_dir, pending, f"{output_dir}/quarantine")
    return history.read()
