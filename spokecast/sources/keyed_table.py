"""Crash-safe upserts into plain Parquet tables."""

import bisect
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from spokecast.sources.storage import children, exists, read_json, write_json_atomic
from spokecast.sources.tables import create_small_dataframe


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``recency``, deduplicating map-side before the shuffle."""
    latest = max_by(struct(*df.columns), struct(*recency))
    return df.groupBy(*keys).agg(latest.alias("latest")).select("latest.*")


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer Parquet table with one row per key.

    ``bucket`` is a coarse integer partition expression over the keys, such as the month. An upsert
    reads only the affected buckets and writes the merged rows to a new folder,
    ``<path>/<sequence>-<batch>/bucket=<b>``. It commits by writing the next numbered manifest,
    which lists the current folders. Files are immutable, so readers never see a partial upsert,
    and neither reads nor upserts need to list earlier versions.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    recency: Sequence[str]
    bucket: Column | None = None

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._read(self._manifest()["buckets"])

    def batches(self) -> set[str]:
        """Return the names of all committed batches."""
        markers = children(self.spark, f"{self.path}/batches")
        committed = {
            name.removesuffix(".json") for name in markers if name.endswith(".json")
        }
        return committed | {self._manifest()["batch"]} - {None}

    def upsert(
        self, df: DataFrame, batch: str, buckets: Sequence[int] | None = None
    ) -> None:
        """Upsert rows with non-null keys. Does nothing if ``batch`` is already committed.

        Pass the complete list of affected ``buckets``, if known, to avoid an extra scan of ``df``.
        """
        previous = self._manifest()
        if batch == previous["batch"] or exists(self.spark, self._marker(batch)):
            return
        if previous["batch"] and not exists(
            self.spark, self._marker(previous["batch"])
        ):
            write_json_atomic(
                self.spark, self._marker(previous["batch"]), previous["sequence"]
            )
        versions = previous["buckets"]
        if self.bucket is not None and versions:
            if buckets is None:
                buckets = [
                    row[0] for row in df.select(self.bucket).distinct().collect()
                ]
            affected = {f"bucket={bucket}" for bucket in buckets}
            versions = {
                bucket: folder
                for bucket, folder in versions.items()
                if bucket in affected
            }
        combined_df = self._read(versions).unionByName(df.select(self.schema.names))
        merged_df = get_latest_per_key(combined_df, self.keys, self.recency)
        merged_df = merged_df.withColumn(
            "bucket", lit(0) if self.bucket is None else self.bucket
        )

        sequence = previous["sequence"] + 1
        version = f"{sequence:010d}-{batch}"
        while exists(self.spark, f"{self.path}/{version}"):
            version += "-again"
        merged_df.write.parquet(f"{self.path}/{version}", partitionBy="bucket")
        buckets = previous["buckets"] | dict.fromkeys(
            self._buckets_of(version), version
        )
        manifest = {"sequence": sequence, "batch": batch, "buckets": buckets}
        write_json_atomic(self.spark, self._manifest_path(sequence), manifest)

    def superseded(self) -> list[str]:
        """List the bucket folders replaced by later upserts, for a retention job to delete."""
        manifest = self._manifest()
        paths = map(self._manifest_path, range(1, manifest["sequence"]))
        old_snapshots = (
            self._folders(read_json(self.spark, path)["buckets"]) for path in paths
        )
        stale_folders = set().union(*old_snapshots) - set(
            self._folders(manifest["buckets"])
        )
        return sorted(folder for folder in stale_folders if exists(self.spark, folder))

    def _marker(self, batch: str) -> str:
        return f"{self.path}/batches/{batch}.json"

    def _manifest_path(self, sequence: int) -> str:
        return f"{self.path}/manifests/{sequence:010d}.json"

    def _manifest(self) -> dict:
        """Load the latest manifest, found by binary search on the sequence number."""

        def is_missing(sequence: int) -> bool:
            return not exists(self.spark, self._manifest_path(sequence))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            return {"sequence": 0, "batch": None, "buckets": {}}
        latest = (
            bisect.bisect_left(
                range(upper_bound), True, upper_bound // 2, key=is_missing
            )
            - 1
        )
        return read_json(self.spark, self._manifest_path(latest))

    def _buckets_of(self, version: str) -> list[str]:
        names = children(self.spark, f"{self.path}/{version}")
        return [name for name in names if name.startswith("bucket=")]

    def _folders(self, versions: dict[str, str]) -> list[str]:
        return [
            f"{self.path}/{version}/{bucket}" for bucket, version in versions.items()
        ]

    def _read(self, versions: dict[str, str]) -> DataFrame:
        if not versions:
            return create_small_dataframe(self.spark, [], self.schema.toDDL())
        return self.spark.read.schema(self.schema).parquet(*self._folders(versions))
