"""A range-partitioned table that supports key lookups without a full scan."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from spokecast.sources.storage import exists, read_json, write_json_atomic
from spokecast.sources.tables import write_table

ROWS_PER_RANGE = 1_000_000

# Cap the number of ranges to keep the index small; beyond this, each range holds more rows.
MAX_RANGES = 100_000


@dataclass(frozen=True)
class RangePartitionedTable:
    """Parquet ``files`` under ``path``, with their minimum keys in ``firsts``, sorted ascending."""

    path: str
    key: str
    columns: str
    firsts: list[int]
    files: list[str]

    @classmethod
    def stored_once(
        cls, df: DataFrame, key: str, path: str, rows_per_range: int = ROWS_PER_RANGE
    ) -> Self:
        """Load the table at ``path``, creating it from ``df`` if it does not exist."""
        spark = df.sparkSession
        index_path = f"{path}/ranges.json"
        if not exists(spark, index_path):
            num_ranges = min(max(math.ceil(df.count() / rows_per_range), 1), MAX_RANGES)
            partitioned_df = df.dropna(subset=key).repartitionByRange(num_ranges, key)
            stored_df = write_table(
                partitioned_df.sortWithinPartitions(key), f"{path}/rows"
            )
            file_stats = (
                stored_df.groupBy("_metadata.file_name").agg(F.min(key)).collect()
            )
            write_json_atomic(
                spark, index_path, dict(sorted(file_stats, key=lambda row: row[1]))
            )
        min_keys = read_json(spark, index_path)
        return cls(
            path, key, df.schema.toDDL(), list(min_keys.values()), list(min_keys)
        )

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows of the ranges that could contain any of the given keys."""
        min_keys = np.array(self.firsts)

        @arrow_udf("long")
        def find_range(values: pa.Array) -> pa.Array:
            return pa.array(np.searchsorted(min_keys, values.to_numpy(), "right") - 1)

        indices = (
            keys_df.dropna(subset=self.key)
            .select(find_range(self.key))
            .distinct()
            .collect()
        )
        paths = [
            f"{self.path}/rows/{self.files[index]}"
            for (index,) in indices
            if index >= 0
        ]
        return keys_df.sparkSession.read.schema(self.columns).parquet(*paths)
