"""Streaming ingestion of uploaded CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from spokecast.plans.uploads import load_uploads
from spokecast.sources.storage import exists
from spokecast.sources.tables import create_small_dataframe, write_table
from spokecast.streaming.job import StreamingJob

LEDGER_SCHEMA = "file_id long, loaded_lines long, rejected_lines long"


class UploadIngest(StreamingJob):
    """Append valid lines to ``rows``, rejected lines to ``quarantine`` and counts to ``ledger``.

    Each micro-batch overwrites its own partition of the three tables, so replays are idempotent.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._load)

    def result(self) -> DataFrame:
        """Return the loaded and rejected line counts for each file."""
        path = f"{self.output_dir}/ledger"
        if not exists(self.spark, path):
            return create_small_dataframe(self.spark, [], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(path).drop("batch")

    def _load(self, uploads_df: DataFrame, batch_id: int) -> None:
        def partition_path(table: str) -> str:
            return f"{self.output_dir}/{table}/batch={batch_id}"

        output_dfs = load_uploads(
            uploads_df, partition_path("rows"), partition_path("quarantine")
        )
        ledger_df = uploads_df.select("file_id")
        for count_col, lines_df in zip(["loaded_lines", "rejected_lines"], output_dfs):
            counts_df = lines_df.groupBy("file_id").agg(count("*").alias(count_col))
            ledger_df = ledger_df.join(counts_df, "file_id", "left")
        write_table(ledger_df.fillna(0), partition_path("ledger"))
