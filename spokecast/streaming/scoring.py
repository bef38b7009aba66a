"""Streaming scoring of weather outlooks with a frozen log-count model."""

import uuid
from typing import Self

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import exp
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from spokecast.functions.columns import day_number
from spokecast.operators.linear import LeastSquares, LinearModel
from spokecast.plans import rentals
from spokecast.plans.history import NON_NULL_KEY_FILTER, station_hour_table
from spokecast.sources import storage
from spokecast.streaming.job import StreamingJob, upsert_into

FORECAST_SCHEMA = "row_id long, datetime string, count double"
LATEST_FORECAST_SCHEMA = "station_id long, datetime timestamp_ntz, row_id long, count double, received_at timestamp_ntz"


def load_or_fit_log_model(history_df: DataFrame, folder: str) -> LinearModel:
    """Load the least-squares model of log counts, fitting and saving it on first use.

    Later calls reuse the model in ``<folder>/frozen_model``, so predictions stay consistent
    across restarts even if the history has grown.
    """
    spark = history_df.sparkSession
    path = f"{folder}/frozen_model"
    if storage.exists(spark, path):
        return LinearModel.load(path)
    model = LeastSquares().fit(rentals.with_features(rentals.with_outcome(history_df)))
    staging_path = f"{path}-draft-{uuid.uuid4().hex}"
    model.save(staging_path)
    storage.commit_folder(spark, staging_path, path)
    return model


class ScoringJob(StreamingJob):
    """Base class for jobs that score a stream with a log-count model."""

    def __init__(self, spark: SparkSession, output_dir: str, model: Transformer):
        super().__init__(spark, output_dir)
        self.model = model

    @classmethod
    def from_history(cls, history_df: DataFrame, output_dir: str) -> Self:
        return cls(
            history_df.sparkSession,
            output_dir,
            load_or_fit_log_model(history_df, output_dir),
        )

    def score(self, stream: DataFrame) -> DataFrame:
        """Add the feature columns and ``prediction`` to raw rows."""
        return self.model.transform(rentals.with_features(stream))


class ForecastScoring(ScoringJob):
    """Append a forecast for each weather outlook to the ``forecasts`` table, exactly once."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        forecasts_df = rentals.format_forecasts(self.score(stream), log_scale=True)
        return forecasts_df.writeStream.format("parquet").option("path", self._path)

    def result(self) -> DataFrame:
        return self.spark.read.schema(FORECAST_SCHEMA).parquet(self._path)

    @property
    def _path(self) -> str:
        return f"{self.output_dir}/forecasts"


class LatestForecast(ScoringJob):
    """Upsert the forecast for each station-hour's latest outlook into the ``latest`` table.

    The table itself holds the state, so a late-arriving older outlook never overwrites a newer
    one. The forecast is null if the latest outlook is missing a feature.
    """

    def __init__(self, spark: SparkSession, output_dir: str, model: Transformer):
        super().__init__(spark, output_dir, model)
        schema = StructType.fromDDL(LATEST_FORECAST_SCHEMA)
        self.table = station_hour_table(
            spark, f"{output_dir}/latest", schema, day_number
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        scored_df = self.score(stream.filter(NON_NULL_KEY_FILTER)).withColumn(
            "count", exp("prediction")
        )
        return upsert_into(self.table, scored_df.select(self.table.schema.names))

    def result(self) -> DataFrame:
        return self.table.read().drop("received_at")
