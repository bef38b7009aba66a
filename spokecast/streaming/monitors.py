"""Monitoring jobs that maintain running aggregates and upsert the changed rows."""

from typing import Self

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from spokecast.functions.statistics import mae, rmse, sample_sd
from spokecast.operators.prediction_log import usable_entries
from spokecast.operators.profile import unpivot_columns
from spokecast.operators.regressor import NoTrainingRowsError, build_design_matrix
from spokecast.plans import rentals
from spokecast.sources import storage
from spokecast.sources.keyed_table import KeyedTable
from spokecast.sources.ranged_table import RangePartitionedTable
from spokecast.streaming.job import StreamingJob, foreach_batch, upsert_into
from spokecast.streaming.scoring import ScoringJob, load_or_fit_log_model

ERROR_SCHEMA = "n long, rmse double, mae double"
PROFILE_SCHEMA = (
    "city_id long, column_name string, n long, n_missing long, "
    "min_value double, max_value double, mean double, sd double"
)


def _error_aggregates() -> list:
    cols = col("y"), col("prediction")
    return [count("*").alias("n"), rmse(*cols).alias("rmse"), mae(*cols).alias("mae")]


class ErrorMonitor(ScoringJob):
    """Track a frozen model's daily error by city after ``last_fitted_year`` in ``daily_errors``."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        model: Transformer,
        last_fitted_year: int,
    ):
        super().__init__(spark, output_dir, model)
        self.last_fitted_year = last_fitted_year
        schema = StructType.fromDDL(
            f"city_id long, day date, {ERROR_SCHEMA}, bias double"
        )
        path = f"{output_dir}/daily_errors"
        self.table = KeyedTable(
            spark, path, schema, ["city_id", "day"], ["n"], F.year("day")
        )

    @classmethod
    def from_history(cls, history_df: DataFrame, output_dir: str) -> Self:
        """Create a monitor for a log-linear model fitted on the earliest year with training rows.

        The year is saved with the model, so a restart reuses both even if the history has changed.
        """
        spark = history_df.sparkSession
        year_path = f"{output_dir}/fitted_year.json"
        if not storage.exists(spark, year_path):
            train_df = rentals.with_features(rentals.with_outcome(history_df))
            design_df = build_design_matrix(
                train_df, rentals.FEATURE_COLUMNS, "y", "datetime"
            )
            if (
                earliest_year := design_df.agg(F.year(F.min("datetime"))).first()[0]
            ) is None:
                raise NoTrainingRowsError
            storage.write_json_atomic(spark, year_path, earliest_year)
        year = storage.read_json(spark, year_path)
        model = load_or_fit_log_model(
            history_df.filter(F.year("datetime") == year), output_dir
        )
        return cls(spark, output_dir, model, year)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        eval_df = rentals.with_outcome(
            stream.filter(F.year("datetime") > self.last_fitted_year)
        )
        daily_errors_df = (
            self.score(eval_df)
            .filter("prediction IS NOT NULL")
            .groupBy("city_id", col("datetime").cast("date").alias("day"))
            .agg(*_error_aggregates(), avg(col("prediction") - col("y")).alias("bias"))
        )
        return upsert_into(self.table, daily_errors_df)

    def result(self) -> DataFrame:
        return self.table.read()


class ColumnProfile(StreamingJob):
    """Profile each measurement and count column by city in the ``statistics`` table."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = StructType.fromDDL(PROFILE_SCHEMA)
        keys = ["city_id", "column_name"]
        self.table = KeyedTable(
            spark, f"{output_dir}/statistics", schema, keys, ["n", "n_missing"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        value = col("value")
        unpivoted_df = unpivot_columns(
            stream, rentals.CONTINUOUS_COLUMNS, "double", ["city_id"]
        )
        stats_df = unpivoted_df.groupBy(*self.table.keys).agg(
            count(value).alias("n"),
            count_if(value.isNull()).alias("n_missing"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean"),
            sample_sd(value).alias("sd"),
        )
        return upsert_into(self.table, stats_df)

    def result(self) -> DataFrame:
        return self.table.read()


class CandidateLeaderboard(StreamingJob):
    """Track each candidate's pooled error from a running search's prediction log in ``error_sums``.

    ``outcomes`` holds the label ``y`` for each ``row_id``; a micro-batch reads only the key ranges
    it needs. Every entry's key stays in the state store for deduplication, so use the RocksDB
    state store for a long search.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, outcomes: RangePartitionedTable
    ):
        super().__init__(spark, output_dir)
        self.outcomes = outcomes
        schema = StructType.fromDDL(
            "candidate_id long, n long, squared double, absolute double"
        )
        self.table = KeyedTable(
            spark, f"{output_dir}/error_sums", schema, ["candidate_id"], ["n"]
        )

    @classmethod
    def from_history(cls, history_df: DataFrame, output_dir: str) -> Self:
        """Create a job that evaluates against a snapshot of the outcomes from its first run."""
        outcomes_df = rentals.with_outcome(history_df).select("row_id", "y")
        table = RangePartitionedTable.stored_once(
            outcomes_df, "row_id", f"{output_dir}/outcomes"
        )
        return cls(history_df.sparkSession, output_dir, table)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return foreach_batch(usable_entries(stream), self._add)

    def result(self) -> DataFrame:
        metric_exprs = "sqrt(squared / n) AS rmse", "absolute / n AS mae"
        return self.table.read().selectExpr("candidate_id", "n", *metric_exprs)

    def _add(self, predictions_df: DataFrame, batch_id: int) -> None:
        errors_df = predictions_df.join(
            self.outcomes.near(predictions_df), "row_id"
        ).selectExpr(
            "candidate_id",
            "1L AS n",
            "pow(prediction - y, 2) AS squared",
            "abs(prediction - y) AS absolute",
        )
        sum_exprs = (F.sum(name).alias(name) for name in errors_df.columns[1:])
        totals_df = (
            errors_df.unionByName(self.table.read())
            .groupBy("candidate_id")
            .agg(*sum_exprs)
        )
        self.table.upsert(totals_df, f"batch{batch_id}")
