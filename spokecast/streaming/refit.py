"""Incremental refitting of the log-linear model without rereading earlier observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from spokecast.operators.moments import Moments, collect_moments
from spokecast.operators.regressor import build_design_matrix
from spokecast.operators.solvers import compute_coefficient_tests
from spokecast.plans import rentals
from spokecast.sources.keyed_table import KeyedTable
from spokecast.sources.tables import create_small_dataframe
from spokecast.streaming.job import StreamingJob

TERMS = ["intercept", *rentals.FEATURE_COLUMNS]
STATE_SCHEMA = (
    "outcome string, batch long, n long, moments binary, "
    "coefficients array<struct<term string, estimate double>>"
)


class LeastSquaresRefit(StreamingJob):
    """Merge each micro-batch's moments into the stored moments and recompute the coefficients.

    Both are stored in a single row of the ``model`` table, so they are updated atomically.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = StructType.fromDDL(STATE_SCHEMA)
        self.table = KeyedTable(
            spark, f"{output_dir}/model", schema, ["outcome"], ["batch"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        train_df = rentals.with_features(rentals.with_outcome(stream))
        return build_design_matrix(
            train_df, rentals.FEATURE_COLUMNS, "y"
        ).writeStream.foreachBatch(self._refit)

    def result(self) -> DataFrame:
        """Return each term's estimate (null for dropped features) and the training row count."""
        return self.table.read().select(inline("coefficients"), "n")

    def _refit(self, batch_df: DataFrame, batch_id: int) -> None:
        moments = collect_moments(batch_df).get(0)
        if state_row := self.table.read().filter("moments IS NOT NULL").first():
            previous_moments = Moments.unpack(state_row["moments"])
            moments = previous_moments + moments if moments else previous_moments
        if moments:
            estimates = [
                estimate for estimate, *_ in compute_coefficient_tests(moments)
            ]
            state = int(moments.n), moments.pack(), list(zip(TERMS, estimates))
        else:
            state = 0, None, [(term, None) for term in TERMS]
        state_df = create_small_dataframe(
            self.spark, [("log_count", batch_id, *state)], STATE_SCHEMA
        )
        self.table.upsert(state_df, f"batch{batch_id}")
