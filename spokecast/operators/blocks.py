"""Run NumPy on groups of bounded size, and score rows with a model stored as a table."""

from abc import abstractmethod
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import struct, xxhash64
from pyspark.sql.types import DataType, StructField, StructType

from spokecast.operators.regressor import PredictorParams
from spokecast.operators.skew import HotKeys, join_lookup_table
from spokecast.operators.stage import TableModel
from spokecast.sources.tables import materialize, working_tables

MIN_PARTITIONS = 128


def partition_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, but at least one per core."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def group_by_spread(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys`` over enough partitions that a few expensive groups rarely share a task."""
    num_partitions = max(partition_count(df.sparkSession), MIN_PARTITIONS)
    return df.repartition(num_partitions, *keys).groupBy(*keys)


def score_in_blocks(
    df: DataFrame,
    model_df: DataFrame,
    keys: Sequence[str],
    predict: Callable[[pa.Table, pa.Table], pa.Array],
    result_type: DataType,
) -> DataFrame:
    """Add a ``_score`` to each row, using the model rows with matching keys.

    The model is neither collected nor broadcast. Each key's rows are salted into blocks, and each
    block is cogrouped with a replica of that key's model rows for ``predict(block, model_rows)``.
    """
    hot_keys = HotKeys(df, keys)
    salted_df = hot_keys.deal(df)
    schema = StructType(
        [*salted_df.drop("salt").schema, StructField("_score", result_type)]
    )

    def score_block(block: pa.Table, model_rows: pa.Table) -> pa.Table:
        if not block.num_rows:
            return pa.table({})
        return block.drop_columns("salt").append_column(
            "_score", predict(block, model_rows)
        )

    salted_keys = [*keys, "salt"]
    replicas = group_by_spread(hot_keys.replicate(model_df), salted_keys)
    return (
        group_by_spread(salted_df, salted_keys)
        .cogroup(replicas)
        .applyInArrow(score_block, schema)
    )


def lookup_by_vector(
    df: DataFrame, scores: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Join scores to rows on the feature vector ``x`` and any ``extra_keys``.

    Sorting by arrays is slow, so the vector's hash is the first join key. The vectors themselves
    are still compared, so hash collisions cannot cause false matches.
    """
    hashed = (side.withColumn("_hash", xxhash64("x")) for side in (df, scores))
    return join_lookup_table(*hashed, ["_hash", *extra_keys, "x"]).drop("_hash")


class BlockModel(PredictorParams, TableModel):
    """Base class for models too large for one task. Scores each distinct feature vector once."""

    @abstractmethod
    def _predict(self, vectors: DataFrame) -> DataFrame:
        """Add a prediction to each vector ``x``. Vectors are distinct, with no missing values."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return self._with_scores(df, self._predict)

    def _with_scores(
        self, df: DataFrame, score_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        features_df = df.select(
            struct("*").alias("_row"), self._features(df).alias("x")
        )
        with working_tables(df.sparkSession, "vectors") as store:
            scores = materialize(
                score_fn(store(features_df.select("x").distinct()).dropna()), "scores"
            )
        return lookup_by_vector(features_df, scores).select(
            "_row.*", *scores.drop("x").columns
        )
