"""Schemas, readers and feature engineering for the rental tables."""

import logging

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, struct
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from spokecast.functions.columns import clamp_min, format_timestamp
from spokecast.operators import recipe
from spokecast.operators.frames import add_file_row_number
from spokecast.operators.skew import join_lookup_table
from spokecast.sources.csv_files import read_csv
from spokecast.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

# The documented codes and labels of each categorical column, in level order.
CATEGORY_LABELS = {
    "season": [(1, "Spring"), (2, "Summer"), (3, "Fall"), (4, "Winter")],
    "holiday": [(0, "No"), (1, "Yes")],
    "workingday": [(0, "No"), (1, "Yes")],
    "weather": [(1, "Sunny"), (2, "Mist"), (3, "Rain")],
}
# Storms are too rare to be a separate category, so models treat them as rain.
STORM, RAIN = 4, 3

CATEGORICAL_COLUMNS = list(CATEGORY_LABELS)
MEASUREMENT_COLUMNS = ["temp", "atemp", "humidity", "windspeed"]
# These columns sum to the target, so using them as features would cause target leakage.
LEAKAGE_COLUMNS = ["casual", "registered"]
COUNT_COLUMNS = [*LEAKAGE_COLUMNS, "count"]
CONTINUOUS_COLUMNS = [*MEASUREMENT_COLUMNS, *COUNT_COLUMNS]

INDICATOR_COLUMNS = [
    f"{column}_{label}"
    for column, labels in CATEGORY_LABELS.items()
    for _, label in labels[1:]
]
FEATURE_COLUMNS = [*MEASUREMENT_COLUMNS, "hour", *INDICATOR_COLUMNS]

SCORING_SCHEMA = StructType(
    [StructField("datetime", TimestampNTZType())]
    + [StructField(name, IntegerType()) for name in CATEGORICAL_COLUMNS]
    + [StructField(name, DoubleType()) for name in MEASUREMENT_COLUMNS]
)
TRAINING_SCHEMA = StructType(
    SCORING_SCHEMA.fields + [StructField(name, LongType()) for name in COUNT_COLUMNS]
)
MODEL_INPUT_SCHEMA = StructType(
    [field for field in TRAINING_SCHEMA if field.name not in LEAKAGE_COLUMNS]
)
ROW_ID_FIELD = StructField("row_id", LongType())


def read_rental_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``row_id`` and the ``schema`` columns, generating IDs in line order if absent."""
    df = read_csv(spark, path, StructType([ROW_ID_FIELD, *schema]), optional=["row_id"])
    return df if "row_id" in df.columns else add_file_row_number(df, "row_id")


def build_base_stages() -> list[Transformer]:
    """Build stages to map storms to rain, label codes and extract the hour; ``datetime`` passes through."""
    return [
        recipe.AssignRoles(predictors=[*CATEGORICAL_COLUMNS, *MEASUREMENT_COLUMNS]),
        recipe.CollapseLevel(column="weather", old=STORM, new=RAIN),
        recipe.LabelFactors(labels=CATEGORY_LABELS),
        recipe.ExtractHour(columns=["datetime"]),
        recipe.RenameColumns(new_names={"datetime_hour": "hour"}),
    ]


def build_encoded_recipe() -> Pipeline:
    """Build a pipeline of the base stages followed by dummy encoding and standardisation."""
    return Pipeline(
        stages=[*build_base_stages(), recipe.DummyEncode(), recipe.Normalize()]
    )


def with_features(df: DataFrame) -> DataFrame:
    """Derive the twelve ``FEATURE_COLUMNS`` predictors from raw rows, without standardising them.

    Skipping standardisation saves a pass and does not affect forecasts: the elastic net
    standardises internally, and the other models are scale-invariant.
    """
    return PipelineModel([*build_base_stages(), recipe.DummyEncode()]).transform(df)


def filter_complete_features(df: DataFrame) -> DataFrame:
    """Return the unmodified raw rows from which all twelve ``FEATURE_COLUMNS`` can be derived."""
    features_df = with_features(df.withColumn("_raw", struct("*")))
    return features_df.filter(
        recipe.is_complete_row(features_df, FEATURE_COLUMNS)
    ).select("_raw.*")


def with_station_attributes(df: DataFrame, data_dir: str) -> DataFrame:
    """Add the ``docks`` and ``area_kind`` of each row's station, and its city's ``climate``."""
    spark = df.sparkSession
    stations_df = read_table(spark, data_dir, "stations").select(
        "station_id", "docks", "area_kind"
    )
    cities_df = read_table(spark, data_dir, "cities").select("city_id", "climate")
    return join_lookup_table(
        join_lookup_table(df, stations_df, ["station_id"]), cities_df, ["city_id"]
    )


def with_outcome(df: DataFrame, log_scale: bool = True) -> DataFrame:
    """Filter to rows with a valid count and add the target ``y``: the count or its natural log."""
    count = col("count")
    is_valid, y = (
        (count > 0, F.log(count)) if log_scale else (count >= 0, count.cast("double"))
    )
    return df.filter(is_valid).select(
        "*", y.alias("y", metadata=recipe.PASSTHROUGH_METADATA)
    )


def report_invalid_log_counts(df: DataFrame, path: str) -> DataFrame:
    """Write the ID and count of rows with a null or non-positive count, and log how many exist."""
    observation = Observation()
    invalid_df = df.filter("count IS NULL OR count <= 0").select("row_id", "count")
    written_df = write_table(
        invalid_df.observe(observation, F.count("*").alias("rows")), path
    )
    if observation.get["rows"]:
        log.warning(
            "%d rows have a count without a logarithm; see %s",
            observation.get["rows"],
            path,
        )
    return written_df


def format_forecasts(
    scored_df: DataFrame, log_scale: bool, keys: tuple = ("row_id",)
) -> DataFrame:
    """Format scored rows as ``keys``, a ``datetime`` string and a non-negative ``count``.

    Counts are not rounded, and log-scale predictions are back-transformed without bias correction.
    """
    count = exp("prediction") if log_scale else clamp_min(col("prediction"), 0.0)
    datetime_str = format_timestamp(col("datetime"))
    return scored_df.select(*keys, datetime_str.alias("datetime"), count.alias("count"))


def read_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly station records with known rental counts."""
    return read_table(spark, data_dir, "rentals_train")


def read_outlooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly station records to forecast."""
    return read_table(spark, data_dir, "rentals_test")


def heldout_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the held-out log-count predictions recorded by an external tuning run."""
    return read_table(spark, data_dir, "heldout_log")


def candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the model family and hyperparameters of each candidate in the external tuning run."""
    return read_table(spark, data_dir, "candidates")


def load_training_rows(
    spark: SparkSession, data_dir: str, log_scale: bool = True
) -> DataFrame:
    """Load the training rows with their features and target."""
    return with_features(with_outcome(read_observed(spark, data_dir), log_scale))


def load_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scoring rows with their features."""
    return with_features(read_outlooks(spark, data_dir))


def load_log_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``row_id`` and the log count ``y`` for observed rows with a positive count."""
    return with_outcome(read_observed(spark, data_dir)).select("row_id", "y")


def union_train_test(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the training and scoring rows, tagging each with a ``source`` column."""
    tagged_df = train_df.select(lit("train").alias("source"), "*")
    return tagged_df.unionByName(
        test_df.withColumn("source", lit("test")), allowMissingColumns=True
    )
