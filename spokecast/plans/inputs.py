"""Validate, prepare and export the input tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from spokecast.functions.columns import all_finite, strict_log
from spokecast.operators.frames import drop_columns, keep_columns, rename_columns
from spokecast.operators.recipe import NullifyNonFinite
from spokecast.operators.tuning import find_empty_folds
from spokecast.operators.validation import (
    ColumnCheck,
    find_invalid_rows,
    validate_schema,
)
from spokecast.plans import rentals
from spokecast.plans.methods import BART_FOLDS, FOLDS, NET_FOLDS
from spokecast.plans.rentals import (
    CATEGORY_LABELS,
    MEASUREMENT_COLUMNS,
    SCORING_SCHEMA,
    TRAINING_SCHEMA,
)
from spokecast.sources.csv_files import read_csv, write_csv
from spokecast.sources.storage import new_scratch_path
from spokecast.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


def _feature_checks() -> list[ColumnCheck]:
    valid_codes = {
        name: [code for code, _ in labels] for name, labels in CATEGORY_LABELS.items()
    }
    valid_codes["weather"].append(rentals.STORM)
    return [
        *(
            ColumnCheck(name, "null", col(name).isNull())
            for name in SCORING_SCHEMA.names
        ),
        *(
            ColumnCheck(name, "not_finite", ~all_finite([name]))
            for name in MEASUREMENT_COLUMNS
        ),
        *(
            ColumnCheck(name, "unknown_code", ~col(name).isin(codes))
            for name, codes in valid_codes.items()
        ),
    ]


def _outcome_checks() -> list[ColumnCheck]:
    count = col("count")
    expected_count = col("casual").cast("decimal(20, 0)") + col("registered")
    return [
        ColumnCheck("count", "null", count.isNull()),
        ColumnCheck("count", "not_positive", count <= 0),
        ColumnCheck("count", "sum_mismatch", expected_count != count),
    ]


def validate_model_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the model inputs and count the failures by source, column and problem.

    Invalid rows are written to the ``quarantine`` table with the checks they failed.
    """
    output_dir = output_dir or new_scratch_path(spark, "validation")
    train_df = rentals.read_observed(spark, data_dir)
    test_df = rentals.read_outlooks(spark, data_dir)
    validate_schema(train_df, TRAINING_SCHEMA)
    validate_schema(test_df, SCORING_SCHEMA)
    checks = _feature_checks()
    invalid_df = rentals.union_train_test(
        find_invalid_rows(train_df, [*checks, *_outcome_checks()]),
        find_invalid_rows(test_df, checks),
    )
    return (
        write_table(invalid_df, f"{output_dir}/quarantine")
        .select("source", "row_id", inline("problems"))
        .groupBy("source", "column_name", "problem")
        .agg(F.count("*").alias("n"), F.min("row_id").alias("first_row_id"))
    )


def log_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the log-scale training set: drop leakage columns and log-transform the count.

    Rows with a null or non-positive count are excluded and recorded in ``unloggable_rows``.
    """
    output_dir = output_dir or new_scratch_path(spark, "training-set")
    df = drop_columns(rentals.read_observed(spark, data_dir), rentals.LEAKAGE_COLUMNS)
    df = keep_columns(df, ["row_id", *rentals.MODEL_INPUT_SCHEMA.names])
    rentals.report_invalid_log_counts(df, f"{output_dir}/unloggable_rows")
    positive_df = NullifyNonFinite().transform(df.filter("count > 0"))
    log_scale_df = positive_df.withColumn("count", strict_log(col("count")))
    return rename_columns(log_scale_df, {"count": "log_count"})


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign observed rows to 20-, 5- and 2-fold splits, and log a warning for empty folds."""
    splits = {f"fold_{folds.count}": folds for folds in (NET_FOLDS, FOLDS, BART_FOLDS)}
    fold_columns = [
        folds.of(col("row_id")).alias(name) for name, folds in splits.items()
    ]
    assignments_df = rentals.read_observed(spark, data_dir).select(
        "row_id", *fold_columns
    )
    fold_counts = {name: folds.count for name, folds in splits.items()}
    for name, empty_folds in find_empty_folds(assignments_df, fold_counts).items():
        log.warning("%s has no rows in the folds %s", name, empty_folds)
    return assignments_df


def csv_export_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stations to CSV and read them back to show that special characters are preserved.

    Only empty strings, the string ``NA`` and non-finite numbers change: they are read back as null.
    """
    path = f"{output_dir or new_scratch_path(spark, 'export')}/stations"
    stations_df = read_table(spark, data_dir, "stations")
    write_csv(NullifyNonFinite().transform(stations_df), path)
    return read_csv(spark, path, stations_df.schema, multiline=True)
