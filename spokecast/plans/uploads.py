"""Ingest CSV files uploaded by stations, quarantine malformed lines and generate forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, struct, when

from spokecast.operators.linear import LeastSquares
from spokecast.operators.skew import repartition_small_scan
from spokecast.plans import rentals
from spokecast.plans.rentals import SCORING_SCHEMA, TRAINING_SCHEMA
from spokecast.sources import csv_text
from spokecast.sources.csv_files import write_csv
from spokecast.sources.storage import new_scratch_path
from spokecast.sources.tables import read_table, write_table

VALID_LINE_COLUMNS = ["file_id", "file_kind", "line_no", *TRAINING_SCHEMA.names]
REJECTED_LINE_COLUMNS = ["file_id", "line_no", "line", "reason", "bad_column"]


def parse_upload_lines(uploads_df: DataFrame) -> DataFrame:
    """Parse each uploaded data line using the schema for its ``file_kind``.

    Valid lines have typed fields; invalid lines have a rejection ``reason``.
    """
    lines_df = csv_text.explode_data_lines(
        uploads_df.select("file_id", "file_kind", "body"), "body"
    )
    field_count = when(col("file_kind") == "train", len(TRAINING_SCHEMA)).otherwise(
        len(SCORING_SCHEMA)
    )
    return csv_text.parse_lines(
        repartition_small_scan(lines_df, "file_id", "line_no"),
        TRAINING_SCHEMA,
        field_count,
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines from the output of ``parse_upload_lines``."""
    # Avoid a filter here: predicate pushdown would evaluate the parsing expressions many times.
    rejection = when(col("reason").isNotNull(), array(struct(*REJECTED_LINE_COLUMNS)))
    return parsed_df.select(inline(rejection))


def load_uploads(
    uploads_df: DataFrame, rows_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Parse the uploads once, then write and return the valid and rejected lines."""
    parsed_df = parse_upload_lines(uploads_df).persist()
    valid_df = parsed_df.filter("reason IS NULL").select(*VALID_LINE_COLUMNS)
    try:
        quarantine_df = write_table(rejected_lines(parsed_df), quarantine_path)
        return write_table(valid_df, rows_path), quarantine_df
    finally:
        parsed_df.unpersist()


def _load(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    uploads_df = read_table(spark, data_dir, "uploads")
    return load_uploads(uploads_df, f"{output_dir}/rows", f"{output_dir}/quarantine")[0]


def csv_load_typed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid lines into the typed ``rows`` table and rejected lines into ``quarantine``."""
    return _load(
        spark, data_dir, output_dir or new_scratch_path(spark, "uploads")
    ).drop("line_no")


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each malformed upload line with its position and rejection reason."""
    return rejected_lines(parse_upload_lines(read_table(spark, data_dir, "uploads")))


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each upload's column names and types to show which would load incorrectly."""
    files_df = read_table(spark, data_dir, "uploads").select("file_id", "body")
    header_df = csv_text.extract_header_fields(files_df, ["file_id"], "body")
    lines_df = repartition_small_scan(
        csv_text.explode_data_lines(files_df, "body"), "file_id", "line_no"
    )
    return csv_text.infer_column_types(header_df, lines_df, ["file_id"])


def forecast_from_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit least squares on the valid training lines, and forecast every valid scoring line.

    Writes one CSV per scoring file with valid lines, in line order, to ``forecasts/file_id=<id>``.
    """
    output_dir = output_dir or new_scratch_path(spark, "uploads")
    features_df = rentals.with_features(_load(spark, data_dir, output_dir))
    is_training = col("file_kind") == "train"
    model = LeastSquares().fit(
        rentals.with_outcome(features_df.filter(is_training), log_scale=False)
    )
    scored_df = model.transform(features_df.filter(~is_training))
    forecasts_df = rentals.format_forecasts(
        scored_df, log_scale=False, keys=("file_id", "line_no")
    )
    partitioned_df = forecasts_df.repartition(
        spark.sparkContext.defaultParallelism, "file_id"
    )
    sorted_df = partitioned_df.sortWithinPartitions("file_id", "line_no").drop(
        "line_no"
    )
    write_csv(sorted_df, f"{output_dir}/forecasts", partition_by=["file_id"])
    return forecasts_df
