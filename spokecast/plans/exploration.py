"""Exploratory data analysis: table sizes, category levels, distributions and correlations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    when,
)

from spokecast.functions.columns import all_finite
from spokecast.functions.folds import seeded_digest
from spokecast.functions.statistics import correlation
from spokecast.operators import profile
from spokecast.operators.concurrency import map_concurrently
from spokecast.operators.frames import drop_columns, keep_columns, union_all
from spokecast.plans import rentals
from spokecast.plans.rentals import (
    CATEGORICAL_COLUMNS,
    CONTINUOUS_COLUMNS,
    SCORING_SCHEMA,
    TRAINING_SCHEMA,
)
from spokecast.sources.csv_files import NULL_VALUE, read_csv
from spokecast.sources.tables import materialize, read_table, write_table

SCATTER_AXES = ["registered", "temp"]
POINTS_PER_CITY = 200

# SQL expressions that project each section's table to (item, cell, value).
SECTION_CELLS = {
    "intro": (
        "stack(3, 'rows', 'all', n_rows, 'missing_cells', 'all', missing_cells,"
        " 'complete_rows', 'all', complete_rows)",
    ),
    "levels": ("column_name", f"coalesce(level, '{NULL_VALUE}')", "n"),
    "histogram": ("column_name", "string(bin)", "n"),
    "scatter": ("x_column", "concat_ws(',', x_bin, y_bin)", "n"),
    "correlation": ("x", "y", "corr"),
}


def run_exploration(spark: SparkSession, train_path: str, output_dir: str) -> DataFrame:
    """Profile a training CSV and write each report section's table to ``<output_dir>/<section>``.

    Returns all sections as (section, item, cell, value), excluding empty histogram bins.
    """
    rows = materialize(read_csv(spark, train_path, TRAINING_SCHEMA), "input")
    ranges = profile.value_ranges(rows, CONTINUOUS_COLUMNS)
    sections = {
        "intro": lambda: profile.table_profile(rows, CATEGORICAL_COLUMNS),
        "levels": lambda: profile.category_frequencies(rows, CATEGORICAL_COLUMNS),
        "histogram": lambda: profile.histograms(rows, ranges),
        "scatter": lambda: profile.scatter_density(rows, SCATTER_AXES, "count", ranges),
        "correlation": lambda: _compute_correlations(rows),
    }

    def write_section(section: str) -> DataFrame:
        table = write_table(sections[section](), f"{output_dir}/{section}")
        cells = table.selectExpr(*SECTION_CELLS[section]).toDF("item", "cell", "value")
        return cells.selectExpr(
            f"'{section}' AS section", "item", "cell", "double(value) AS value"
        )

    report = union_all(
        map_concurrently(spark, write_section, sections, threads=len(sections))
    )
    return report.filter("section <> 'histogram' OR value > 0")


def _compute_correlations(rows: DataFrame) -> DataFrame:
    timestamped_df = keep_columns(rows, TRAINING_SCHEMA.names).filter(
        "datetime IS NOT NULL"
    )
    return profile.correlation_matrix(
        timestamped_df.drop("datetime"), CATEGORICAL_COLUMNS
    )


def _read_station_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_columns(
        read_table(spark, data_dir, "stations"), ["station_id", "city_id"]
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, column types, missing values and complete rows of each input table."""
    tables = {
        "rentals_train": keep_columns(
            rentals.read_observed(spark, data_dir), TRAINING_SCHEMA.names
        ),
        "rentals_test": keep_columns(
            rentals.read_outlooks(spark, data_dir), SCORING_SCHEMA.names
        ),
        "stations": _read_station_attributes(spark, data_dir),
    }
    return union_all(
        profile.table_profile(table, CATEGORICAL_COLUMNS).select(
            lit(name).alias("table_name"), "*"
        )
        for name, table in tables.items()
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate all measurements, counts and dummy variables to expose collinearity and leakage."""
    return _compute_correlations(rentals.read_observed(spark, data_dir))


def weather_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per weather code to show which codes are too rare to model separately."""
    counts = (
        rentals.read_observed(spark, data_dir)
        .groupBy("weather")
        .agg(F.count("*").alias("n"))
    )
    level = coalesce(col("weather").cast("string"), lit(NULL_VALUE))
    return counts.select(level.alias("level"), "n")


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per level of each discrete rental or station column with few enough levels to chart."""
    observed_df = keep_columns(
        rentals.read_observed(spark, data_dir), TRAINING_SCHEMA.names
    )
    return union_all(
        profile.category_frequencies(
            table, profile.discrete_columns(table, CATEGORICAL_COLUMNS)
        )
        for table in (observed_df, _read_station_attributes(spark, data_dir))
    )


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of every measurement and count column."""
    rows = rentals.read_observed(spark, data_dir)
    return profile.histograms(rows, profile.value_ranges(rows, CONTINUOUS_COLUMNS))


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30 by 30 density grids of count against member rentals and against temperature."""
    rows = rentals.read_observed(spark, data_dir)
    ranges = profile.value_ranges(rows, [*SCATTER_AXES, "count"])
    grids = profile.scatter_density(rows, SCATTER_AXES, "count", ranges)
    return grids.withColumnsRenamed({"y_bin": "count_bin", "mean_y": "mean_count"})


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample up to 200 points per city for the two ``scatter_density`` plots."""
    points = rentals.read_observed(spark, data_dir).select(
        "row_id", "city_id", "temp", "registered", "count"
    )
    valid_points = points.filter(all_finite([*SCATTER_AXES, "count"]))
    sample_key = seeded_digest(col("row_id"), seed=42, purpose="plot")
    return profile.sample_per_group(
        valid_points, "city_id", sample_key, "row_id", POINTS_PER_CITY
    )


def approx_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality and flag whether it is low enough to correlate or chart."""
    limits = profile.MAX_CORRELATION_LEVELS, profile.MAX_CHART_LEVELS
    return profile.level_estimates(rentals.read_observed(spark, data_dir), limits)


def approx_quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the edges of 30 equal-frequency bins for every measurement and count column."""
    return profile.quantile_edges(
        rentals.read_observed(spark, data_dir), CONTINUOUS_COLUMNS
    )


def city_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the volume and completeness of each city's history, including cities with no rows."""
    rows = rentals.read_observed(spark, data_dir)
    missing_count = profile.missing_cells(rows, TRAINING_SCHEMA.names)
    both_finite = all_finite(["temp", "count"])
    temp, count = (when(both_finite, col(name)) for name in ("temp", "count"))
    count_exprs = {
        "n_rows": F.count("*"),
        "n_stations": count_distinct("station_id"),
        "missing_cells": F.sum(missing_count),
        "complete_rows": count_if(missing_count == 0),
    }
    profiles = rows.groupBy("city_id").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()],
        avg("count").alias("mean_count"),
        correlation(temp, count).alias("temp_count_corr"),
    )
    cities = read_table(spark, data_dir, "cities").select("city_id", "city_name")
    return cities.join(profiles, "city_id", "full").fillna(0, list(count_exprs))
