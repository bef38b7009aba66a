"""Data profiling aggregates for exploratory charts. Results stay small regardless of input size.

Null, NaN and infinite values are all treated as missing.
"""

import itertools
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from spokecast.functions.columns import (
    quoted_col,
    equal_width_bin,
    missing_to_null,
    quoted,
)
from spokecast.operators.arrays import to_matrix
from spokecast.operators.moments import LabelledMoments, Moments, collect_moments
from spokecast.sources.tables import create_small_dataframe

BINS = 30
MAX_CHART_LEVELS = 50
MAX_CORRELATION_LEVELS = 20
SAMPLE_SALTS = 256

Ranges = dict[str, tuple[float | None, float | None]]


def unpivot_columns(
    df: DataFrame, names: Sequence[str], dtype: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to long format: ``keys``, ``column_name`` and ``value`` (cast to ``dtype``)."""
    values = [
        missing_to_null(df.schema[name]).cast(dtype).alias(name) for name in names
    ]
    projected_df = df.select(*keys, *values)
    return projected_df.unpivot(
        list(keys), [quoted(name) for name in names], "column_name", "value"
    )


def missing_cells(df: DataFrame, names: Sequence[str]) -> Column:
    """Count the missing values in each row across the given columns."""
    return sum(missing_to_null(df.schema[name]).isNull().cast("int") for name in names)


def discrete_columns(df: DataFrame, categorical_cols: Sequence[str] = ()) -> list[str]:
    """Return the names of non-numeric columns and of numeric columns in ``categorical_cols``."""
    return [
        field.name
        for field in df.schema
        if field.name in categorical_cols or not isinstance(field.dataType, NumericType)
    ]


def table_profile(df: DataFrame, categorical_cols: Sequence[str] = ()) -> DataFrame:
    """Return a one-row summary of table size, column types, missing cells and complete rows."""
    discrete_cols = discrete_columns(df, categorical_cols)
    continuous_cols = [name for name in df.columns if name not in discrete_cols]

    def count_populated_columns(names: Sequence[str]) -> Column:
        return sum(
            ((count(missing_to_null(df.schema[n])) > 0).cast("int") for n in names),
            lit(0),
        )

    missing_count = missing_cells(df, df.columns)
    return df.agg(
        count("*").alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
        count_populated_columns(discrete_cols).alias("discrete_columns"),
        count_populated_columns(continuous_cols).alias("continuous_columns"),
        (len(df.columns) - count_populated_columns(df.columns)).alias(
            "all_missing_columns"
        ),
        coalesce(F.sum(missing_count), lit(0)).alias("missing_cells"),
        count_if(missing_count == 0).alias("complete_rows"),
    )


def level_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` for each ``column_name`` and ``level``.

    Levels are cast to strings. Missing values are counted under a null level.
    """
    if not names:
        return create_small_dataframe(
            df.sparkSession, [], "column_name string, level string, n long"
        )
    long_df = unpivot_columns(df, names, "string").withColumnRenamed("value", "level")
    return long_df.groupBy("column_name", "level").agg(count("*").alias("n"))


def estimate_levels(
    df: DataFrame, names: Sequence[str], rsd: float = 0.05
) -> dict[str, tuple[int, int]]:
    """Return each column's non-missing count and approximate distinct count (HyperLogLog)."""
    values = {name: missing_to_null(df.schema[name]) for name in names}
    hashes = [
        when(v.isNotNull(), xxhash64(v)).alias(name) for name, v in values.items()
    ]
    counts_df = (
        unpivot_columns(df.select(hashes), names, "long")
        .groupBy("column_name")
        .agg(count("value"), approx_count_distinct("value", rsd))
    )
    estimates = {name: (n, n_levels) for name, n, n_levels in counts_df.collect()}
    return dict.fromkeys(names, (0, 0)) | estimates


def _low_cardinality_candidates(
    estimates: dict[str, tuple[int, int]], max_levels: int
) -> list[str]:
    """Return the columns that may have at most ``max_levels`` distinct values.

    The 2x margin is safe because a low-cardinality column fills few HyperLogLog registers, so its
    distinct count cannot be overestimated by that much.
    """
    return [
        name for name, (_, n_levels) in estimates.items() if n_levels <= 2 * max_levels
    ]


def level_estimates(
    df: DataFrame, limits: Sequence[int], rsd: float = 0.01
) -> DataFrame:
    """Return each column's ``n_values``, approximate ``n_levels`` and ``at_most_<limit>`` flags.

    The flags are exact. Exact distinct counts are computed only for columns whose estimated
    cardinality is near or below a limit.
    """
    estimates = estimate_levels(df, df.columns, rsd)
    candidate_cols = _low_cardinality_candidates(estimates, max(limits))
    # Adding zero converts -0.0 to 0.0 so that they count as one level.
    normalized_floats = {
        name: quoted_col(name) + 0.0
        for name, dtype in df.dtypes
        if dtype in ("float", "double")
    }
    counts_df = level_counts(df.withColumns(normalized_floats), candidate_cols)
    exact_counts = dict(counts_df.groupBy("column_name").agg(count("level")).collect())
    rows = [
        (name, n, exact_counts.get(name, approx_count))
        for name, (n, approx_count) in estimates.items()
    ]
    cardinality_df = create_small_dataframe(
        df.sparkSession, rows, "column_name string, n_values long, n_levels long"
    )
    return cardinality_df.withColumns(
        {f"at_most_{limit}": col("n_levels") <= limit for limit in limits}
    )


def category_frequencies(
    df: DataFrame, names: Sequence[str], max_levels: int = MAX_CHART_LEVELS
) -> DataFrame:
    """Return ``level_counts`` for columns with at most ``max_levels`` levels, including null.

    Approximate distinct counts exclude high-cardinality columns first, so their values are never
    shuffled.
    """
    candidate_cols = (
        _low_cardinality_candidates(estimate_levels(df, names), max_levels)
        if names
        else []
    )
    n_levels = count("*").over(Window.partitionBy("column_name"))
    counts_df = level_counts(df, candidate_cols).withColumn("levels", n_levels)
    return counts_df.filter(col("levels") <= max_levels).drop("levels")


def value_ranges(df: DataFrame, names: Sequence[str]) -> Ranges:
    """Return the minimum and maximum of each column."""
    values = [missing_to_null(df.schema[name]).cast("double") for name in names]
    bounds = df.agg(*[struct(F.min(value), F.max(value)) for value in values]).first()
    return {name: tuple(min_max) for name, min_max in zip(names, bounds)}


def _range_table(df: DataFrame, ranges: Ranges) -> DataFrame:
    rows = [
        (name, low, high) for name, (low, high) in ranges.items() if low is not None
    ]
    return create_small_dataframe(
        df.sparkSession, rows, "column_name string, low double, high double"
    )


def _assign_bins(
    df: DataFrame, ranges: Ranges, bins: int, keys: Sequence[str] = ()
) -> DataFrame:
    long_df = unpivot_columns(df, list(ranges), "double", keys).filter(
        "value IS NOT NULL"
    )
    bin_number = equal_width_bin(col("value"), col("low"), col("high"), bins)
    ranges_df = broadcast(_range_table(df, ranges))
    return long_df.join(ranges_df, "column_name").withColumn("bin", bin_number)


def histograms(df: DataFrame, ranges: Ranges, bins: int = BINS) -> DataFrame:
    """Compute equal-width histograms for the columns in ``ranges``, including empty bins.

    A constant column has one bin, and an all-missing column has none.
    """
    counts_df = (
        _assign_bins(df, ranges, bins)
        .groupBy("column_name", "bin")
        .agg(count("*").alias("n"))
    )
    low = col("low")
    high = col("high")
    bin_number = col("bin")
    bin_numbers = sequence(lit(1), when(high > low, bins).otherwise(1))
    all_bins_df = _range_table(df, ranges).withColumn("bin", explode(bin_numbers))
    return all_bins_df.join(counts_df, ["column_name", "bin"], "left").select(
        "column_name",
        "bin",
        (low + (bin_number - 1) * (high - low) / bins).alias("bin_low"),
        (low + bin_number * (high - low) / bins).alias("bin_high"),
        coalesce("n", lit(0)).alias("n"),
    )


def scatter_density(
    df: DataFrame, x_cols: Sequence[str], y_col: str, ranges: Ranges, bins: int = BINS
) -> DataFrame:
    """Bin ``y_col`` against each of ``x_cols`` and return each 2D bin's row count and centroid."""
    y = missing_to_null(df.schema[y_col]).cast("double")
    points_df = df.withColumn("_y", y).filter("_y IS NOT NULL")
    low, high = (lit(bound).cast("double") for bound in ranges[y_col])
    return (
        _assign_bins(points_df, {name: ranges[name] for name in x_cols}, bins, ["_y"])
        .groupBy(
            col("column_name").alias("x_column"),
            col("bin").alias("x_bin"),
            equal_width_bin(col("_y"), low, high, bins).alias("y_bin"),
        )
        .agg(
            count("*").alias("n"),
            avg("value").alias("mean_x"),
            avg("_y").alias("mean_y"),
        )
    )


def correlation_matrix(
    df: DataFrame,
    categorical_cols: Sequence[str] = (),
    max_levels: int = MAX_CORRELATION_LEVELS,
) -> DataFrame:
    """Compute the Pearson correlation ``corr`` for each (``x``, ``y``) pair over complete rows.

    The variables are the continuous columns plus a ``<column>_<level>`` indicator for every level
    of each discrete column with at most ``max_levels`` levels. The correlation is null if either
    variable is constant.
    """
    complete_df = df.filter(missing_cells(df, df.columns) == 0)
    discrete_cols = discrete_columns(df, categorical_cols)
    variables = {
        name: quoted_col(name) for name in df.columns if name not in discrete_cols
    }
    for name, level, _ in sorted(
        category_frequencies(complete_df, discrete_cols, max_levels).collect()
    ):
        variables[f"{name}_{level}"] = quoted_col(name).cast("string") == level

    def summarise(batch: pa.RecordBatch) -> LabelledMoments:
        yield 0, Moments.of(to_matrix(batch["x"]))

    vectors = array(*[value.cast("double") for value in variables.values()])
    moments = collect_moments(complete_df.select(vectors.alias("x")), summarise)
    correlations = (
        moments[0].correlation().ravel().tolist() if moments else itertools.repeat(None)
    )
    rows = [
        (*pair, corr)
        for pair, corr in zip(itertools.product(variables, repeat=2), correlations)
    ]
    return create_small_dataframe(
        df.sparkSession, rows, "x string, y string, corr double"
    )


def quantile_edges(
    df: DataFrame, names: Sequence[str], bins: int = BINS, rank_error: float = 1e-4
) -> DataFrame:
    """Estimate the interior edges of equal-frequency bins, to within ``rank_error * n`` in rank."""
    probabilities = [edge / bins for edge in range(1, bins)]
    edges = percentile_approx("value", probabilities, round(1 / rank_error))
    return (
        unpivot_columns(df, names, "double")
        .groupBy("column_name")
        .agg(count("value").alias("n"), edges.alias("edges"))
        .select("column_name", "n", posexplode("edges").alias("offset", "value"))
        .select("column_name", (col("offset") + 1).alias("edge"), "n", "value")
    )


def sample_per_group(
    df: DataFrame, group_key: str, sort_key: Column, id_col: str, sample_size: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest ``sort_key`` in each group.

    Ties are broken by ascending ``id_col``. Rows are first ranked and limited within salted
    subgroups, so no single task has to rank all the rows of a hot key.
    """
    salt = pmod(xxhash64(id_col), lit(SAMPLE_SALTS))
    sampled_df = df.withColumns({"_draw": sort_key, "_salt": salt})
    for partition_keys in ([group_key, "_salt"], [group_key]):
        rank = row_number().over(
            Window.partitionBy(*partition_keys).orderBy("_draw", id_col)
        )
        sampled_df = sampled_df.withColumn("_place", rank).filter(
            col("_place") <= sample_size
        )
    return sampled_df.drop("_draw", "_salt", "_place")
