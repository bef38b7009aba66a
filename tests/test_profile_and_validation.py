"""Tests for profiling degenerate tables, sketch error bounds and input validation."""

import numpy as np
import pandas as pd
import pytest

from spokecast import cli
from spokecast.operators import profile
from spokecast.operators.validation import validate_schema
from spokecast.plans import exploration, inputs, rentals, tuning_runs
from spokecast.sources.tables import create_small_dataframe
from tests.support import values


def finite_values(column: pd.Series) -> pd.Series:
    return column.replace([np.inf, -np.inf], np.nan).dropna()


def test_table_profile_on_small_and_empty_tables(spark):
    df = create_small_dataframe(
        spark, [(1, "a", None), (None, "b", None)], "v int, t string, gone double"
    )
    assert values(profile.table_profile(df)) == [(2, 3, 1, 1, 1, 3, 0)]
    assert values(profile.table_profile(df.drop("gone"))) == [(2, 2, 1, 1, 0, 1, 1)]
    assert values(profile.table_profile(df.limit(0))) == [(0, 3, 0, 0, 3, 0, 0)]


def test_profiling_handles_constant_and_all_null_columns(spark):
    df = spark.range(5).selectExpr("id", "7 AS same", "double(NULL) AS gone")
    histograms_df = profile.histograms(df, profile.value_ranges(df, df.columns), bins=2)
    assert sorted(values(histograms_df)) == [
        ("id", 1, 0, 2, 2),
        ("id", 2, 2, 4, 3),
        ("same", 1, 7, 7, 5),
    ]
    correlations_df = profile.correlation_matrix(df.drop("gone"))
    assert [row.corr for row in correlations_df.collect()] == [
        pytest.approx(1),
        None,
        None,
        None,
    ]


def test_cardinality_limits_are_exact_and_count_null_only_for_frequencies(spark):
    df = spark.range(5000).selectExpr(
        "id % 50 AS fifty",
        "id % 51 AS more",
        "nullif(id % 51, 0) AS fifty_and_null",
        "id",
    )
    frequency_columns_df = (
        profile.category_frequencies(df, df.columns).select("column_name").distinct()
    )
    assert values(frequency_columns_df) == [("fifty",)]
    low_cardinality_df = profile.level_estimates(df, [50]).where("at_most_50")
    assert [row.column_name for row in low_cardinality_df.collect()] == [
        "fifty",
        "fifty_and_null",
    ]


def test_cardinality_estimates_are_within_five_percent(spark, odd):
    train_pdf = odd["rentals_train"]
    estimates = exploration.approx_level_counts(spark, odd.path).collect()
    assert [row.column_name for row in estimates] == list(train_pdf.columns)
    for name, n_values, n_levels, *flags in estimates:
        column = finite_values(train_pdf[name])
        assert n_values == len(column)
        assert n_levels == pytest.approx(column.nunique(), rel=0.05)
        assert flags == [column.nunique() <= 20, column.nunique() <= 50]


def test_quantile_edges_are_within_rank_error(spark, odd):
    train_pdf = odd["rentals_train"]
    edges = exploration.approx_quantile_edges(spark, odd.path).collect()
    assert len(edges) == 7 * 29
    for name, edge, n, value in edges:
        column = finite_values(train_pdf[name])
        assert n == len(column) and (column == value).any()
        assert (column < value).sum() <= (edge / 30 + 0.001) * n + 1
        assert (column <= value).sum() >= (edge / 30 - 0.001) * n - 1


def test_validate_schema_rejects_incompatible_column_type(spark, odd):
    df = rentals.read_outlooks(spark, odd.path)
    validate_schema(df.withColumn("temp", df["season"]), rentals.SCORING_SCHEMA)
    with pytest.raises(TypeError, match="season is double"):
        validate_schema(df.withColumn("season", df["temp"]), rentals.SCORING_SCHEMA)


def test_report_command_writes_result_and_quarantined_rows(spark, odd, tmp_path):
    args = cli.build_parser().parse_args(
        ["report", "validate_model_inputs", odd.path, str(tmp_path)]
    )
    args.run(spark, args)
    violation_counts = pd.read_parquet(tmp_path / "quarantine")["problems"].map(len)
    assert violation_counts.min() >= 1
    assert (
        violation_counts.sum()
        == pd.read_parquet(tmp_path / "validate_model_inputs")["n"].sum()
    )


def test_fold_assignment_warns_of_empty_folds(spark, tmp_path, caplog):
    pd.DataFrame({"row_id": range(8)}).to_parquet(tmp_path / "rentals_train.parquet")
    inputs.kfold_assign(spark, str(tmp_path))
    assert (
        "fold_5 has no rows in the folds [4]" in caplog.text
        and "fold_2 " not in caplog.text
    )


def test_bind_predictions_reports_unmatched_rows(spark, odd, tmp_path):
    tuning_runs.bind_predictions(spark, odd.path, str(tmp_path))
    join_stats_pdf = pd.read_parquet(tmp_path / "pairing")
    assert join_stats_pdf.query("predictions_left > 0")["candidate_id"].tolist() == [3]
    assert set(join_stats_pdf["pairs"] + join_stats_pdf["rows_left"]) == {
        len(odd["rentals_train"])
    }
