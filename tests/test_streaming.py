"""Tests that streaming jobs match batch results after out-of-order input and a restart."""

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from spokecast import cli
from spokecast.plans import rentals
from spokecast.sources.ranged_table import RangePartitionedTable
from spokecast.streaming.monitors import ErrorMonitor
from spokecast.streaming.scoring import load_or_fit_log_model
from tests import brute_force as brute
from tests.support import assert_same_rows


@pytest.fixture
def run_with_a_stop(spark, odd, tmp_path):
    """Run a job on three shuffled files, simulating a crash before the second batch commits."""

    def run(job_name: str):
        source_table = odd.arrow(cli.STREAMS[job_name][1])
        input_dir = tmp_path / "in"
        batch_indices = np.array_split(
            np.random.default_rng(5).permutation(len(source_table)), 3
        )
        paths = [odd.path, str(input_dir), f"{tmp_path}/out"]
        args = cli.build_parser().parse_args(
            ["stream", job_name, *paths, "--files-per-batch", "1"]
        )
        input_dir.mkdir()
        for batch_id in (0, 1):
            pq.write_table(
                source_table.take(batch_indices[batch_id]),
                input_dir / f"{batch_id}.parquet",
            )
        assert not args.run(spark, args).isEmpty()
        for commit_file in ("1", ".1.crc"):
            (tmp_path / "out/checkpoint/commits" / commit_file).unlink()
        pq.write_table(source_table.take(batch_indices[2]), input_dir / "2.parquet")
        return args.run(spark, args)

    return run


def compute_error_metrics(
    predictions_pdf: pd.DataFrame, keys: list[str]
) -> pd.DataFrame:
    grouped_errors = predictions_pdf.assign(
        miss=predictions_pdf["prediction"] - predictions_pdf["y"]
    ).groupby(keys)["miss"]
    return grouped_errors.agg(
        n="size",
        rmse=lambda e: (e**2).mean() ** 0.5,
        mae=lambda e: e.abs().mean(),
        bias="mean",
    ).reset_index()


def test_upload_ingest(run_with_a_stop, spark, odd, tmp_path):
    valid, rejected = brute.parse_uploads(odd)
    loaded_counts, rejected_counts = (
        Counter(line["file_id"] for line in lines) for lines in (valid, rejected)
    )
    expected = [
        {
            "file_id": file_id,
            "loaded_lines": loaded_counts[file_id],
            "rejected_lines": rejected_counts[file_id],
        }
        for file_id in odd["uploads"]["file_id"]
    ]
    assert_same_rows(run_with_a_stop("upload_ingest"), expected)
    for name, lines in (("rows", valid), ("quarantine", rejected)):
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/out/{name}").select(*lines[0]), lines
        )


def test_forecast_scoring(run_with_a_stop, odd):
    expected = brute.forecast(
        odd["rentals_train"], odd["rentals_test"], "log_least_squares"
    )
    assert_same_rows(run_with_a_stop("forecast_scoring"), expected)


def test_latest_forecast(run_with_a_stop, odd):
    latest_pdf = brute.get_latest_per_key(odd["rentals_test"])
    predicted_counts = brute.forecast(
        odd["rentals_train"], latest_pdf, "log_least_squares"
    )["count"]
    expected = latest_pdf[["station_id", "datetime", "row_id"]].assign(
        count=predicted_counts
    )
    assert_same_rows(run_with_a_stop("latest_forecast"), expected)


def test_saved_model_is_reused_when_history_changes(spark, odd, tmp_path):
    observed_df = rentals.read_observed(spark, odd.path)
    initial_model = load_or_fit_log_model(
        observed_df.where("row_id < 500"), str(tmp_path)
    )
    assert (
        load_or_fit_log_model(observed_df, str(tmp_path))["slopes"]
        == initial_model["slopes"]
    )


def test_refit_least_squares(run_with_a_stop, odd):
    x, y = brute.to_xy(brute.prepare_training_rows(odd["rentals_train"]))
    expected = pd.DataFrame(
        {"term": brute.TERMS, "estimate": brute.least_squares(x, y), "n": len(y)}
    )
    assert_same_rows(run_with_a_stop("refit_least_squares"), expected)


def test_error_monitor(run_with_a_stop, odd):
    pdf = brute.prepare_training_rows(odd["rentals_train"])
    is_first_year = pdf["datetime"].dt.year == pdf["datetime"].dt.year.min()
    coefficients = brute.least_squares(*brute.to_xy(pdf[is_first_year]))
    holdout_pdf = pdf[~is_first_year]
    holdout_pdf = holdout_pdf.assign(
        day=holdout_pdf["datetime"].dt.date,
        prediction=brute.predict(coefficients, brute.to_xy(holdout_pdf)[0]),
    )
    assert_same_rows(
        run_with_a_stop("error_monitor"),
        compute_error_metrics(holdout_pdf, ["city_id", "day"]),
    )


def test_error_monitor_preserves_fitted_year_after_backfill(spark, odd, tmp_path):
    observed_df = rentals.read_observed(spark, odd.path)
    ErrorMonitor.from_history(observed_df.where("year(datetime) = 2024"), str(tmp_path))
    assert (
        ErrorMonitor.from_history(observed_df, str(tmp_path)).last_fitted_year == 2024
    )


def test_batch_lookup_prunes_range_partitions(spark, tmp_path):
    outcomes_df = spark.range(10_000).selectExpr("id AS row_id", "id / 2 AS y")
    table = RangePartitionedTable.stored_once(
        outcomes_df, "row_id", str(tmp_path), rows_per_range=1000
    )
    batch_df = outcomes_df.where("row_id IN (0, 7, 9999)")
    pruned_df = table.near(batch_df)
    assert len(pruned_df.inputFiles()) == 2 and pruned_df.count() < 3000
    assert_same_rows(pruned_df.join(batch_df.select("row_id"), "row_id"), batch_df)
    assert table.near(batch_df.limit(0)).isEmpty()


def test_column_profile(run_with_a_stop, odd):
    melted_pdf = odd["rentals_train"].melt(
        "city_id", brute.CSV_COLUMNS[5:], "column_name"
    )
    groups = melted_pdf.replace([np.inf, -np.inf], np.nan).groupby(
        ["city_id", "column_name"]
    )["value"]
    expected = groups.agg(
        n="count",
        n_missing=lambda column: column.isna().sum(),
        min_value="min",
        max_value="max",
        mean="mean",
        sd="std",
    )
    assert_same_rows(run_with_a_stop("column_profile"), expected.reset_index())


def test_candidate_metrics(run_with_a_stop, odd):
    joined_pdf = (
        odd["heldout_log"]
        .drop_duplicates()
        .merge(odd["rentals_train"].query("count > 0"))
    )
    joined_pdf = joined_pdf.assign(y=np.log(joined_pdf["count"]))[
        np.isfinite(joined_pdf["prediction"])
    ]
    expected = compute_error_metrics(joined_pdf, ["candidate_id"]).drop(columns="bias")
    assert_same_rows(run_with_a_stop("candidate_metrics"), expected)


@pytest.mark.parametrize(
    "name", ["upload_ingest", "forecast_scoring", "column_profile"]
)
def test_result_is_empty_without_input_files(spark, odd, tmp_path, name):
    (tmp_path / "in").mkdir()
    args = cli.build_parser().parse_args(
        ["stream", name, odd.path, f"{tmp_path}/in", f"{tmp_path}/out"]
    )
    assert args.run(spark, args).isEmpty()
