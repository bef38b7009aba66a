"""End-to-end tests for the jobs that read and write CSV files."""

import dataclasses

import pandas as pd
import pytest

from spokecast import cli
from spokecast.operators import regressor, tree
from spokecast.plans import exploration
from tests import brute_force as brute
from tests.support import assert_same_rows, read_csv_folder

DETERMINISTIC_METHODS = ["least_squares", "poisson", "ridge", "elastic_net_tuned"]


def write_input(pdf: pd.DataFrame, path) -> str:
    integer_columns = [
        name
        for name in (*brute.CATEGORY_CODES, "casual", "registered", "count")
        if name in pdf
    ]
    pdf.astype(dict.fromkeys(integer_columns, "Int64")).to_csv(
        path, index=False, na_rep="NA"
    )
    return str(path)


@pytest.fixture(scope="module")
def inputs(odd, tmp_path_factory):
    """Write the train and test CSV files with their columns reversed and return the paths."""
    input_dir = tmp_path_factory.mktemp("csv")
    table_names = ["rentals_train", "rentals_test"]
    return [
        write_input(odd[name].iloc[:, ::-1], input_dir / f"{name}.csv")
        for name in table_names
    ]


def test_forecast_without_ids_preserves_row_order_and_overwrites_output(
    spark, odd, inputs, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", "10000")
    test_pdf = odd["rentals_test"][brute.CSV_COLUMNS[:9]]
    for path in (inputs[0], write_input(test_pdf, tmp_path / "test.csv")):
        args = cli.build_parser().parse_args(
            ["forecast", "ridge", inputs[0], path, f"{tmp_path}/out"]
        )
        args.run(spark, args)
    expected = brute.forecast(odd["rentals_train"], test_pdf, "ridge")[
        ["datetime", "count"]
    ]
    pd.testing.assert_frame_equal(read_csv_folder(tmp_path / "out/forecast"), expected)


def test_exploration_job_matches_individual_reports(spark, odd, inputs, tmp_path):
    report_df = exploration.run_exploration(spark, inputs[0], str(tmp_path))
    assert {path.name for path in tmp_path.iterdir()} == set(exploration.SECTION_CELLS)

    def collect_report(report_fn):
        return report_fn(spark, odd.path).collect()

    (train_profile,) = (
        row
        for row in collect_report(exploration.table_profile)
        if row[0] == "rentals_train"
    )
    totals = {"rows": train_profile.n_rows} | {
        name: train_profile[name] for name in ("missing_cells", "complete_rows")
    }
    levels = [
        row
        for row in collect_report(exploration.category_frequencies)
        if row[0] in brute.CATEGORY_CODES
    ]
    expected = [
        *(("intro", name, "all", value) for name, value in totals.items()),
        *(("levels", name, level or "NA", n) for name, level, n in levels),
        *(
            ("histogram", r[0], str(r.bin), r.n)
            for r in collect_report(exploration.histograms)
            if r.n
        ),
        *(
            ("scatter", r[0], f"{r[1]},{r[2]}", r.n)
            for r in collect_report(exploration.scatter_density)
        ),
        *(
            ("correlation", *row)
            for row in collect_report(exploration.correlation_matrix)
        ),
    ]
    assert_same_rows(
        report_df, pd.DataFrame(expected, columns=["section", "item", "cell", "value"])
    )
