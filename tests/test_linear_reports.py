"""Tests comparing the linear, per-group and evaluation reports with brute-force reference fits."""

import math

import numpy as np
import pandas as pd
import pytest

from spokecast.plans import linear_models
from tests import brute_force as brute
from tests.brute_force import FEATURE_COLUMNS, TERMS
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def logs(odd):
    return brute.prepare_training_rows(odd["rentals_train"])


@pytest.fixture(scope="module")
def counts(odd):
    return brute.prepare_training_rows(odd["rentals_train"], log_scale=False)


@pytest.fixture(scope="module")
def outlooks(odd):
    return brute.with_features(odd["rentals_test"])


def coefficient_table(x, y, fit_fn=brute.least_squares, terms=TERMS) -> pd.DataFrame:
    std_errors = brute.standard_errors(x, y, fit_fn)
    return pd.DataFrame(
        {"term": terms, "estimate": fit_fn(x, y), "std_error": std_errors}
    )


def expected_fold_scores(out_of_fold_pdf: pd.DataFrame, **labels) -> list[dict]:
    folds = out_of_fold_pdf.groupby("fold")
    return [
        labels | {"fold": fold} | brute.compute_metrics(pdf["y"], pdf["prediction"])
        for fold, pdf in folds
    ]


def dummy_encode(values: pd.Series, training_values: pd.Series) -> pd.DataFrame:
    levels = sorted(set(training_values))
    columns = {
        f"{values.name}_{level}": (values == level) * 1.0 for level in levels[1:]
    }
    return pd.DataFrame(columns).where(values.isin(levels), axis=0)


def test_least_squares_coefficients(spark, odd, counts):
    coefficients_df = linear_models.least_squares_coefficients(spark, odd.path)
    expected = coefficient_table(*brute.to_xy(counts)).eval(
        "statistic = estimate / std_error"
    )
    assert_same_rows(coefficients_df.drop("p_value"), expected)


def test_poisson_coefficients(spark, odd, counts):
    expected = coefficient_table(*brute.to_xy(counts), brute.poisson)
    expected["statistic"] = expected["estimate"] / expected["std_error"]
    expected["p_value"] = [
        round(math.erfc(abs(z) / 2**0.5), 4) for z in expected["statistic"]
    ]
    assert_same_rows(linear_models.poisson_coefficients(spark, odd.path), expected)


def test_elastic_net_path(spark, odd, logs):
    x, y = brute.to_xy(logs)
    grid = brute.build_elastic_net_grid(10)
    expected = pd.DataFrame(
        [
            (*levels, *grid[levels], feature, estimate)
            for levels, coefficients in zip(
                grid, brute.fit_elastic_nets(x, y, list(grid.values()))
            )
            for feature, estimate in zip(
                FEATURE_COLUMNS, coefficients[1:] * x.std(axis=0)
            )
        ],
        columns=[
            "penalty_level",
            "mixture_level",
            "penalty",
            "mixture",
            "feature",
            "estimate",
        ],
    )
    actual = linear_models.elastic_net_path(spark, odd.path).toPandas()
    assert_same_rows(actual, expected)
    assert (actual["estimate"] == 0).sum() == (expected["estimate"] == 0).sum() > 0


def test_cross_validate_least_squares(spark, odd, logs):
    expected = expected_fold_scores(
        brute.predict_out_of_fold(logs, brute.least_squares)
    )
    assert_same_rows(
        linear_models.cross_validate_least_squares(spark, odd.path), expected
    )


def test_elastic_net_grid_search_and_summary(spark, odd, logs):
    scores = brute.score_elastic_nets(logs, levels=10, folds=20)
    assert_same_rows(linear_models.elastic_net_grid_search(spark, odd.path), scores)

    keys = ["penalty_level", "mixture_level"]
    melted_pdf = scores.melt(keys, ["rmse", "mae", "rsq"], "metric")
    expected = melted_pdf.groupby([*keys, "metric"])["value"].agg(
        n="count", mean="mean", std_err="sem"
    )
    summary_df = linear_models.elastic_net_summary(spark, odd.path).drop(
        "penalty", "mixture"
    )
    assert_same_rows(summary_df, expected.reset_index())


def test_linear_out_of_fold(spark, odd, logs):
    grid = brute.build_elastic_net_grid(5)
    candidate_names = np.array(["least_squares", *(f"net_{i}_{j}" for i, j in grid)])

    def fit_candidates(x, y):
        return np.vstack(
            [
                brute.least_squares(x, y),
                brute.fit_elastic_nets(x, y, list(grid.values())),
            ]
        )

    expected = brute.predict_out_of_fold(logs, fit_candidates)[
        ["row_id", "candidate", "fold", "y", "prediction"]
    ]
    expected["candidate"] = candidate_names[expected["candidate"]]
    assert_same_rows(linear_models.linear_out_of_fold(spark, odd.path), expected)


def test_saved_workflow_scoring(spark, odd, logs):
    combined_pdf = pd.concat(
        [odd[f"rentals_{name}"].assign(source=name) for name in ("train", "test")]
    )
    x = brute.with_features(combined_pdf.reset_index(drop=True))[
        FEATURE_COLUMNS
    ].to_numpy(float)
    prediction = brute.predict(brute.least_squares(*brute.to_xy(logs)), x)
    expected = combined_pdf[["source", "row_id"]].assign(prediction=prediction)
    assert_same_rows(linear_models.saved_workflow_scoring(spark, odd.path), expected)


def test_forecast_with_station_factors(spark, odd, logs, outlooks):
    def join_dimensions(pdf):
        stations_pdf = odd["stations"].drop(columns="city_id")
        return pdf.merge(stations_pdf, "left", "station_id").merge(
            odd["cities"], "left", "city_id"
        )

    train_pdf = join_dimensions(logs).dropna(subset=["docks", "area_kind", "climate"])
    test_pdf = join_dimensions(outlooks)

    def build_design_matrix(pdf):
        dummies = [
            dummy_encode(pdf[name], train_pdf[name])
            for name in ("area_kind", "climate")
        ]
        return pd.concat([pdf[[*FEATURE_COLUMNS, "docks"]], *dummies], axis=1).to_numpy(
            float
        )

    coefficients = brute.least_squares(
        build_design_matrix(train_pdf), train_pdf["y"].to_numpy()
    )
    predicted_counts = np.exp(
        brute.predict(coefficients, build_design_matrix(test_pdf))
    )
    expected = test_pdf[["row_id"]].assign(
        datetime=brute.format_datetimes(test_pdf), count=predicted_counts
    )
    assert_same_rows(
        linear_models.forecast_with_station_factors(spark, odd.path), expected
    )


def test_fit_outcome_on_all_columns(spark, odd):
    pdf = odd["lineitem"].loc[:, "l_quantity":].dropna()
    dummies = [
        dummy_encode(pdf[name], pdf[name]) for name in ("l_returnflag", "l_linestatus")
    ]
    hour = pdf["l_shipdate"].dt.hour.rename("l_shipdate_hour")
    x = pd.concat([pdf[["l_quantity", "l_discount", "l_tax"]], *dummies, hour], axis=1)
    price = pdf["l_extendedprice"].to_numpy()
    expected = coefficient_table(
        x.to_numpy(float), price, terms=["intercept", *x.columns]
    )
    assert_same_rows(
        linear_models.fit_outcome_on_all_columns(spark, odd.path), expected
    )
