"""Tests for moments, solvers and linear estimators."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from spokecast.operators.linear import ElasticNet, LeastSquares
from spokecast.operators.moments import Moments, collect_moments
from spokecast.operators.regressor import NoTrainingRowsError
from spokecast.operators.solvers import compute_coefficient_tests, fit_elastic_nets
from tests.support import values

given_seeds = given(st.integers(0, 10**6))
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


@deterministic_settings
@given_seeds
def test_merged_moments_match_full_dataset(seed):
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(30, 3)) * [1, 1e-3, 0] + [0, 1e6, 0.1]
    weights = rng.uniform(0.1, 9, 30)
    split = rng.integers(1, 30)
    merged = Moments.of(rows[:split], weights[:split]) + Moments.of(
        rows[split:], weights[split:]
    )
    merged = Moments.unpack(merged.pack())
    expected = np.cov(rows.T, aweights=weights, ddof=0)
    np.testing.assert_allclose(
        merged.scatter / merged.n, expected, rtol=1e-6, atol=1e-10
    )
    assert merged.sd[2] == 0


@deterministic_settings
@given_seeds
def test_elastic_nets_satisfy_kkt_conditions_with_collinear_features(seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(rng.integers(4, 40), 5))
    x = np.column_stack(
        [x, x[:, 0], x[:, 1] - x[:, 2], x[:, 3] + 1e-4 * rng.normal(size=len(x))]
    )
    y = x @ rng.normal(size=8) + rng.normal(size=len(x))
    hyperparams = list(zip(10 ** rng.uniform(-6, 1, 6), rng.choice([0, 0.3, 1], 6)))
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    fits = fit_elastic_nets(Moments.of(np.column_stack([x, y])), hyperparams)
    for (penalty, mixture), fit in zip(hyperparams, fits):
        b = fit.slopes * x.std(axis=0)
        neg_gradient = (
            z.T @ (y - fit.predict(x)) / len(y) - penalty * (1 - mixture) * b / y.std()
        )
        assert np.abs(neg_gradient).max() <= penalty * mixture + 1e-7
        np.testing.assert_allclose(
            neg_gradient[b != 0], penalty * mixture * np.sign(b[b != 0]), atol=1e-7
        )


def test_coefficient_table_matches_textbook_example():
    intercept, slope = compute_coefficient_tests(
        Moments.of(np.array([[1.0, 2, 3, 4, 5], [2, 4, 5, 4, 5]]).T)
    )
    assert intercept == pytest.approx((2.2, 0.938083, 2.345208, 0.100743), abs=1e-6)
    assert slope == pytest.approx((0.6, 0.282843, 2.121320, 0.124027), abs=1e-6)


def test_perfect_fit_has_null_statistics_and_collinear_features_have_null_estimates():
    x = np.arange(6.0)
    results = compute_coefficient_tests(
        Moments.of(np.column_stack([x, 3 - x, 0 * x, 1 + 2 * x]))
    )
    assert [result[0] for result in results] == [
        pytest.approx(1),
        pytest.approx(2),
        None,
        None,
    ]
    assert {result[1:] for result in results} == {(None, None, None)}


def test_moments_are_numerically_stable_with_large_offsets_across_partitions(spark):
    df = spark.range(0, 20_000, 1, 24).selectExpr(
        "array(1e9 + id % 2, 0.1D) AS x", "1D AS y"
    )
    moments = collect_moments(df)[0]
    assert (moments.n, moments.sd.tolist()) == (
        20_000,
        [pytest.approx(0.5, rel=1e-8), 0, 0],
    )


def test_linear_estimators_match_mllib(spark, steps, stored):
    df = stored(steps.head(40))
    assembled_df = VectorAssembler(
        inputCols=["a", "b", "c"], outputCol="features"
    ).transform(df)
    summary = LinearRegression(labelCol="y", solver="normal").fit(assembled_df).summary
    *slope_p_values, intercept_p_value = summary.pValues
    coefficients_pdf = LeastSquares().fit(df).coefficient_table(spark).toPandas()
    assert coefficients_pdf["p_value"].tolist() == pytest.approx(
        [intercept_p_value, *slope_p_values]
    )

    mllib_estimator = LinearRegression(
        labelCol="y", regParam=0.2, elasticNetParam=0.4, tol=1e-14
    )
    mllib_model = mllib_estimator.fit(assembled_df)
    model = ElasticNet(penalty=0.2, mixture=0.4).fit(df)
    assert model["slopes"] == pytest.approx(list(mllib_model.coefficients), abs=1e-6)


def test_incomplete_rows_are_skipped_in_fitting_and_kept_in_scoring(stored):
    df = stored(
        pd.DataFrame({"x.1": [1, 2, math.inf, None, 3], "y": [2, 4, 0, 0, None]})
    )
    scored_df = LeastSquares().fit(df).transform(df.drop("y"))
    assert [row.prediction for row in scored_df.collect()] == pytest.approx(
        [2, 4, None, None, 6]
    )


def test_fit_rejects_empty_input_non_numeric_features_and_invalid_params(spark):
    df = spark.range(5).selectExpr("id", "2 * id AS y")
    with pytest.raises(NoTrainingRowsError):
        LeastSquares().fit(df.where("id < 0"))
    with pytest.raises(ValueError, match="numeric"):
        LeastSquares().fit(df.selectExpr("string(id) AS id", "y"))
    with pytest.raises(ValueError, match="mixture"):
        ElasticNet(mixture=1.5).fit(df)
