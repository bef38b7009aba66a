"""Tests for column expressions on small literal inputs."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from spokecast.functions import columns, factors, statistics
from spokecast.functions.folds import Folds
from spokecast.sources.tables import create_small_dataframe
from tests.support import values


@pytest.fixture
def apply(spark):
    def evaluate(expression, inputs, data_type="double"):
        df = create_small_dataframe(
            spark, [(str(value),) for value in inputs], "v string"
        )
        typed_df = df.selectExpr(f"try_cast(v AS {data_type}) AS v")
        return [row[0] for row in typed_df.select(expression).collect()]

    return evaluate


def test_finite_replaces_nan_and_infinities_with_null(apply):
    inputs = [1.5, math.nan, math.inf, -math.inf, None]
    assert apply(columns.finite("v"), inputs) == [1.5, None, None, None, None]


def test_clamp_min_preserves_null(apply):
    assert apply(columns.clamp_min(col("v"), 0.0), [-2.5, 0, 3.2, None]) == [
        0,
        0,
        3.2,
        None,
    ]


def test_strict_log_raises_on_zero(apply):
    assert apply(columns.strict_log(col("v")), [1, None]) == [0.0, None]
    with pytest.raises(PySparkException, match="no logarithm"):
        apply(columns.strict_log(col("v")), [0])


def test_format_timestamp_preserves_midnight_and_dst_gap_times(apply):
    timestamps = ["2024-01-20 00:00:00", "2024-03-10 02:30:00.25", None]
    formatted = apply(columns.format_timestamp(col("v")), timestamps, "timestamp_ntz")
    assert formatted == ["2024-01-20 00:00:00", "2024-03-10 02:30:00", None]


def test_last_bin_includes_the_maximum(apply):
    bin_index = columns.equal_width_bin(col("v"), lit(0), lit(4), 2)
    assert apply(bin_index, [0, 1, 2, 3, 4, None]) == [1, 1, 2, 2, 2, None]
    assert apply(columns.equal_width_bin(col("v"), lit(3), lit(3), 2), [3]) == [1]


def test_collapse_level_and_label_factor(apply):
    assert apply(factors.collapse_level(col("v"), 4, 3), [3, 4, 5, None]) == [
        3,
        3,
        5,
        None,
    ]
    labelled = factors.label_factor("v", [(1, "Sunny"), (2, "Mist")])
    assert apply(labelled, [1, 2, 5, None]) == ["Sunny", "Mist", None, None]


def test_indicator_arrays_drop_the_first_level(apply):
    indicators = factors.indicator_array(col("v"), lit(3))
    assert apply(indicators, [1, 2, 3, None], "long") == [[0, 0], [1, 0], [0, 1], None]
    assert apply(factors.indicator_array(col("v"), lit(1)), [1], "long") == [[]]


def test_fold_assignment_is_deterministic_by_id(apply):
    assert apply(Folds(5).of(col("v")), range(8), "long") == [0, 3, 2, 1, 1, 0, 3, 0]
    assert apply(Folds(5, repeat=1).of(col("v")), range(8), "long") != [
        0,
        3,
        2,
        1,
        1,
        0,
        3,
        0,
    ]
    with pytest.raises(ValueError, match="at least 2"):
        Folds(1)


def test_rsq_is_the_squared_correlation(spark):
    predictions_df = spark.range(1, 5).selectExpr("id AS y", "2 * id AS prediction")
    assert values(predictions_df.agg(*statistics.regression_metrics())) == [
        pytest.approx((4, 2.738613, 2.5, 1.0))
    ]


def test_constant_column_has_zero_variance_across_partitions(spark):
    predictions_df = spark.range(0, 1000, 1, 7).selectExpr("id AS y", "0.1D AS p")
    y, prediction = col("y"), col("p")
    assert values(
        predictions_df.agg(
            statistics.rsq(y, prediction), statistics.sample_sd(prediction)
        )
    ) == [(None, 0.0)]
