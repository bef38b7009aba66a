"""Tests for recipe steps, standalone and in standard Spark ML pipelines."""

import pytest
from pyspark.ml import Pipeline, PipelineModel

from spokecast.functions.factors import get_factor_levels
from spokecast.operators import recipe
from spokecast.operators.formula import fit_on_all_columns
from spokecast.operators.linear import LeastSquares
from spokecast.plans import features, rentals
from spokecast.sources.tables import create_small_dataframe
from tests import brute_force as brute
from tests.support import assert_same_rows, get_physical_plan, values


@pytest.fixture
def column_of(spark):
    return lambda data_type, *data: create_small_dataframe(
        spark, [(value,) for value in data], f"v {data_type}"
    )


def test_numeric_levels_sort_numerically_and_unseen_values_become_null(column_of):
    model = recipe.InferFactors(columns=["v"]).fit(column_of("int", 10, 2, 2, None))
    factor_df = model.transform(column_of("int", 2, 7))
    assert get_factor_levels(factor_df.schema["v"]) == ["2", "10"]
    assert values(factor_df) == [("2",), (None,)]


def test_infer_factors_raises_above_max_levels(spark):
    with pytest.raises(ValueError, match="levels"):
        recipe.InferFactors(columns=["id"], max_levels=5).fit(spark.range(6))


def test_dummy_encode_drops_first_declared_level(column_of):
    labeler = recipe.LabelFactors(labels={"v": rentals.CATEGORY_LABELS["weather"]})
    encoded_df = recipe.DummyEncode().transform(
        labeler.transform(column_of("int", 1, 2, 3, None))
    )
    assert encoded_df.columns == ["v_Mist", "v_Rain"]
    assert values(encoded_df) == [(0, 0), (1, 0), (0, 1), (None, None)]


def test_factor_levels_are_case_sensitive(column_of):
    df = column_of("string", "A", "B", "b")
    encoded_df = (
        Pipeline(stages=[recipe.InferFactors(), recipe.DummyEncode()])
        .fit(df)
        .transform(df)
    )
    assert [recipe.term_name(field) for field in encoded_df.schema] == ["v_B", "v_b"]
    assert values(encoded_df.select(encoded_df.columns)) == [(0, 0), (1, 0), (0, 1)]


@pytest.mark.parametrize(
    ("seen", "new", "score"),
    [((1, 2, 3), 5, 3.0), ((7, 7, 7), 9, 2.0), ((7,), 9, 2.0), ((None,), 9, None)],
)
def test_normalize_scales_new_rows_with_training_statistics(
    column_of, seen, new, score
):
    model = recipe.Normalize().fit(column_of("double", *seen))
    assert values(model.transform(column_of("double", new))) == [(score,)]


def test_derived_columns_are_evaluated_in_order_and_preserve_roles(spark):
    df = recipe.AssignRoles(predictors=["v"]).transform(
        spark.range(1).selectExpr("id", "3 AS v")
    )
    derived_df = recipe.DeriveColumns(
        expressions={"v": "v + 1", "w": "v * 2", "id": "id - 1"}
    ).transform(df)
    assert values(derived_df) == [(-1, 4, 8)]
    assert [field.name for field in recipe.predictor_fields(derived_df)] == ["v", "w"]


def test_unknown_param_raises():
    with pytest.raises(ValueError, match="colums"):
        recipe.DropColumns(colums=["v"])


def test_factors_preserve_declared_level_order(spark, odd):
    schema = features.base_recipe_apply(spark, odd.path).schema
    assert get_factor_levels(schema["season"]) == ["Spring", "Summer", "Fall", "Winter"]
    assert get_factor_levels(schema["weather"]) == ["Sunny", "Mist", "Rain"]


def test_models_use_exactly_the_expected_features(spark, odd):
    assert (
        LeastSquares().feature_names(rentals.load_training_rows(spark, odd.path))
        == brute.FEATURE_COLUMNS
    )


def test_saved_recipe_matches_freshly_fitted_recipe(spark, odd, tmp_path):
    features.encoded_recipe_fit(spark, odd.path, str(tmp_path))
    encoded_df = PipelineModel.load(f"{tmp_path}/recipe").transform(
        rentals.read_outlooks(spark, odd.path)
    )
    expected = features.encoded_recipe_apply(spark, odd.path)
    assert_same_rows(encoded_df.select(expected.columns), expected)


def test_learned_state_lists_levels_and_statistics(spark, odd):
    state = {
        row[1:3]: row.value
        for row in features.learned_recipe_state(spark, odd.path).collect()
    }
    weather = odd["rentals_train"]["weather"].dropna()
    codes = sorted(set(weather))
    assert [state["weather", f"level {code:.0f}"] for code in codes] == list(
        range(1, len(codes) + 1)
    )
    fitted_stats = [state["weather_4", statistic] for statistic in ("n", "mean", "sd")]
    assert fitted_stats == pytest.approx(
        (weather == 4).agg(["size", "mean", "std"]).tolist()
    )


def test_linear_scoring_prunes_columns_and_avoids_shuffles_and_python_udfs(spark, odd):
    observed_df = rentals.with_outcome(rentals.read_observed(spark, odd.path))
    model = recipe.build_pipeline(
        rentals.build_encoded_recipe().getStages(), LeastSquares()
    ).fit(observed_df)
    plan = get_physical_plan(
        rentals.format_forecasts(
            model.transform(rentals.read_outlooks(spark, odd.path)), True
        )
    )
    assert not any(token in plan for token in ("Exchange", "Python", "received_at"))


def test_fit_on_all_columns_encodes_features_by_data_type(spark):
    df = spark.range(40).selectExpr(
        "id",
        "date_add(DATE '2024-01-01', int(id)) AS day",
        "id % 2 = 1 AS `is odd`",
        "CAST(id % 7 AS decimal(4, 1)) AS size",
        "2 * id + 5 * (id % 2) - id % 7 AS price",
    )
    coefficients_df = (
        fit_on_all_columns(df, "price", ids=["id"]).stages[-1].coefficient_table(spark)
    )
    slopes = dict(values(coefficients_df.select("term", "estimate"))[1:])
    assert slopes == pytest.approx({"day": 2, "is odd_true": 5, "size": -1})
