"""Feature recipes and categorical encodings, as tables for inspection or downstream tools."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from spokecast.operators import recipe
from spokecast.operators.levels import add_indicators, distinct_levels, level_table
from spokecast.operators.skew import join_lookup_table
from spokecast.plans import rentals
from spokecast.plans.rentals import (
    CATEGORICAL_COLUMNS,
    FEATURE_COLUMNS,
    MEASUREMENT_COLUMNS,
)
from spokecast.sources.storage import new_scratch_path
from spokecast.sources.tables import (
    materialize,
    read_table,
    save_model,
    create_small_dataframe,
)


def _fit_encoded_recipe(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Fit the encoded recipe on the observed rows with a positive count."""
    return rentals.build_encoded_recipe().fit(
        rentals.with_outcome(rentals.read_observed(spark, data_dir))
    )


def base_recipe_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the factors and extract the hour for training and scoring rows; no row is dropped."""
    rows = rentals.union_train_test(
        rentals.read_observed(spark, data_dir), rentals.read_outlooks(spark, data_dir)
    )
    prepared_df = PipelineModel(
        [*rentals.build_base_stages(), recipe.NullifyNonFinite()]
    ).transform(rows)
    return prepared_df.select(
        "source", "row_id", *CATEGORICAL_COLUMNS, *MEASUREMENT_COLUMNS, "hour", "count"
    )


def encoded_recipe_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the recipe, save it as ``recipe``, and return each feature's mean and standard deviation."""
    model = _fit_encoded_recipe(spark, data_dir)
    save_model(
        spark, model, f"{output_dir or new_scratch_path(spark, 'features')}/recipe"
    )
    statistics = model.stages[-1]["statistics"]
    rows = [(feature, *values) for feature, values in statistics.items()]
    return create_small_dataframe(
        spark, rows, "feature string, n long, mean double, sd double"
    )


def encoded_recipe_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring rows' twelve features, standardised with the training statistics."""
    encoded_df = _fit_encoded_recipe(spark, data_dir).transform(
        rentals.read_outlooks(spark, data_dir)
    )
    return encoded_df.select("row_id", *FEATURE_COLUMNS)


def learned_recipe_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the levels and z-score statistics of a recipe that infers categories from the data.

    This exposes the undocumented codes that such a recipe would turn into features.
    """
    stages = [
        recipe.AssignRoles(predictors=[*CATEGORICAL_COLUMNS, *MEASUREMENT_COLUMNS]),
        recipe.InferFactors(columns=CATEGORICAL_COLUMNS),
        recipe.DummyEncode(),
        recipe.Normalize(),
    ]
    model = Pipeline(stages=stages).fit(rentals.read_observed(spark, data_dir))
    return recipe.learned_state(spark, model)


def factor_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered levels of the categorical columns, station ids and two station attributes."""
    rental_levels = distinct_levels(
        rentals.read_observed(spark, data_dir), [*CATEGORICAL_COLUMNS, "station_id"]
    )
    station_levels = distinct_levels(
        read_table(spark, data_dir, "stations"), ["area_kind", "docks"]
    )
    return level_table(rental_levels.unionByName(station_levels)).drop("level_count")


def dummy_encode_learned_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dummy-encode each scoring row's city and area kind; levels unseen in training yield null."""
    areas = read_table(spark, data_dir, "stations").select("station_id", "area_kind")
    train_stations = (
        rentals.read_observed(spark, data_dir)
        .select("city_id", "station_id")
        .distinct()
    )
    train_levels = distinct_levels(
        train_stations.join(areas, "station_id", "left"), ["city_id", "area_kind"]
    )
    levels = materialize(level_table(train_levels), "levels")
    rows = rentals.read_outlooks(spark, data_dir).select(
        "row_id", "city_id", "station_id"
    )
    rows = join_lookup_table(rows, areas, ["station_id"])
    rows = add_indicators(rows, levels, "area_kind", "area_indicators")
    rows = add_indicators(rows, levels, "city_id", "city_indicators")
    return rows.select("row_id", "city_indicators", "area_indicators")
