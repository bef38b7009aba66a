"""Linear and Poisson model reports: coefficients, regularisation paths, CV and extra features."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from spokecast.operators import recipe
from spokecast.operators.formula import fit_on_all_columns
from spokecast.operators.linear import ElasticNet, LeastSquares, LinearFamily
from spokecast.operators.poisson import PoissonRegression
from spokecast.operators.stacking import predict_held_out_by_candidate
from spokecast.operators.tuning import GridSearchResult, grid_search
from spokecast.plans import rentals
from spokecast.plans.methods import (
    FOLDS,
    NET_FOLDS,
    NET_LEVELS,
    build_linear_candidates,
    build_elastic_net_grid,
)
from spokecast.sources.storage import new_scratch_path
from spokecast.sources.tables import read_table, save_model, create_small_dataframe


def elastic_net_level_columns(levels: int) -> list[Column]:
    """Decode a ``build_elastic_net_grid`` ``candidate`` index into penalty and mixture levels."""
    candidate = col("candidate")
    penalty_level = floor(candidate / levels).cast("int")
    return [
        penalty_level.alias("penalty_level"),
        (candidate % levels).alias("mixture_level"),
    ]


def _fit_count_model_coefficients(
    spark: SparkSession, data_dir: str, family: LinearFamily
) -> DataFrame:
    model = family.fit(rentals.load_training_rows(spark, data_dir, log_scale=False))
    return model.coefficient_table(spark).withColumn("p_value", F.round("p_value", 4))


def least_squares_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit least squares on the count and return coefficients, standard errors and t-tests."""
    return _fit_count_model_coefficients(spark, data_dir, LeastSquares())


def poisson_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Poisson count model and return log-rate coefficients, standard errors and z-tests."""
    return _fit_count_model_coefficients(spark, data_dir, PoissonRegression())


def elastic_net_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regularisation path of each standardised coefficient over all 100 elastic nets."""
    grid = build_elastic_net_grid(NET_LEVELS)
    models = ElasticNet().fit_each(rentals.load_training_rows(spark, data_dir), grid)
    rows = [
        (
            *divmod(index, NET_LEVELS),
            params["penalty"],
            params["mixture"],
            feature,
            estimate,
        )
        for index, (params, model) in enumerate(zip(grid, models))
        for feature, estimate in model.standardised_slopes().items()
    ]
    grid_schema = "penalty_level int, mixture_level int, penalty double, mixture double"
    return create_small_dataframe(
        spark, rows, f"{grid_schema}, feature string, estimate double"
    )


def cross_validate_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold metrics from 5-fold cross-validation of least squares on log counts."""
    search = grid_search(
        LeastSquares(), rentals.load_training_rows(spark, data_dir), FOLDS
    )
    return search.scores.drop("candidate")


def _run_elastic_net_search(spark: SparkSession, data_dir: str) -> GridSearchResult:
    train_df = rentals.load_training_rows(spark, data_dir)
    return grid_search(
        ElasticNet(), train_df, NET_FOLDS, build_elastic_net_grid(NET_LEVELS)
    )


def elastic_net_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation metrics for all 100 elastic nets on each of 20 folds, in two data passes."""
    scores_df = _run_elastic_net_search(spark, data_dir).scores
    return scores_df.select(*elastic_net_level_columns(NET_LEVELS), "*").drop(
        "candidate"
    )


def elastic_net_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each elastic net's mean metrics, with standard errors for judging significance."""
    summary_df = _run_elastic_net_search(spark, data_dir).summary()
    return summary_df.select(*elastic_net_level_columns(NET_LEVELS), "*").drop(
        "candidate"
    )


def linear_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's out-of-fold predictions from least squares and 25 elastic nets."""
    return predict_held_out_by_candidate(
        rentals.load_training_rows(spark, data_dir), build_linear_candidates(), FOLDS
    )


def fit_log_workflow(observed_df: DataFrame) -> PipelineModel:
    """Fit feature encoding and least squares on log counts as one pipeline that scores raw rows."""
    stages = rentals.build_encoded_recipe().getStages()
    return recipe.build_pipeline(stages, LeastSquares()).fit(
        rentals.with_outcome(observed_df)
    )


def saved_workflow_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a fitted pipeline to ``workflow``, reload it and score all raw rows on the log scale."""
    path = f"{output_dir or new_scratch_path(spark, 'model')}/workflow"
    observed_df = rentals.read_observed(spark, data_dir)
    save_model(spark, fit_log_workflow(observed_df), path)
    combined_df = rentals.union_train_test(
        observed_df.drop(*rentals.COUNT_COLUMNS), rentals.read_outlooks(spark, data_dir)
    )
    return (
        PipelineModel.load(path)
        .transform(combined_df)
        .select("source", "row_id", "prediction")
    )


def forecast_with_station_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with a log-linear model that adds dock count, area type and climate as features."""
    predictors = [*rentals.FEATURE_COLUMNS, "docks", "area_kind", "climate"]
    train_df = rentals.with_station_attributes(
        rentals.load_training_rows(spark, data_dir), data_dir
    )
    model = fit_on_all_columns(train_df.select(*predictors, "y"), "y")
    scored_df = model.transform(
        rentals.with_station_attributes(
            rentals.load_scoring_rows(spark, data_dir), data_dir
        )
    )
    return rentals.format_forecasts(scored_df, log_scale=True)


def fit_outcome_on_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress ``lineitem`` price on all other non-ID columns, as an example on non-rental data."""
    id_columns = ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber"]
    model = fit_on_all_columns(
        read_table(spark, data_dir, "lineitem"), "l_extendedprice", id_columns
    )
    return (
        model.stages[-1]
        .coefficient_table(spark)
        .select("term", "estimate", "std_error")
    )
