"""Evaluate an external tuning run from its ``heldout_log`` and ``candidates`` tables."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, exp, expr, lit, row_number

from spokecast.functions.columns import all_finite, finite, format_timestamp
from spokecast.functions.statistics import regression_metrics
from spokecast.operators.linear import ElasticNet
from spokecast.operators.prediction_log import error_correlations, scored_entries
from spokecast.operators.tuning import select_best, summarise_scores
from spokecast.plans import rentals
from spokecast.plans.rentals import candidates, heldout_log
from spokecast.sources.storage import new_scratch_path
from spokecast.sources.tables import write_table

log = logging.getLogger(__name__)


def _summarise_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarise_scores(fold_metrics(spark, data_dir), "candidate_id")


def _compute_elastic_net_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hyperparameters and mean RMSE of elastic nets with a finite penalty and mixture."""
    elastic_nets_df = candidates(spark, data_dir).filter("family = 'elastic_net'")
    rmse_df = _summarise_fold_metrics(spark, data_dir).filter("metric = 'rmse'")
    return rmse_df.join(
        elastic_nets_df.filter(all_finite(["penalty", "mixture"])), "candidate_id"
    )


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and R-squared per candidate and fold."""
    scored_df = scored_entries(
        heldout_log(spark, data_dir), rentals.load_log_outcomes(spark, data_dir)
    )
    return scored_df.groupBy("candidate_id", "fold").agg(*regression_metrics())


def metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard error of each metric across folds, per candidate."""
    summary_df = _summarise_fold_metrics(spark, data_dir).join(
        candidates(spark, data_dir), "candidate_id", "left"
    )
    return summary_df.select("candidate_id", "metric", "family", "n", "mean", "std_err")


def select_best_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best candidate for each model family and metric."""
    summary_df = metric_summary(spark, data_dir).filter("family IS NOT NULL")
    best_df = select_best(summary_df, "candidate_id", within=["family"])
    return best_df.select("family", "metric", "candidate_id", "mean")


def tuning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuning curve points: mean RMSE against penalty, one series per mixture."""
    point_number = row_number().over(
        Window.partitionBy("mixture").orderBy("penalty", "candidate_id")
    )
    return _compute_elastic_net_errors(spark, data_dir).select(
        "candidate_id",
        "mixture",
        point_number.alias("point"),
        "penalty",
        col("n").alias("folds"),
        col("mean").alias("mean_rmse"),
    )


def refit_best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the run's best elastic net on all training rows and forecast with it."""
    valid_df = _compute_elastic_net_errors(spark, data_dir).filter(
        "penalty >= 0 AND mixture BETWEEN 0 AND 1"
    )
    best_candidate = select_best(valid_df, "candidate_id").first()
    if best_candidate is None:
        raise ValueError(
            "the tuning run has no scored elastic net with usable settings"
        )
    elastic_net = ElasticNet(
        penalty=best_candidate["penalty"], mixture=best_candidate["mixture"]
    )
    model = elastic_net.fit(rentals.load_training_rows(spark, data_dir))
    return model.transform(rentals.load_scoring_rows(spark, data_dir)).select(
        "row_id",
        lit(best_candidate["candidate_id"]).cast("long").alias("candidate_id"),
        exp("prediction").alias("count"),
    )


def candidate_error_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of candidate errors; stacking benefits from low correlation."""
    return error_correlations(
        heldout_log(spark, data_dir), rentals.load_log_outcomes(spark, data_dir)
    )


def bind_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join logged predictions to observed rows on ``row_id`` to build each candidate's forecasts.

    The ``pairing`` table records, per candidate, whether predictions and rows match one-to-one and
    how many are unmatched on each side.
    """
    output_dir = output_dir or new_scratch_path(spark, "bound")
    observed_df = rentals.read_observed(spark, data_dir).select(
        "row_id", "datetime", lit(True).alias("found")
    )
    predictions_df = heldout_log(spark, data_dir).repartition("row_id")
    deduplicated_df = predictions_df.dropDuplicates(["candidate_id", "row_id"])
    forecasts_df = deduplicated_df.join(observed_df, "row_id", "left").select(
        "candidate_id",
        "row_id",
        col("found").isNotNull().alias("matched"),
        format_timestamp(col("datetime")).alias("datetime"),
        exp(finite("prediction")).alias("count"),
    )
    forecasts_df = write_table(forecasts_df, f"{output_dir}/forecasts")

    pairing_df = forecasts_df.groupBy("candidate_id").agg(
        count_if("matched").alias("pairs"),
        count_if(~col("matched")).alias("predictions_left"),
        (observed_df.count() - count_if("matched")).alias("rows_left"),
    )
    is_one_to_one = expr("predictions_left = 0 AND rows_left = 0")
    pairing_df = write_table(
        pairing_df.withColumn("one_to_one", is_one_to_one), f"{output_dir}/pairing"
    )
    if mismatch_count := pairing_df.filter("NOT one_to_one").count():
        log.warning(
            "%d candidates do not pair one to one; see %s/pairing",
            mismatch_count,
            output_dir,
        )
    return forecasts_df
