"""Shared base classes, design matrix construction and cross-validation helpers for regressors."""

from abc import abstractmethod
from collections.abc import Callable, Mapping, Sequence
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    explode,
    lit,
    posexplode_outer,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from spokecast.functions.columns import quoted_col, to_double_array
from spokecast.functions.folds import Folds
from spokecast.functions.statistics import regression_metrics
from spokecast.operators.arrays import positions_by_label, to_matrix
from spokecast.operators.frames import require_columns
from spokecast.operators.moments import LabelledMoments, Moments, collect_moments
from spokecast.operators.recipe import (
    PASSTHROUGH_METADATA,
    is_complete_row,
    predictor_fields,
)
from spokecast.operators.skew import repartition_small_scan
from spokecast.operators.stage import Setting, Stage
from spokecast.sources.tables import materialize

Grid = Sequence[Mapping[str, Any]]

# Maps a grid to its held-out scores, as (candidate, fold, n, rmse, mae, rsq) tuples.
Scorer = Callable[[Grid], list[tuple]]

# Sentinel that matches no fold, so the model is fitted on all rows.
NO_HOLDOUT_FOLD = -1

HELD_OUT_COLUMNS = ("row_id", "fold", "y", "candidate", "prediction")

CANDIDATES_PER_MATRIX = 16


class NoTrainingRowsError(ValueError):
    """No row has both an outcome and all its features."""

    def __init__(self) -> None:
        super().__init__(self.__doc__)


def build_design_matrix(
    df: DataFrame,
    features: Sequence[str],
    outcome: str,
    *passthrough_cols: str | Column,
) -> DataFrame:
    """Select ``passthrough_cols``, the outcome ``y`` and the features ``x`` from complete rows."""
    return df.filter(is_complete_row(df, [*features, outcome])).select(
        *passthrough_cols,
        quoted_col(outcome).cast("double").alias("y"),
        to_double_array(features).alias("x"),
    )


def repartition_design_matrix(design_df: DataFrame) -> DataFrame:
    """Repartition the design matrix across all cores if its source is underpartitioned."""
    return (
        repartition_small_scan(design_df, "row_id")
        if "row_id" in design_df.columns
        else repartition_small_scan(design_df)
    )


def materialize_design_matrix(design_df: DataFrame) -> DataFrame:
    """Materialize the design matrix so that features and folds are computed only once."""
    return materialize(repartition_design_matrix(design_df), "rows")


def replicate_for_folds(design_df: DataFrame, holdouts: Sequence[int]) -> DataFrame:
    """Replicate each row for every training split it belongs to, keyed by the ``holdout`` fold."""
    replicated_df = design_df.withColumn("holdout", explode(lit(list(holdouts))))
    return replicated_df.filter(col("holdout") != col("fold"))


def explode_predictions(wide_df: DataFrame, predictions_col: str) -> DataFrame:
    """Explode the prediction array into one row per candidate, with ``HELD_OUT_COLUMNS``."""
    exploded = posexplode_outer(predictions_col).alias("candidate", "prediction")
    return wide_df.select("row_id", "fold", "y", exploded)


def compute_fold_scores(held_out_df: DataFrame) -> list[tuple]:
    """Aggregate ``HELD_OUT_COLUMNS`` into ``Scorer`` tuples, one per candidate and fold."""
    return held_out_df.groupBy("candidate", "fold").agg(*regression_metrics()).collect()


def compute_fold_scores_from_arrays(
    wide_df: DataFrame, predictions_col: str, num_candidates: int
) -> list[tuple]:
    """Compute the same scores as ``compute_fold_scores`` from an array column of predictions.

    Tasks aggregate the arrays into moments, which avoids exploding to one row per candidate.
    """

    def compute_batch_moments(batch: pa.RecordBatch) -> LabelledMoments:
        predictions = to_matrix(batch[predictions_col])
        outcomes = batch["y"].to_numpy()
        for fold, row_indices in positions_by_label(batch["fold"].to_numpy()):
            y = outcomes[row_indices, None]
            for offset in range(0, num_candidates, CANDIDATES_PER_MATRIX):
                chunk = predictions[
                    row_indices, offset : offset + CANDIDATES_PER_MATRIX
                ]
                yield fold * num_candidates + offset, Moments.of(
                    np.hstack([abs(chunk - y), chunk, y])
                )

    scores = []
    for label, moments in collect_moments(
        wide_df.select("fold", "y", predictions_col), compute_batch_moments
    ).items():
        (fold, offset), chunk_size = (
            divmod(label, num_candidates),
            len(moments.mean) // 2,
        )
        rmse = np.hypot(moments.mean, moments.sd)
        rsq = moments.correlation()[-1, chunk_size:-1] ** 2
        for candidate_index, metrics in enumerate(zip(rmse, moments.mean, rsq), offset):
            nullable_metrics = (
                None if np.isnan(metric) else float(metric) for metric in metrics
            )
            scores.append((candidate_index, fold, int(moments.n), *nullable_metrics))
    return sorted(scores)


class PredictorParams(Stage):
    """Params for a model's input and output columns."""

    predictors = Setting(
        "numeric feature columns; by default, all that have no other role"
    )
    id_column = Setting(
        "a stable, unique row id, from which random draws are made", "row_id"
    )
    prediction = Setting("the column to add", "prediction")

    def _features(self, df: DataFrame) -> Column:
        """Return the feature vector, or null if any feature is missing."""
        return when(
            is_complete_row(df, self["predictors"]), to_double_array(self["predictors"])
        )

    def _named(self, prediction: Column) -> Column:
        return prediction.alias(self["prediction"], metadata=PASSTHROUGH_METADATA)


class Regressor(PredictorParams, Estimator):
    """Base estimator that shares computation across hyperparameter candidates and folds.

    Rows with a missing feature or outcome are skipped in fitting. In scoring they are kept, with
    a null prediction.
    """

    outcome = Setting("the column to predict", "y")

    # The settings that a grid may vary.
    tunable: tuple[str, ...] = ()
    # Candidates that differ in these settings share no work, so a search can stop between them.
    unshared: tuple[str, ...] = ()
    # Whether fitting makes multiple passes over the data.
    rereads = True

    @abstractmethod
    def fit_design(
        self, df: DataFrame, design_df: DataFrame, grid: Grid
    ) -> list[Model]:
        """Fit one model per candidate on the full design matrix, ignoring folds.

        The source DataFrame ``df`` is used only for its schema.
        """

    def fit_each(self, df: DataFrame, grid: Grid) -> list[Model]:
        """Fit one model per candidate on all rows."""
        return self.fit_design(df, self.design(df), grid)

    @abstractmethod
    def held_out(
        self, design_df: DataFrame, grid: Grid, holdouts: Sequence[int]
    ) -> DataFrame:
        """Compute out-of-fold predictions for the design matrix; ``holdouts`` lists every fold.

        Returns ``HELD_OUT_COLUMNS``, where ``candidate`` is an index into the grid.
        """

    def with_held_out(
        self, design_df: DataFrame, grid: Grid, holdouts: Sequence[int], output_col: str
    ) -> DataFrame:
        """Add an array column of all candidates' held-out predictions to the design matrix."""
        sorted_pairs = array_sort(collect_list(struct("candidate", "prediction")))
        grouped = self.held_out(design_df, grid, holdouts).groupBy("row_id")
        return design_df.join(
            grouped.agg(sorted_pairs["prediction"].alias(output_col)), "row_id"
        )

    def scorer(self, design_df: DataFrame, holdouts: Sequence[int]) -> Scorer:
        """Precompute any state shared by all settings and return a function that scores grids."""
        return lambda grid: compute_fold_scores(
            self.held_out(design_df, grid, holdouts)
        )

    def feature_names(self, df: DataFrame) -> list[str]:
        """Return the configured predictors, or infer them from the column roles in ``df``."""
        names = self["predictors"]
        if names is None:
            reserved = self["outcome"], self["id_column"]
            names = [
                field.name
                for field in predictor_fields(df)
                if field.name not in reserved
            ]
        require_columns(df, names)
        non_numeric = [
            n for n in names if not isinstance(df.schema[n].dataType, NumericType)
        ]
        if non_numeric or not names:
            raise ValueError(
                f"a model needs numeric predictors; encode or remove {non_numeric}"
            )
        return list(names)

    def design(self, df: DataFrame, folds: Folds | None = None) -> DataFrame:
        """Return the complete rows as ``row_id`` (if present), ``fold``, ``y`` and ``x``."""
        design_df = self._unstored_design(df, folds)
        return materialize_design_matrix(design_df) if self.rereads else design_df

    def _unstored_design(self, df: DataFrame, folds: Folds | None = None) -> DataFrame:
        row_id = quoted_col(self["id_column"])
        if folds:
            require_columns(df, [self["id_column"]])
        passthrough_cols = (
            [row_id.alias("row_id")] if self["id_column"] in df.columns else []
        )
        fold = (folds.of(row_id) if folds else lit(0)).alias("fold")
        return build_design_matrix(
            df, self.feature_names(df), self["outcome"], *passthrough_cols, fold
        )

    def candidates(self, grid: Grid) -> list[Self]:
        """Copy this regressor for each grid entry, rejecting non-tunable or invalid settings."""
        non_tunable = sorted(
            {name for settings in grid for name in settings} - set(self.tunable)
        )
        if non_tunable:
            raise ValueError(f"{type(self).__name__} cannot tune {non_tunable}")
        candidates = [self.with_settings(**settings) for settings in grid]
        for candidate in candidates:
            candidate.check_settings()
        return candidates

    def check_settings(self) -> None:
        """Raise an error if a setting is out of range."""

    def _require_range(self, name: str, low: float, high: float = 1e300) -> None:
        if self[name] is None or not low <= self[name] <= high:
            raise ValueError(f"{name} of {type(self).__name__} cannot be {self[name]}")

    def _model_settings(self, df: DataFrame) -> dict[str, Any]:
        shared_settings = {name: self[name] for name in ("id_column", "prediction")}
        return {"predictors": self.feature_names(df), **shared_settings}

    def _fit(self, df: DataFrame) -> Model:
        return self.fit_each(df, [{}])[0]
