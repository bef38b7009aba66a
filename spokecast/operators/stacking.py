"""Stacked regression (Breiman, 1996): blend held-out predictions, then refit the selected models.

A *data stack* has one row per training row: ``row_id``, the outcome ``y`` and the array ``x`` of
the candidates' held-out predictions.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, col, concat, expr, lit, xxhash64

from spokecast.functions.columns import quoted
from spokecast.functions.folds import Folds
from spokecast.operators.arrays import splitmix64, bootstrap_counts, to_matrix
from spokecast.operators.concurrency import map_concurrently
from spokecast.operators.frames import allow_wide_rows, union_all
from spokecast.operators.linear import LinearModel
from spokecast.operators.moments import (
    LabelledMoments,
    Moments,
    collect_moments,
    to_xy_matrix,
)
from spokecast.operators.regressor import NoTrainingRowsError, Regressor
from spokecast.operators.solvers import LinearFit, fit_elastic_nets
from spokecast.operators.tuning import predict_held_out
from spokecast.sources.tables import materialize

BLEND_PENALTIES = (1e-6, 1e-5, 1e-4, 1e-3, 1e-2, 1e-1)
NUM_BOOTSTRAPS = 25
ALL_ROWS = -1


class Candidate(NamedTuple):
    """A candidate model in a data stack. Those with the same ``regressor`` object share work."""

    name: str
    regressor: Regressor
    settings: Mapping[str, Any]


@dataclass(frozen=True)
class Blend:
    """Non-negative weights (``fit.slopes``) and an intercept, fitted on ``n`` rows.

    ``objective`` is ``MSE/2 + penalty * sum(weight * sd(candidate predictions))``.
    ``mean_rmse`` is the mean out-of-bag RMSE across bootstrap resamples, if available.
    """

    penalty: float
    fit: LinearFit
    n: int
    objective: float
    mean_rmse: float | None = None


def _group_by_regressor(
    candidates: Sequence[Candidate],
) -> dict[Regressor, list[Candidate]]:
    groups: dict[Regressor, list[Candidate]] = {}
    for candidate in candidates:
        groups.setdefault(candidate.regressor, []).append(candidate)
    return groups


def predict_held_out_by_candidate(
    df: DataFrame, candidates: Sequence[Candidate], folds: Folds
) -> DataFrame:
    """Return the held-out ``prediction`` for each complete row and ``candidate`` name."""
    prediction_dfs = []
    for regressor, members in _group_by_regressor(candidates).items():
        grid = [member.settings for member in members]
        candidate_name = lit([member.name for member in members])[
            col("candidate")
        ].alias("candidate")
        held_out_df = predict_held_out(regressor, df, folds, grid)
        prediction_dfs.append(
            held_out_df.select("row_id", candidate_name, "fold", "y", "prediction")
        )
    return union_all(prediction_dfs)


def hash_predictions(prediction: Column) -> Column:
    """Aggregate distinct (``row_id``, prediction) pairs into an order-independent 128-bit hash."""
    return array(
        *[bit_xor(xxhash64(lit(salt), "row_id", prediction)) for salt in (1, 2)]
    )


def build_shared_design_matrix(
    df: DataFrame, candidates: Sequence[Candidate], folds: Folds | None = None
) -> DataFrame:
    """Build one design matrix for candidates that have the same predictors and outcome."""
    regressors = _group_by_regressor(candidates)
    if len({(r["outcome"], *r.feature_names(df)) for r in regressors}) != 1:
        raise ValueError(
            "a stack needs candidates that share their outcome and predictors"
        )
    return max(regressors, key=lambda regressor: regressor.rereads).design(df, folds)


def build_data_stack(
    design_df: DataFrame,
    candidates: Sequence[Candidate],
    folds: Folds,
    precomputed_cols: Mapping[Regressor, str],
) -> tuple[DataFrame, list[Candidate]]:
    """Return the data stack for a shared design matrix, along with its deduplicated candidates.

    Linear and tree candidates add their predictions directly to each row, avoiding a pivot or
    join. ``precomputed_cols`` maps regressors to columns that already hold their predictions.
    """
    groups = _group_by_regressor(candidates)
    prediction_cols = [
        precomputed_cols.get(regressor, f"part_{i}")
        for i, regressor in enumerate(groups)
    ]
    for col_name, (regressor, members) in zip(prediction_cols, groups.items()):
        if regressor not in precomputed_cols:
            grid = [member.settings for member in members]
            design_df = regressor.with_held_out(
                design_df, grid, range(folds.count), col_name
            )
    stack_df = materialize(
        design_df.select("row_id", "y", concat(*prediction_cols).alias("x")), "stack"
    )
    deduplicated_df, unique_indices = drop_duplicate_candidates(stack_df)
    ordered_candidates = [member for members in groups.values() for member in members]
    return deduplicated_df, [ordered_candidates[i] for i in unique_indices]


def drop_duplicate_candidates(stack_df: DataFrame) -> tuple[DataFrame, list[int]]:
    """Deduplicate candidates with identical predictions in a materialized data stack.

    Keeps the first occurrence of each. Returns the new stack and the retained indices.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value_hashes = splitmix64((to_matrix(batch["x"]) + 0.0).view(np.uint64))
            row_hashes = batch["draw"].to_numpy().view(np.uint64)[:, None]
            digests = np.bitwise_xor.reduce(splitmix64(value_hashes ^ row_hashes))
            yield pa.record_batch(
                {"position": np.arange(len(digests)), "digest": digests.view(np.int64)}
            )

    first_positions_df = (
        stack_df.select(xxhash64("row_id").alias("draw"), "x")
        .mapInArrow(compute_digests, "position long, digest long")
        .groupBy("position")
        .agg(bit_xor("digest").alias("digest"))
        .groupBy("digest")
        .agg(F.min("position").alias("position"))
    )
    unique_indices = sorted(row["position"] for row in first_positions_df.collect())
    if not unique_indices:
        raise NoTrainingRowsError
    allow_wide_rows(stack_df.sparkSession, len(unique_indices))
    return (
        stack_df.withColumn(
            "x", expr(f"array({', '.join(f'x[{i}]' for i in unique_indices)})")
        ),
        unique_indices,
    )


def expand_candidate_columns(stack_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Expand a data stack's prediction array into one named column per candidate."""
    columns = [f"x[{i}] AS {quoted(name)}" for i, name in enumerate(names)]
    return stack_df.selectExpr("row_id", "y", *columns)


def _fit_non_negative_lassos(
    moments: Moments, penalties: Sequence[float]
) -> list[LinearFit]:
    return fit_elastic_nets(
        moments, [(penalty, 1.0) for penalty in penalties], non_negative=True
    )


def fit_blends(
    stack_df: DataFrame,
    penalties: Sequence[float] = BLEND_PENALTIES,
    num_bootstraps: int = NUM_BOOTSTRAPS,
    seed: int = 42,
) -> list[Blend]:
    """Fit a non-negative lasso blend for each penalty and estimate its out-of-bag error.

    Each row's bootstrap counts are derived from a hash of its id. A single pass collects the
    in-bag and out-of-bag moments of every resample, from which fits and errors are computed.
    """

    def compute_bootstrap_moments(batch: pa.RecordBatch) -> LabelledMoments:
        values = to_xy_matrix(batch)
        rng_state = batch["draw"].to_numpy().view(np.uint64)
        yield ALL_ROWS, Moments.of(values)
        for i in range(num_bootstraps):
            rng_state = splitmix64(rng_state)
            counts = bootstrap_counts(rng_state).astype(float)
            if counts.any():
                yield 2 * i, Moments.of(values[counts > 0], counts[counts > 0])
            if not counts.all():
                yield 2 * i + 1, Moments.of(values[counts == 0])

    seeded_df = stack_df.select(xxhash64("row_id", lit(seed)).alias("draw"), "y", "x")
    moments = collect_moments(seeded_df, compute_bootstrap_moments)
    if not moments:
        return []
    oob_errors = [
        [
            math.sqrt(fit.mse(moments[in_bag_label + 1]))
            for fit in _fit_non_negative_lassos(moments[in_bag_label], penalties)
        ]
        for in_bag_label in range(0, 2 * num_bootstraps, 2)
        if in_bag_label in moments and in_bag_label + 1 in moments
    ]
    mean_errors = (
        np.mean(oob_errors, axis=0).tolist() if oob_errors else [None] * len(penalties)
    )
    total_moments, blends = moments[ALL_ROWS], []
    for penalty, fit, error in zip(
        penalties, _fit_non_negative_lassos(total_moments, penalties), mean_errors
    ):
        objective = fit.mse(total_moments) / 2 + penalty * float(
            fit.slopes @ total_moments.sd[:-1]
        )
        blends.append(Blend(penalty, fit, int(total_moments.n), objective, error))
    return blends


def select_best_blend(blends: Sequence[Blend]) -> Blend:
    """Return the blend with the lowest out-of-bag RMSE, taking the first in a tie."""
    return min(
        blends,
        key=lambda blend: math.inf if blend.mean_rmse is None else blend.mean_rmse,
    )


def blend_predictions(fit: LinearFit) -> Column:
    """Return the intercept plus the weighted sum of a data stack's predictions."""
    terms = [f"{w!r}D * x[{i}]" for i, w in enumerate(fit.slopes.tolist()) if w > 0]
    return expr(" + ".join([f"{fit.intercept!r}D", *terms]))


def fit_members(
    df: DataFrame,
    design_df: DataFrame,
    members: Sequence[Candidate],
    weights: Sequence[float],
    intercept: float,
) -> PipelineModel:
    """Refit a blend's members on the full shared design matrix of ``df``.

    The model adds each member's prediction under its name, and their blend as ``prediction``.
    """

    def refit_group(group: tuple[Regressor, list[Candidate]]) -> list:
        regressor, group_members = group
        models = regressor.fit_design(
            df, design_df, [member.settings for member in group_members]
        )
        return [
            model.with_settings(prediction=m.name)
            for model, m in zip(models, group_members)
        ]

    fitted_groups = map_concurrently(
        df.sparkSession, refit_group, _group_by_regressor(members).items(), threads=4
    )
    names = [member.name for member in members]
    blend_model = LinearModel(
        predictors=names, slopes=list(weights), intercept=intercept
    )
    return PipelineModel(
        [*(model for group in fitted_groups for model in group), blend_model]
    )


@dataclass(frozen=True)
class StackedEnsemble:
    """A fitted ensemble, with the data stack and the blend that it came from."""

    table: DataFrame
    blend: Blend
    members: list[Candidate]
    weights: list[float]
    model: PipelineModel


def fit_stack(
    df: DataFrame,
    candidates: Sequence[Candidate],
    folds: Folds,
    design_df: DataFrame | None = None,
    precomputed_cols: Mapping[Regressor, str] | None = None,
) -> StackedEnsemble:
    """Cross-validate the candidates, choose a blend by bootstrap and refit its members.

    Pass ``design_df``, and optionally ``precomputed_cols``, to reuse an existing design matrix
    and its predictions. See ``build_data_stack``.
    """
    design_df = (
        build_shared_design_matrix(df, candidates, folds)
        if design_df is None
        else design_df
    )
    stack_df, unique_candidates = build_data_stack(
        design_df, candidates, folds, precomputed_cols or {}
    )
    blend = select_best_blend(fit_blends(stack_df))
    # An intercept-only blend keeps one member at weight 0, so incomplete rows still score null.
    member_indices = np.flatnonzero(blend.fit.slopes).tolist() or [0]
    members = [unique_candidates[i] for i in member_indices]
    weights = blend.fit.slopes[member_indices].tolist()
    model = fit_members(df, design_df, members, weights, blend.fit.intercept)
    return StackedEnsemble(
        expand_candidate_columns(stack_df, [c.name for c in unique_candidates]),
        blend,
        members,
        weights,
        model,
    )
