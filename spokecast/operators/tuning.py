"""Cross-validation, grid search and model selection."""

import functools
import hashlib
import itertools
import json
import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_set,
    lit,
    row_number,
    sqrt,
    try_divide,
    when,
)

from spokecast.functions.columns import all_finite, quoted_col
from spokecast.functions.folds import Folds
from spokecast.functions.statistics import (
    LARGER_IS_BETTER,
    METRICS,
    regression_metrics,
    sample_sd,
)
from spokecast.operators.concurrency import map_concurrently
from spokecast.operators.frames import fingerprint, union_all
from spokecast.operators.regressor import Grid, NoTrainingRowsError, Regressor, Scorer
from spokecast.sources.storage import children, is_write_complete
from spokecast.sources.tables import materialize, create_small_dataframe

log = logging.getLogger(__name__)

FOLD_SCORE_SCHEMA = "fold int, n long, rmse double, mae double, rsq double"

# Mean scores within this tolerance of the best are tied; ties go to the first candidate.
TIE_TOLERANCE = 1e-9

# Enough to keep the cluster busy between stages; an interruption loses only the in-flight batches.
MAX_CONCURRENT_BATCHES = 3


def evenly_spaced(low: float, high: float, levels: int) -> list[float]:
    """Return ``levels`` evenly spaced values from ``low`` to ``high``, inclusive."""
    return [low + (high - low) * level / (levels - 1) for level in range(levels)]


def log_spaced(low_exponent: float, high_exponent: float, levels: int) -> list[float]:
    """Return ``levels`` powers of ten with evenly spaced exponents."""
    return [
        10.0**exponent
        for exponent in evenly_spaced(low_exponent, high_exponent, levels)
    ]


def integer_spaced(low: int, high: int, levels: int) -> list[int]:
    """Return evenly spaced values, truncated to integers and deduplicated."""
    return sorted({int(value) for value in evenly_spaced(low, high, levels)})


def regular_grid(**values: Sequence[Any]) -> list[dict[str, Any]]:
    """Return the Cartesian product of the given settings; the last one varies fastest."""
    return [
        dict(zip(values, combination))
        for combination in itertools.product(*values.values())
    ]


def find_empty_folds(
    df: DataFrame, fold_counts: dict[str, int]
) -> dict[str, list[int]]:
    """Map each fold column to its empty folds, omitting columns that have none."""
    used_folds = df.agg(
        *[collect_set(name).alias(name) for name in fold_counts]
    ).first()
    empty_folds = {
        name: sorted(set(range(count)) - set(used_folds[name]))
        for name, count in fold_counts.items()
    }
    return {name: folds for name, folds in empty_folds.items() if folds}


def predict_held_out(
    regressor: Regressor, df: DataFrame, folds: Folds, grid: Grid = ({},)
) -> DataFrame:
    """Return each candidate's out-of-fold prediction for every complete row."""
    return regressor.held_out(regressor.design(df, folds), grid, range(folds.count))


def cross_validate(
    estimator: Estimator,
    df: DataFrame,
    folds: Folds,
    outcome: str = "y",
    id_column: str = "row_id",
    threads: int = 4,
) -> DataFrame:
    """Score any Spark ML estimator or pipeline on each fold, refitting all stages on the others.

    For this package's regressors, when preprocessing learns nothing but a rescaling,
    ``grid_search`` gives the same scores in far fewer passes.
    """
    fold = folds.of(quoted_col(id_column))

    def predict_fold(fold_id: int) -> DataFrame:
        scored_df = estimator.fit(df.filter(fold != fold_id)).transform(
            df.filter(fold == fold_id)
        )
        columns = quoted_col(outcome).alias("y"), "prediction"
        return materialize(
            scored_df.select(lit(fold_id).alias("fold"), *columns), "held-out"
        )

    used_folds = sorted(row[0] for row in df.select(fold).distinct().collect())
    predictions = union_all(
        map_concurrently(df.sparkSession, predict_fold, used_folds, threads)
    )
    return (
        predictions.filter(all_finite(["y", "prediction"]))
        .groupBy("fold")
        .agg(*regression_metrics())
    )


def summarise_scores(scores: DataFrame, candidate_column: str) -> DataFrame:
    """Compute the non-null fold count ``n``, ``mean`` and ``std_err`` per candidate and ``metric``."""
    value = col("value")
    return (
        scores.unpivot([candidate_column], list(METRICS), "metric", "value")
        .groupBy(candidate_column, "metric")
        .agg(
            F.count(value).alias("n"),
            avg(value).alias("mean"),
            try_divide(sample_sd(value), sqrt(F.count(value))).alias("std_err"),
        )
    )


def select_best(
    summary: DataFrame, candidate_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Select the best row of ``summarise_scores`` for each metric and ``within`` group."""
    mean = col("mean")
    loss = when(col("metric").isin(*LARGER_IS_BETTER), -mean).otherwise(mean)
    window = Window.partitionBy(*within, "metric")
    return (
        summary.filter(mean.isNotNull())
        .withColumn("_behind", loss - F.min(loss).over(window))
        .filter(col("_behind") <= TIE_TOLERANCE)
        .withColumn("_place", row_number().over(window.orderBy(candidate_column)))
        .filter("_place = 1")
        .drop("_behind", "_place")
    )


@dataclass(frozen=True)
class GridSearchResult:
    """A completed grid search. ``scores`` has one row per ``candidate`` (its grid index) and fold."""

    grid: Grid
    scores: DataFrame
    _fit: Callable[[Grid], list[Model]]

    def summary(self) -> DataFrame:
        """Return each candidate's settings, with every metric's mean and standard error over folds."""
        return self._with_settings(summarise_scores(self.scores, "candidate"))

    def best_candidate(self, metric: str = "rmse") -> int:
        """Return the grid index of the candidate with the best mean score."""
        if metric not in self._winners:
            raise ValueError(f"no candidate has a value for {metric!r}")
        return self._winners[metric]

    def best(self, metric: str = "rmse") -> dict[str, Any]:
        """Return the settings with the best mean score."""
        return dict(self.grid[self.best_candidate(metric)])

    def refit_best(self, metric: str = "rmse") -> Model:
        """Refit the best candidate on all rows, reusing the features prepared for the search."""
        return self._fit([self.best(metric)])[0]

    def leaderboard(self, metric: str = "rmse") -> DataFrame:
        """Return one row per candidate with its settings, mean metrics and ``is_best`` flag."""
        means = self.scores.groupBy("candidate").agg(
            *[avg(m).alias(m) for m in METRICS]
        )
        is_best = col("candidate") == self.best_candidate(metric)
        return self._with_settings(means).withColumn("is_best", is_best)

    @functools.cached_property
    def _winners(self) -> dict[str, int]:
        best_df = select_best(summarise_scores(self.scores, "candidate"), "candidate")
        return dict(best_df.select("metric", "candidate").collect())

    def _with_settings(self, df: DataFrame) -> DataFrame:
        rows = [{"candidate": i, **settings} for i, settings in enumerate(self.grid)]
        grid_df = df.sparkSession.createDataFrame(pa.Table.from_pylist(rows))
        int_casts = {
            name: col(name).cast("int")
            for name, dtype in grid_df.dtypes
            if dtype == "bigint"
        }
        return broadcast(grid_df.withColumns(int_casts)).join(df, "candidate")


def _score_with_checkpoints(
    regressor: Regressor, rows: DataFrame, grid: Grid, folds: Folds, checkpoint_dir: str
) -> list:
    """Score candidates in batches, checkpointing each batch and skipping those already scored.

    Checkpoints are keyed by the training rows, the folds and the fixed settings, so a search
    never resumes from scores computed for different inputs.
    """
    spark = rows.sparkSession
    search_key = [
        type(regressor).__name__,
        regressor.settings,
        repr(folds),
        fingerprint(rows),
    ]
    search_dir = f"{checkpoint_dir}/{hashlib.sha256(json.dumps(search_key).encode()).hexdigest()[:16]}"
    keys = [json.dumps(dict(settings), sort_keys=True) for settings in grid]
    schema = f"settings string, {FOLD_SCORE_SCHEMA}"

    def read_checkpoints() -> list:
        paths = [f"{search_dir}/{name}" for name in children(spark, search_dir)]
        paths = [path for path in paths if is_write_complete(spark, path)]
        return spark.read.schema(schema).parquet(*paths).collect() if paths else []

    def score_and_checkpoint(scorer: Scorer, batch: list[int]) -> None:
        scores = scorer([grid[i] for i in batch])
        scores_df = create_small_dataframe(
            spark, [(keys[batch[i]], *rest) for i, *rest in scores], schema
        )
        scores_df.coalesce(1).write.parquet(f"{search_dir}/scores-{uuid.uuid4().hex}")

    completed = {row["settings"] for row in read_checkpoints()}
    batches = defaultdict(list)
    for i, settings in enumerate(grid):
        if keys[i] not in completed:
            batches[tuple(settings.get(name) for name in regressor.unshared)].append(i)
    if batches:
        score_batch = functools.partial(
            score_and_checkpoint, regressor.scorer(rows, range(folds.count))
        )
        map_concurrently(spark, score_batch, batches.values(), MAX_CONCURRENT_BATCHES)
    fold_scores = defaultdict(dict)
    for key, fold, *metrics in read_checkpoints():
        fold_scores[key][fold] = metrics
    return [
        (i, fold, *m)
        for i, key in enumerate(keys)
        for fold, m in fold_scores[key].items()
    ]


def grid_search(
    regressor: Regressor,
    df: DataFrame,
    folds: Folds,
    grid: Grid = ({},),
    checkpoint_dir: str | None = None,
    rows: DataFrame | None = None,
) -> GridSearchResult:
    """Cross-validate every candidate in ``grid``, or the regressor's own settings by default.

    With ``checkpoint_dir``, scores are saved incrementally so an interrupted search can resume.
    Pass ``rows`` to reuse design rows already computed for ``df`` and these folds.
    """
    rows = regressor.design(df, folds) if rows is None else rows
    if checkpoint_dir is None:
        scores = regressor.scorer(rows, range(folds.count))(grid)
    else:
        scores = _score_with_checkpoints(regressor, rows, grid, folds, checkpoint_dir)
    empty_folds = sorted(set(range(folds.count)) - {score[1] for score in scores})
    if scores and empty_folds:
        log.warning(
            "folds %s of %d have no rows and were not scored", empty_folds, folds.count
        )
    return build_search_result(regressor, df, rows, grid, scores)


def build_search_result(
    regressor: Regressor,
    df: DataFrame,
    rows: DataFrame,
    grid: Grid,
    scores: list[tuple],
) -> GridSearchResult:
    """Build a ``GridSearchResult`` from a ``Scorer``'s scores on the design rows of ``df``."""
    if not scores:
        raise NoTrainingRowsError
    scores_df = create_small_dataframe(
        df.sparkSession, scores, f"candidate int, {FOLD_SCORE_SCHEMA}"
    )
    return GridSearchResult(
        grid, scores_df, functools.partial(regressor.fit_design, df, rows)
    )
