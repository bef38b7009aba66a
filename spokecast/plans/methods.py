"""The eight forecasting methods, with their hyperparameter grids and cross-validation folds."""

import threading
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spokecast.functions.folds import Folds
from spokecast.operators.bart import Bart
from spokecast.operators.forest import RandomForest
from spokecast.operators.linear import ElasticNet, LeastSquares, LinearFamily
from spokecast.operators.poisson import PoissonRegression
from spokecast.operators.regressor import Grid, compute_fold_scores_from_arrays
from spokecast.operators.stacking import Candidate, fit_stack
from spokecast.operators.tree import RegressionTree
from spokecast.operators.tuning import (
    GridSearchResult,
    evenly_spaced,
    build_search_result,
    grid_search,
    log_spaced,
    regular_grid,
    integer_spaced,
)
from spokecast.sources.tables import create_small_dataframe

NET_FOLDS = Folds(20)
FOLDS = Folds(5)
BART_FOLDS = Folds(2)
NET_LEVELS, STACKED_NET_LEVELS = 10, 5
RIDGE_PENALTY = 1e-10

MIN_NODE_SIZES = integer_spaced(2, 40, 5)
COST_COMPLEXITIES = log_spaced(-10, -1, 5)
TREE_GRID = regular_grid(
    tree_depth=integer_spaced(1, 15, 5),
    cost_complexity=COST_COMPLEXITIES,
    min_n=MIN_NODE_SIZES,
)
FOREST_GRID = regular_grid(mtry=integer_spaced(1, 10, 5), min_n=MIN_NODE_SIZES)
FOREST_TREES = 500
BART_PRIOR = {"trees": 100, "prior_coef": 0.95, "prior_expo": 2.0}


def build_elastic_net_grid(num_levels: int) -> Grid:
    """Build a grid of penalties from 1e-10 to 1 crossed with mixtures from ridge to lasso."""
    return regular_grid(
        penalty=log_spaced(-10, 0, num_levels), mixture=evenly_spaced(0, 1, num_levels)
    )


# The 25 elastic net candidates for stacking, named ``net_<penalty level>_<mixture level>``.
STACKED_ELASTIC_NETS = {
    "net_{}_{}".format(*divmod(index, STACKED_NET_LEVELS)): params
    for index, params in enumerate(build_elastic_net_grid(STACKED_NET_LEVELS))
}


def build_linear_candidates() -> list[Candidate]:
    """Build the candidates for least squares and each of the ``STACKED_ELASTIC_NETS``."""
    elastic_net = ElasticNet()
    net_candidates = (
        Candidate(name, elastic_net, params)
        for name, params in STACKED_ELASTIC_NETS.items()
    )
    return [Candidate("least_squares", LeastSquares(), {}), *net_candidates]


class TrainingContext:
    """Training data and the DataFrames that methods share, each built lazily and only once.

    ``store`` is an optional directory for checkpointing long-running grid searches.
    """

    def __init__(self, rows: DataFrame, store: str | None = None):
        self.rows, self.store = rows, store
        self._parts: dict[str, DataFrame] = {}
        self._locks = {"design": threading.Lock(), "trees": threading.Lock()}

    def design(self, folds: Folds) -> DataFrame:
        """Return the design matrix with rows assigned to the given folds."""
        design_df = self._once(
            "design", lambda: RegressionTree().design(self.rows, FOLDS)
        )
        return (
            design_df
            if folds == FOLDS
            else design_df.withColumn("fold", folds.of(col("row_id")))
        )

    def with_tree_grid(self) -> DataFrame:
        """Return the design matrix with the 125 trees' out-of-fold predictions in ``trees``.

        The trees are trained once. Their predictions are cheaper to recompute than to persist.
        """

        def predict() -> DataFrame:
            design_df = self.design(FOLDS)
            holdout_folds = range(FOLDS.count)
            return RegressionTree().with_held_out(
                design_df, TREE_GRID, holdout_folds, "trees"
            )

        return self._once("trees", predict)

    def _once(self, key: str, factory: Callable[[], DataFrame]) -> DataFrame:
        with self._locks[key]:
            if key not in self._parts:
                self._parts[key] = factory()
        return self._parts[key]


class FitResult(NamedTuple):
    """A fitted model and a callable that returns its report tables by name."""

    model: Transformer
    reports: Callable[[], dict[str, DataFrame]]


FitFunction = Callable[[TrainingContext], FitResult]


@dataclass(frozen=True)
class ForecastMethod:
    """A forecasting method's fit function, and whether its target is the log count."""

    fit: FitFunction
    log_scale: bool = True


def _make_linear_fitter(
    estimator_cls: type[LinearFamily], **params: float
) -> FitFunction:
    def fit(training: TrainingContext) -> FitResult:
        model = estimator_cls(**params).fit(training.rows)
        spark = training.rows.sparkSession
        return FitResult(
            model, lambda: {"coefficients": model.coefficient_table(spark)}
        )

    return fit


def _refit_best(search: GridSearchResult) -> FitResult:
    return FitResult(search.refit_best(), lambda: {"candidates": search.leaderboard()})


def _fit_tuned_elastic_net(training: TrainingContext) -> FitResult:
    grid = build_elastic_net_grid(NET_LEVELS)
    design_df = training.design(NET_FOLDS)
    search = grid_search(ElasticNet(), training.rows, NET_FOLDS, grid, rows=design_df)
    curve_df = (
        search.summary()
        .filter("metric = 'rmse'")
        .select("mixture", "penalty", "mean", "std_err")
    )
    model, reports = _refit_best(search)
    return FitResult(model, lambda: reports() | {"tuning_curve": curve_df})


def _fit_tuned_tree(training: TrainingContext) -> FitResult:
    scores_df = compute_fold_scores_from_arrays(
        training.with_tree_grid(), "trees", len(TREE_GRID)
    )
    design_df = training.design(FOLDS)
    return _refit_best(
        build_search_result(
            RegressionTree(), training.rows, design_df, TREE_GRID, scores_df
        )
    )


def _fit_tuned_forest(training: TrainingContext) -> FitResult:
    forest = RandomForest(trees=FOREST_TREES, store_trees=False)
    design_df = training.design(FOLDS)
    return _refit_best(
        grid_search(
            forest, training.rows, FOLDS, FOREST_GRID, training.store, design_df
        )
    )


def _fit_stacked_ensemble(training: TrainingContext) -> FitResult:
    tree = RegressionTree()
    tree_candidates = (
        Candidate(f"tree_{index}", tree, params)
        for index, params in enumerate(TREE_GRID)
    )
    candidates = [*build_linear_candidates(), *tree_candidates]
    stack = fit_stack(
        training.rows, candidates, FOLDS, training.with_tree_grid(), {tree: "trees"}
    )
    member_rows = [
        (
            stack.blend.penalty,
            stack.blend.fit.intercept,
            member.name,
            str(member.settings),
            weight,
        )
        for member, weight in zip(stack.members, stack.weights)
    ]
    schema = "penalty double, intercept double, member string, settings string, weight double"
    blend_df = create_small_dataframe(training.rows.sparkSession, member_rows, schema)
    return FitResult(
        stack.model, lambda: {"data_stack": stack.table, "blend": blend_df}
    )


def _fit_bart(training: TrainingContext) -> FitResult:
    bart = Bart(**BART_PRIOR)
    train_df = training.rows
    design_df = training.design(BART_FOLDS)
    (model,) = bart.fit_design(train_df, design_df, [{}])
    return FitResult(
        model,
        lambda: {
            "folds": grid_search(bart, train_df, BART_FOLDS, rows=design_df).scores
        },
    )


METHODS = {
    "least_squares": ForecastMethod(_make_linear_fitter(LeastSquares), log_scale=False),
    "poisson": ForecastMethod(_make_linear_fitter(PoissonRegression), log_scale=False),
    "ridge": ForecastMethod(
        _make_linear_fitter(ElasticNet, penalty=RIDGE_PENALTY, mixture=0.0)
    ),
    "elastic_net_tuned": ForecastMethod(_fit_tuned_elastic_net),
    "tree_tuned": ForecastMethod(_fit_tuned_tree),
    "forest_tuned": ForecastMethod(_fit_tuned_forest),
    "stacked": ForecastMethod(_fit_stacked_ensemble),
    "bart": ForecastMethod(_fit_bart),
}
