"""Least squares, ridge and elastic net regression.

Per-fold moments are computed in a single pass and merged to get each training set's moments. That
one pass is enough to fit the whole parameter grid on all folds and to recompute standardisation
statistics without the held-out fold. Predictions are computed with a SQL expression.
"""

from abc import abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    exp,
    expr,
    lit,
    posexplode,
    when,
)

from spokecast.functions.columns import quoted
from spokecast.operators.arrays import from_matrix, positions_by_label, to_matrix
from spokecast.operators.moments import (
    Moments,
    merge_moments_except,
    by_fold,
    collect_moments,
)
from spokecast.operators.recipe import is_complete_row, term_name
from spokecast.operators.regressor import (
    NO_HOLDOUT_FOLD,
    Grid,
    NoTrainingRowsError,
    PredictorParams,
    Regressor,
    Scorer,
    explode_predictions,
)
from spokecast.operators.skew import repartition_small_scan
from spokecast.operators.solvers import (
    LinearFit,
    compute_coefficient_tests,
    fit_elastic_nets,
    least_squares,
)
from spokecast.operators.stage import Setting
from spokecast.sources.tables import create_small_dataframe

FIT_COLUMNS = "intercept double, slopes array<double>"
TEST_COLUMNS = (
    "term string, estimate double, std_error double, statistic double, p_value double"
)


def linear_predictor(width: int) -> Column:
    """Build the expression ``intercept + dot(slopes, x)`` for rows joined to their coefficients."""
    return expr(
        "intercept + " + " + ".join(f"slopes[{j}] * x[{j}]" for j in range(width))
    )


def predict_by_fold(
    design_df: DataFrame, fits: dict[int, LinearFit], log_link: bool = False
) -> DataFrame:
    """Add a ``prediction`` column using each fold's fit, dropping rows whose fold has no fit."""
    fit_rows = [(fold, fit.intercept, fit.slopes) for fold, fit in fits.items()]
    fits_df = create_small_dataframe(
        design_df.sparkSession, fit_rows, f"fold int, {FIT_COLUMNS}"
    )
    linear = linear_predictor(len(fit_rows[0][-1]) if fit_rows else 1)
    prediction = (exp(linear) if log_link else linear).alias("prediction")
    return design_df.join(broadcast(fits_df), "fold").select(
        *design_df.columns, prediction
    )


def _matrix_predictor(fits: Sequence[LinearFit], log_link: bool) -> Callable:
    """Return a function that maps a feature matrix to one column of predictions per fit."""
    slopes = np.column_stack([f.slopes for f in fits])
    intercepts = [f.intercept for f in fits]
    return lambda x: (
        np.exp(x @ slopes + intercepts) if log_link else x @ slopes + intercepts
    )


def _absolute_errors(
    design_df: DataFrame, fits: dict[int, list[LinearFit]]
) -> dict[tuple, float]:
    """Return the sum of absolute errors for each (fold, candidate) pair."""
    predictors = {
        fold: _matrix_predictor(fold_fits, log_link=False)
        for fold, fold_fits in fits.items()
    }

    def sum_partition_errors(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            x = to_matrix(batch["x"])
            y = batch["y"].to_numpy()
            for fold, indices in positions_by_label(batch["fold"].to_numpy()):
                if fold in predictors:
                    errors = np.abs(predictors[fold](x[indices]) - y[indices, None])
                    totals[fold] = totals.get(fold, 0) + errors.sum(axis=0)
        if totals:
            yield pa.record_batch(
                {"fold": list(totals), "totals": list(totals.values())}
            )

    partials_df = design_df.mapInArrow(
        sum_partition_errors, "fold long, totals array<double>"
    )
    exploded_df = partials_df.select(
        "fold", posexplode("totals").alias("candidate", "total")
    )
    sums = exploded_df.groupBy("fold", "candidate").sum("total").collect()
    return {(fold, candidate): total for fold, candidate, total in sums}


def _balanced_sum(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree, so nesting depth is logarithmic in the term count."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"


class LinearModel(PredictorParams, Model):
    """A fitted linear or log-linear model."""

    intercept = Setting("the constant term")
    slopes = Setting("one coefficient per predictor, on the predictor's own scale")
    deviations = Setting("the population deviation of each predictor in training")
    log_link = Setting(
        "whether the prediction is the exponential of the linear term", False
    )
    tests = Setting("the rows of the coefficient table")
    converged = Setting(
        "false if an iterative fit stopped short of its tolerance", True
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        names = self["predictors"]
        terms = [
            f"{slope!r}D * {quoted(name)}" for slope, name in zip(self["slopes"], names)
        ]
        linear = expr(_balanced_sum([f"{self['intercept']!r}D", *terms]))
        prediction = when(
            is_complete_row(df, names), exp(linear) if self["log_link"] else linear
        )
        return df.select("*", self._named(prediction))

    def standardised_slopes(self) -> dict[str, float]:
        """Return each slope multiplied by its predictor's training standard deviation."""
        scaled = np.multiply(self["slopes"], self["deviations"])
        return dict(zip(self["predictors"], scaled.tolist()))

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return each term's estimate, standard error, test statistic and p-value, intercept first.

        All values are null for dropped features. Penalised fits report estimates only.
        """
        return create_small_dataframe(spark, self["tests"], TEST_COLUMNS)


class LinearFamily(Regressor):
    """Base class for regressors that are fitted from the moments of the training data."""

    log_link = False
    rereads = False

    @abstractmethod
    def solve(self, moments: Moments, grid: Grid) -> list[LinearFit]:
        """Return one fit per candidate in the parameter grid."""

    def _tests(self, moments: Moments, fit: LinearFit) -> Iterable[tuple]:
        return [
            (estimate, None, None, None)
            for estimate in [fit.intercept, *fit.slopes.tolist()]
        ]

    def _training_moments(
        self, design_df: DataFrame, holdouts: Sequence[int]
    ) -> dict[int, Moments]:
        fold_moments = collect_moments(design_df.select("fold", "y", "x"), by_fold)
        return {
            fold: merged
            for fold in holdouts
            if (merged := merge_moments_except(fold_moments, fold))
        }

    def _fits(
        self, design_df: DataFrame, grid: Grid, holdouts: Sequence[int]
    ) -> dict[int, list]:
        self.candidates(grid)
        training_moments = self._training_moments(design_df, holdouts)
        return {
            fold: self.solve(moments, grid)
            for fold, moments in training_moments.items()
        }

    def _model(self, df: DataFrame, moments: Moments, fit: LinearFit) -> LinearModel:
        settings = self._model_settings(df)
        terms = ["intercept"] + [
            term_name(df.schema[name]) for name in settings["predictors"]
        ]
        return LinearModel(
            **settings,
            intercept=fit.intercept,
            slopes=fit.slopes.tolist(),
            deviations=moments.sd[:-1].tolist(),
            log_link=self.log_link,
            tests=[
                [term, *test] for term, test in zip(terms, self._tests(moments, fit))
            ],
        )

    def fit_design(
        self, df: DataFrame, design_df: DataFrame, grid: Grid
    ) -> list[LinearModel]:
        self.candidates(grid)
        moments = self._training_moments(design_df, [NO_HOLDOUT_FOLD]).get(
            NO_HOLDOUT_FOLD
        )
        if moments is None:
            raise NoTrainingRowsError
        return [self._model(df, moments, fit) for fit in self.solve(moments, grid)]

    def held_out(
        self, design_df: DataFrame, grid: Grid, holdouts: Sequence[int]
    ) -> DataFrame:
        """Return out-of-fold predictions for each candidate.

        A single candidate is scored in SQL, and all input columns are preserved in that case.
        """
        if len(grid) > 1:
            wide_df = self.with_held_out(
                repartition_small_scan(design_df, "row_id"), grid, holdouts, "all"
            )
            return explode_predictions(wide_df, "all")
        fits = {
            fold: fit for fold, (fit,) in self._fits(design_df, grid, holdouts).items()
        }
        return predict_by_fold(design_df, fits, self.log_link).withColumn(
            "candidate", lit(0)
        )

    def with_held_out(
        self, design_df: DataFrame, grid: Grid, holdouts: Sequence[int], output_col: str
    ) -> DataFrame:
        fits = self._fits(design_df, grid, holdouts)
        n_candidates = len(grid)
        predictors = {
            fold: _matrix_predictor(fold_fits, self.log_link)
            for fold, fold_fits in fits.items()
        }

        @arrow_udf("array<double>")
        def predict(folds: pa.Array, vectors: pa.Array) -> pa.Array:
            x = to_matrix(vectors)
            predictions = np.empty((len(vectors), n_candidates))
            for fold, indices in positions_by_label(folds.to_numpy()):
                predictions[indices] = predictors[fold](x[indices])
            return from_matrix(predictions)

        return design_df.filter(col("fold").isin(*fits)).withColumn(
            output_col, predict("fold", "x")
        )


class SquaredErrorFamily(LinearFamily):
    """Base class for regressors whose RMSE and R-squared come from the held-out fold's moments."""

    def scorer(self, design_df: DataFrame, holdouts: Sequence[int]) -> Scorer:
        """Return a function that evaluates a parameter grid on the held-out folds.

        Only MAE needs a second pass over the data, which costs one matrix product per batch.
        """
        design_df = repartition_small_scan(design_df, "row_id").select("fold", "y", "x")
        fold_moments = collect_moments(design_df, by_fold)
        holdout_moments = {
            fold: fold_moments[fold]
            for fold in holdouts
            if fold in fold_moments and len(fold_moments) > 1
        }

        def score(grid: Grid) -> list[tuple]:
            self.candidates(grid)
            fits = {
                fold: self.solve(merge_moments_except(fold_moments, fold), grid)
                for fold in holdout_moments
            }
            error_sums = _absolute_errors(design_df, fits)
            return [
                (
                    i,
                    fold,
                    int(moments.n),
                    fit.mse(moments) ** 0.5,
                    error_sums[fold, i] / moments.n,
                    fit.rsq(moments),
                )
                for fold, moments in holdout_moments.items()
                for i, fit in enumerate(fits[fold])
            ]

        return score


class LeastSquares(SquaredErrorFamily):
    """Least squares with an intercept. Features linearly dependent on earlier ones are dropped."""

    def solve(self, moments: Moments, grid: Grid) -> list[LinearFit]:
        return [least_squares(moments)] * len(grid)

    def _tests(self, moments: Moments, fit: LinearFit) -> Iterable[tuple]:
        return compute_coefficient_tests(moments)


class ElasticNet(SquaredErrorFamily):
    """Penalised least squares on standardised features.

    See ``fit_elastic_nets`` for the objective function.
    """

    penalty = Setting("the strength of the penalty", 0.0)
    mixture = Setting("its lasso share: 0 is ridge regression and 1 the lasso", 1.0)

    tunable = ("penalty", "mixture")

    def check_settings(self) -> None:
        self._require_range("penalty", 0)
        self._require_range("mixture", 0, 1)

    def solve(self, moments: Moments, grid: Grid) -> list[LinearFit]:
        penalty = self["penalty"]
        mixture = self["mixture"]
        pairs = [
            (params.get("penalty", penalty), params.get("mixture", mixture))
            for params in grid
        ]
        return fit_elastic_nets(moments, pairs)
