"""Solvers that compute linear model coefficients from ``Moments``.

Their cost depends on the number of features, not rows. The outcome is always the last column of
the moments.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from spokecast.operators.moments import Moments

# A feature is collinear if earlier ones leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-10
# Residual variance up to this fraction is treated as rounding error, and the fit as perfect.
RELATIVE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearFit:
    """The intercept and slopes of a linear model, on the original feature scale."""

    intercept: float
    slopes: np.ndarray

    @classmethod
    def through_means(cls, moments: Moments, slopes: np.ndarray) -> "LinearFit":
        """Build a fit from ``slopes``, choosing the intercept so that the mean residual is zero."""
        return cls(float(moments.mean[-1] - moments.mean[:-1] @ slopes), slopes)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the linear predictor for each row."""
        return self.intercept + features @ self.slopes

    def mse(self, moments: Moments) -> float:
        """Compute the mean squared error on any dataset from its moments alone."""
        residual_coefs = np.append(-self.slopes, 1.0)
        variance = max(
            residual_coefs @ moments.scatter @ residual_coefs / moments.n, 0.0
        )
        return float(variance + (residual_coefs @ moments.mean - self.intercept) ** 2)

    def rsq(self, moments: Moments) -> float | None:
        """Return the squared correlation of outcome and prediction; None if either is constant."""
        scatter_product = (
            self.slopes
            @ moments.scatter[:-1, :-1]
            @ self.slopes
            * moments.scatter[-1, -1]
        )
        covariance = self.slopes @ moments.scatter[:-1, -1]
        return (
            min(float(covariance**2 / scatter_product), 1.0)
            if scatter_product > 0
            else None
        )


def find_independent_features(moments: Moments) -> list[int]:
    """Return the indices of features linearly independent of the intercept and earlier features."""
    residual_cov = np.nan_to_num(moments.correlation()[:-1, :-1])
    independent = []
    for j in range(len(residual_cov)):
        if residual_cov[j, j] > COLLINEARITY_TOLERANCE:
            independent.append(j)
            residual_cov -= (
                np.outer(residual_cov[j], residual_cov[j]) / residual_cov[j, j]
            )
    return independent


def least_squares(moments: Moments) -> LinearFit:
    """Fit ordinary least squares with an intercept. Collinear features get a slope of 0."""
    independent = find_independent_features(moments)
    sd = moments.sd
    correlation = np.nan_to_num(moments.correlation())
    standardised_slopes = np.linalg.solve(
        correlation[np.ix_(independent, independent)], correlation[independent, -1]
    )
    slopes = np.zeros(len(sd) - 1)
    slopes[independent] = standardised_slopes * sd[-1] / sd[independent]
    return LinearFit.through_means(moments, slopes)


def _two_sided_p_value(statistic: float, dof: float) -> float:
    """Return P(|T| > |statistic|) for Student's t, or for the normal if ``dof`` is very large."""
    if dof > 1e8:
        return math.erfc(abs(statistic) / math.sqrt(2))
    # With t = sqrt(dof) * tan(angle), the density is proportional to cos(angle)^(dof-1).
    nodes, weights = np.polynomial.legendre.leggauss(64)

    def integrate_tail(start: float) -> float:
        half_width = (min(start + 12 / math.sqrt(dof), math.pi / 2) - start) / 2
        return float(
            half_width * weights @ np.cos(start + half_width * (nodes + 1)) ** (dof - 1)
        )

    return integrate_tail(math.atan(abs(statistic) / math.sqrt(dof))) / integrate_tail(
        0.0
    )


def compute_coefficient_tests(
    moments: Moments, dispersion: float | None = None
) -> list[tuple]:
    """Return (estimate, standard error, statistic, p-value) for the intercept, then each feature.

    A known ``dispersion`` gives z tests; otherwise it is estimated from the residuals, giving
    t tests. All values are None for a collinear feature. For a perfect fit, all values except
    the estimate are None.
    """
    fit = least_squares(moments)
    independent = find_independent_features(moments)
    dof = math.inf
    if dispersion is None:
        dof = moments.n - len(independent) - 1
        mse = fit.mse(moments)
        is_perfect = dof < 1 or mse <= RELATIVE_TOLERANCE * moments.sd[-1] ** 2
        dispersion = 0.0 if is_perfect else mse * moments.n / dof

    x_moments = moments.select(independent)
    inverse_cov = np.linalg.inv(x_moments.correlation()) / np.outer(
        x_moments.sd, x_moments.sd
    )
    variances = np.append(
        1 + x_moments.mean @ inverse_cov @ x_moments.mean, np.diag(inverse_cov)
    )
    std_errors = np.sqrt(variances * dispersion / moments.n).tolist()
    estimates = [fit.intercept, *fit.slopes[independent].tolist()]

    tests: list[tuple] = [(None, None, None, None)] * len(moments.mean)
    for term, estimate, std_error in zip(
        [0] + [j + 1 for j in independent], estimates, std_errors
    ):
        tests[term] = (estimate, None, None, None)
        if std_error > 0:
            statistic = estimate / std_error
            tests[term] = (
                estimate,
                std_error,
                statistic,
                _two_sided_p_value(statistic, dof),
            )
    return tests


def _solve_lasso(
    gram: np.ndarray,
    target: np.ndarray,
    l1: float,
    initial_coefs: np.ndarray,
    non_negative: bool,
) -> np.ndarray:
    """Minimise ``b'Gb/2 - target'b + l1*|b|`` exactly, by feature-sign search (Lee et al., 2006).

    Unlike coordinate descent, it does not slow down on nearly collinear columns.
    """
    coefs = initial_coefs.copy()
    signs = np.sign(initial_coefs)
    visited = set()
    while True:
        active = np.flatnonzero(signs)
        new_coefs = np.zeros(len(target))
        new_coefs[active] = np.linalg.solve(
            gram[np.ix_(active, active)], (target - l1 * signs)[active]
        )
        zero_crossings = np.flatnonzero(new_coefs * signs < 0)
        if len(zero_crossings):
            step_sizes = coefs[zero_crossings] / (coefs - new_coefs)[zero_crossings]
            coefs += step_sizes.min() * (new_coefs - coefs)
            first_crossing = zero_crossings[step_sizes.argmin()]
            coefs[first_crossing] = signs[first_crossing] = 0.0
            continue
        coefs = new_coefs
        neg_gradient = target - gram @ coefs
        kkt_violations = np.where(
            signs == 0,
            (neg_gradient if non_negative else np.abs(neg_gradient)) - l1,
            0.0,
        )
        if kkt_violations.max() <= 1e-14 or signs.tobytes() in visited:
            return coefs
        visited.add(signs.tobytes())
        signs[kkt_violations.argmax()] = np.sign(neg_gradient[kkt_violations.argmax()])


def fit_elastic_nets(
    moments: Moments,
    settings: Iterable[tuple[float, float]],
    non_negative: bool = False,
) -> list[LinearFit]:
    """Fit one elastic net per (penalty, mixture), warm-starting each from the previous solution.

    The coefficients ``b`` of the standardised features minimise
    ``MSE/2 + penalty * (mixture * sum|b| + (1 - mixture) * sum(b^2) / (2 * sd(y)))``.
    The intercept is unpenalised, scaling uses population standard deviations, and constant
    features get a coefficient of 0.
    """
    correlation = np.nan_to_num(moments.correlation())
    gram = correlation[:-1, :-1]
    target = correlation[:-1, -1]
    sd = np.where(moments.sd > 0, moments.sd, 1.0)
    fits, solution = [], np.zeros(len(target))
    for penalty, mixture in settings:
        l1 = penalty * mixture / sd[-1]
        l2 = penalty * (1 - mixture) / sd[-1]
        regularised_gram = gram + max(l2, RELATIVE_TOLERANCE) * np.eye(len(target))
        solution = _solve_lasso(regularised_gram, target, l1, solution, non_negative)
        fits.append(LinearFit.through_means(moments, solution * sd[-1] / sd[:-1]))
    return fits
