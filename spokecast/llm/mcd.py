"""Minimum covariance determinant (MCD) estimation for a single block of vectors.

Uses FastMCD (Rousseeuw and Van Driessen 1999). Every scatter matrix is regularized along its
diagonal (Boudt et al. 2020), because most texts have identical values for statistics such as the
symbol ratio, which would make the unregularized determinant zero.
"""

from statistics import NormalDist

import numpy as np

NUM_STARTS = 16
NUM_BEST_CANDIDATES = 3
REWEIGHTING_LEVEL = 0.975


def chi_square_quantile(level: float, dof: int) -> float:
    """Return the chi-square quantile using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dof)
    return dof * NormalDist(1 - variance, variance**0.5).inv_cdf(level) ** 3


def squared_distances(
    points: np.ndarray, mean: np.ndarray, scatter: np.ndarray
) -> np.ndarray:
    """Return the squared Mahalanobis distance of each point from ``mean``."""
    deviations = points - mean
    return ((deviations @ np.linalg.inv(scatter)) * deviations).sum(axis=1)


def find_mcd_subset(
    points: np.ndarray, size: int, regularization: np.ndarray
) -> np.ndarray:
    """Return the indices of the ``size`` points with the smallest scatter determinant found."""

    def log_determinant(subset: np.ndarray) -> float:
        return np.linalg.slogdet(_moments(points[subset])[1] + regularization)[1]

    def run_c_step(subset: np.ndarray) -> np.ndarray:
        mean, scatter = _moments(points[subset])
        return np.argpartition(
            squared_distances(points, mean, scatter + regularization), size - 1
        )[:size]

    def run_to_convergence(subset: np.ndarray) -> np.ndarray:
        while (
            log_determinant(next_subset := run_c_step(subset))
            < log_determinant(subset) - 1e-9
        ):
            subset = next_subset
        return subset

    initial_subsets = np.random.default_rng(0).integers(
        len(points), size=(NUM_STARTS, points.shape[1] + 1)
    )
    candidates = sorted(
        (run_c_step(run_c_step(subset)) for subset in initial_subsets),
        key=log_determinant,
    )
    return min(
        map(run_to_convergence, candidates[:NUM_BEST_CANDIDATES]), key=log_determinant
    )


def robust_moments(
    points: np.ndarray, support: float, regularization: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the reweighted mean and scatter. ``support`` is the assumed fraction of inliers."""
    dof = points.shape[1]
    subset = find_mcd_subset(
        points, int(np.ceil(support * len(points))), regularization
    )
    mean, scatter = _moments(points[subset])
    distances = squared_distances(
        points, mean, scatter * _consistency_factor(support, dof) + regularization
    )
    mean, scatter = _moments(
        points[distances <= chi_square_quantile(REWEIGHTING_LEVEL, dof)]
    )
    return mean, scatter * _consistency_factor(REWEIGHTING_LEVEL, dof) + regularization


def _moments(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = points.mean(axis=0)
    return mean, (points - mean).T @ (points - mean) / len(points)


def _consistency_factor(share: float, dof: int) -> float:
    """Return the scatter correction for a normal distribution trimmed to its central ``share``."""
    variance = 2 / (9 * (dof + 2))
    cube_root = (chi_square_quantile(share, dof) / (dof + 2)) ** (1 / 3)
    return share / NormalDist(1 - variance, variance**0.5).cdf(cube_root)
