"""Naive in-memory reference implementations of the models and jobs, sharing no library code."""

import hashlib
import itertools
import math
import re
from datetime import datetime

import numpy as np
import pandas as pd

from tests.support import ParquetTables

MEASUREMENT_COLUMNS = ["temp", "atemp", "humidity", "windspeed"]
CATEGORY_CODES = {
    "season": [1, 2, 3, 4],
    "holiday": [0, 1],
    "workingday": [0, 1],
    "weather": [1, 2, 3, 4],
}
INDICATOR_CODES = {
    "season_Summer": [2],
    "season_Fall": [3],
    "season_Winter": [4],
    "holiday_Yes": [1],
    "workingday_Yes": [1],
    "weather_Mist": [2],
    "weather_Rain": [3, 4],
}
FEATURE_COLUMNS = [*MEASUREMENT_COLUMNS, "hour", *INDICATOR_CODES]
TERMS = ["intercept", *FEATURE_COLUMNS]
CSV_COLUMNS = [
    "datetime",
    *CATEGORY_CODES,
    *MEASUREMENT_COLUMNS,
    "casual",
    "registered",
    "count",
]


def with_features(df: pd.DataFrame) -> pd.DataFrame:
    df = df.assign(hour=pd.to_datetime(df["datetime"]).dt.hour)
    df[MEASUREMENT_COLUMNS] = df[MEASUREMENT_COLUMNS].where(
        np.isfinite(df[MEASUREMENT_COLUMNS].astype(float))
    )
    for name, codes in INDICATOR_CODES.items():
        source = name.split("_")[0]
        df[name] = (
            df[source]
            .isin(codes)
            .astype(float)
            .where(df[source].isin(CATEGORY_CODES[source]))
        )
    return df


def prepare_training_rows(df: pd.DataFrame, log_scale: bool = True) -> pd.DataFrame:
    df = with_features(df).dropna(subset=FEATURE_COLUMNS)
    df = df[df["count"] > 0] if log_scale else df[df["count"] >= 0]
    return df.assign(y=np.log(df["count"]) if log_scale else df["count"].astype(float))


def to_xy(df: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return df[FEATURE_COLUMNS].to_numpy(float), df["y"].to_numpy()


def assign_folds(row_ids, folds: int) -> np.ndarray:
    digests = [hashlib.md5(f"42:0:{row_id}".encode()).hexdigest() for row_id in row_ids]
    return np.array([int(digest[:8], 16) % folds for digest in digests])


def _build_design_matrix(x: np.ndarray) -> tuple[np.ndarray, list[int]]:
    design = np.column_stack([np.ones(len(x)), x])
    basis_cols = []
    for j in range(design.shape[1]):
        if np.linalg.matrix_rank(design[:, [*basis_cols, j]]) > len(basis_cols):
            basis_cols.append(j)
    return design[:, basis_cols], basis_cols


def _expand_to_all_terms(
    values: np.ndarray, basis_cols: list[int], x: np.ndarray
) -> np.ndarray:
    expanded = np.full(x.shape[1] + 1, np.nan)
    expanded[basis_cols] = values
    return expanded


def least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the OLS intercept and slopes, with NaN for linearly dependent features."""
    design, basis_cols = _build_design_matrix(x)
    return _expand_to_all_terms(np.linalg.lstsq(design, y)[0], basis_cols, x)


def poisson(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    design, basis_cols = _build_design_matrix(x)
    coefficients = np.linalg.lstsq(design, np.log(y + 1))[0]
    for _ in range(60):
        rate = np.exp(design @ coefficients)
        coefficients += np.linalg.solve(design.T * rate @ design, design.T @ (y - rate))
    return _expand_to_all_terms(coefficients, basis_cols, x)


def predict(coefficients: np.ndarray, x: np.ndarray) -> np.ndarray:
    return coefficients[0] + (x * np.nan_to_num(coefficients[1:])).sum(axis=1)


def standard_errors(x: np.ndarray, y: np.ndarray, fit) -> np.ndarray:
    design, basis_cols = _build_design_matrix(x)
    eta = predict(fit(x, y), x)
    weights = (
        np.exp(eta)
        if fit is poisson
        else (len(y) - len(basis_cols)) / np.sum((y - eta) ** 2)
    )
    return _expand_to_all_terms(
        np.sqrt(np.diag(np.linalg.inv(design.T * weights @ design))), basis_cols, x
    )


def fit_elastic_nets(
    x, y, param_grid, non_negative: bool = False, n_iter: int = 4000
) -> np.ndarray:
    """Fit coefficients for each (penalty, mixture) by accelerated proximal gradient descent."""
    penalty, mixture = np.array(param_grid).T
    scale = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), np.inf)
    z = (x - x.mean(axis=0)) / scale
    gram = z.T @ z / len(y)
    zty = (z.T @ (y - y.mean()) / len(y))[:, None]
    l1 = penalty * mixture
    l2 = penalty * (1 - mixture) / y.std()
    step = 1 / (np.linalg.eigvalsh(gram)[-1] + l2)
    beta = lookahead = np.zeros((x.shape[1], len(param_grid)))
    k = np.zeros(len(param_grid))
    for _ in range(n_iter):
        updated = lookahead - step * (gram @ lookahead + l2 * lookahead - zty)
        next_beta = updated - np.clip(
            updated, -np.inf if non_negative else -step * l1, step * l1
        )
        k = np.where(
            ((lookahead - next_beta) * (next_beta - beta)).sum(axis=0) > 0, 0, k + 1
        )
        beta, lookahead = next_beta, next_beta + k / (k + 3) * (next_beta - beta)
    slopes = beta.T / scale
    return np.column_stack([y.mean() - slopes @ x.mean(axis=0), slopes])


def make_elastic_net_fitter(penalty: float, mixture: float):
    return lambda x, y: fit_elastic_nets(x, y, [(penalty, mixture)])[0]


def build_elastic_net_grid(levels: int) -> dict[tuple[int, int], tuple[float, float]]:
    pairs = itertools.product(range(levels), repeat=2)
    return {
        (i, j): (10 ** (-10 + 10 * i / (levels - 1)), j / (levels - 1))
        for i, j in pairs
    }


def compute_metrics(y, prediction) -> dict:
    y = np.asarray(y)
    prediction = np.asarray(prediction)
    is_rsq_defined = np.ptp(y) > 0 and np.ptp(prediction) > 0
    return {
        "n": len(y),
        "rmse": float(np.sqrt(np.mean((y - prediction) ** 2))),
        "mae": float(np.mean(np.abs(y - prediction))),
        "rsq": float(np.corrcoef(y, prediction)[0, 1] ** 2) if is_rsq_defined else None,
    }


def predict_out_of_fold(df: pd.DataFrame, fit, folds: int = 5) -> pd.DataFrame:
    """Return each row with its ``fold`` and out-of-fold prediction, per fitted ``candidate``."""
    df = df.assign(fold=assign_folds(df["row_id"], folds))
    parts = []
    for fold, holdout in df.groupby("fold"):
        fits, x = np.atleast_2d(fit(*to_xy(df[df["fold"] != fold]))), to_xy(holdout)[0]
        parts += [
            holdout.assign(candidate=i, prediction=predict(b, x))
            for i, b in enumerate(fits)
        ]
    return pd.concat(parts)


def score_elastic_nets(df: pd.DataFrame, levels: int, folds: int) -> pd.DataFrame:
    param_grid = list(build_elastic_net_grid(levels).values())
    predictions = predict_out_of_fold(
        df, lambda x, y: fit_elastic_nets(x, y, param_grid), folds
    )
    return pd.DataFrame(
        {
            "penalty_level": candidate // levels,
            "mixture_level": candidate % levels,
            "fold": fold,
        }
        | compute_metrics(group["y"], group["prediction"])
        for (candidate, fold), group in predictions.groupby(["candidate", "fold"])
    )


def format_datetimes(df: pd.DataFrame) -> pd.Series:
    return pd.to_datetime(df["datetime"]).dt.strftime("%Y-%m-%d %H:%M:%S")


def forecast(train: pd.DataFrame, test: pd.DataFrame, method: str) -> pd.DataFrame:
    """Compute the expected forecast for a deterministic method."""
    df = prepare_training_rows(
        train, log_scale=method not in ("least_squares", "poisson")
    )
    fit = {"poisson": poisson, "ridge": make_elastic_net_fitter(1e-10, 0)}.get(
        method, least_squares
    )
    if method == "elastic_net_tuned":
        mean_rmse = (
            score_elastic_nets(df, 10, 20)
            .groupby(["penalty_level", "mixture_level"])["rmse"]
            .mean()
        )
        fit = make_elastic_net_fitter(*build_elastic_net_grid(10)[mean_rmse.idxmin()])
    eta = predict(fit(*to_xy(df)), with_features(test)[FEATURE_COLUMNS].to_numpy(float))
    count = np.maximum(eta, 0) if method == "least_squares" else np.exp(eta)
    return pd.DataFrame(
        {
            "row_id": test.get("row_id"),
            "datetime": format_datetimes(test),
            "count": count,
        }
    )


def assert_follows_daily_pattern(
    forecasts: pd.DataFrame, tables: ParquetTables
) -> None:
    """Assert that tree-based forecasts are complete, consistent and track the hourly means."""
    test = with_features(tables["rentals_test"]).merge(
        forecasts[["row_id", "count"]], validate="1:1"
    )
    assert len(test) == len(forecasts) == len(tables["rentals_test"])
    assert test["count"].isna().equals(test[FEATURE_COLUMNS].isna().any(axis=1))
    assert (test.groupby(FEATURE_COLUMNS)["count"].nunique() == 1).all()
    baseline = (
        prepare_training_rows(tables["rentals_train"])
        .groupby(["hour", "workingday"])["y"]
        .mean()
    )
    scored = test.dropna(subset="count").merge(baseline.reset_index())
    assert np.corrcoef(np.log(scored["count"]), scored["y"])[0, 1] >= 0.8


def clean_fields(line: str) -> list[str | None]:
    fields = [field.strip(" ") for field in line.split(",")]
    fields = [f[1:-1] if len(f) > 1 and f[0] == f[-1] == '"' else f for f in fields]
    return [None if field in ("", "NA") else field for field in fields]


def parse_field(name: str, text: str):
    """Parse a CSV field, returning None if it is malformed."""
    if name == "datetime":
        try:
            timestamp = datetime.fromisoformat(text)
        except ValueError:
            return None
        return timestamp if timestamp.isoformat(" ", "seconds") == text else None
    if name in MEASUREMENT_COLUMNS:
        is_decimal = re.fullmatch(r"-?\d+(\.\d+)?", text, re.ASCII) and math.isfinite(
            float(text)
        )
        return float(text) if is_decimal else None
    limit = 2**31 if name in CATEGORY_CODES else 2**63
    is_valid_int = (
        re.fullmatch(r"-?\d+", text, re.ASCII) and -limit <= int(text) < limit
    )
    return int(text) if is_valid_int else None


def parse_uploads(tables: ParquetTables) -> tuple[list[dict], list[dict]]:
    """Parse all uploads and return the valid and rejected lines."""
    valid, rejected = [], []
    for upload in tables.arrow("uploads").to_pylist():
        for line_no, line in enumerate(re.split("\r?\n", upload["body"] or ""), 1):
            if line_no == 1 or not line:
                continue
            fields = clean_fields(line)
            parsed = {
                n: parse_field(n, text)
                for n, text in zip(CSV_COLUMNS, fields)
                if text is not None
            }
            invalid = [name for name, value in parsed.items() if value is None]
            key = {"file_id": upload["file_id"], "line_no": line_no}
            if len(fields) != (12 if upload["file_kind"] == "train" else 9):
                rejected.append(
                    key | {"line": line, "reason": "field_count", "bad_column": None}
                )
            elif invalid:
                rejected.append(
                    key
                    | {"line": line, "reason": "bad_value", "bad_column": invalid[0]}
                )
            else:
                valid.append(
                    key
                    | {"file_kind": upload["file_kind"]}
                    | dict.fromkeys(CSV_COLUMNS)
                    | parsed
                )
    return valid, rejected


def get_latest_per_key(df: pd.DataFrame) -> pd.DataFrame:
    sorted_df = df.dropna(subset=["station_id", "datetime"]).sort_values(
        ["received_at", "row_id"]
    )
    return sorted_df.drop_duplicates(["station_id", "datetime"], keep="last")


def sse(y: np.ndarray) -> float:
    return float(np.sum((y - y.mean()) ** 2))


def fit_tree(
    x, y, depth: int, min_n: int, min_leaf: int, ccp_alpha: float = 0.0, node: int = 1
) -> dict:
    """Fit a pruned tree by exhaustive search as {node id: (feature, threshold, n, mean, sse)}."""
    leaf = {node: (None, None, len(y), float(y.mean()), sse(y))}
    best_split = None
    best_sse = sse(y) * (1 - 1e-10) - 1e-20
    for j in range(x.shape[1]) if depth and len(y) >= min_n else ():
        for low, high in itertools.pairwise(np.unique(x[:, j])):
            left = x[:, j] <= low
            if min_leaf <= left.sum() <= len(y) - min_leaf:
                if (error := sse(y[left]) + sse(y[~left])) < best_sse:
                    best_split = (j, float(low + high) / 2, left)
                    best_sse = error - 1e-10 * sse(y)
    if best_split is None:
        return leaf
    j, threshold, left = best_split
    nodes = {node: (j, threshold, *leaf[node][2:])}
    for child, mask in ((2 * node, left), (2 * node + 1, ~left)):
        nodes |= fit_tree(
            x[mask], y[mask], depth - 1, min_n, min_leaf, ccp_alpha, child
        )
    cost = sum(
        error + ccp_alpha for feature, *_, error in nodes.values() if feature is None
    )
    return nodes if cost < sse(y) + ccp_alpha else leaf
