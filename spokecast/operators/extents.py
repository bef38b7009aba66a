"""Summary statistics per training set, for choosing bins without leaking the held-out fold."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, var_pop
from pyspark.sql.pandas.types import from_arrow_schema

from spokecast.operators.packs import Bundle, Pack, deserialize_packs

KEYS = ["fold", "position", "sign", "scale"]
OCTAVE_SCHEMA = pa.schema(
    dict.fromkeys([*KEYS, "n"], pa.int64())
    | dict.fromkeys(["low", "high", "mean", "sse"], pa.float64())
)


class Extent(NamedTuple):
    """A training set's row count, outcome sum of squared errors, and per-column statistics.

    Each array has one entry per feature, followed by one for the outcome. The minimum and maximum
    are exact. The median and interquartile range are approximate.
    """

    rows: int
    sse: float
    low: np.ndarray
    high: np.ndarray
    median: np.ndarray
    quartile_range: np.ndarray


def _five_number_summary(buckets: pd.DataFrame) -> np.ndarray:
    buckets = buckets.sort_values("low")
    ranks = np.append(0, buckets["n"].cumsum()).repeat(2)[1:-1]
    return np.interp(
        np.linspace(0, ranks[-1], 5), ranks, buckets[["low", "high"]].to_numpy().ravel()
    )


def _squared_error(buckets: pd.DataFrame) -> float:
    overall_mean = np.average(buckets["mean"], weights=buckets["n"])
    return float(
        buckets["n"] @ (buckets["variance"] + (buckets["mean"] - overall_mean) ** 2)
    )


def training_extents(df: DataFrame, holdouts: Sequence[int]) -> dict[int, Extent]:
    """Compute the extent of the ``design`` rows outside each held-out fold, skipping empty sets.

    A single pass buckets values by sign and quarter octave (four buckets per power of two). The
    number of buckets is bounded for doubles and, unlike a quantile sketch, the counts do not
    depend on row order.
    """
    per_fold = (
        df.selectExpr("fold", "posexplode(array_append(x, y)) AS (position, value)")
        .withColumn("sign", expr("int(signum(value))"))
        .withColumn("scale", expr("coalesce(floor(4 * log2(abs(value))), 0)"))
        .groupBy(*KEYS)
        .agg(
            count("*").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
        )
    )
    return _build_extents(per_fold, holdouts)


def packed_extents(packs: DataFrame, holdouts: Sequence[int]) -> dict[int, Extent]:
    """Compute ``training_extents`` from stored packs, handling each pack's distinct values once."""

    def summarize_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_quarter_octaves(pack) for _, pack in deserialize_packs(batches))

    n = col("n")
    mean = col("mean")
    bucket_window = Window.partitionBy(*KEYS)
    per_fold = (
        packs.mapInArrow(summarize_packs, from_arrow_schema(OCTAVE_SCHEMA))
        .withColumn(
            "gap",
            mean - F.sum(n * mean).over(bucket_window) / F.sum(n).over(bucket_window),
        )
        .groupBy(*KEYS)
        .agg(
            F.sum(n).alias("n"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            expr("sum(n * mean) / sum(n) AS mean"),
            expr("sum(sse + n * gap * gap) / sum(n) AS variance"),
        )
    )
    return _build_extents(per_fold, holdouts)


def _value_counts(
    pack: Pack,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(position, folds, values, counts)`` per column, counting rows by fold and value."""
    codes, outcomes = pd.factorize(pack.columns["y"].to_numpy())
    outcome_bundle = Bundle(
        [sum(len(bundle.features) for bundle in pack.bundles)], outcomes[None], codes
    )
    fold_codes, folds = pd.factorize(pack.columns["fold"].to_numpy())
    for features, values, codes in (*pack.bundles, outcome_bundle):
        counts = np.bincount(fold_codes * values.shape[1] + codes)
        pair_ids = np.flatnonzero(counts)
        fold_indices, value_indices = np.divmod(pair_ids, values.shape[1])
        for position, column_values in zip(features, values):
            yield position, folds[fold_indices].astype(int), column_values[
                value_indices
            ], counts[pair_ids]


def _quarter_octaves(pack: Pack) -> pa.RecordBatch:
    """Aggregate one pack into quarter-octave buckets, returned as an ``OCTAVE_SCHEMA`` batch."""
    column_stats = []
    for position, fold, value, n in _value_counts(pack):
        sign = np.sign(value).astype(int)
        scale = np.floor(4 * np.log2(np.where(sign, abs(value), 1))).astype(int)
        bucket, keys = pd.factorize((3 * fold + sign) * 2**14 + scale)
        member_idx = np.empty(len(keys), int)
        member_idx[bucket] = np.arange(len(bucket))
        low = value[member_idx]
        high = value[member_idx]
        row_counts = np.bincount(bucket, n).astype(int)
        np.minimum.at(low, bucket, value)
        np.maximum.at(high, bucket, value)
        with np.errstate(over="ignore"):
            mean = np.bincount(bucket, n * value) / row_counts
            sse = np.bincount(bucket, n * (value - mean[bucket]) ** 2)
        key_columns = (
            fold[member_idx],
            np.full(len(keys), position),
            sign[member_idx],
            scale[member_idx],
        )
        column_stats.append((*key_columns, row_counts, low, high, mean, sse))
    return pa.record_batch(list(map(np.concatenate, zip(*column_stats))), OCTAVE_SCHEMA)


def _build_extents(buckets: DataFrame, holdouts: Sequence[int]) -> dict[int, Extent]:
    per_fold = buckets.toArrow().to_pandas()
    extents = {}
    for holdout in holdouts:
        train_buckets = per_fold[per_fold["fold"] != holdout]
        if train_buckets.empty:
            continue
        aggregations = {"n": "sum", "low": "min", "high": "max"}
        columns = (
            train_buckets.groupby(["position", "sign", "scale"])
            .agg(aggregations)
            .groupby("position")
        )
        low, q1, median, q3, high = np.transpose(
            [_five_number_summary(c) for _, c in columns]
        )
        outcome_buckets = train_buckets[train_buckets["position"] == len(low) - 1]
        num_rows = int(outcome_buckets["n"].sum())
        sse = _squared_error(outcome_buckets)
        extents[holdout] = Extent(num_rows, sse, low, high, median, q3 - q1)
    return extents
