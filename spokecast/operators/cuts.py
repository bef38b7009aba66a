"""Exact branch-and-bound split finding for tree nodes that are too large for one task.

Each feature's range is divided into *intervals*, and each unresolved interval into narrow histogram
cells. The cell aggregates give the gain of every split between two cells, and an upper bound for
any split inside one. A cell whose bound reaches the best gain becomes an unresolved interval in the
next pass. Once none remain, the best split matches an exhaustive search over all thresholds.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spokecast.operators.arrays import gather
from spokecast.operators.packs import Bundle
from spokecast.operators.subtrees import (
    LEAF_FEATURE,
    TIE_TOLERANCE_FACTOR,
    Limits,
    min_split_gain,
)

CELLS_PER_INTERVAL = 256

# An interval runs from `low` to the next interval. Its `half_span` is 0 unless it is unresolved.
INTERVAL_DTYPE = np.dtype(
    [("node", "i8"), ("feature", "i8"), ("low", "f8"), ("half_span", "f8")]
)

# `total` sums all weighted deviations from a centre, and `rise` only the positive ones.
# Rows with equal values are never split, so their deviations may be netted before computing `rise`.
KEYS = ["node", "feature", "cell"]
CELL_AGGREGATIONS = dict.fromkeys(["rows", "n", "total", "rise", "squares"], "sum")
CELL_AGGREGATIONS |= {"low": "min", "high": "max", "half_span": "max", "width": "max"}
CELL_COLUMNS = ", ".join(
    [
        *(f"{key} long" for key in KEYS),
        *(f"{name} double" for name in CELL_AGGREGATIONS),
    ]
)
CUT_COLUMNS = (
    "node long, feature long, threshold double, n double, mean double, sse double,"
    " child_rows array<double>, child_means array<double>, doubts binary"
)

# Maps (node, number of features) to the node's (centre, limits, feature ranks).
SplitRules = Callable[[int, int], tuple[float, Limits, np.ndarray]]


def make_intervals(
    node: int, features: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Build one node's intervals, each unresolved between its low and high bounds."""
    columns = np.full(len(features), node), features, lows, highs / 2 - lows / 2
    return np.asarray(np.rec.fromarrays(columns, dtype=INTERVAL_DTYPE))


def cell_counts(intervals: np.ndarray) -> np.ndarray:
    """Return the number of histogram cells in each interval."""
    return np.where(intervals["half_span"] > 0, CELLS_PER_INTERVAL + 1, 1)


def _to_complex(real: np.ndarray | float, imaginary: np.ndarray) -> np.ndarray:
    result = np.empty(len(imaginary), complex)
    result.real, result.imag = real, imaginary
    return result


class Histogram:
    """Per-cell aggregates over a set of intervals. A task adds all its rows before emitting any."""

    def __init__(self, intervals: np.ndarray, width: int):
        order = np.lexsort([intervals[name] for name in ("low", "feature", "node")])
        self.stretches = intervals[order]
        counts = cell_counts(intervals[order])
        self.lows = self.stretches["low"].copy()
        self.starts = counts.cumsum() - counts
        self.half_spans = np.where(counts > 1, self.stretches["half_span"], np.inf)

        # Active nodes are indexed from 0. Other nodes, and features without an interval, get -1.
        active_nodes, node_indices = np.unique(
            self.stretches["node"], return_inverse=True
        )
        self.numbers = np.full(active_nodes[-1] + 2, -1)
        self.numbers[active_nodes] = np.arange(len(active_nodes))
        pair_ids = self.stretches["feature"] * len(active_nodes) + node_indices
        pair_ids, offsets, sizes = np.unique(
            pair_ids, return_index=True, return_counts=True
        )
        self.first, self.last = np.full((2, width, len(active_nodes)), -1)
        self.first.flat[pair_ids], self.last.flat[pair_ids] = (
            offsets,
            offsets + sizes - 1,
        )

        # Complex numbers accumulate two sums in one operation: (rows, n) and (total, squares).
        self.sizes, self.totals = np.zeros((2, counts.sum()), complex)
        self.rises = np.zeros(counts.sum())
        self.low, self.high = self.rises + np.inf, self.rises - np.inf

    def add(
        self,
        nodes: np.ndarray,
        x: np.ndarray,
        deviations: np.ndarray,
        weights: np.ndarray,
        bundles: Sequence[Bundle] = (),
        row_indices: np.ndarray | None = None,
    ) -> None:
        """Add the weighted rows of ``x``, or only ``row_indices``, to the cells of their nodes.

        Rows are pre-aggregated when many share a node and a code in one of the ``bundles``.
        """
        node_indices = self.numbers.take(nodes, mode="clip")
        if not len(active_rows := np.flatnonzero(node_indices >= 0)):
            return
        node_indices, weights, deviations = (
            gather(values, active_rows)
            for values in (node_indices, weights, deviations)
        )
        active_rows, total = (
            active_rows if row_indices is None else gather(row_indices, active_rows)
        ), weights * deviations
        sums = _to_complex(1, weights), _to_complex(total, total * deviations)
        node_range = slice(node_indices.min(), node_indices.max() + 1)
        pending_features = set(
            np.flatnonzero((self.first[:, node_range] >= 0).any(axis=1)).tolist()
        )
        for features, values, codes in bundles:
            bundled_features = pending_features.intersection(features)
            num_codes = values.shape[1]
            if 2 * num_codes * (node_range.stop - node_range.start) > len(
                bundled_features
            ) * len(active_rows):
                continue
            pair_ids = (node_indices - node_range.start) * num_codes + gather(
                codes, active_rows
            )
            pair_sums = np.zeros(
                (2, num_codes * (node_range.stop - node_range.start)), complex
            )
            for acc, increments in zip(pair_sums, sums):
                np.add.at(acc, pair_ids, increments)
            pair_ids = np.flatnonzero(pair_sums[0].real > 0)
            (node_offsets, pair_codes), pair_sums = np.divmod(
                pair_ids, num_codes
            ), pair_sums.take(pair_ids, axis=1)
            for j in bundled_features:
                self._count(
                    j,
                    node_range,
                    node_offsets + node_range.start,
                    values[features.index(j), pair_codes],
                    *pair_sums,
                )
            pending_features -= bundled_features
        for j in pending_features:
            self._count(
                j, node_range, node_indices, gather(x[:, j], active_rows), *sums
            )

    def _count(self, feature: int, node_range: slice, *columns: np.ndarray) -> None:
        """Update one feature's cells. The first column holds node indices within ``node_range``."""
        if (self.first[feature, node_range] < 0).any():
            active_rows = np.flatnonzero(gather(self.first[feature], columns[0]) >= 0)
            columns = tuple(gather(column, active_rows) for column in columns)
        node_indices, values, sizes, totals = columns
        max_offset = int(
            (self.last[feature, node_range] - self.first[feature, node_range]).max()
        )
        cells = self._cells(feature, node_indices, values, max_offset.bit_length())
        np.add.at(self.sizes, cells, sizes)
        np.add.at(self.totals, cells, totals)
        np.add.at(self.rises, cells, np.maximum(totals.real, 0))
        np.minimum.at(self.low, cells, values)
        np.maximum.at(self.high, cells, values)

    def _cells(
        self,
        feature: int,
        node_indices: np.ndarray,
        values: np.ndarray,
        search_steps: int,
    ) -> np.ndarray:
        interval_idx = gather(self.first[feature], node_indices)
        for power in reversed(range(search_steps)):
            probe_idx = np.minimum(
                interval_idx + 2**power, gather(self.last[feature], node_indices)
            )
            interval_idx += (probe_idx - interval_idx) * (
                gather(self.lows, probe_idx) <= values
            )
        fraction = (values * 0.5 - gather(self.lows, interval_idx) * 0.5) / gather(
            self.half_spans, interval_idx
        )
        return gather(self.starts, interval_idx) + (
            fraction * CELLS_PER_INTERVAL
        ).astype(int)

    def filled(self) -> pa.RecordBatch:
        """Return the non-empty cells as a batch with the ``CELL_COLUMNS`` schema."""
        cells = np.flatnonzero(self.sizes)
        intervals = self.stretches[self.starts.searchsorted(cells, "right") - 1]
        sums = (
            self.sizes.real,
            self.sizes.imag,
            self.totals.real,
            self.rises,
            self.totals.imag,
        )
        measures = (values[cells] for values in (*sums, self.low, self.high))
        width = np.full(len(cells), float(len(self.first)))
        columns = [
            intervals["node"],
            intervals["feature"],
            cells,
            *measures,
            intervals["half_span"],
            width,
        ]
        return pa.record_batch(columns, [*KEYS, *CELL_AGGREGATIONS])


def best_cuts(cells: DataFrame, rules: SplitRules) -> DataFrame:
    """Return each node's best split, with the ``CUT_COLUMNS`` schema.

    ``doubts`` holds the serialized intervals for the next pass. The split is final once it is null.
    """
    merged = cells.groupBy(*KEYS).agg(
        *(expr(f"{agg}({name}) AS {name}") for name, agg in CELL_AGGREGATIONS.items())
    )
    return merged.groupBy("node").applyInArrow(
        lambda node_cells: _best_cut(node_cells, rules), CUT_COLUMNS
    )


def _best_cut(table: pa.Table, rules: SplitRules) -> pa.Table:
    cells = table.to_pandas().sort_values(["feature", "cell"], ignore_index=True)
    node = int(cells["node"][0])
    feature = cells["feature"].to_numpy()
    centre, limits, ranks = rules(node, int(cells["width"][0]))
    left = cells.groupby("feature")[["rows", "n", "total", "squares"]].cumsum()
    num_rows, n, total, sum_squares = left.iloc[-1]
    mean_offset = total / n
    sse = max(sum_squares - total * total / n, 0.0)

    def compute_gain(n_left: np.ndarray, left_residual: np.ndarray) -> np.ndarray:
        return np.asarray(left_residual**2 / np.maximum(n_left * (n - n_left), 1))

    left_residual = left["total"] - left["n"] * mean_offset
    gains = (
        compute_gain(left["n"], left_residual)
        * left["n"].between(limits.min_leaf, n - limits.min_leaf).values
    )

    # Within a cell, the change in the left residual sum is bounded by the cell's deviations.
    start_residual = left_residual - cells["total"] + cells["n"] * mean_offset
    extremes = abs(start_residual + cells["rise"]), abs(
        start_residual + cells["total"] - cells["rise"]
    )
    max_residual = np.maximum(*extremes) + cells["n"] * abs(mean_offset)
    min_n_left = np.maximum(left["n"] - cells["n"] + 1, limits.min_leaf)
    max_n_left = np.minimum(left["n"] - 1, n - limits.min_leaf)
    splittable = (
        (cells["half_span"] > 0)
        & (cells["low"] < cells["high"])
        & (min_n_left <= max_n_left)
    )
    gain_bounds = (
        np.maximum(
            compute_gain(min_n_left, max_residual),
            compute_gain(max_n_left, max_residual),
        )
        * splittable.values
    )

    min_gain = (
        min_split_gain(n, sse) if limits.allow(n, centre + mean_offset, sse) else np.inf
    )
    tied, unresolved = (
        (g >= gains.max() / TIE_TOLERANCE_FACTOR) & (g > min_gain)
        for g in (gains, gain_bounds)
    )
    split = {
        "feature": LEAF_FEATURE,
        "threshold": 0.0,
        "child_rows": [0.0] * 2,
        "child_means": [0.0] * 2,
    }
    if tied.any():
        best_idx = min(np.flatnonzero(tied), key=lambda idx: ranks[feature[idx]])
        low = cells["high"][best_idx]
        high = cells["low"][best_idx + 1]
        left_stats = left.iloc[best_idx]
        split = {
            "feature": feature[best_idx],
            "threshold": (low + high) / 2 if (low + high) / 2 < high else low,
            "child_rows": [left_stats["rows"], num_rows - left_stats["rows"]],
            "child_means": centre
            + mean_offset
            + left_residual[best_idx]
            / np.array([left_stats["n"], left_stats["n"] - n]),
        }
    next_intervals = (
        _refine_intervals(cells, tied, unresolved).tobytes()
        if unresolved.any()
        else None
    )
    row = {"node": node, "n": n, "mean": centre + mean_offset, "sse": sse} | split
    return pa.Table.from_pylist([row]).append_column(
        "doubts", pa.array([next_intervals], pa.binary())
    )


def _refine_intervals(
    cells: pd.DataFrame, tied: np.ndarray, unresolved: np.ndarray
) -> np.ndarray:
    """Make each unresolved cell an interval, and merge the rest while keeping the best splits."""
    node, feature, low, high = (
        cells[name].to_numpy() for name in ("node", "feature", "low", "high")
    )
    is_start = (
        (np.diff(feature, prepend=-1) != 0) | unresolved | np.roll(unresolved | tied, 1)
    )
    is_start &= np.isin(feature, feature[unresolved | tied])
    return make_intervals(node[0], feature, low, np.where(unresolved, high, low))[
        is_start
    ]
