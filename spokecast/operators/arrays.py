"""Conversions between Arrow batches and NumPy, for code that runs on executors."""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Poisson(1) CDF: the probability that a large bootstrap samples a given row at most k times.
POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length arrays as matrix rows, skipping null arrays. Null elements become NaN."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors) - vectors.null_count, -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def predict_non_null(
    vectors: pa.Array | pa.ChunkedArray, predict: Callable[[np.ndarray], np.ndarray]
) -> pa.Array:
    """Return one prediction per feature vector, or null where the vector is null."""
    null_mask = vectors.is_null().to_numpy(zero_copy_only=False)
    predictions = np.zeros(len(vectors))
    if not null_mask.all():
        predictions[~null_mask] = predict(to_matrix(vectors))
    return pa.array(predictions, mask=null_mask)


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values.ravel()[indices]``, twice as fast, assuming the indices are in bounds."""
    return values.take(indices, mode="wrap")


def positions_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct integer label and the positions at which it occurs."""
    order = np.argsort(labels, kind="stable")
    for positions in np.split(order, np.flatnonzero(np.diff(labels[order])) + 1):
        if len(positions):
            yield int(labels[positions[0]]), positions


def splitmix64(seeds: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with one SplitMix64 step."""
    state = seeds + np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return state ^ (state >> np.uint64(31))


def bootstrap_counts(hashes: np.ndarray) -> np.ndarray:
    """Derive each row's Poisson bootstrap count from its uniform unsigned 64-bit hash."""
    uniforms, tail_start = hashes / 2.0**64, 4
    # A few comparisons resolve nearly every row and are cheaper than a binary search.
    counts = sum(
        (uniforms > bound).view(np.int8) for bound in POISSON_CDF[:tail_start]
    ).astype(int)
    in_tail = counts == tail_start
    counts[in_tail] = np.searchsorted(POISSON_CDF, uniforms[in_tail])
    return counts


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Merge consecutive batches into tables of at least ``min_rows``; the last may be smaller."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _key_runs(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    key_changed = np.zeros(batch.num_rows - 1, dtype=bool)
    for key in keys:
        codes = batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
        key_changed |= codes[1:] != codes[:-1]
    bounds = [0, *(np.flatnonzero(key_changed) + 1).tolist(), batch.num_rows]
    for start, stop in itertools.pairwise(bounds):
        yield tuple(batch[key][start].as_py() for key in keys), batch[start:stop]


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Stream the groups of a partition sorted by ``keys``, with one batch in memory at a time."""
    runs = (run for batch in batches for run in _key_runs(batch, keys))
    for key, group in itertools.groupby(runs, key=lambda run: run[0]):
        yield key, (batch_slice for _, batch_slice in group)
