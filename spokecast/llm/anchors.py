"""Sliding-window byte hashes and anchors. Identical windows always have the same anchor.

A window's *anchor* is the minimum hash of its shorter substrings (winnowing; Schleimer, Wilkerson
and Aiken 2003). Adjacent windows usually share an anchor, so a text has few distinct anchors.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from spokecast.llm.batches import (
    split_batches,
    run_start_mask,
    flatten_bytes,
    mix64,
    concat_ranges,
)

ANCHOR_LENGTH_RATIO = 0.4
WINDOWS_PER_CHUNK = 2**15


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash for every full sliding window of ``length`` bytes."""
    return _apply_in_chunks(
        data, length, lambda chunk: _compute_window_hashes(chunk, length)
    )


def window_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and a mask of windows whose last k-gram hashes to the anchor."""
    kgram_length = max(1, int(length * ANCHOR_LENGTH_RATIO))
    hashes = window_hashes(data, kgram_length)
    num_kgrams = length - kgram_length + 1
    anchors = _apply_in_chunks(
        hashes,
        num_kgrams,
        lambda chunk: _widen_by_doubling(chunk, 1, num_kgrams, np.minimum),
    )
    return anchors, hashes[num_kgrams - 1 :] == anchors


def anchor_runs(
    batches: Iterator[pa.RecordBatch], length: int, longest: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``(doc_id, start, windows, anchor, uses)`` for each run of windows sharing an anchor.

    Runs are split at multiples of ``longest``. ``uses`` exceeds 1 if the anchor recurs within the
    run, which is a necessary condition for the run to contain duplicate windows.
    """
    for batch in split_batches(batches, 2**20):
        data, offsets = flatten_bytes(batch["text"])
        anchors, ends_with_anchor = window_anchors(data, length)
        window_counts = np.maximum(np.diff(offsets) - length + 1, 0)
        segment_counts = window_counts // longest + 1
        split_points = np.repeat(
            offsets[:-1], segment_counts
        ) + longest * concat_ranges(0 * segment_counts, segment_counts)
        split_points = np.append(split_points, offsets[:-1] + window_counts)
        is_run_start = run_start_mask(anchors)
        is_run_start[split_points[split_points < len(is_run_start)]] = True

        run_offsets = np.append(np.flatnonzero(is_run_start), len(is_run_start))
        doc_idx = np.searchsorted(offsets, run_offsets[:-1], "right") - 1
        start = run_offsets[:-1] - offsets[doc_idx]
        runs = {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": start.astype(np.int32),
            "windows": np.diff(run_offsets).astype(np.int32),
            "anchor": anchors[run_offsets[:-1]].view(np.int64),
            "uses": 1
            + np.diff(
                np.searchsorted(
                    np.flatnonzero(ends_with_anchor & ~is_run_start), run_offsets
                )
            ),
        }
        yield pa.record_batch(runs).filter(start < window_counts[doc_idx])


def _compute_window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    prefix_length = min(length, 8)
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray(
        len(data) - prefix_length + 1, "<u8", padded, strides=1
    ) << np.uint64(64 - 8 * prefix_length)
    return mix64(
        _widen_by_doubling(
            mix64(words), prefix_length, length, lambda left, right: mix64(left) + right
        )
    )


def _widen_by_doubling(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Combine sliding-window aggregates of size ``width`` into ones of size ``target_width``."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _apply_in_chunks(
    values: np.ndarray, length: int, window_fn: Callable
) -> np.ndarray:
    """Apply a sliding-window function to overlapping chunks that fit in the CPU cache."""
    result = np.empty(max(len(values) - length + 1, 0), np.uint64)
    for start in range(0, len(result), WINDOWS_PER_CHUNK):
        result[start : start + WINDOWS_PER_CHUNK] = window_fn(
            values[start : start + WINDOWS_PER_CHUNK + length - 1]
        )
    return result
