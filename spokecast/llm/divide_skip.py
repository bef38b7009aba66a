"""T-occurrence search within one tile of shingle sets using DivideSkip (Li, Lu and Lu 2008).

Shingles that occur in exactly the same sets share one inverted list, weighted by the number of
those shingles. Near-duplicates therefore need only a few lists, regardless of their length.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from spokecast.llm.batches import run_start_mask, mix64, offsets_to_parent_indices

# Cost of probing a long list relative to merging it. Higher values mean fewer lists are probed.
PROBE_COST = 0.05


class InvertedList(NamedTuple):
    """The sorted ids of the sets that contain a given group of ``weight`` shingles."""

    sets: list[int]
    weight: int


def merge_skip(
    inverted_lists: Sequence[InvertedList], min_overlap: int, candidates: list[int]
) -> Iterator[tuple[int, int]]:
    """Yield ``(set_id, weight)`` for candidates whose total list weight reaches ``min_overlap``.

    ``candidates`` must be sorted in ascending order. The caller may remove entries between yields.
    """
    heap = [
        (postings.sets[0], list_idx) for list_idx, postings in enumerate(inverted_lists)
    ]
    heapq.heapify(heap)
    while heap:
        min_id = head = heap[0][0]
        popped, weight = [], 0
        while heap and (weight < min_overlap or heap[0][0] == head):
            head, list_idx = heapq.heappop(heap)
            popped.append(list_idx)
            weight += inverted_lists[list_idx].weight
        if weight < min_overlap:
            return
        if head == min_id and _sorted_contains(candidates, head):
            yield head, weight
            head += 1
        # No set id below the last popped head can reach the threshold, so these lists skip ahead.
        if (candidate_idx := bisect_left(candidates, head)) == len(candidates):
            return
        for list_idx in popped:
            set_ids = inverted_lists[list_idx].sets
            if (position := bisect_left(set_ids, candidates[candidate_idx])) < len(
                set_ids
            ):
                heapq.heappush(heap, (set_ids[position], list_idx))


def divide_skip(
    inverted_lists: Sequence[InvertedList], min_overlap: int, candidates: list[int]
) -> Iterator[tuple[int, int]]:
    """Yield the same results as ``merge_skip``, probing the longest lists instead of merging them.

    ``inverted_lists`` must be sorted longest first.
    """
    if not inverted_lists:
        return
    max_long_weight = min(
        min_overlap - 1,
        min_overlap / (PROBE_COST * math.log2(len(inverted_lists[0].sets)) + 1),
    )
    num_long = long_weight = 0
    while (
        num_long < len(inverted_lists)
        and long_weight + inverted_lists[num_long].weight <= max_long_weight
    ):
        long_weight += inverted_lists[num_long].weight
        num_long += 1
    for set_id, weight in merge_skip(
        inverted_lists[num_long:], min_overlap - long_weight, candidates
    ):
        weight += sum(
            postings.weight
            for postings in inverted_lists[:num_long]
            if _sorted_contains(postings.sets, set_id)
        )
        if weight >= min_overlap:
            yield set_id, weight


def find_similar_sets(
    shingles: np.ndarray,
    offsets: np.ndarray,
    threshold: Fraction,
    components: np.ndarray | None = None,
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(earlier_id, later_id, overlap)`` for pairs with Jaccard similarity >= ``threshold``.

    If ``components`` labels the known connected components, only pairs that span two components are
    searched, and the labels are updated in place as pairs are found. A large cluster of
    near-duplicates then needs only one edge per set.
    """
    sizes = np.diff(offsets)
    bitmaps = _parity_bitmaps(shingles, offsets)
    overlap_ratio = threshold / (1 + threshold)
    for query_id, inverted_lists in enumerate(_build_inverted_lists(shingles, offsets)):
        earlier_ids = np.arange(query_id)
        if components is not None:
            earlier_ids = earlier_ids[components[:query_id] != components[query_id]]
        total_size = sizes[earlier_ids] + sizes[query_id]
        min_overlap = -(
            -total_size * overlap_ratio.numerator // overlap_ratio.denominator
        )
        hamming_distance = np.bitwise_count(
            bitmaps[earlier_ids] ^ bitmaps[query_id]
        ).sum(axis=1, dtype=np.int64)
        is_candidate = (
            total_size
            - np.maximum(hamming_distance, abs(sizes[earlier_ids] - sizes[query_id]))
            >= 2 * min_overlap
        )
        min_overlap_by_id = dict(
            zip(earlier_ids[is_candidate].tolist(), min_overlap[is_candidate].tolist())
        )
        if not (candidates := list(min_overlap_by_id)):
            continue
        for set_id, overlap in divide_skip(
            inverted_lists, min(min_overlap_by_id.values()), candidates
        ):
            if overlap < min_overlap_by_id[set_id]:
                continue
            yield set_id, query_id, overlap
            if components is not None:
                target_label, source_label = sorted(components[[set_id, query_id]])
                components[components == source_label] = target_label
                candidates[:] = earlier_ids[
                    is_candidate & (components[earlier_ids] != target_label)
                ].tolist()


def _sorted_contains(sorted_values: list[int], value: int) -> bool:
    position = bisect_left(sorted_values, value)
    return position < len(sorted_values) and sorted_values[position] == value


def _build_inverted_lists(
    shingles: np.ndarray, offsets: np.ndarray
) -> list[list[InvertedList]]:
    """Return, for each set, the inverted lists it shares with other sets, longest first."""
    order = np.argsort(shingles, kind="stable")
    set_ids = offsets_to_parent_indices(offsets)[order]
    starts = np.flatnonzero(run_start_mask(shingles[order]))
    lengths = np.diff(starts, append=len(set_ids))
    list_hashes = np.add.reduceat(mix64(mix64(set_ids.astype(np.uint64) + 1)), starts)
    shared_idx = np.flatnonzero(lengths > 1)
    _, first_idx, weights = np.unique(
        list_hashes[shared_idx], return_index=True, return_counts=True
    )
    distinct_lists = zip(
        lengths[shared_idx[first_idx]].tolist(),
        starts[shared_idx[first_idx]].tolist(),
        weights.tolist(),
    )

    lists_by_set: list[list[InvertedList]] = [[] for _ in offsets[1:]]
    for length, start, weight in sorted(distinct_lists, reverse=True):
        postings = InvertedList(set_ids[start : start + length].tolist(), weight)
        for set_id in postings.sets:
            lists_by_set[set_id].append(postings)
    return lists_by_set


def _parity_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one bitmap per set, in which each shingle toggles one bit.

    The Hamming distance of two bitmaps is a lower bound on their sets' symmetric difference size.
    """
    num_sets = len(offsets) - 1
    words_per_set = max(8, len(shingles) // num_sets // 32)
    bit_idx = (shingles.view(np.uint64) % np.uint64(64 * words_per_set)).astype(
        np.int64
    )
    bitmaps = np.zeros(num_sets * words_per_set, np.int64)
    np.bitwise_xor.at(
        bitmaps,
        offsets_to_parent_indices(offsets) * words_per_set + (bit_idx >> 6),
        1 << (bit_idx & 63),
    )
    return bitmaps.view(np.uint64).reshape(num_sets, words_per_set)
