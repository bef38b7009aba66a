"""Suffix array, longest common prefix (LCP) array and binary search for one shard of bytes.

Finding fixed-length repeats only requires sorting suffixes by that many leading bytes, the *depth*.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from spokecast.llm.batches import run_start_mask

FIRST_SORT_BYTES = 5
LANE_BYTES = 256
PROBES_PER_BATCH = 8192


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the offsets of all suffixes, sorted by their first ``depth`` bytes.

    Uses prefix doubling (Larsson and Sadakane 2007): each pass breaks ties by the rank of the
    suffix one sorted prefix length ahead. Suffixes with a unique rank are skipped in later passes.
    The data is zero-padded at the end.
    """
    size = len(data)
    sorted_len = min(depth, FIRST_SORT_BYTES)
    keys = np.zeros(size, np.int64)
    for column in _prefixes(data, sorted_len).T:
        keys = keys << 8 | column
    order = np.arange(size)
    rank = np.zeros(size + depth, np.int32)
    indices = np.arange(size)
    suffixes = np.arange(size)
    while len(indices):
        keys, suffixes = _sort_by_key(keys, suffixes)
        order[indices] = suffixes
        if sorted_len == depth:
            break
        is_run_start = run_start_mask(keys)
        new_ranks = np.maximum.accumulate(indices * is_run_start) + 1
        rank[suffixes] = new_ranks
        is_tied = ~(is_run_start & np.roll(is_run_start, -1))
        indices = indices[is_tied]
        suffixes = suffixes[is_tied]
        step = min(sorted_len, depth - sorted_len)
        keys = new_ranks[is_tied] << size.bit_length() | rank[suffixes + step]
        sorted_len += step
    return order


def lcp_array(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``order``, capped at ``depth``.

    Follows Kasai et al. (2001): the LCP decreases by at most one between consecutive text
    positions, so each comparison resumes from the previous one. The text is split into lanes that
    are processed together with vectorized operations.
    """
    size, prefixes = len(data), _prefixes(data, depth)
    rank = np.full(size + 1, -1)
    rank[order] = np.arange(size)
    predecessors = order[rank[:-1] - 1]
    max_lcp = np.minimum(depth, size - np.maximum(predecessors, np.arange(size))) * (
        rank[:-1] > 0
    )
    # Suffixes that tie at the full depth may swap order when advanced by one byte.
    can_carry = rank[predecessors + 1] < rank[1:]

    lcp = np.zeros(size, np.int64)
    carried_lcp = np.zeros(-(-size // LANE_BYTES), np.int64)
    for step in range(min(size, LANE_BYTES)):
        lanes = slice(step, size, LANE_BYTES)
        current = np.arange(step, size, LANE_BYTES)
        previous = predecessors[lanes]
        match_len = carried_lcp[: len(current)]
        active = np.flatnonzero(
            prefixes[current, match_len] == prefixes[previous, match_len]
        )
        match_len[active] += 1
        active = active[match_len[active] < depth]
        match_len[active] = _first_mismatch(
            prefixes[current[active]], prefixes[previous[active]]
        )
        lcp[lanes] = np.minimum(match_len, max_lcp[lanes])
        carried_lcp = np.maximum(lcp[lanes] - 1, 0) * can_carry[lanes]
    return lcp[order]


def contains_substrings(
    data: np.ndarray,
    order: np.ndarray,
    probe: np.ndarray,
    starts: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Return a mask of the ``probe`` substrings that are a prefix of a suffix in ``order``.

    Each substring is ``depth`` bytes long and begins at an offset in ``starts``.
    """
    prefixes = _prefixes(data, depth)
    found = np.zeros(len(starts), bool)
    for offset in range(0, len(starts) if len(order) else 0, PROBES_PER_BATCH):
        batch = slice(offset, offset + PROBES_PER_BATCH)
        queries = sliding_window_view(probe, depth)[starts[batch]].view(f"S{depth}")[
            :, 0
        ]
        low = np.zeros(len(queries), np.int64)
        span = len(order)
        while span > 1:
            half = span // 2
            low += half * (
                prefixes[order[low + half]].view(queries.dtype)[:, 0] <= queries
            )
            span -= half
        found[batch] = prefixes[order[low]].view(queries.dtype)[:, 0] == queries
    return found


def _prefixes(data: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.append(data, np.zeros(depth, np.uint8)), depth)[:-1]


def _first_mismatch(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    differs = left != right
    first = differs.argmax(axis=1)
    return np.where(differs[np.arange(len(first)), first], first, left.shape[1])


def _sort_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key. This is much faster when each pair can be packed into an int64."""
    shift = int(values.max()).bit_length()
    if int(keys.max()).bit_length() + shift > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], values[order]
    packed = np.sort(keys << shift | values)
    return packed >> shift, packed & ((1 << shift) - 1)
