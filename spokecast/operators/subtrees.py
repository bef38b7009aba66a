"""Grow and evaluate regression subtrees within a task, using the rows of a single region.

Trees are processed in batches, level by level, so the work is a few vectorized NumPy operations.
Large nodes use histograms. All other nodes are sorted once, and their splits preserve the order.
Nodes are stored in breadth-first order: the roots, then the two children of each split in turn.
"""

import itertools
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from spokecast.operators.arrays import gather, splitmix64

LEAF_FEATURE = -1
NODE_DTYPE = np.dtype(
    [("feature", "i2"), ("threshold", "f8"), ("n", "i8"), ("mean", "f8"), ("sse", "f8")]
)

# Gains within this factor count as tied, so floating-point error never decides between two splits.
TIE_TOLERANCE_FACTOR = 1 + 1e-9
NUM_FEATURE_SUBSETS = 1024
ROWS_PER_PART = 2**18
# Histogram search handles one node at a time, so it is only worthwhile above this node size.
MIN_COUNTED_ROWS = 2**12
CHILD_OFFSETS = np.array([[0], [1]])

# Split gains, and the feature ranks just below and just above each split point.
Splits = tuple[np.ndarray, np.ndarray, np.ndarray]


class Limits(NamedTuple):
    """Stopping criteria. A node is split only if its squared error exceeds ``min_sse``."""

    max_depth: int
    min_split: int
    min_leaf: int
    min_sse: float = 0.0

    def below(self, depth: int) -> "Limits":
        """Return the limits for a subtree rooted at ``depth``."""
        return self._replace(max_depth=self.max_depth - int(depth))

    def allow(self, n: np.ndarray, mean: np.ndarray, sse: np.ndarray) -> np.ndarray:
        """Return a mask of the root nodes that may be split, given their statistics."""
        is_impure = sse > self.min_sse + 1e-20 * n * mean**2
        return is_impure & (n >= self.min_split) & (self.max_depth > 0)


def min_split_gain(n: np.ndarray, sse: np.ndarray) -> np.ndarray:
    """Return the per-row gain at or below which a split is treated as floating-point noise."""
    return 1e-12 * sse / n


def sample_feature_subsets(width: int, mtry: int | None) -> np.ndarray:
    """Build the feature subset lookup table, indexed by path hash modulo ``NUM_FEATURE_SUBSETS``.

    Each entry is a feature's tie-breaking priority, or ``width`` if it is not in the subset.
    The rows are all rotations of random permutations, so no feature is favoured.
    """
    if mtry is None:
        return np.tile(np.arange(width, dtype=np.int16), (NUM_FEATURE_SUBSETS, 1))
    permutations = (
        np.random.default_rng(0)
        .random((NUM_FEATURE_SUBSETS // width + 1, width))
        .argsort(axis=1)
    )
    priorities = ((permutations[:, None] + np.arange(width)[:, None]) % width).reshape(
        -1, width
    )
    return np.where(priorities < mtry, priorities, width).astype(np.int16)


class RankedFeatures:
    """Dense-rank encoding: each feature's sorted distinct values and each row's rank among them."""

    def __init__(self, x: np.ndarray):
        factorized = [pd.factorize(column, sort=True) for column in x.T]
        max_cardinality = max(len(distinct) for _, distinct in factorized)
        self.values = np.zeros((len(factorized), max_cardinality))
        self.ranks = np.zeros(x.T.shape, np.min_scalar_type(max_cardinality))
        for j, (ranks, distinct) in enumerate(factorized):
            self.ranks[j], self.values[j, : len(distinct)] = ranks, distinct

    def thresholds(
        self, feature: np.ndarray, lower_ranks: np.ndarray, upper_ranks: np.ndarray
    ) -> np.ndarray:
        """Return the midpoint of the feature values at each pair of ranks."""
        low = self.values[feature, lower_ranks]
        high = self.values[feature, upper_ranks]
        return np.where((low + high) / 2 < high, (low + high) / 2, low)


class _Sample(NamedTuple):
    """A batch of nodes, with the ``row`` index and ``weight`` of each sampled row, grouped by node.

    The roots occupy the first slots. Each node then reserves two child slots, in growth order.
    """

    slots: np.ndarray
    paths: np.ndarray
    depths: np.ndarray
    sizes: np.ndarray
    row: np.ndarray
    weight: np.ndarray

    def only(self, node_mask: np.ndarray) -> "_Sample":
        """Return the nodes selected by ``node_mask``, along with their rows."""
        (*node_fields, row, weight), row_mask = self, node_mask.repeat(self.sizes)
        return _Sample(
            *(values[node_mask] for values in node_fields),
            row[row_mask],
            weight[row_mask],
        )

    def parts(self) -> Iterator["_Sample"]:
        """Yield chunks of nodes with similar row counts, to bound the memory for sort indices."""
        (*node_fields, row, weight), offsets = self, np.append(0, self.sizes.cumsum())
        target_offsets = np.linspace(0, len(row), len(row) // ROWS_PER_PART + 2)
        for start, stop in itertools.pairwise(
            np.unique(offsets.searchsorted(target_offsets))
        ):
            rows = slice(offsets[start], offsets[stop])
            yield _Sample(
                *(values[start:stop] for values in node_fields), row[rows], weight[rows]
            )


def _find_best_splits(
    stats: np.ndarray, ranks: np.ndarray, sizes: np.ndarray, min_leaf: int
) -> Splits:
    """Return the best split's gain and adjacent ranks for each sorted segment of ``ranks``.

    The gain is 0 if no split leaves at least ``min_leaf`` rows on both sides.
    """
    last_idx = sizes.cumsum() - 1
    prefix_sums = stats.cumsum()
    prefix_sums[sizes[0] :] -= prefix_sums[last_idx[:-1]].repeat(sizes[1:])
    left_weight = prefix_sums.real
    right_weight = prefix_sums.real[last_idx].repeat(sizes)
    right_weight -= left_weight
    right_weight[last_idx] = np.inf
    gain = prefix_sums.imag**2
    gain[:-1] *= ranks[:-1] < ranks[1:]
    if min_leaf > 1:
        gain *= np.minimum(left_weight, right_weight) >= min_leaf
    right_weight *= left_weight
    gain /= right_weight

    starts = last_idx - sizes + 1
    best_gain = np.maximum.reduceat(gain, starts)
    is_tied = gain >= (best_gain / TIE_TOLERANCE_FACTOR).repeat(sizes)
    # Mark each segment's last row as a sentinel tie, so the tie after it is the next segment's first.
    is_tied[last_idx] = True
    (tied_idx,) = is_tied.nonzero()
    best_idx = tied_idx.compress(
        np.append(True, gather(right_weight, tied_idx[:-1]) == np.inf)
    )
    return best_gain, gather(ranks, best_idx), gather(ranks, best_idx + 1)


class _TreeLevel(ABC):
    """A batch of nodes that are searched and split together, along with their statistics.

    ``mass`` stores each row's weight in the real part and its weighted deviation from the node
    mean in the imaginary part, so a single sum aggregates both.
    """

    def __init__(self, ranks: np.ndarray, y: np.ndarray, sample: _Sample):
        self.ranks, self.y = ranks, y
        self._hold(sample)

    def _hold(self, sample: _Sample) -> None:
        self.sample, self.sizes, weight = sample, sample.sizes, sample.weight
        self.starts, outcome = self.sizes.cumsum() - self.sizes, gather(
            self.y, sample.row
        )
        self.node = np.arange(len(self.sizes)).repeat(self.sizes)
        self.n = np.add.reduceat(weight, self.starts)
        self.mean = np.add.reduceat(weight * outcome, self.starts) / self.n
        deviation, self.mass = outcome - gather(self.mean, self.node), weight.astype(
            complex
        )
        self.mass.imag = weighted = weight * deviation
        weighted *= deviation
        self.sse = np.add.reduceat(weighted, self.starts)

    @abstractmethod
    def _cuts(
        self, feature: int, nodes: np.ndarray, min_leaf: int
    ) -> Iterator[tuple[np.ndarray, Splits]]:
        """Yield the indices into ``nodes`` where ``feature`` varies, with their best splits."""

    def search(
        self, nodes: np.ndarray, feature_mask: np.ndarray, min_leaf: int
    ) -> Splits:
        """Return the best splits as (features, nodes) arrays, 0 where ``feature_mask`` is False."""
        gains, (lower_ranks, upper_ranks) = np.zeros(feature_mask.shape), np.zeros(
            (2, *feature_mask.shape), self.ranks.dtype
        )
        for j in np.flatnonzero(feature_mask.any(axis=1)):
            (candidate_idx,) = feature_mask[j].nonzero()
            for positions, splits in self._cuts(
                j, gather(nodes, candidate_idx), min_leaf
            ):
                idx = gather(candidate_idx, positions)
                gains[j][idx], lower_ranks[j][idx], upper_ranks[j][idx] = splits
        return gains, lower_ranks, upper_ranks

    def children(
        self,
        nodes: np.ndarray,
        feature: np.ndarray,
        split_rank: np.ndarray,
        first_slot: int,
    ) -> tuple[_Sample, np.ndarray]:
        """Return the children of ``nodes`` (all left, then all right) and their source row indices."""
        feature_offsets = np.zeros(len(self.n), int)
        split_ranks = np.zeros(len(self.n), self.ranks.dtype)
        is_split = np.zeros(len(self.n), bool)
        sample = self.sample
        feature_offsets[nodes], split_ranks[nodes], is_split[nodes] = (
            feature * self.ranks.shape[1],
            split_rank,
            True,
        )
        flat_idx = gather(feature_offsets, self.node)
        flat_idx += sample.row
        goes_right = gather(self.ranks, flat_idx) > gather(split_ranks, self.node)
        is_active = gather(is_split, self.node)
        right_sizes = np.add.reduceat(goes_right, self.starts)[nodes]
        source_idx = _partition_indices(is_active & ~goes_right, is_active & goes_right)
        children = _Sample(
            (first_slot + 2 * nodes + CHILD_OFFSETS).ravel(),
            splitmix64((sample.paths[nodes] + CHILD_OFFSETS.astype(np.uint64)).ravel()),
            np.tile(sample.depths[nodes] + 1, 2),
            np.concatenate([self.sizes[nodes] - right_sizes, right_sizes]),
            gather(sample.row, source_idx),
            gather(sample.weight, source_idx),
        )
        return children, source_idx


def _partition_indices(is_left: np.ndarray, is_right: np.ndarray) -> np.ndarray:
    return np.concatenate([*is_left.nonzero(), *is_right.nonzero()])


class _HistogramLevel(_TreeLevel):
    """Histogram split search, for nodes with more rows than any feature has distinct values."""

    def _cuts(
        self, feature: int, nodes: np.ndarray, min_leaf: int
    ) -> Iterator[tuple[np.ndarray, Splits]]:
        for i, (start, size) in enumerate(zip(self.starts[nodes], self.sizes[nodes])):
            ranks = gather(self.ranks[feature], self.sample.row[start : start + size])
            if ranks.min() < (max_rank := int(ranks.max())):
                histogram = np.zeros(max_rank + 1, complex)
                np.add.at(histogram, ranks.astype(int), self.mass[start : start + size])
                (distinct,) = (histogram.real > 0).nonzero()
                bins = gather(histogram, distinct), distinct, np.array([len(distinct)])
                yield np.array([i]), _find_best_splits(*bins, min_leaf)


class _PresortedLevel(_TreeLevel):
    """Split search over rows sorted once per feature. Splits preserve the sort ``orders``.

    A binary feature has a single split point, so ``marked`` stores only its minority-value rows.
    """

    def __init__(self, ranks: np.ndarray, y: np.ndarray, sample: _Sample):
        local_sample = sample._replace(row=np.arange(len(sample.row)))
        super().__init__(
            ranks.take(sample.row, axis=1), gather(y, sample.row), local_sample
        )
        self.orders, self.marked = {}, {}
        for j, feature_ranks in enumerate(self.ranks):
            if feature_ranks.max(initial=0) > 1:
                segments = np.split(feature_ranks, self.starts[1:])
                order = np.concatenate(
                    [segment.argsort(kind="stable") for segment in segments]
                )
                order += gather(self.starts, self.node)
                self.orders[j] = order, gather(feature_ranks, order)
            else:
                self.marked[j] = np.flatnonzero(
                    feature_ranks == (2 * feature_ranks.sum() <= len(feature_ranks))
                )

    def _cuts(
        self, feature: int, nodes: np.ndarray, min_leaf: int
    ) -> Iterator[tuple[np.ndarray, Splits]]:
        if feature in self.marked:
            yield self._only_cuts(self.marked[feature], nodes, min_leaf)
            return
        (order, ranks), starts, sizes = (
            self.orders[feature],
            self.starts[nodes],
            self.sizes[nodes],
        )
        (non_constant,) = (
            gather(ranks, starts) < gather(ranks, starts + sizes - 1)
        ).nonzero()
        if len(sizes := gather(sizes, non_constant)):
            idx = (gather(starts, non_constant) - sizes.cumsum() + sizes).repeat(sizes)
            idx += np.arange(len(idx))
            stats = gather(self.mass, gather(order, idx))
            yield non_constant, _find_best_splits(
                stats, gather(ranks, idx), sizes, min_leaf
            )

    def _only_cuts(
        self, minority_rows: np.ndarray, nodes: np.ndarray, min_leaf: int
    ) -> tuple[np.ndarray, Splits]:
        totals = np.zeros(len(self.n), complex)
        np.add.at(
            totals, gather(self.node, minority_rows), gather(self.mass, minority_rows)
        )
        minority_stats = gather(totals, nodes)
        majority_weight = gather(self.n, nodes) - minority_stats.real
        (idx,) = (
            np.minimum(minority_stats.real, majority_weight) >= max(min_leaf, 1)
        ).nonzero()
        minority_stats = gather(minority_stats, idx)
        lower_ranks = np.zeros(len(idx), self.ranks.dtype)
        return idx, (
            minority_stats.imag**2
            / (minority_stats.real * gather(majority_weight, idx)),
            lower_ranks,
            lower_ranks + 1,
        )

    def descend(self, children: _Sample, source_idx: np.ndarray) -> None:
        """Advance to the next level, given the output of ``children``."""
        num_left_rows = int(children.sizes[: len(children.sizes) // 2].sum())
        index_map = np.full(len(self.node), -1)
        index_map[source_idx] = np.arange(len(source_idx))
        for j, (order, ranks) in self.orders.items():
            remapped = gather(index_map, order)
            # Dropped rows map to -1, which exceeds every valid index when viewed as unsigned.
            idx = _partition_indices(
                remapped.view(np.uint64) < num_left_rows, remapped >= num_left_rows
            )
            self.orders[j] = gather(remapped, idx), gather(ranks, idx)
        for j, minority_rows in self.marked.items():
            remapped = gather(index_map, minority_rows)
            self.marked[j] = remapped.compress(remapped >= 0)
        self._hold(children)


def _to_breadth_first_nodes(
    levels: Sequence[tuple[np.ndarray, ...]], num_roots: int
) -> np.ndarray:
    """Build the breadth-first node array from each level's slots and ``NODE_DTYPE`` columns."""
    slots, *columns = map(np.concatenate, zip(*levels))
    slot_to_idx = np.zeros(num_roots + 2 * len(slots), int)
    slot_to_idx[slots] = np.arange(len(slots))
    order = [slot_to_idx[:num_roots]]
    child_pairs = slot_to_idx[num_roots:].reshape(-1, 2)
    is_split = columns[0] != LEAF_FEATURE
    while len(splits := order[-1].compress(gather(is_split, order[-1]))):
        order.append(child_pairs.take(splits, axis=0).ravel())
    idx = np.concatenate(order)
    nodes = np.empty(len(slots), NODE_DTYPE)
    for name, column in zip(NODE_DTYPE.names, columns):
        nodes[name] = gather(column, idx)
    return nodes


def grow_trees(
    features: RankedFeatures,
    y: np.ndarray,
    weights: np.ndarray,
    limits: Limits,
    mtry: int | None = None,
    root_hashes: np.ndarray | None = None,
) -> np.ndarray:
    """Grow one squared-error tree per row of integer ``weights``, using exact split search.

    With ``mtry``, each node evaluates that many random features and stays a leaf if none yields a
    split. The subset depends only on the node's path hash, which is seeded from ``root_hashes``,
    so stricter limits produce a truncated version of the same tree.
    """
    num_features = len(features.ranks)
    num_roots = len(weights)
    in_bag = weights > 0
    root_hashes = np.zeros(num_roots, np.uint64) if root_hashes is None else root_hashes
    feature_subsets = sample_feature_subsets(num_features, mtry).T.copy()
    levels = []
    slot_offsets = [num_roots]

    def split_level(level: _TreeLevel) -> tuple[_Sample, np.ndarray]:
        slots, path_hashes, depths, *_ = level.sample
        can_split = limits.allow(level.n, level.mean, level.sse) & (
            depths < limits.max_depth
        )
        (nodes,) = can_split.nonzero()
        priorities = feature_subsets.take(
            (path_hashes[nodes] % NUM_FEATURE_SUBSETS).astype(int), axis=1
        )
        gains, lower_ranks, upper_ranks = level.search(
            nodes, priorities < num_features, limits.min_leaf
        )

        best_gain = gains.max(axis=0)
        (splits,) = (
            best_gain > min_split_gain(level.n[nodes], level.sse[nodes])
        ).nonzero()
        best_feature = np.maximum(
            priorities,
            (gains < best_gain / TIE_TOLERANCE_FACTOR) * np.int16(num_features),
        ).argmin(axis=0)[splits]
        split_rank, next_rank = (
            gather(ranks, best_feature * len(nodes) + splits)
            for ranks in (lower_ranks, upper_ranks)
        )
        nodes, feature, threshold = (
            nodes[splits],
            np.full(len(slots), LEAF_FEATURE),
            np.zeros(len(slots)),
        )
        feature[nodes], threshold[nodes] = best_feature, features.thresholds(
            best_feature, split_rank, next_rank
        )
        levels.append((slots, feature, threshold, level.n, level.mean, level.sse))
        slot_offsets.append(slot_offsets[-1] + 2 * len(slots))
        return level.children(nodes, best_feature, split_rank, slot_offsets[-2])

    sampled_rows = (
        in_bag.sum(axis=1),
        in_bag.nonzero()[1],
        weights[in_bag].astype(float),
    )
    sample = _Sample(
        np.arange(num_roots), root_hashes, np.zeros(num_roots, int), *sampled_rows
    )
    small_samples = []
    while (
        is_large := sample.sizes > max(features.values.shape[1], MIN_COUNTED_ROWS)
    ).any():
        small_samples.append(sample.only(~is_large))
        sample, _ = split_level(
            _HistogramLevel(features.ranks, y, sample.only(is_large))
        )

    for chunk in _Sample(*map(np.concatenate, zip(*small_samples, sample))).parts():
        presorted_level = _PresortedLevel(features.ranks, y, chunk)
        while len(presorted_level.sizes):
            presorted_level.descend(*split_level(presorted_level))
    return _to_breadth_first_nodes(levels, num_roots)


class LinkedTrees:
    """Trees stored as breadth-first nodes, with child pointers for traversal."""

    def __init__(self, nodes: np.ndarray, num_roots: int = 1):
        self.nodes, self.roots = nodes, num_roots
        self.is_split = nodes["feature"] != LEAF_FEATURE
        # Leaves point to themselves, so traversal can take several steps between leaf checks.
        left_children = num_roots + 2 * np.cumsum(self.is_split) - 2
        self.left = np.where(self.is_split, left_children, np.arange(len(nodes)))
        self._feature = np.where(self.is_split, nodes["feature"], 0).astype(int)
        self._threshold = np.where(self.is_split, nodes["threshold"], np.inf)
        self._mean_depth = int(
            nodes["n"][self.is_split].sum() / nodes["n"][:num_roots].sum()
        )

    def levels(self) -> Iterator[tuple[np.ndarray, slice]]:
        """Yield each level's split node indices and the slice of their children, top-down."""
        level = slice(0, self.roots)
        while len(splits := level.start + np.flatnonzero(self.is_split[level])):
            level = slice(level.stop, level.stop + 2 * len(splits))
            yield splits, level

    def node_ids(self, root_ids: np.ndarray | int = 1) -> np.ndarray:
        """Return each node's ID within its tree, where node k has children 2k and 2k + 1."""
        ids = np.zeros(len(self.nodes), int)
        ids[: self.roots] = root_ids
        for splits, children in self.levels():
            ids[children] = (2 * ids[splits, None] + [0, 1]).ravel()
        return ids

    def cut_back(self, values: np.ndarray, leaf_masks: np.ndarray) -> np.ndarray:
        """For each leaf mask, map every node to the value of its highest ancestor marked as a leaf.

        A node with no such ancestor keeps its own value.
        """
        result = np.tile(values, (len(leaf_masks), 1))
        leaf_masks = leaf_masks.copy()
        for splits, children in self.levels():
            parents = splits.repeat(2)
            is_pruned = leaf_masks.take(parents, axis=1)
            np.copyto(
                result[:, children], result.take(parents, axis=1), where=is_pruned
            )
            leaf_masks[:, children] |= is_pruned
        return result

    def leaves(
        self,
        x: np.ndarray,
        roots: Sequence[int] = (0,),
        row_idx: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each row's leaf index in each of the given trees, as a (trees, rows) array.

        If ``row_idx`` is given, only those rows of ``x`` are evaluated.
        """
        row_idx = np.arange(len(x)) if row_idx is None else row_idx
        row_stride, col_stride = (1, len(x)) if np.isfortran(x) else (x.shape[1], 1)
        flat_x = x.ravel("A")
        node_idx = np.repeat(roots, len(row_idx))
        row_offsets = np.tile(row_idx * row_stride, len(roots))
        leaf_idx = np.empty_like(node_idx)
        output_idx = np.arange(len(node_idx))
        num_steps = self._mean_depth
        while len(node_idx):
            for _ in range(num_steps):
                flat_idx = gather(self._feature, node_idx)
                if col_stride > 1:
                    flat_idx *= col_stride
                flat_idx += row_offsets
                goes_right = gather(flat_x, flat_idx) > gather(
                    self._threshold, node_idx
                )
                node_idx = gather(self.left, node_idx)
                node_idx += goes_right
            leaf_idx[output_idx] = node_idx
            (active,) = gather(self.is_split, node_idx).nonzero()
            node_idx = node_idx[active]
            row_offsets = row_offsets[active]
            output_idx = output_idx[active]
            num_steps = 4
        return leaf_idx.reshape(len(roots), len(row_idx))
