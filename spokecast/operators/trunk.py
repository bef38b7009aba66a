"""Distributed training of the top levels of regression trees, until each subtree fits in one task.

All trees are grown level by level in shared passes. Rows are routed to nodes through one table of
splits and aggregated into histograms before any shuffle; ``cuts`` finds the exact best split from
those. A subtree that is small enough is assigned to a *region*, which ``subtrees`` finishes in
memory using the same split criterion. This is the two-phase scheme of PLANET (Panda et al., 2009),
and the boundary between phases has no effect on the tree. The passes read serialized row blocks
(``packs``) and prune rows that have already reached their regions.

Trees that differ only in their minimum node sizes usually share their first splits. Their nodes
that hold the same rows are equivalent: they share a region and reuse the split search of the first
such node, the *canonical* node.
"""

import contextlib
import functools
import itertools
import math
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from spokecast.operators.arrays import (
    from_matrix,
    gather,
    positions_by_label,
    splitmix64,
    bootstrap_counts,
    to_matrix,
)
from spokecast.operators.concurrency import broadcast_object
from spokecast.operators.cuts import (
    CELL_COLUMNS,
    INTERVAL_DTYPE,
    Histogram,
    best_cuts,
    cell_counts,
    make_intervals,
)
from spokecast.operators.extents import Extent
from spokecast.operators.packs import stored_packs, deserialize_packs
from spokecast.operators.subtrees import (
    NUM_FEATURE_SUBSETS,
    LEAF_FEATURE,
    NODE_DTYPE,
    RankedFeatures,
    Limits,
    LinkedTrees,
    sample_feature_subsets,
    grow_trees,
)

# Trunks are broadcast, so their size is capped. Exceeding the cap fails the job; trees are never
# truncated.
MAX_TRUNK_NODES = 4_000_000
CELLS_PER_PASS = 4_000_000
# Repack the rows of large nodes if that prunes at least half of a pass's rows, and at least this many.
MIN_SPARED_ROWS = 500_000

# Work is rows times trees: the target per task when whole trees fit in one, and per training batch.
WORK_PER_TREE_GROUP = 4_000_000
WORK_PER_BATCH = 150_000
# Rows are replicated to every tree group, so the number of groups must not grow with the work.
MAX_TREE_GROUPS_PER_CORE = 3

NO_REGION = -1
TRUNK_NODE_DTYPE = np.dtype(
    [
        *NODE_DTYPE.descr,
        ("grower", "i4"),
        ("path", "u8"),
        ("depth", "i4"),
        ("region", "i8"),
    ]
)
CHUNK_SCHEMA = pa.schema(
    dict.fromkeys(["region", "pack", "rows"], pa.int64()) | {"content": pa.binary()}
)
RUN_SCHEMA = pa.schema(
    {"region": pa.int64(), "pack": pa.int64(), "content": pa.binary()}
)


class TreeConfig(NamedTuple):
    """Settings for one tree. With a ``seed``, it bootstraps rows and samples ``mtry`` features."""

    holdout: int
    limits: Limits
    mtry: int | None = None
    seed: int | None = None

    def weights(self, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Return each row's sample weight, based on its ``fold`` and ``draw`` (a hash of its id)."""
        train_mask = (rows["fold"].to_numpy() != self.holdout).astype(int)
        if self.seed is None:
            return train_mask
        row_hashes = rows["draw"].to_numpy().view(np.uint64)
        return train_mask * bootstrap_counts(
            splitmix64(row_hashes ^ np.uint64(self.seed))
        )


# Returns a boolean mask of the rows that are relevant to a tree.
RowSelector = Callable[[TreeConfig, pa.RecordBatch | pa.Table], np.ndarray]


def trains_on(grower: TreeConfig, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return a mask of the tree's training rows. This is the ``RowSelector`` used for training."""
    return grower.weights(rows) > 0


class Trunk:
    """The top levels of a set of trees, as breadth-first ``nodes`` with one root per tree config.

    A node without a split feature is either the root of a subtree in some ``region``, or a leaf
    that is too large for one task, such as many identical rows. Trees that fit entirely in a task
    share regions.
    """

    def __init__(self, tree_configs: Sequence[TreeConfig], nodes: np.ndarray):
        self.growers, self.nodes = tree_configs, nodes
        self.trees = LinkedTrees(nodes, len(tree_configs))
        self._draws: dict[int | None, np.ndarray] = {}

    def parts(self, max_trees: int) -> Iterator["Trunk"]:
        """Split this trunk into trunks of at most ``max_trees`` trees each."""
        for start in range(0, len(self.growers), max_trees):
            nodes = self.nodes[self.nodes["grower"] // max_trees == start // max_trees]
            nodes["grower"] -= start
            yield Trunk(self.growers[start : start + max_trees], nodes)

    def rules(self, node_id: int, width: int) -> tuple[float, Limits, np.ndarray]:
        """Return a node's approximate mean, limits and feature ranks, as needed by ``cuts``."""
        node = self.nodes[node_id]
        _, limits, mtry, _ = self.growers[node["grower"]]
        if mtry not in self._draws:
            self._draws[mtry] = sample_feature_subsets(width, mtry)
        ranks = self._draws[mtry][node["path"] % NUM_FEATURE_SUBSETS]
        return node["mean"], limits.below(node["depth"]), ranks

    def route(
        self,
        rows: pa.RecordBatch | pa.Table,
        x: np.ndarray,
        selector: RowSelector,
        tree_ids: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the selected row indices and the nodes they reach, per tree rooted in the trunk.

        If ``tree_ids`` is given, all other trees are skipped.
        """
        roots = np.flatnonzero(self.nodes["region"][: len(self.growers)] == NO_REGION)
        for root in roots if tree_ids is None else np.intersect1d(roots, tree_ids):
            if len(row_indices := np.flatnonzero(selector(self.growers[root], rows))):
                yield row_indices, self.trees.leaves(x, [root], row_indices)[0]

    def deal(self, rows: DataFrame, selector: RowSelector) -> DataFrame:
        """Replicate each row once for every ``region`` that it reaches."""
        broadcast = broadcast_object(rows.sparkSession, self)

        def replicate_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_indices, regions in broadcast.value._reached(
                    batch, to_matrix(batch["x"]), selector
                ):
                    yield batch.take(row_indices).append_column(
                        "region", pa.array(regions)
                    )

        return rows.mapInArrow(replicate_rows, f"{rows.schema.toDDL()}, region long")

    def deal_packs(
        self, packs: DataFrame, selector: RowSelector, with_positions: bool = False
    ) -> DataFrame:
        """Split each pack into one pack per ``region`` reached, with its row count in ``rows``.

        If ``with_positions`` is set, a ``place`` column holds each row's index in its source pack.
        """
        broadcast = broadcast_object(packs.sparkSession, self)

        def split_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for pack_id, pack in deserialize_packs(batches):
                if with_positions:
                    positions = pa.array(np.arange(len(pack.columns), dtype=np.int32))
                    pack = pack._replace(
                        columns=pack.columns.append_column("place", positions)
                    )
                for row_indices, regions in broadcast.value._reached(
                    pack.columns, pack.x(), selector
                ):
                    for region, members in positions_by_label(regions):
                        chunk = (
                            region,
                            pack_id,
                            len(members),
                            pack.take(row_indices[members]).to_bytes(),
                        )
                        yield pa.record_batch(
                            [[value] for value in chunk], CHUNK_SCHEMA
                        )

        return packs.mapInArrow(split_packs, from_arrow_schema(CHUNK_SCHEMA))

    def deal_runs(self, packs: DataFrame) -> DataFrame:
        """Serialize the training rows as one run per pack and ``region``, for ``deserialize_runs``.

        A run is a raw slice of a numeric buffer. Unlike a pack, it has no overhead beyond its rows,
        however many regions the source pack is split across.
        """
        broadcast = broadcast_object(packs.sparkSession, self)

        def serialize_runs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for pack_id, pack in deserialize_packs(batches):
                x, rows = pack.x(), pack.columns
                matrix = np.empty((len(x), 2 + x.shape[1]))
                matrix[:, 0], matrix[:, 1], matrix[:, 2:] = rows["fold"], rows["y"], x
                for row_indices, regions in broadcast.value._reached(
                    rows, x, trains_on
                ):
                    region_ids, sizes = np.unique(regions, return_counts=True)
                    sorted_rows = matrix.take(
                        row_indices[np.argsort(regions, kind="stable")], axis=0
                    )
                    offsets = pa.array(
                        np.append(0, sizes.cumsum()) * matrix[0].nbytes, pa.int32()
                    )
                    buffers = [*offsets.buffers(), pa.py_buffer(sorted_rows)]
                    content = pa.Array.from_buffers(
                        pa.binary(), len(region_ids), buffers
                    )
                    yield pa.record_batch(
                        [region_ids, np.full(len(region_ids), pack_id), content],
                        RUN_SCHEMA,
                    )

        return packs.mapInArrow(serialize_runs, from_arrow_schema(RUN_SCHEMA))

    @functools.cached_property
    def _senders(self) -> tuple[np.ndarray, np.ndarray]:
        """Each node's destination region, and the ids of the trees that emit rows.

        When several nodes share a region, only the first emits rows to it.
        """
        region_ids, first_indices = np.unique(self.nodes["region"], return_index=True)
        regions = np.full(len(self.nodes), NO_REGION)
        regions[first_indices] = region_ids
        return regions, np.unique(self.nodes["grower"][regions != NO_REGION])

    def _reached(
        self, rows: pa.RecordBatch | pa.Table, x: np.ndarray, selector: RowSelector
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        regions, tree_ids = self._senders
        for region in set(regions[: len(self.growers)].tolist()) - {NO_REGION}:
            yield np.arange(len(x)), np.full(len(x), region)
        for row_indices, nodes in self.route(rows, x, selector, tree_ids):
            has_region = regions[nodes] != NO_REGION
            yield row_indices[has_region], regions[nodes[has_region]]

    def finish(self, rows: pa.Table) -> Iterator[tuple[np.ndarray, LinkedTrees]]:
        """Grow one region's subtrees from its rows, yielding their trunk node ids and the trees."""
        features = RankedFeatures(to_matrix(rows["x"]))
        y = rows["y"].to_numpy()
        roots = np.flatnonzero(self.nodes["region"] == rows["region"][0].as_py())
        tree_ids = self.nodes["grower"]
        paths = self.nodes["path"]

        def group_key(root: int) -> tuple[int, Limits, int | None]:
            holdout, limits, mtry, _ = self.growers[tree_ids[root]]
            return holdout, limits.below(self.nodes["depth"][root]), mtry

        for (_, limits, mtry), group in itertools.groupby(roots, group_key):
            for batch in map(
                np.array, itertools.batched(group, math.ceil(WORK_PER_BATCH / len(y)))
            ):
                weights = np.array(
                    [self.growers[tree_id].weights(rows) for tree_id in tree_ids[batch]]
                )
                # On a very small table, a bootstrap sample may be empty. Skip those trees.
                has_samples = weights.any(axis=1)
                if has_samples.any():
                    nodes = grow_trees(
                        features,
                        y,
                        weights[has_samples],
                        limits,
                        mtry,
                        paths[batch[has_samples]],
                    )
                    yield batch[has_samples], LinkedTrees(nodes, has_samples.sum())


def deserialize_runs(runs: pa.Table, width: int) -> pa.Table:
    """Decode a region's ``Trunk.deal_runs`` output into rows of ``width`` features, in pack order."""
    content = b"".join(runs.sort_by("pack")["content"].to_pylist())
    matrix = np.frombuffer(content).reshape(-1, 2 + width)
    columns = {"fold": matrix[:, 0], "y": matrix[:, 1], "x": from_matrix(matrix[:, 2:])}
    return pa.table(columns | {"region": pa.repeat(runs["region"][0], len(matrix))})


def grow_trunk(
    rows: DataFrame,
    tree_configs: Sequence[TreeConfig],
    extents: Mapping[int, Extent],
    region_rows: int,
    packed: bool = False,
) -> Trunk:
    """Split every node with more than ``region_rows`` rows, in each configured tree.

    ``rows`` holds design rows, or their ``stored_packs`` if ``packed`` is set.
    """
    tree_extents = [extents[config.holdout] for config in tree_configs]
    sizes = np.array([extent.rows for extent in tree_extents])
    nodes = _create_nodes(
        np.arange(len(tree_configs)), [config.seed or 0 for config in tree_configs], 0
    )
    nodes["n"], nodes["mean"] = sizes, [extent.median[-1] for extent in tree_extents]

    small_ids = np.flatnonzero(sizes <= region_rows)
    large_ids = np.flatnonzero(sizes > region_rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    groups_per_core = min(
        math.ceil(sizes[small_ids].sum() / WORK_PER_TREE_GROUP / cores),
        MAX_TREE_GROUPS_PER_CORE,
    )
    num_groups = min(len(small_ids), cores * groups_per_core)
    nodes["region"][small_ids] = np.resize(small_ids[:num_groups], len(small_ids))
    if not len(large_ids):
        return Trunk(tree_configs, nodes)
    with contextlib.ExitStack() as stack:
        packs = rows if packed else stack.enter_context(stored_packs(rows))
        return _split_large_nodes(
            packs, Trunk(tree_configs, nodes), extents, region_rows, stack
        )


def _split_large_nodes(
    packs: DataFrame,
    roots: Trunk,
    extents: Mapping[int, Extent],
    region_rows: int,
    stack: contextlib.ExitStack,
) -> Trunk:
    tree_configs, nodes = roots.growers, roots.nodes
    large_ids = np.flatnonzero(nodes["region"] == NO_REGION)
    max_depths = np.array([config.limits.max_depth for config in tree_configs])
    canonical_ids = _first_occurrence_indices(
        map(_clear_node_size_limits, tree_configs)
    )[large_ids]
    rows_read = nodes["n"].max()
    while len(large_ids):
        trunk = Trunk(tree_configs, nodes)
        rows_needed = nodes["n"][np.unique(canonical_ids)].sum()
        if rows_read - rows_needed >= max(rows_needed, MIN_SPARED_ROWS):
            packs = stack.enter_context(
                _materialize_node_blocks(packs, trunk, canonical_ids)
            )
            rows_read = rows_needed
        splits = _find_splits_with_reuse(
            packs, trunk, extents, large_ids, canonical_ids
        )
        for name in NODE_DTYPE.names:
            nodes[name][large_ids] = splits[name].to_numpy()
        children, canonical_ids = _build_next_level(
            nodes[large_ids], splits, canonical_ids
        )
        child_ids = len(nodes) + np.arange(len(children))
        canonical_ids = len(nodes) + canonical_ids
        # A node at maximum depth is only aggregated, so its rows need not be shuffled to one task.
        in_trunk = (children["n"] > region_rows) | (
            children["depth"] == max_depths[children["grower"]]
        )
        children["region"] = np.where(in_trunk, NO_REGION, canonical_ids)
        nodes = np.concatenate([nodes, children])
        large_ids = child_ids[in_trunk]
        canonical_ids = canonical_ids[in_trunk]
        if len(nodes) > MAX_TRUNK_NODES:
            raise ValueError(
                f"more than {MAX_TRUNK_NODES:,} nodes are large; raise region_rows"
            )
    return Trunk(tree_configs, nodes)


def _materialize_node_blocks(
    packs: DataFrame, trunk: Trunk, nodes: np.ndarray
) -> contextlib.AbstractContextManager[DataFrame]:
    """Return ``stored_packs`` of the training rows in ``nodes``, which must have no children yet."""
    broadcast = broadcast_object(packs.sparkSession, (trunk, nodes))

    def filter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_trunk, target_nodes = broadcast.value
        tree_ids = local_trunk.nodes["grower"][target_nodes]
        for _, pack in deserialize_packs(batches):
            keep_mask = np.zeros(len(pack.columns), bool)
            for row_indices, leaf_ids in local_trunk.route(
                pack.columns, pack.x(), trains_on, tree_ids
            ):
                keep_mask[row_indices[np.isin(leaf_ids, target_nodes)]] = True
            if keep_mask.any():
                yield from pack.take(np.flatnonzero(keep_mask)).rows().to_batches()

    return stored_packs(packs, filter_rows)


def _clear_node_size_limits(grower: TreeConfig) -> TreeConfig:
    return grower._replace(limits=grower.limits._replace(min_split=0, min_leaf=0))


def _first_occurrence_indices(keys: Iterable[Hashable]) -> np.ndarray:
    """Return the index of each key's first occurrence."""
    first_indices: dict[Hashable, int] = {}
    return np.array(
        [first_indices.setdefault(key, i) for i, key in enumerate(keys)], int
    )


def _create_nodes(tree_ids: np.ndarray, paths: Sequence[int], depth: int) -> np.ndarray:
    nodes = np.zeros(len(tree_ids), TRUNK_NODE_DTYPE)
    nodes["grower"], nodes["path"], nodes["depth"] = (
        tree_ids,
        np.array(paths, np.uint64),
        depth,
    )
    nodes["feature"], nodes["region"] = LEAF_FEATURE, NO_REGION
    return nodes


def _build_next_level(
    level: np.ndarray, splits: pa.Table, canonical_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the next level's nodes, and the index in that level of each one's canonical node."""
    is_split = level["feature"] != LEAF_FEATURE
    paths = splitmix64(
        (level["path"][is_split, None] + np.arange(2, dtype=np.uint64)).ravel()
    )
    children = _create_nodes(
        level["grower"][is_split].repeat(2), paths, level["depth"][0] + 1
    )
    sizes = to_matrix(splits["child_rows"])[is_split].ravel()
    children["n"], children["mean"] = (
        sizes,
        to_matrix(splits["child_means"])[is_split].ravel(),
    )
    split_keys = zip(
        canonical_ids[is_split],
        level["feature"][is_split],
        level["threshold"][is_split],
    )
    return children, _first_occurrence_indices(itertools.product(split_keys, range(2)))


def _initial_search_ranges(
    trunk: Trunk, node: int, extents: Mapping[int, Extent]
) -> np.ndarray:
    """Return one full-range interval per candidate feature, or a single cell at maximum depth."""
    extent = extents[trunk.growers[trunk.nodes["grower"][node]].holdout]
    width = len(extent.low) - 1
    _, limits, ranks = trunk.rules(node, width)
    if not limits.max_depth:
        return make_intervals(node, np.arange(1), extent.low[:1], extent.low[:1])
    feature_ids = np.flatnonzero(ranks < width)
    return make_intervals(
        node, feature_ids, extent.low[feature_ids], extent.high[feature_ids]
    )


def _find_splits_with_reuse(
    packs: DataFrame,
    trunk: Trunk,
    extents: Mapping[int, Extent],
    nodes: np.ndarray,
    canonical_ids: np.ndarray,
) -> pa.Table:
    """Find each node's best split, reusing that of its canonical node where possible.

    A split is reused if it was searched under limits no stricter than the node's own, and also
    satisfies the node's limits.
    """

    def search(node_ids: np.ndarray) -> pa.Table:
        return _find_exact_splits(
            packs,
            trunk,
            [_initial_search_ranges(trunk, node, extents) for node in node_ids],
        )

    unique_ids, split_indices = np.unique(canonical_ids, return_inverse=True)
    splits = search(unique_ids).take(split_indices)
    min_sizes = np.array(
        [(limits.min_split, limits.min_leaf) for _, limits, *_ in trunk.growers]
    )
    node_mins = min_sizes[trunk.nodes["grower"][nodes]]
    canonical_mins = min_sizes[trunk.nodes["grower"][canonical_ids]]
    sizes = np.column_stack(
        [splits["n"].to_numpy(), to_matrix(splits["child_rows"]).min(axis=1)]
    )
    is_valid = (sizes >= node_mins).all(axis=1) | (
        splits["feature"].to_numpy() == LEAF_FEATURE
    )
    to_recompute = np.flatnonzero(
        (nodes != canonical_ids)
        & ~(is_valid & (canonical_mins <= node_mins).all(axis=1))
    )
    if not len(to_recompute):
        return splits
    split_indices = np.arange(len(nodes))
    split_indices[to_recompute] = len(nodes) + np.arange(len(to_recompute))
    return pa.concat_tables([splits, search(nodes[to_recompute])]).take(split_indices)


def _find_exact_splits(
    packs: DataFrame, trunk: Trunk, search_ranges: Sequence[np.ndarray]
) -> pa.Table:
    """Refine intervals until every split is exact, and return the ``best_cuts`` rows in node order."""
    pending, resolved = list(search_ranges), []
    while pending:
        cumulative_cells = np.cumsum(
            [cell_counts(intervals).sum() for intervals in pending]
        )
        batch_size = max(1, np.searchsorted(cumulative_cells, CELLS_PER_PASS))
        splits = _run_split_search_pass(
            packs, trunk, np.concatenate(pending[:batch_size])
        )
        unresolved = splits["doubts"].drop_null().to_pylist()
        pending[:batch_size] = [
            np.frombuffer(packed, INTERVAL_DTYPE) for packed in unresolved
        ]
        resolved.append(splits.filter(splits["doubts"].is_null()))
    return pa.concat_tables(resolved).sort_by("node")


def _run_split_search_pass(
    packs: DataFrame, trunk: Trunk, intervals: np.ndarray
) -> pa.Table:
    broadcast = broadcast_object(packs.sparkSession, (trunk, intervals))

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (local_trunk, local_intervals), histogram = broadcast.value, None
        tree_ids = np.unique(local_trunk.nodes["grower"][local_intervals["node"]])
        means = local_trunk.nodes["mean"].copy()
        for _, pack in deserialize_packs(batches):
            x, y = pack.x(), pack.columns["y"].to_numpy()
            histogram = histogram or Histogram(local_intervals, x.shape[1])
            for root in tree_ids:
                weights = local_trunk.growers[root].weights(pack.columns)
                row_indices = np.flatnonzero(weights > 0)
                nodes = local_trunk.trees.leaves(x, [root], row_indices)[0]
                deviations = gather(y, row_indices) - gather(means, nodes)
                histogram.add(
                    nodes,
                    x,
                    deviations,
                    gather(weights, row_indices),
                    pack.bundles,
                    row_indices,
                )
        if histogram:
            yield histogram.filled()

    try:
        cells = packs.mapInArrow(build_histograms, CELL_COLUMNS)
        return best_cuts(
            cells, lambda node, width: broadcast.value[0].rules(node, width)
        ).toArrow()
    finally:
        broadcast.destroy()
