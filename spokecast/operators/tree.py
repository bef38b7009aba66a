"""A regression tree with cost-complexity pruning (Breiman et al., 1984).

MLlib's tree supports neither this pruning nor a minimum node size for splitting. This module grows
one deep tree per fold and ``min_n``, then prunes it for each depth and complexity in the grid.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, arrow_udf, col, lit

from spokecast.operators.arrays import (
    from_matrix,
    positions_by_label,
    predict_non_null,
    to_matrix,
)
from spokecast.operators.blocks import group_by_spread
from spokecast.operators.concurrency import broadcast_object
from spokecast.operators.extents import packed_extents
from spokecast.operators.frames import collect_bounded
from spokecast.operators.packs import stored_packs
from spokecast.operators.regressor import (
    NO_HOLDOUT_FOLD,
    Grid,
    NoTrainingRowsError,
    PredictorParams,
    Regressor,
    Scorer,
    compute_fold_scores_from_arrays,
    repartition_design_matrix,
    explode_predictions,
)
from spokecast.operators.stage import Setting, TableModel
from spokecast.operators.subtrees import LEAF_FEATURE, NODE_DTYPE, Limits, LinkedTrees
from spokecast.operators.trunk import (
    NO_REGION,
    TreeConfig,
    grow_trunk,
    deserialize_runs,
)
from spokecast.sources.tables import create_small_dataframe

# A tree of depth d has fewer than 2^(d+1) nodes, so 60 trees of depth 15 always fit in this limit.
MAX_NODES = 4_000_000
MAX_LEVELS = 60

NODE_SCHEMA = "grower long, node long, feature short, threshold double, n long, mean double, sse double"
MODEL_SCHEMA = (
    "node_id long, feature string, threshold double, n long, mean double, sse double"
)


class PruningParams(NamedTuple):
    """Hyperparameters for one grid candidate."""

    tree_depth: int
    cost_complexity: float
    min_n: int


def min_leaf(min_n: int) -> int:
    """Return the minimum leaf size: a third of the minimum node size for splitting."""
    return max(1, round(min_n / 3))


def prune(tree: LinkedTrees, pruning_params: Sequence[PruningParams]) -> np.ndarray:
    """Return a (candidates, nodes) mask of the nodes whose minimum-cost subtree is a single leaf.

    The cost is ``sse + cost_complexity * root sse * leaves``. Ties favour fewer leaves.
    """
    max_depths, complexities, _ = np.array(pruning_params).T[:, :, None]
    cost = tree.nodes["sse"] + complexities * tree.nodes["sse"][0]
    leaf_masks = np.ones(cost.shape, bool)
    for depth, (splits, children) in reversed(list(enumerate(tree.levels()))):
        subtree_cost = cost[:, children].reshape(len(cost), -1, 2).sum(axis=2)
        leaf_masks[:, splits] = (cost[:, splits] <= subtree_cost) | (
            depth >= max_depths
        )
        cost[:, splits] = np.where(leaf_masks[:, splits], cost[:, splits], subtree_cost)
    return leaf_masks


def _nodes_to_table(
    nodes: np.ndarray, tree_ids: np.ndarray, node_ids: np.ndarray
) -> pa.Table:
    columns = {"grower": tree_ids.astype(int), "node": node_ids}
    return pa.table(columns | {name: nodes[name] for name in NODE_DTYPE.names})


def _table_to_nodes(table: pa.Table) -> np.ndarray:
    """Convert one tree's table to a breadth-first node array by sorting on node ID."""
    table, nodes = table.sort_by("node"), np.zeros(table.num_rows, NODE_DTYPE)
    for name in NODE_DTYPE.names:
        nodes[name] = table[name].fill_null(LEAF_FEATURE).to_numpy()
    return nodes


class RegressionTreeModel(PredictorParams, TableModel):
    """A fitted and pruned regression tree."""

    @property
    def nodes(self) -> DataFrame:
        """One row per node, with the count, mean and squared error of its training outcomes.

        The root has ID 1. Node k routes rows with ``feature <= threshold`` to node 2k and the rest
        to node 2k + 1. Leaves have a null ``feature`` and ``threshold``.
        """
        return self.tables["nodes"]

    def _transform(self, df: DataFrame) -> DataFrame:
        feature_idx = array_position(lit(self["predictors"]), col("feature")) - 1
        nodes_df = self.nodes.withColumns(
            {"node": col("node_id"), "feature": feature_idx}
        )
        tree = LinkedTrees(
            _table_to_nodes(collect_bounded(nodes_df, MAX_NODES, "tree nodes"))
        )

        @arrow_udf("double")
        def predict(vectors: pa.Array) -> pa.Array:
            return predict_non_null(
                vectors, lambda x: tree.nodes["mean"][tree.leaves(x)[0]]
            )

        return df.select("*", self._named(predict(self._features(df))))


class RegressionTree(Regressor):
    """A squared-error regression tree that uses exact split search regardless of node size."""

    tree_depth = Setting("the most splits from root to leaf", 30)
    cost_complexity = Setting(
        "the price of a leaf, as a share of the root's squared error", 0.01
    )
    min_n = Setting("the smallest node that may be split", 20)
    region_rows = Setting(
        "the most rows that a task holds; it changes only the plan", 100_000
    )

    tunable = PruningParams._fields
    unshared = ("min_n",)

    def check_settings(self) -> None:
        self._require_range("tree_depth", 0, MAX_LEVELS)
        self._require_range("cost_complexity", 0)
        self._require_range("min_n", 1, self["region_rows"])

    def fit_each(self, df: DataFrame, grid: Grid) -> list[RegressionTreeModel]:
        """Fit each candidate. The design matrix is only read for packing, so it is not persisted."""
        return self.fit_design(
            df, repartition_design_matrix(self._unstored_design(df)), grid
        )

    def fit_design(
        self, df: DataFrame, design_df: DataFrame, grid: Grid
    ) -> list[RegressionTreeModel]:
        pruning_params = self._prunings(grid)
        trees_by_fold = self._grow(design_df, pruning_params, [NO_HOLDOUT_FOLD])
        if not trees_by_fold:
            raise NoTrainingRowsError
        return [
            self._model(df, LinkedTrees(trees_by_fold[NO_HOLDOUT_FOLD][p.min_n]), p)
            for p in pruning_params
        ]

    def held_out(
        self, design_df: DataFrame, grid: Grid, holdout_folds: Sequence[int]
    ) -> DataFrame:
        return explode_predictions(
            self.with_held_out(design_df, grid, holdout_folds, "all"), "all"
        )

    def scorer(self, design_df: DataFrame, holdout_folds: Sequence[int]) -> Scorer:
        def score(grid: Grid) -> list[tuple]:
            return compute_fold_scores_from_arrays(
                self.with_held_out(design_df, grid, holdout_folds, "all"),
                "all",
                len(grid),
            )

        return score

    def with_held_out(
        self,
        design_df: DataFrame,
        grid: Grid,
        holdout_folds: Sequence[int],
        output_col: str,
    ) -> DataFrame:
        pruning_params = self._prunings(grid)
        trees_by_fold = self._grow(design_df, pruning_params, holdout_folds)
        broadcast_trees = broadcast_object(design_df.sparkSession, trees_by_fold)
        candidates_by_min_n = dict(
            positions_by_label(np.array([params.min_n for params in pruning_params]))
        )
        tree_cache = {}

        def iter_pruned_trees(
            fold: int,
        ) -> Iterator[tuple[np.ndarray, LinkedTrees, np.ndarray]]:
            for min_n, candidates in candidates_by_min_n.items():
                if (fold, min_n) not in tree_cache:
                    tree = LinkedTrees(broadcast_trees.value[fold][min_n])
                    leaf_masks = prune(tree, [pruning_params[c] for c in candidates])
                    tree_cache[fold, min_n] = (
                        tree,
                        tree.cut_back(tree.nodes["mean"], leaf_masks).T.copy(),
                    )
                yield candidates, *tree_cache[fold, min_n]

        @arrow_udf("array<double>")
        def predict(folds: pa.Array, vectors: pa.Array) -> pa.Array:
            x = to_matrix(vectors)
            predictions = np.empty((len(vectors), len(pruning_params)))
            for fold, row_idx in positions_by_label(folds.to_numpy()):
                for candidates, tree, means in iter_pruned_trees(fold):
                    predictions[np.ix_(row_idx, candidates)] = means[
                        tree.leaves(x[row_idx])[0]
                    ]
            return from_matrix(predictions)

        return design_df.filter(col("fold").isin(*trees_by_fold)).withColumn(
            output_col, predict("fold", "x")
        )

    def _prunings(self, grid: Grid) -> list[PruningParams]:
        return [
            PruningParams(*(candidate[name] for name in self.tunable))
            for candidate in self.candidates(grid)
        ]

    def _grow(
        self,
        design_df: DataFrame,
        pruning_params: Sequence[PruningParams],
        holdout_folds: Sequence[int],
    ) -> dict[int, dict[int, np.ndarray]]:
        """Grow the unpruned trees and return their nodes, keyed by holdout fold and ``min_n``."""
        with stored_packs(design_df.select("fold", "y", "x")) as packed_df:
            return self._grow_packed(packed_df, pruning_params, holdout_folds)

    def _grow_packed(
        self,
        packed_df: DataFrame,
        pruning_params: Sequence[PruningParams],
        holdout_folds: Sequence[int],
    ) -> dict[int, dict[int, np.ndarray]]:
        min_n_values = sorted({params.min_n for params in pruning_params})
        max_depth = max(params.tree_depth for params in pruning_params)
        # A subtree removes at most its root's SSE, so a node with SSE below the leaf penalty stays a leaf.
        min_complexity = min(params.cost_complexity for params in pruning_params)
        extents = packed_extents(packed_df, holdout_folds)
        tree_configs = [
            TreeConfig(
                fold,
                Limits(max_depth, min_n, min_leaf(min_n), min_complexity * extent.sse),
            )
            for fold, extent in extents.items()
            for min_n in min_n_values
        ]
        if not tree_configs:
            return {}
        trunk = grow_trunk(
            packed_df, tree_configs, extents, self["region_rows"], packed=True
        )
        broadcast_trunk = broadcast_object(
            packed_df.sparkSession, (trunk, trunk.trees.node_ids())
        )
        num_features = len(extents[tree_configs[0].holdout].low) - 1

        def grow_subtrees(region: pa.Table) -> pa.Table:
            (local_trunk, node_ids), tables = broadcast_trunk.value, []
            for roots, trees in local_trunk.finish(
                deserialize_runs(region, num_features)
            ):
                tree_ids = np.resize(
                    local_trunk.nodes["grower"][roots], len(trees.nodes)
                )
                tree_ids = trees.cut_back(tree_ids, np.ones((1, len(tree_ids)), bool))[
                    0
                ]
                tables.append(
                    _nodes_to_table(
                        trees.nodes, tree_ids, trees.node_ids(node_ids[roots])
                    )
                )
            return pa.concat_tables(tables)

        regions = group_by_spread(trunk.deal_runs(packed_df), ["region"])
        subtree_nodes = regions.applyInArrow(grow_subtrees, NODE_SCHEMA)
        subtree_nodes = collect_bounded(
            subtree_nodes, MAX_NODES, "tree nodes; lower tree_depth"
        )
        trunk_nodes = _nodes_to_table(
            trunk.nodes, trunk.nodes["grower"], trunk.trees.node_ids()
        )
        table = pa.concat_tables(
            [subtree_nodes, trunk_nodes.filter(trunk.nodes["region"] == NO_REGION)]
        )
        trees_by_fold: dict[int, dict[int, np.ndarray]] = {fold: {} for fold in extents}
        for tree_id, row_idx in positions_by_label(table["grower"].to_numpy()):
            holdout_fold, limits, *_ = tree_configs[tree_id]
            trees_by_fold[holdout_fold][limits.min_split] = _table_to_nodes(
                table.take(row_idx)
            )
        return trees_by_fold

    def _model(
        self, df: DataFrame, tree: LinkedTrees, params: PruningParams
    ) -> RegressionTreeModel:
        settings = self._model_settings(df)
        node_ids = tree.node_ids()
        leaf_masks = prune(tree, [params])
        is_retained = tree.cut_back(node_ids, leaf_masks)[0] == node_ids
        rows = []
        for node_id, is_leaf, node in zip(
            node_ids[is_retained], leaf_masks[0, is_retained], tree.nodes[is_retained]
        ):
            feature, threshold, *statistics = node.tolist()
            split_rule = (
                (None, None)
                if is_leaf
                else (settings["predictors"][feature], threshold)
            )
            rows.append((node_id, *split_rule, *statistics))
        nodes_df = create_small_dataframe(df.sparkSession, rows, MODEL_SCHEMA)
        return RegressionTreeModel(**settings).with_tables(nodes=nodes_df)
