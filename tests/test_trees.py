"""Test regression trees and forests against brute-force reference implementations."""

import cProfile
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokecast.functions.folds import Folds
from spokecast.operators.arrays import from_matrix
from spokecast.operators.cuts import Histogram, make_intervals
from spokecast.operators.extents import Extent, packed_extents, training_extents
from spokecast.operators.packs import Pack, stored_packs
from spokecast.operators.regressor import (
    NO_HOLDOUT_FOLD,
    compute_fold_scores_from_arrays,
    compute_fold_scores,
    explode_predictions,
)
from spokecast.operators.subtrees import (
    LEAF_FEATURE,
    RankedFeatures,
    Limits,
    LinkedTrees,
    grow_trees,
)
from spokecast.operators.tree import RegressionTree
from spokecast.operators.trunk import TreeConfig, grow_trunk, trains_on
from spokecast.operators.tuning import predict_held_out, regular_grid
from tests import brute_force as brute
from tests.support import assert_same_rows, collect_column_by_row_id

FEATURE_NAMES = ["a", "b", "c"]


def with_distinct_values_and_outlier(steps: pd.DataFrame) -> pd.DataFrame:
    """Add jitter to make the values of ``a`` distinct, and replace one with an extreme outlier."""
    jittered = steps["a"] + np.random.default_rng(0).normal(0, 1e-3, len(steps))
    return steps.assign(a=jittered.where(steps["row_id"] != 7, 1e12))


def expected_nodes(
    rows: pd.DataFrame, depth: int, complexity: float, min_n: int
) -> list[dict]:
    y = rows["y"].to_numpy()
    split_penalty = complexity * brute.sse(y)
    min_leaf = max(1, round(min_n / 3))
    nodes = brute.fit_tree(
        rows[FEATURE_NAMES].to_numpy(float), y, depth, min_n, min_leaf, split_penalty
    )
    columns = ["node_id", "feature", "threshold", "n", "mean", "sse"]
    return [
        dict(zip(columns, (node_id, None if j is None else FEATURE_NAMES[j], *rest)))
        for node_id, (j, *rest) in nodes.items()
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=40)
@given(st.integers(0, 10**6), st.integers(0, 7), st.integers(1, 9), st.integers(1, 3))
def test_sample_weights_are_equivalent_to_repeated_rows(
    seed, depth, min_split, min_leaf
):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, [2, 9, 500, 1], size=(60, 4)) / 4
    y = rng.integers(0, 5, 60) / 3
    weights = rng.poisson(1, 60)
    tree = LinkedTrees(
        grow_trees(
            RankedFeatures(x), y, weights[None], Limits(depth, min_split, min_leaf)
        )
    )
    expected = brute.fit_tree(
        x.repeat(weights, axis=0), y.repeat(weights), depth, min_split, min_leaf
    )
    assert sorted(expected) == tree.node_ids().tolist()
    for node_id, (feature, threshold, *statistics) in zip(
        tree.node_ids(), tree.nodes.tolist()
    ):
        split_rule = (None, None) if feature == LEAF_FEATURE else (feature, threshold)
        assert (*split_rule, *statistics) == pytest.approx(expected[node_id])
    leaf_counts = np.bincount(tree.leaves(x)[0], weights, len(tree.nodes))
    assert (leaf_counts == tree.nodes["n"])[~tree.is_split].all()


def test_cost_complexity_is_relative_to_root_sse(stored):
    df = stored(pd.DataFrame({"x": range(1, 9), "y": [0, 0, 2, 2, 10, 10, 10, 10]}))
    grid = regular_grid(cost_complexity=[0.01, 0.1, 1.0])
    trees = RegressionTree(tree_depth=4, min_n=2).fit_each(df, grid)
    assert [tree.nodes.where("feature IS NULL").count() for tree in trees] == [3, 2, 1]


@pytest.mark.parametrize(("region_rows", "depth"), [(5000, 6), (100, 9), (50, 2)])
def test_tree_matches_reference_across_region_sizes(steps, stored, region_rows, depth):
    rows = with_distinct_values_and_outlier(steps)
    tree = RegressionTree(
        tree_depth=depth, cost_complexity=1e-4, min_n=12, region_rows=region_rows
    )
    assert_same_rows(
        tree.fit(stored(rows)).nodes, expected_nodes(rows, depth, 1e-4, 12)
    )


def test_early_stopping_matches_post_pruning(steps, stored):
    rows = with_distinct_values_and_outlier(steps)
    tree = RegressionTree(
        tree_depth=30, cost_complexity=0.02, min_n=12, region_rows=100
    )
    assert_same_rows(tree.fit(stored(rows)).nodes, expected_nodes(rows, 30, 0.02, 12))


def test_finds_exact_split_within_outlying_cluster(stored):
    x = np.random.default_rng(0).random(600_000) + 1000 * (np.arange(600_000) % 5 == 0)
    tree = RegressionTree(tree_depth=1).fit(
        stored(pd.DataFrame({"x": x, "y": (x > 1000.37) * 1.0}))
    )
    leaves = tree.nodes.where("node_id > 1").orderBy("node_id").collect()
    assert (
        leaves[1].n == (x > 1000.37).sum() and sum(leaf.sse for leaf in leaves) < 1e-9
    )


def test_rare_group_is_split_regardless_of_other_grid_candidates(stored):
    rows = pd.DataFrame({"row_id": range(1500), "x": [1] * 8 + [0] * 1492})
    tree = RegressionTree(tree_depth=2, region_rows=200)
    grid = regular_grid(min_n=[2, 40])
    holdout_df = predict_held_out(
        tree, stored(rows.assign(y=rows["x"] * 90)), Folds(3), grid
    )
    assert [
        holdout_df.where(f"candidate = {i} AND prediction > 89").count() for i in (0, 1)
    ] == [8, 0]


@pytest.mark.parametrize(
    ("regressor", "grid"),
    [
        (
            RegressionTree(region_rows=300),
            regular_grid(tree_depth=[2, 7], cost_complexity=[0, 0.01], min_n=[2, 30]),
        ),
    ],
)
def test_shared_training_matches_fitting_candidates_separately(
    steps, stored, regressor, grid
):
    predictions = predict_held_out(regressor, stored(steps), Folds(3), grid).where(
        "fold = 1"
    )
    predictions = predictions.toPandas().sort_values("row_id")
    is_holdout = brute.assign_folds(steps["row_id"], 3) == 1
    train_df = stored(steps[~is_holdout])
    holdout_df = stored(steps[is_holdout])
    for i in (1, len(grid) - 2):
        candidate = regressor.with_settings(**grid[i])
        if isinstance(candidate, RegressionTree):
            expected_df = candidate.fit(train_df).transform(holdout_df)
        else:
            expected_df = predict_held_out(candidate, stored(steps), Folds(3)).where(
                "fold = 1"
            )
        actual = predictions[predictions["candidate"] == i]["prediction"]
        np.testing.assert_allclose(
            actual, collect_column_by_row_id(expected_df), atol=1e-6
        )


def test_trees_with_shared_trunk_shuffle_each_row_once(steps, stored):
    design_df = RegressionTree().design(stored(steps))
    configs = [
        TreeConfig(NO_HOLDOUT_FOLD, Limits(9, 3 * min_leaf, min_leaf))
        for min_leaf in (1, 2, 4)
    ]
    trunk = grow_trunk(
        design_df,
        configs,
        training_extents(design_df, [NO_HOLDOUT_FOLD]),
        region_rows=1000,
    )
    assert trunk.deal(design_df, trains_on).count() == len(steps)


def test_trees_diverge_when_shared_split_violates_min_leaf_size(steps, stored):
    rows = with_distinct_values_and_outlier(steps)
    rows.loc[rows["a"].nsmallest(3).index, "y"] += 14
    tree = RegressionTree(tree_depth=4, cost_complexity=0, region_rows=400)
    min_n_values = [2, 6, 40]
    for min_n, model in zip(
        min_n_values, tree.fit_each(stored(rows), regular_grid(min_n=min_n_values))
    ):
        assert_same_rows(model.nodes, expected_nodes(rows, 4, 0, min_n))


def test_histogram_emits_each_bin_once_across_batches():
    histogram = Histogram(
        make_intervals(0, np.arange(1), np.zeros(1), np.ones(1)), width=1
    )
    for _ in range(50):
        histogram.add(
            np.array([0, 0, 7]),
            np.array([[0.0], [1], [1]]),
            np.arange(3.0),
            np.full(3, 2),
        )
    bins = histogram.filled().select(["rows", "n", "total", "low"]).to_pydict()
    assert bins == {"rows": [50, 50], "n": [100, 100], "total": [0, 100], "low": [0, 1]}


def test_fold_scores_match_for_array_and_exploded_predictions(steps, stored):
    tree = RegressionTree()
    grid = regular_grid(tree_depth=range(6), min_n=[2, 9, 30])
    wide_df = tree.with_held_out(
        tree.design(stored(steps), Folds(2)), grid, range(2), "all"
    )
    expected = sorted(compute_fold_scores(explode_predictions(wide_df, "all")))
    assert expected[0].rsq is None
    assert compute_fold_scores_from_arrays(wide_df, "all", len(grid)) == [
        pytest.approx(tuple(row)) for row in expected
    ]


def test_row_replication_is_capped_as_tree_count_grows(spark):
    extents = {NO_HOLDOUT_FOLD: Extent(800_000, 1.0, *np.zeros((4, 2)))}

    def count_regions(num_trees: int) -> int:
        configs = [
            TreeConfig(NO_HOLDOUT_FOLD, Limits(99, 2, 1), 1, seed)
            for seed in range(num_trees)
        ]
        return len(
            set(grow_trunk(spark.range(1), configs, extents, 10**6).nodes["region"])
        )

    assert count_regions(2_500) == count_regions(10_000)


def test_pack_round_trip_and_row_selection_are_lossless():
    rng = np.random.default_rng(0)
    x = np.column_stack(
        [rng.random(70_000), *rng.integers(0, [[2], [300], [24]], (3, 70_000))]
    )
    table = pa.table({"y": rng.random(70_000), "x": from_matrix(x)})
    indices = np.arange(5, 70_000, 99)
    pack = Pack.from_bytes(pa.scalar(Pack.of(table).to_bytes()))
    assert [bundle.features for bundle in pack.bundles] == [[1, 3], [2], [0]]
    assert pack.rows().equals(table) and pack.take(indices).rows().equals(
        table.take(indices)
    )


def test_multilevel_trunk_scans_design_matrix_once(spark, steps, stored):
    design_df = RegressionTree().design(stored(steps))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    tracked_df = design_df.mapInArrow(count_rows, design_df.schema)
    extents = training_extents(design_df, [NO_HOLDOUT_FOLD])
    trunk = grow_trunk(
        tracked_df,
        [TreeConfig(NO_HOLDOUT_FOLD, Limits(9, 2, 1))],
        extents,
        region_rows=500,
    )
    assert trunk.nodes["depth"].max() >= 2 and rows_read.value == len(steps)


def test_fit_scans_source_once_without_materializing_design(
    spark, steps, stored, monkeypatch
):
    source_df = stored(steps)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.delattr("spokecast.operators.regressor.materialize")
    tree = RegressionTree(tree_depth=4, cost_complexity=0, min_n=12, region_rows=1000)
    nodes = tree.fit(source_df.mapInArrow(count_rows, source_df.schema)).nodes
    assert rows_read.value == len(steps)
    assert_same_rows(nodes, expected_nodes(steps, 4, 0, 12))


def test_packed_extents_match_training_extents(steps, stored):
    design_df = RegressionTree().design(
        stored(with_distinct_values_and_outlier(steps).assign(y=steps["y"] + 1e6)),
        Folds(3),
    )
    with stored_packs(design_df) as packs:
        actual = packed_extents(packs, range(3))
    for fold, extent in training_extents(design_df, range(3)).items():
        np.testing.assert_allclose(
            np.hstack(actual[fold]), np.hstack(extent), rtol=1e-9
        )


def test_later_passes_skip_rows_in_small_branches(steps, stored, monkeypatch):
    rows = steps.assign(y=np.exp(steps["b"] / 2) + steps["a"])
    retained_counts = []

    def stored_packs_spy(packs, read):
        retained_counts.append(sum(map(len, read(packs.toArrow().to_batches()))))
        return stored_packs(packs, read)

    monkeypatch.setattr("spokecast.operators.trunk.MIN_SPARED_ROWS", 1)
    monkeypatch.setattr("spokecast.operators.trunk.stored_packs", stored_packs_spy)
    tree = RegressionTree(tree_depth=6, cost_complexity=0, min_n=12, region_rows=300)
    assert_same_rows(tree.fit(stored(rows)).nodes, expected_nodes(rows, 6, 0, 12))
    assert retained_counts and max(retained_counts) <= len(rows) / 2


def test_sort_count_is_independent_of_tree_depth(steps):
    features = RankedFeatures(steps[FEATURE_NAMES].to_numpy(float))
    weights = np.ones((1, len(steps)), int)

    def count_sorts(depth: int) -> int:
        with cProfile.Profile() as profile:
            grow_trees(features, steps["y"].to_numpy(), weights, Limits(depth, 2, 1))
        return sum(
            call.callcount
            for call in profile.getstats()
            if "sort' of" in str(call.code)
        )

    assert 0 < count_sorts(2) == count_sorts(30)


@pytest.mark.parametrize("min_leaf", [1, 7])
def test_histogram_and_sort_based_splits_produce_same_trees(
    steps, monkeypatch, min_leaf
):
    x = steps[FEATURE_NAMES].round(1).to_numpy(float)
    y = steps["y"].to_numpy()
    weights = np.random.default_rng(0).poisson(1, (3, len(y)))
    limits = Limits(7, 2, min_leaf)
    sort_based_nodes = grow_trees(RankedFeatures(x), y, weights, limits, mtry=2)
    monkeypatch.setattr("spokecast.operators.subtrees.MIN_COUNTED_ROWS", 1)
    monkeypatch.setattr("spokecast.operators.subtrees.ROWS_PER_PART", 300)
    assert (
        grow_trees(RankedFeatures(x), y, weights, limits, mtry=2).tolist()
        == sort_based_nodes.tolist()
    )


def test_batched_trees_match_individually_grown_trees():
    rng = np.random.default_rng(0)
    features = RankedFeatures(rng.random((1000, 4)))
    y = np.log(rng.integers(3000, 3200, 1000))
    weights = rng.poisson(1, (20, 1000))

    def compute_splits(batch_weights: np.ndarray) -> list[tuple]:
        nodes = grow_trees(features, y, batch_weights, Limits(99, 2, 1))
        return nodes[nodes["feature"] != LEAF_FEATURE].tolist()

    assert sorted(compute_splits(weights)) == sorted(
        node for tree_weights in weights for node in compute_splits(tree_weights[None])
    )
