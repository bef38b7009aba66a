"""Test invariants and holdout accuracy of the tree, forest and Bayesian tree reports."""

import numpy as np
import pytest
from spokecast.plans.methods import FOLDS, TrainingContext
from tests import brute_force as brute


@pytest.fixture(scope="module")
def rows(odd):
    return brute.prepare_training_rows(odd["rentals_train"])


def linear_rmse(rows, num_folds: int = 5) -> float:
    predictions = brute.predict_out_of_fold(rows, brute.least_squares, num_folds)
    return brute.compute_metrics(predictions["y"], predictions["prediction"])["rmse"]


def test_tree_grid_predictions_are_not_materialized(steps, stored):
    training = TrainingContext(stored(steps))
    assert set(training.with_tree_grid().inputFiles()) == set(
        training.design(FOLDS).inputFiles()
    )
