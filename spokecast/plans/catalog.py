"""Registry of the reports that can be run by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from spokecast.plans import (
    evaluation,
    exploration,
    features,
    inputs,
    linear_models,
    local_models,
    stacks,
    tree_models,
    tuning_runs,
    uploads,
    workflow_searches,
)

MODULES = (
    exploration,
    inputs,
    uploads,
    features,
    linear_models,
    tree_models,
    local_models,
    evaluation,
    tuning_runs,
    stacks,
    workflow_searches,
)

# A report is any public function defined in these modules that takes a ``data_dir``.
REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(function).parameters
}
