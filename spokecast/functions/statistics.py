"""Aggregate expressions for regression metrics and dispersion.

Constant columns are detected by comparing min and max: merging partial variances can produce a
tiny positive value, which would turn an undefined correlation into numerical noise.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    sqrt,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

METRICS = ("rmse", "mae", "rsq")
LARGER_IS_BETTER = ("rsq",)


def has_multiple_values(value: Column) -> Column:
    """Check whether the group contains at least two distinct values."""
    return F.min(value) < F.max(value)


def sample_sd(value: Column) -> Column:
    """Compute the sample standard deviation: null for n < 2, exactly 0 for a constant column."""
    return when(has_multiple_values(value), stddev_samp(value)).when(
        count(value) > 1, 0.0
    )


def correlation(a: Column, b: Column) -> Column:
    """Return the Pearson correlation, or null if either column is constant.

    Any nulls must occur in the same rows of both columns.
    """
    stddev_product = stddev_pop(a) * stddev_pop(b)
    return when(
        has_multiple_values(a) & has_multiple_values(b),
        try_divide(covar_pop(a, b), stddev_product),
    )


def rmse(label: Column, prediction: Column) -> Column:
    """Compute the root mean squared error."""
    error = label - prediction
    return sqrt(avg(error * error))


def mae(label: Column, prediction: Column) -> Column:
    """Compute the mean absolute error."""
    return avg(F.abs(label - prediction))


def rsq(label: Column, prediction: Column) -> Column:
    """Compute R-squared as the squared correlation of label and prediction, not ``1 - SSE/SST``."""
    r_squared = F.pow(correlation(label, prediction), 2)
    return when(r_squared > 1, 1.0).otherwise(r_squared)


def regression_metrics(
    label_col: str = "y", prediction_col: str = "prediction"
) -> list[Column]:
    """Return ``n``, ``rmse``, ``mae`` and ``rsq`` for a single ``agg`` over non-null pairs."""
    columns = col(label_col), col(prediction_col)
    return [
        count("*").alias("n"),
        rmse(*columns).alias("rmse"),
        mae(*columns).alias("mae"),
        rsq(*columns).alias("rsq"),
    ]
