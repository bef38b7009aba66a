"""Single-pass aggregation of means and cross-products, the sufficient statistics of linear models.

Each task pre-aggregates its rows into a few small matrices before the shuffle, so hot keys do not
cause skew. The matrices are centred and merged pairwise (Chan, Golub and LeVeque, 1979), which
avoids catastrophic cancellation with large offsets and gives constant columns exactly 0 variance.
"""

import functools
import operator
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id, sqrt
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from spokecast.operators.arrays import positions_by_label, iter_sorted_groups, to_matrix
from spokecast.sources.tables import to_arrow_batches

PARTIAL_COLUMNS = "label int, moments binary"


@dataclass(frozen=True)
class Moments:
    """Total weight, means and centred cross-products (scatter matrix) of a set of columns."""

    n: float
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, weights: np.ndarray | None = None) -> "Moments":
        """Compute the moments of a non-empty matrix, with optional row weights."""
        centred = values - values[0]
        row_weights = np.ones(len(values)) if weights is None else weights
        offset = row_weights @ centred / row_weights.sum()
        centred -= offset
        if weights is not None:
            centred *= np.sqrt(weights)[:, None]
        return cls(float(row_weights.sum()), values[0] + offset, centred.T @ centred)

    def __add__(self, other: "Moments") -> "Moments":
        n = self.n + other.n
        delta = other.mean - self.mean
        correction = np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(
            n,
            self.mean + delta * (other.n / n),
            self.scatter + other.scatter + correction,
        )

    @property
    def sd(self) -> np.ndarray:
        """Population standard deviations."""
        return np.sqrt(np.diag(self.scatter) / self.n)

    def correlation(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN for pairs involving a constant column."""
        norms = np.sqrt(np.diag(self.scatter))
        norms = np.where(norms > 0, norms, np.nan)
        return np.clip(self.scatter / np.outer(norms, norms), -1, 1)

    def select(self, indices: Sequence[int]) -> "Moments":
        """Return the moments of the columns at the given indices."""
        return Moments(
            self.n, self.mean[indices], self.scatter[np.ix_(indices, indices)]
        )

    def pack(self) -> bytes:
        """Serialize the moments for storage in a binary column."""
        return np.concatenate(
            [[len(self.mean), self.n], self.mean, self.scatter.ravel()]
        ).tobytes()

    @classmethod
    def unpack(cls, payload: bytes) -> "Moments":
        """Deserialize the output of ``pack``."""
        values = np.frombuffer(payload)
        n_columns = int(values[0])
        mean, scatter = np.split(values[2:], [n_columns])
        return cls(float(values[1]), mean, scatter.reshape(n_columns, n_columns))


LabelledMoments = Iterable[tuple[int, Moments]]
Summarise = Callable[[pa.RecordBatch], LabelledMoments]


def to_xy_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Return a batch's feature matrix ``x`` with the target ``y`` appended as the last column."""
    return np.column_stack([to_matrix(batch["x"]), batch["y"].to_numpy()])


def whole_batch(batch: pa.RecordBatch) -> LabelledMoments:
    """Yield the feature and target moments of the entire batch under label 0."""
    yield 0, Moments.of(to_xy_matrix(batch))


def by_fold(batch: pa.RecordBatch) -> LabelledMoments:
    """Yield the feature and target moments for each value of the integer column ``fold``."""
    values = to_xy_matrix(batch)
    for fold, indices in positions_by_label(batch["fold"].to_numpy()):
        yield fold, Moments.of(values[indices])


def merge_moments_except(
    moments: Mapping[int, Moments], excluded_label: int
) -> Moments | None:
    """Merge the moments of all labels except ``excluded_label``, or return None if none remain."""
    remaining = [
        partial for label, partial in sorted(moments.items()) if label != excluded_label
    ]
    return functools.reduce(operator.add, remaining) if remaining else None


def _deserialize_moments(batch: pa.RecordBatch) -> LabelledMoments:
    return zip(
        batch["label"].to_pylist(), map(Moments.unpack, batch["moments"].to_pylist())
    )


def _serialize_moments(totals: Mapping[int, Moments]) -> list[tuple]:
    return [(label, moments.pack()) for label, moments in totals.items()]


def _aggregate_moments(
    batches: Iterable[pa.RecordBatch], summarise: Summarise
) -> dict[int, Moments]:
    totals: dict[int, Moments] = {}
    for batch in batches:
        for label, moments in summarise(batch):
            totals[label] = totals[label] + moments if label in totals else moments
    return totals


def _reduce_within_partitions(
    df: DataFrame,
    keys: Sequence[str],
    summarise: Summarise,
    to_rows: Callable[[dict[int, Moments]], Iterable[tuple]],
    output_ddl: str,
) -> DataFrame:
    key_fields = [StructField(key, df.schema[key].dataType) for key in keys]
    schema = StructType(key_fields + StructType.fromDDL(output_ddl).fields)
    arrow_schema = to_arrow_schema(schema)

    def reduce_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (*key, *row)
            for key, group_batches in iter_sorted_groups(batches, keys)
            for row in to_rows(_aggregate_moments(group_batches, summarise))
        )
        return to_arrow_batches(rows, arrow_schema)

    return (df.sortWithinPartitions(*keys) if keys else df).mapInArrow(
        reduce_groups, schema
    )


def collect_moments(
    df: DataFrame, summarise: Summarise = whole_batch
) -> dict[int, Moments]:
    """Aggregate moments over a bounded set of labels, such as folds, and collect them.

    Partial aggregates from p partitions are merged in about sqrt(p) groups, so each merge task and
    the driver handle only about sqrt(p) of them per label.
    """
    partials_df = _reduce_within_partitions(
        df, [], summarise, _serialize_moments, PARTIAL_COLUMNS
    )
    salted_df = partials_df.withColumn("salt", floor(sqrt(spark_partition_id())))
    shuffled_df = salted_df.repartition("label", "salt")
    merged_df = _reduce_within_partitions(
        shuffled_df, [], _deserialize_moments, _serialize_moments, PARTIAL_COLUMNS
    )
    return _aggregate_moments(merged_df.toArrow().to_batches(), _deserialize_moments)


def solve_by_group(
    df: DataFrame,
    keys: Sequence[str],
    solve: Callable[[dict[int, Moments]], Iterable[tuple]],
    output_ddl: str,
    summarise: Summarise = whole_batch,
) -> DataFrame:
    """Aggregate moments by ``keys`` and apply ``solve`` to each group on the executors.

    ``solve`` receives one group's moments by label and returns rows matching ``output_ddl``. The
    group keys are prepended to each output row. Any number of groups is supported, and no task
    needs to hold all of a group's rows in memory.
    """
    partials_df = _reduce_within_partitions(
        df, keys, summarise, _serialize_moments, PARTIAL_COLUMNS
    )
    shuffled_df = partials_df.repartition(*keys)
    return _reduce_within_partitions(
        shuffled_df, keys, _deserialize_moments, solve, output_ddl
    )
