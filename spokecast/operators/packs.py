"""Store design matrix rows in *packs*: large row batches, each serialized as one binary value.

This lets a job that repeatedly reads or shuffles the same rows convert them only once. Features are
dictionary-encoded, and low-cardinality features are encoded jointly as a *bundle*. The encoding is
lossless. Packs are temporary data for a single job and are never part of a saved model.
"""

import contextlib
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from spokecast.operators.arrays import from_matrix, gather, coalesce_batches, to_matrix
from spokecast.sources.storage import working_folder

ROWS_PER_PACK = 60_000
CODES_PER_BUNDLE = 1024

# Parquet's defaults are tuned for small values and would buffer 100 or more packs in memory.
LARGE_VALUE_PARQUET_OPTIONS = {
    "parquet.block.size": 4 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


class Bundle(NamedTuple):
    """A group of ``features`` that are dictionary-encoded together.

    ``values`` has one column per distinct combination, and ``codes`` maps each row to its column.
    """

    features: list[int]
    values: np.ndarray
    codes: np.ndarray

    def take(self, indices: np.ndarray) -> "Bundle":
        """Select rows by index and drop unused dictionary entries."""
        codes = gather(self.codes, indices)
        is_used = np.bincount(codes, minlength=self.values.shape[1]) > 0
        code_map = (is_used.cumsum() - 1).astype(codes.dtype)
        return Bundle(
            self.features,
            self.values.compress(is_used, axis=1),
            gather(code_map, codes),
        )


def _bundle_features(x: np.ndarray) -> list[Bundle]:
    """Dictionary-encode features and bundle them greedily in ascending order of cardinality.

    A feature is merged into the previous bundle if the result needs at most ``CODES_PER_BUNDLE``
    codes.
    """
    factorized = [pd.factorize(column) for column in x.T]
    bundles = []
    for j in sorted(range(len(factorized)), key=lambda j: len(factorized[j][1])):
        codes, values = factorized[j]
        bundle = Bundle([j], values[None], codes)
        if bundles and len(values) <= CODES_PER_BUNDLE:
            joint_codes, pairs = pd.factorize(bundles[-1].codes * len(values) + codes)
            if len(pairs) <= CODES_PER_BUNDLE:
                (features, prev_values, _), (prev_codes, new_codes) = (
                    bundles.pop(),
                    np.divmod(pairs, len(values)),
                )
                bundle = Bundle(
                    [*features, j],
                    np.vstack([prev_values[:, prev_codes], values[new_codes]]),
                    joint_codes,
                )
        bundles.append(bundle)
    return [
        b._replace(codes=b.codes.astype(np.min_scalar_type(b.codes.max())))
        for b in bundles
    ]


class Pack(NamedTuple):
    """A batch of complete rows: features ``x`` encoded as ``bundles``, plus other ``columns``."""

    bundles: list[Bundle]
    columns: pa.Table

    @classmethod
    def of(cls, table: pa.Table) -> "Pack":
        """Build a pack from an Arrow table containing ``x`` and at least one other column."""
        return cls(
            _bundle_features(to_matrix(table["x"])),
            table.drop_columns("x").combine_chunks(),
        )

    @classmethod
    def from_bytes(cls, payload: pa.BinaryScalar) -> "Pack":
        """Deserialize the output of ``to_bytes``."""
        bundles, columns = pickle.loads(payload.as_buffer())
        return cls([Bundle(*bundle) for bundle in bundles], columns)

    def to_bytes(self) -> bytes:
        """Serialize the pack for storage in a binary column."""
        return pickle.dumps(([tuple(bundle) for bundle in self.bundles], self.columns))

    def take(self, indices: np.ndarray) -> "Pack":
        """Select rows by index."""
        return Pack(
            [bundle.take(indices) for bundle in self.bundles],
            self.columns.take(indices),
        )

    def x(self) -> np.ndarray:
        """Decode the features into a column-major matrix."""
        decoded = np.empty(
            (sum(len(bundle.features) for bundle in self.bundles), len(self.columns))
        )
        for features, values, codes in self.bundles:
            codes = codes.astype(int)
            for j, feature_values in zip(features, values):
                feature_values.take(codes, out=decoded[j], mode="wrap")
        return decoded.T

    def rows(self) -> pa.Table:
        """Decode the pack into an Arrow table (the inverse of ``of``)."""
        return self.columns.append_column("x", from_matrix(self.x()))


def deserialize_packs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Pack]]:
    """Yield (pack ID, pack) pairs from batches of a ``stored_packs`` DataFrame."""
    for batch in batches:
        yield from zip(
            batch["pack"].to_pylist(), map(Pack.from_bytes, batch["content"])
        )


@contextlib.contextmanager
def stored_values(frame: DataFrame) -> Iterator[DataFrame]:
    """Stage a DataFrame of pack-sized rows as temporary Parquet files until the context exits."""
    with working_folder(frame.sparkSession, "packs") as temp_dir:
        frame.write.options(**LARGE_VALUE_PARQUET_OPTIONS).parquet(f"{temp_dir}/table")
        yield frame.sparkSession.read.schema(frame.schema).parquet(f"{temp_dir}/table")


def stored_packs(
    df: DataFrame,
    preprocess: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
) -> contextlib.AbstractContextManager[DataFrame]:
    """Serialize rows into packs and stage them in temporary storage until the context exits.

    The result has an ID column ``pack`` and a binary column ``content``. If given, ``preprocess``
    transforms the input batches before they are packed.
    """

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(preprocess(batches), ROWS_PER_PACK):
            yield pa.record_batch({"content": [Pack.of(chunk).to_bytes()]})

    packs_df = df.mapInArrow(serialize_partition, "content binary")
    return stored_values(packs_df.withColumn("pack", monotonically_increasing_id()))
