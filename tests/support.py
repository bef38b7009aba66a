"""Helpers for loading test tables and comparing results."""

import contextlib
import functools
import glob
import io
import math

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

TABLE_NAMES = (
    "rentals_train",
    "rentals_test",
    "uploads",
    "stations",
    "cities",
    "candidates",
    "heldout_log",
    "lineitem",
)


class ParquetTables:
    """A directory of Parquet tables, read without Spark."""

    def __init__(self, path: str):
        self.path = path

    def arrow(self, name: str) -> pa.Table:
        return pq.read_table(f"{self.path}/{name}.parquet")

    def __getitem__(self, name: str) -> pd.DataFrame:
        return self.arrow(name).to_pandas()

    @functools.cached_property
    def _database(self):
        connection = duckdb.connect()
        for name in TABLE_NAMES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{self.path}/{name}.parquet'"
            )
        return connection

    def sql(self, query: str) -> pa.Table:
        return pa.table(self._database.sql(query))


def to_records(table) -> list[dict]:
    """Convert a Spark, pandas or Arrow table to dicts. NaN becomes null only for pandas input."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pd.DataFrame):
        table = pa.Table.from_pandas(table, preserve_index=False)
    return table if isinstance(table, list) else table.to_pylist()


def values(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def assert_same_rows(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert that two non-empty tables match in any row order, with doubles within tolerance."""
    actual, expected = to_records(actual), to_records(expected)
    assert len(actual) == len(expected) > 0, (len(actual), len(expected))
    assert list(actual[0]) == list(expected[0]), (list(actual[0]), list(expected[0]))
    approx_columns = {
        name
        for row in actual
        for name, v in row.items()
        if isinstance(v, (float, list))
    }
    columns = sorted(actual[0], key=lambda name: name in approx_columns)

    def sort_key(row: dict) -> list:
        return [(row[name] is not None, row[name]) for name in columns]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert all(
            _is_close(actual_row[name], expected_row[name], tolerance)
            for name in columns
        ), (actual_row, expected_row)


def read_csv_folder(folder) -> pd.DataFrame:
    """Read and concatenate a folder's CSV files in filename order."""
    parts = [pd.read_csv(path) for path in sorted(glob.glob(f"{folder}/*.csv"))]
    return pd.concat(parts, ignore_index=True)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def collect_column_by_row_id(df: DataFrame, name: str = "prediction") -> np.ndarray:
    """Collect one column as an array, sorted by ascending ``row_id``."""
    return df.select("row_id", name).toPandas().sort_values("row_id")[name].to_numpy()
