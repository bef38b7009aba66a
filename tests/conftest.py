import os

import numpy as np
import pandas as pd
import pytest

from spokecast.session import create_local_session
from tests.odd_tables import write_edge_case_tables
from tests.support import ParquetTables


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(os.cpu_count(), memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    # Use a zone with daylight saving to verify that wall-clock times ignore the session time zone.
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def plain() -> ParquetTables:
    """Return the unmodified sample tables at the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return ParquetTables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def odd(plain, tmp_path_factory) -> ParquetTables:
    """Return the sample tables with a skewed city key and edge-case values added."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(plain, folder)
    return ParquetTables(str(folder))


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def steps() -> pd.DataFrame:
    """Generate rows whose label sums a step function, an interaction and noise (SD 0.3)."""
    rng = np.random.default_rng(3)
    a = rng.normal(size=1200).round(2)
    b = rng.integers(0, 12, 1200)
    c = rng.integers(0, 2, 1200)
    y = 2.0 * (a > 0.3) + 3.0 * ((b > 5) == c) + rng.normal(0, 0.3, 1200)
    return pd.DataFrame({"row_id": range(1200), "a": a, "b": b, "c": c, "y": y})


@pytest.fixture(scope="session")
def stored(spark, tmp_path_factory):
    """Return a function that converts a pandas DataFrame to a Parquet-backed Spark DataFrame."""

    def to_spark_df(pandas_df: pd.DataFrame):
        path = str(tmp_path_factory.mktemp("rows") / "rows.parquet")
        pandas_df.to_parquet(path, index=False, coerce_timestamps="us")
        return spark.read.parquet(path)

    return to_spark_df
