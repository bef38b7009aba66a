"""Check that the query plans used for large tables return the same results as those for small tables."""

import math

import pytest

from spokecast.llm import queries
from spokecast.operators import skew
from tests.llm.corpora import write_parquet_parts
from tests.support import assert_same_rows

QUERIES_WITH_LOOKUPS = [
    queries.benchmark_contamination,
    queries.url_verdicts,
    queries.near_duplicate_components,
    queries.predicted_languages,
    queries.packed_pieces,
    queries.repeated_bytes,
    queries.quality_verdicts,
    queries.shared_lines,
]


@pytest.fixture(scope="module")
def scattered(plain, tmp_path_factory) -> str:
    """Write each sample table as multiple Parquet part files and return the parent directory."""
    data_dir = tmp_path_factory.mktemp("scattered")
    for name in ("documents", "pages", "labels", "benchmark"):
        write_parquet_parts(plain.arrow(name), data_dir / f"{name}.parquet", parts=5)
    return str(data_dir)


@pytest.mark.parametrize("report", QUERIES_WITH_LOOKUPS)
def test_results_are_independent_of_broadcast_joins_and_file_layout(
    spark, plain, scattered, report, monkeypatch, setting
):
    expected = report(spark, plain.path).toArrow()
    monkeypatch.setattr(skew, "_measured_bytes", lambda df: math.inf)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_same_rows(report(spark, scattered), expected)
