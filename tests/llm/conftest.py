import duckdb
import pyarrow as pa
import pytest

from spokecast.llm.queries import load_report_sql
from tests.llm.corpora import COLLIDING_COLUMN_NAMES, write_parquet_parts


@pytest.fixture(scope="session")
def corpus(spark, tmp_path_factory):
    """Return a function that builds a Parquet-backed documents table from texts keyed by id.

    With ``untidy``, it adds a duplicate row, a row with a null id and colliding column names.
    """

    def create_corpus(texts: dict, untidy: bool = True, **columns: dict):
        ids = list(texts)
        row_ids = [*ids, *ids[-1:] * 2] if untidy else ids
        table = {
            "doc_id": pa.array(
                [*row_ids[:-1], None] if untidy and ids else row_ids, pa.int64()
            ),
            "text": pa.array([texts[doc_id] for doc_id in row_ids], pa.string()),
        }
        for name, values in ({"lang": {}, "source": {}} | columns).items():
            table[name] = pa.array(
                [values.get(doc_id) for doc_id in row_ids], pa.string()
            )
        if untidy:
            table |= {
                name: pa.array(["other"] * len(row_ids), pa.string())
                for name in COLLIDING_COLUMN_NAMES
            }
        return spark.read.parquet(
            write_parquet_parts(pa.table(table), tmp_path_factory.mktemp("docs"))
        )

    return create_corpus


@pytest.fixture(scope="session")
def in_sql(plain):
    """Return a function that runs a report's SQL against the sample tables in DuckDB."""
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{plain.path}/{name}.parquet'")
    return lambda report: pa.table(connection.sql(load_report_sql(report.__name__)))
