"""Tests for CSV I/O, shared storage, keyed tables and the history table."""

from datetime import datetime
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from spokecast.plans.history import merge_deliveries
from spokecast.sources import storage
from spokecast.sources.csv_files import read_csv, write_csv
from spokecast.sources.keyed_table import KeyedTable
from spokecast.sources.tables import create_small_dataframe
from tests import brute_force as brute
from tests.support import assert_same_rows, values


def test_read_csv_infers_schema_and_parses_empty_and_na_as_null(spark, tmp_path):
    lines = ["at,v,t", "2024-03-10 02:00:00,1.5,a", "NA,NA,NA", ',"",""']
    (tmp_path / "in.csv").write_text("\r\n".join(lines), "utf-8-sig")
    df = read_csv(spark, f"{tmp_path}/in.csv")
    assert df.dtypes == [("at", "timestamp_ntz"), ("v", "double"), ("t", "string")]
    assert values(df) == [
        (datetime(2024, 3, 10, 2), 1.5, "a"),
        *[(None, None, None)] * 2,
    ]
    write_csv(df, f"{tmp_path}/out", delimiter=";")
    assert_same_rows(read_csv(spark, f"{tmp_path}/out", df.schema, delimiter=";"), df)


@pytest.mark.parametrize(
    "second", ["a,b\nx,2\n", "b,a\n1,2\n"], ids=["bad value", "other header"]
)
def test_read_csv_raises_on_schema_mismatch(spark, tmp_path, second):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n3,4\n")
    (tmp_path / "2.csv").write_text(second)
    with pytest.raises(Py4JJavaError):
        read_csv(spark, str(tmp_path), StructType.fromDDL("a int, b int")).collect()


def test_read_csv_parses_infinity_variants_and_rejects_invalid_doubles(spark, tmp_path):
    schema = StructType.fromDDL("v double")
    path = tmp_path / "in.csv"
    path.write_text("v\nInf\ninf\nInfinity\n")
    assert values(read_csv(spark, str(path), schema)) == [(float("inf"),)] * 3
    path.write_text("v\nwarm\n")
    with pytest.raises(PySparkException, match="v is no double: warm"):
        read_csv(spark, str(path), schema).collect()


def test_read_csv_parses_timestamps_without_timezone_conversion(spark, tmp_path):
    (tmp_path / "in.csv").write_text("at\n2024-03-10 02:00:00\n2024-03-10T02:00:00Z\n")
    df = read_csv(spark, f"{tmp_path}/in.csv", StructType.fromDDL("at timestamp_ntz"))
    assert values(df) == [(datetime(2024, 3, 10, 2),)] * 2


def test_write_csv_overwrites_only_previous_output(spark, tmp_path):
    for n_rows in (5, 2):
        write_csv(spark.range(n_rows), f"{tmp_path}/out")
    assert read_csv(spark, f"{tmp_path}/out").count() == 2
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "out").exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
    )
    assert storage.get_shared_folder(configured_session) == "/shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_upsert_rewrites_only_affected_buckets_and_ignores_uncommitted_writes(
    spark, tmp_path
):
    schema_ddl = "id int, version int, note string"
    bucket_expr = (col("id") / 10).cast("int")
    table = KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(schema_ddl),
        ["id"],
        ["version"],
        bucket_expr,
    )
    assert values(table.read()) == []
    table.upsert(
        create_small_dataframe(
            spark, [(1, 1, "a"), (2, 5, "b"), (11, 1, "c")], schema_ddl
        ),
        "first",
    )

    uncommitted_dir = tmp_path / "0000000002-second" / "bucket=0"
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-0.parquet").write_text(
        "a file cut short, made up for the test"
    )
    assert table.batches() == {"first"} and table.read().count() == 3

    table.upsert(
        create_small_dataframe(spark, [(1, 2, None), (2, 4, "stale")], schema_ddl),
        "second",
    )
    table.upsert(
        create_small_dataframe(spark, [(1, 9, "replayed")], schema_ddl), "second"
    )
    assert sorted(values(table.read())) == [(1, 2, None), (2, 5, "b"), (11, 1, "c")]
    assert table.superseded() == [f"{tmp_path}/0000000001-first/bucket=0"]


def test_merge_deliveries_is_idempotent_and_order_independent(spark, odd, tmp_path):
    train_table = odd.arrow("rentals_train")

    def write_delivery(name: str, batch: pa.Table) -> None:
        (tmp_path / f"in/delivery={name}").mkdir(parents=True)
        pq.write_table(batch, tmp_path / f"in/delivery={name}/rows.parquet")

    write_delivery("2024-02-01 10%3A00", train_table[1000:])
    merge_deliveries(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    write_delivery("007", train_table[:1000])
    write_delivery("again", train_table[1000:])
    history_df = merge_deliveries(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_same_rows(
        history_df.toPandas(), brute.get_latest_per_key(odd["rentals_train"])
    )

    merge_deliveries(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    quarantined_pdf = pd.read_parquet(tmp_path / "out/quarantine").query(
        "delivery != 'again'"
    )
    null_key_pdf = odd["rentals_train"].query("station_id.isna() or datetime.isna()")
    assert sorted(quarantined_pdf["row_id"]) == sorted(null_key_pdf["row_id"])
