"""Hadoop file system helpers and shared scratch space for intermediate tables."""

import contextlib
import functools
import json
import tempfile
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def require_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise unless the folder is missing, empty, or holds complete or partial Spark output."""
    markers = ("_SUCCESS", "_temporary", "metadata/_SUCCESS", "metadata/_temporary")
    if not exists(spark, folder) or any(
        exists(spark, f"{folder}/{marker}") for marker in markers
    ):
        return
    if not all(name.startswith("part-") for name in children(spark, folder)):
        raise FileExistsError(f"{folder} holds something other than earlier output")


def commit_folder(spark: SparkSession, staging_path: str, target_path: str) -> None:
    """Rename a staged folder or file to its target path, which must not already exist."""
    fs, source = _locate(spark, staging_path)
    _, destination = _locate(spark, target_path)
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"could not publish {staging_path} as {target_path}")


def write_json_atomic(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically write a small JSON value to a path that must not already exist."""
    staging_path = f"{path}-draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, staging_path)
    with contextlib.closing(fs.create(hadoop_path)) as stream:
        stream.write(json.dumps(content).encode())
    commit_folder(spark, staging_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON value written by ``write_json_atomic``."""
    fs, hadoop_path = _locate(spark, path)
    with contextlib.closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokecast-"))
    return sc.getCheckpointDir()


@functools.cache
def _get_scratch_root(spark: SparkSession, shared: str) -> str:
    root = f"{shared.rstrip('/')}/spokecast-{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, root)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return root


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's scratch root, which is deleted on exit."""
    return f"{_get_scratch_root(spark, get_shared_folder(spark))}/{label}-{uuid.uuid4().hex}"


@contextlib.contextmanager
def working_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch folder and delete it when the context exits."""
    folder = new_scratch_path(spark, label)
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)
