"""Shared storage helpers for marker files and scratch tables that survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

_FINISHED = "_FINISHED"


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path, supporting any URI that Spark can write to."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def mark(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so it cannot be partially written."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, True).close()


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Write a completion marker to a folder. Overwriting the folder removes the marker."""
    mark(spark, f"{folder}/{_FINISHED}")


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a completion marker."""
    return exists(spark, f"{folder}/{_FINISHED}")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tillsight-")


def generate_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/tillsight-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back. It is deleted on application exit.

    Unlike a cache, the table survives executor loss and does not need to be unpersisted. Its size
    is also available to Spark for join planning.
    """
    spark = frame.sparkSession
    path = generate_scratch_path(spark, "scratch")
    frame.write.parquet(path, partitionBy=list(partition_by) or None)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique path in the shared folder and delete it recursively on exit."""
    path = generate_scratch_path(spark, "scratch")
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)
