"""Helpers for shared storage, checkpointing and small-file I/O on the session's configured file system."""

from __future__ import annotations

import json
import tempfile
import uuid
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession


class StoredFile(NamedTuple):
    """Path, size in bytes and modification time of a file or directory."""

    path: str
    size: int
    modified: int


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach: the one named in ``spark.checkpoint.dir``.

    Only a single-machine session without that setting gets a temporary folder instead.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="gridlift-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a path under the shared directory that is unique across jobs and runs."""
    return f"{get_shared_dir(spark)}/gridlift/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint to the shared directory to truncate lineage, preserving partitions and the row order within them."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialise(df: DataFrame, prefix: str) -> DataFrame:
    """Truncate lineage by writing to Parquet, enabling column pruning and accurate size statistics downstream."""
    path = make_unique_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def describe_files(spark: SparkSession, path: str) -> StoredFile:
    """Return the total size and modification time of a file or directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    size = fs.getContentSummary(hadoop_path).getLength()
    return StoredFile(path, size, fs.getFileStatus(hadoop_path).getModificationTime())


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=1, default=str).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Read a small JSON document, returning ``None`` if it is missing or invalid (e.g. truncated)."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
