"""Utilities for any Hadoop-compatible file system.

Nothing here overwrites data, and the only deletion is `temporary_folder` removing its own
directory. Output is written to a hidden staging path and then renamed, so a path is either absent
or complete. As with Structured Streaming checkpoints, the file system must support atomic renames.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, including the file system scheme."""
    return _resolve_hadoop_path(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new, randomly named directory under `parent` and delete it on exit."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{parent}/temporary-{uuid.uuid4().hex}"
    )
    if file_system.exists(hadoop_path) or not file_system.mkdirs(hadoop_path):
        raise OSError(f"could not make a new folder under {parent}")
    try:
        yield hadoop_path.toString()
    finally:
        file_system.delete(hadoop_path, True)


def write_atomically(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Call `write_fn` with a hidden staging path, then atomically rename the output to `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    staging_path = (
        f"{hadoop_path.getParent().toString()}/_unfinished-{uuid.uuid4().hex}"
    )
    write_fn(staging_path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    if not file_system.rename(
        _resolve_hadoop_path(spark, staging_path)[1], hadoop_path
    ):
        raise OSError(f"could not rename {staging_path} to {path}")


def write_json_record(spark: SparkSession, path: str, record: dict) -> None:
    """Write a small JSON file atomically."""

    def write(staging_path: str) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        with closing(file_system.create(hadoop_path, False)) as stream:
            stream.write(json.dumps(record).encode())

    write_atomically(spark, path, write)


def read_json_record(spark: SparkSession, path: str) -> dict:
    """Read a small JSON file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())
