"""File system operations that Spark's readers and writers do not provide. They work on any Hadoop-compatible store."""

from __future__ import annotations

import json
from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder. Raise ``FileNotFoundError`` if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"The input {path} does not exist.")
    return fs.getFileStatus(hadoop_path).isDirectory()


def children(spark: SparkSession, path: str) -> list[str]:
    """The sorted names in a folder; none if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_first_match(spark: SparkSession, path: str, pattern: str) -> str | None:
    """Search a folder recursively, including hidden entries, and return the first path matching the glob, or None."""
    fs, _ = _locate(spark, path)
    while fs.globStatus(_locate(spark, f"{path}/*")[1]):
        if matches := fs.globStatus(_locate(spark, f"{path}/{pattern}")[1]):
            return matches[0].getPath().toString()
        path += "/*"
    return None


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    fs.create(hadoop_path, False).close()


def write_json(spark: SparkSession, path: str, value: object) -> None:
    """Write a small JSON file, failing if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(value).encode())


def read_json(spark: SparkSession, path: str) -> object:
    """Parse a small JSON file, returning None if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file within the same file system."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.rename(hadoop_path, _locate(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}.")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves to the same location in every process."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
