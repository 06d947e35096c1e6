"""Utilities for marker files and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
MAX_HEADER_BYTES = 1 << 20
_CONCURRENT_READS = 32


class ListedFile(NamedTuple):
    """A listing entry. Spark skips hidden files: those whose name or parent subdirectory starts with `.` or `_`."""

    path: str
    is_hidden: bool


def join(directory: str, *parts: str) -> str:
    return "/".join([str(directory).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.isDirectory(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, join(path, SUCCESS_MARKER))


def require(spark: SparkSession, path: str, description: str) -> str:
    if not exists(spark, path):
        raise FileNotFoundError(f"Missing {description}: nothing at {path}")
    return str(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_files_recursive(spark: SparkSession, path: str) -> list[ListedFile]:
    """List files recursively, excluding `_SUCCESS` markers. If `path` is a file, list only that file."""
    fs, hadoop_path = _locate(spark, path)
    listed_files = []
    dir_queue = [(hadoop_path, False)]
    for directory, in_hidden_dir in dir_queue:
        for status in fs.listStatus(directory):
            entry = status.getPath()
            name = entry.getName()
            is_hidden = (
                in_hidden_dir
                or name.startswith((".", "_"))
                or name.endswith("._COPYING_")
            )
            if status.isDirectory():
                dir_queue.append((entry, is_hidden))
            elif name != SUCCESS_MARKER:
                listed_files.append(ListedFile(entry.toString(), is_hidden))
    return sorted(listed_files)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_first_lines(spark: SparkSession, paths: Sequence[str]) -> list[str | None]:
    """Read only the first line of each file, returning None for zero-byte files."""

    def read_first_line(path: str) -> str | None:
        fs, hadoop_path = _locate(spark, path)
        hadoop = spark._jvm.org.apache.hadoop
        reader = hadoop.util.LineReader(fs.open(hadoop_path))
        line = hadoop.io.Text()
        try:
            return (
                line.toString()
                if reader.readLine(line, MAX_HEADER_BYTES, MAX_HEADER_BYTES)
                else None
            )
        finally:
            reader.close()

    with ThreadPoolExecutor(_CONCURRENT_READS) as pool:
        return list(pool.map(read_first_line, paths))


def commit_directory(spark: SparkSession, staging_path: str, target_path: str) -> None:
    """Move a staging directory written by this application to its final path with a single rename."""
    fs, hadoop_path = _locate(spark, target_path)
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(_locate(spark, staging_path)[1], hadoop_path):
        raise OSError(f"Cannot rename {staging_path} to {target_path}")


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, raising an error if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    fs.create(hadoop_path, False).close()


def delete_directory(spark: SparkSession, path: str) -> None:
    """Delete a directory recursively. Use only for directories that this application created and named."""
    fs, hadoop_path = _locate(spark, path)
    fs.delete(hadoop_path, True)


def create_temp_directory(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named subdirectory of `parent`. Only that subdirectory is deleted on application exit."""
    temp_dir = join(parent, f"scratch-{uuid.uuid4().hex}")
    fs, hadoop_path = _locate(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
