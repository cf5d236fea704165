"""Small-file I/O and path listing on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def get_path_signature(spark: SparkSession, path: str) -> str:
    """Return a signature that changes when the file or directory is replaced or appended to."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    size = file_system.getContentSummary(hadoop_path).getLength()
    return (
        f"{path}:{size}:{file_system.getFileStatus(hadoop_path).getModificationTime()}"
    )


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file, or return None if it is missing or invalid (e.g. a partial write)."""
    try:
        return json.loads(read_text(spark, path) or "null")
    except json.JSONDecodeError:
        return None


def write_json(spark: SparkSession, document: Any, path: str) -> None:
    """Write a small document as a single JSON file, replacing NaN and infinity with null."""
    sanitized = json.loads(json.dumps(document), parse_constant=lambda _: None)
    write_text(spark, json.dumps(sanitized, indent=2), path)


def write_text(spark: SparkSession, text: str, path: str) -> None:
    """Write a small UTF-8 file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that the caller created during this run."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.delete(hadoop_path, True)
