"""Utilities for folder listings and small marker files on any Hadoop-compatible file system.

These functions never delete or overwrite a file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified URI, so it resolves the same way on every node."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in file_system.listStatus(path))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under `folder`."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a file or folder. Fails if the destination already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    _, new_path = _resolve_hadoop_path(spark, new_location)
    if file_system.exists(new_path) or not file_system.rename(path, new_path):
        raise FileExistsError(new_location)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a UTF-8 text file using `create_file`."""
    create_file(spark, location, text.encode())


def create_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Atomically create a small file. Fails if `location` already exists."""
    temp_location = f"{location}.{uuid.uuid4().hex}.draft"
    file_system, path = _resolve_hadoop_path(spark, temp_location)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, temp_location, location)
