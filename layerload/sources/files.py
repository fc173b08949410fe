"""File system utilities for any Hadoop-compatible storage: local disk, HDFS or an object store."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    escaped_folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", folder)
    file_system, path = hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return file_system.globStatus(path) or []


def list_child_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted child names that match a glob, or an empty list if the folder does not exist."""
    return [
        status.getPath().getName() for status in _glob_status(spark, folder, pattern)
    ]


def last_child_name(spark: SparkSession, folder: str, pattern: str) -> str | None:
    matches = _glob_status(spark, folder, pattern)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def list_partition_folders(
    spark: SparkSession, folder: str, column: str
) -> dict[str, str]:
    """Return the folders written by ``partitionBy(column)``, keyed by partition value as a string."""
    return {
        name.partition("=")[2]: f"{folder}/{name}"
        for name in list_child_names(spark, folder, f"{column}=*")
    }


def make_folder(spark: SparkSession, location: str) -> None:
    file_system, path = hadoop_path(spark, location)
    file_system.mkdirs(path)


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> bool:
    """Atomically create a small text file by renaming a temporary file. Return False if it already exists."""
    file_system, target_path = hadoop_path(spark, f"{folder}/{name}")
    _, temp_path = hadoop_path(spark, f"{folder}/draft-{uuid.uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return not file_system.exists(target_path) and file_system.rename(
        temp_path, target_path
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, so that it resolves identically in every process."""
    file_system, path = hadoop_path(spark, str(location))
    return file_system.makeQualified(path).toString()


def list_file_statuses(
    spark: SparkSession, folder: str
) -> tuple[tuple[str, int, int], ...]:
    """Return the path, size and modification time of each entry in a folder."""
    statuses = _glob_status(spark, folder, "*")
    return tuple(
        (status.getPath().toString(), status.getLen(), status.getModificationTime())
        for status in statuses
    )


def move(spark: SparkSession, location: str, target: str) -> None:
    """Move a file or folder, if it exists. Raise ``OSError`` if the target already exists or the rename fails."""
    (file_system, source_path), (_, target_path) = hadoop_path(
        spark, location
    ), hadoop_path(spark, target)
    if not file_system.exists(source_path):
        return
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"{location} could not be renamed to {target}")
