"""File operations on any file system that Spark supports (local, HDFS, object stores)."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rstrip("/").rpartition("/")[2]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    fs, hadoop_path = resolve_path(spark, f"{literal(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_completed_folders(
    spark: SparkSession, folder: str, pattern: str, marker: str = "_SUCCESS"
) -> list[str]:
    """Return the sorted subfolders that match ``pattern`` and contain the success marker file."""
    return [
        path.rpartition("/")[0]
        for path in glob_paths(spark, folder, f"{pattern}/{marker}")
    ]


def next_numbered_path(spark: SparkSession, folder: str, prefix: str) -> str:
    """Return ``folder/prefix-N``, where N is one more than the highest existing number."""
    existing_numbers = [
        int(path[-6:]) for path in glob_paths(spark, folder, f"{prefix}-{'[0-9]' * 6}")
    ]
    return f"{folder}/{prefix}-{max(existing_numbers, default=0) + 1:06d}"


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if exists(spark, target) or not fs.rename(
        hadoop_path, resolve_path(spark, target)[1]
    ):
        raise OSError(f"cannot move {path} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file via a temporary file and a rename, so readers never see a partial write."""
    fs, hadoop_path = resolve_path(spark, f"{path}.part")
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, f"{path}.part", path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
