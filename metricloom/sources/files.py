"""File system utilities for the table layer, supporting any Hadoop-compatible file system."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def find(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, relative to ``path``."""
    fs, glob_path = _get_filesystem_and_path(spark, f"{path}/{pattern}")
    depth = pattern.count("/") + 1
    matches = [str(status.getPath()) for status in fs.globStatus(glob_path) or []]
    return ["/".join(match.split("/")[-depth:]) for match in matches]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def new_staging_path(path: str) -> str:
    """Return a unique sibling path, prefixed with an underscore so Spark readers ignore it."""
    return f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"


def rename_atomically(spark: SparkSession, hidden: str, path: str) -> None:
    """Atomically rename a staged file or directory to ``path``, which must not already exist."""
    fs, target_path = _get_filesystem_and_path(spark, path)
    if fs.exists(target_path) or not fs.rename(
        _get_filesystem_and_path(spark, hidden)[1], target_path
    ):
        raise FileExistsError(f"Another writer has taken {path}")


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, so readers never see a partial write."""
    staging_path = new_staging_path(path)
    fs, hadoop_path = _get_filesystem_and_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename_atomically(spark, staging_path, path)
