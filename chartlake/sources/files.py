"""Small file-system steps through Hadoop's API, so they work on any cluster store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str) -> tuple:
    """The path and its file system, as Java objects."""
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return located, located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    located, files = _located(spark, path)
    return files.exists(located)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; none if it does not exist."""
    located, files = _located(spark, path)
    if not files.exists(located):
        return []
    return [s.getPath().getName() for s in files.listStatus(located) if s.isDirectory()]


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    located, files = _located(spark, path)
    files.create(located).close()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself in this run."""
    located, files = _located(spark, path)
    files.delete(located, True)
