"""Versioned Parquet tables: each write adds ``version=<n>``; readers take the newest.

Plain Parquet cannot update rows in place, so an upsert writes the whole
merged table as a new version and never touches the one it read.  A failed
write leaves the previous version current; old versions can be pruned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartlake.sources.files import path_exists


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Newest complete version number under ``root``, or None."""
    if not path_exists(spark, root):
        return None
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            versions.append(int(name.split("=", 1)[1]))
    return max(versions) if versions else None


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    v = latest_version(spark, root)
    return None if v is None else spark.read.parquet(f"{root.rstrip('/')}/version={v}")


def write_next(df: DataFrame, spark: SparkSession, root: str) -> DataFrame:
    """Write ``df`` as the next version and return it read back."""
    v = latest_version(spark, root)
    target = f"{root.rstrip('/')}/version={0 if v is None else v + 1}"
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
