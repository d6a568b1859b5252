"""Stored dashboard tables that follow history, renewing only what new rows touch.

Three tables lie under one folder: the daily trend of every artist name, each name's number of
distinct tracks, and the number of days that each track was featured.  ``applied`` records how
many history rows of each date they cover.  History only grows, so a date whose number of rows
differs has new ones.  ``applied`` is written last; a refresh that was cut off is repeated by the
next one, to the same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions.time import snapshot_date, stamped_within
from chartlake.operators.reports import artist_trend
from chartlake.sources.files import path_exists
from chartlake.sources.versioned import latest_version, read_latest, write_next

STAMP = "data_last_refreshed_ts6"
TREND = "snapshot_date date, artist_name string, tracks bigint, avg_popularity double"


def touched_dates(spark: SparkSession, sizes: DataFrame, root: str) -> list[dt.date]:
    """Dates whose number of history rows is not the one that the tables cover."""
    applied = read_latest(spark, f"{root}/applied")
    if applied is not None:
        sizes = sizes.join(applied, ["snapshot_date", "rows"], "left_anti")
    return sorted(r[0] for r in sizes.select("snapshot_date").collect())


def count_more(spark: SparkSession, rows: DataFrame, group: str, member: str, root: str) -> None:
    """Add the pairs of ``group`` and ``member`` that are new to the stored distinct counts.

    Known pairs are kept by the version of the counts that first included them, so pairs of a
    version that was never completed do not count.  Null members do not count; a null group does.
    """
    version = latest_version(spark, f"{root}/counts")
    following = 0 if version is None else version + 1
    pairs = rows.select(group, member).distinct()
    fresh = pairs.where(F.col(member).isNotNull())
    if version is not None:
        known = (spark.read.parquet(f"{root}/pairs").where(F.col("since") <= version)
                 .select(F.col(group).alias("_group"), F.col(member).alias("_member")))
        fresh = fresh.join(known, F.col(group).eqNullSafe(F.col("_group")) & (F.col(member) == F.col("_member")), "left_anti")
    added = f"{root}/pairs/since={following}"
    fresh.write.mode("overwrite").parquet(added)
    counts = (spark.read.schema(fresh.schema).parquet(added).groupBy(group).agg(F.count("*").alias("n"))
              .union(pairs.select(group, F.lit(0).cast("bigint"))))
    if version is not None:
        counts = counts.union(read_latest(spark, f"{root}/counts"))
    write_next(counts.groupBy(group).agg(F.sum("n").alias("n")), spark, f"{root}/counts")


def refresh(spark: SparkSession, history: DataFrame, root: str) -> list[dt.date]:
    """Bring the tables under ``root`` up to date with ``history``; return the renewed dates."""
    sizes = history.groupBy(snapshot_date(STAMP).alias("snapshot_date")).agg(F.count("*").alias("rows"))
    touched = touched_dates(spark, sizes, root)
    if touched:
        rows = history.where(stamped_within(STAMP, touched) & snapshot_date(STAMP).isin(touched))
        (artist_trend(rows).hint("rebalance", "snapshot_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(f"{root}/trend"))
        count_more(spark, rows, "artist_name", "track_id", f"{root}/artist_tracks")
        days = rows.select("track_id", snapshot_date(STAMP).alias("featured_on")).where("track_id is not null")
        count_more(spark, days, "track_id", "featured_on", f"{root}/track_days")
        write_next(sizes, spark, f"{root}/applied")
    return touched


def trend(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tracks and mean popularity of every artist name on every date."""
    if not path_exists(spark, f"{root}/trend"):
        return spark.createDataFrame([], TREND)
    return (spark.read.schema("artist_name string, tracks bigint, avg_popularity double, snapshot_date date")
            .parquet(f"{root}/trend").select("snapshot_date", "artist_name", "tracks", "avg_popularity"))


def artist_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tracks ever featured of every artist name."""
    return read_latest(spark, f"{root}/artist_tracks/counts").withColumnRenamed("n", "tracks")


def track_days(spark: SparkSession, root: str) -> DataFrame:
    """Distinct days that every track was featured on."""
    return read_latest(spark, f"{root}/track_days/counts").withColumnRenamed("n", "days")
