"""Time-series views of the history: growth, entries, runs, trends, diffs.

Windows here are partitioned by playlist or track, never global, and they
run over aggregated rows (one per day or per snapshot), whose number per
key is bounded by the calendar rather than by the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.time import snapshot_date, stamp_literal

TS = "data_last_refreshed_ts6"
EPOCH = dt.date(2025, 1, 1)


def follower_growth(history: DataFrame) -> DataFrame:
    """Day-over-day change of each playlist's follower count.

    A day's value is the one at its latest stamp with a non-null count
    (the largest if several rows share that stamp).
    """
    latest = (history.where(F.col("followers").isNotNull())
              .groupBy("playlist_id", snapshot_date(TS).alias("snapshot_date"))
              .agg(F.max(F.struct(TS, "followers"))["followers"].alias("followers")))
    w = Window.partitionBy("playlist_id").orderBy("snapshot_date")
    prev = F.lag("followers").over(w)
    return (latest.withColumn("prev_date", F.lag("snapshot_date").over(w))
            .withColumn("_prev", prev)
            .withColumn("change", F.col("followers") - F.col("_prev"))
            .withColumn("pct_change", F.when(F.col("_prev") != 0,
                                             F.col("change") / F.col("_prev")))
            .select("playlist_id", "snapshot_date", "followers", "prev_date", "change",
                    "pct_change"))


def _track_days(history: DataFrame, by: list[str]) -> DataFrame:
    return (history.where(F.col("track_id").isNotNull())
            .select(*by, "track_id", snapshot_date(TS).alias("snapshot_date")).distinct())


def new_entries_per_day(history: DataFrame) -> DataFrame:
    """Per playlist and day: distinct tracks, first-time tracks, last-time tracks."""
    days = _track_days(history, ["playlist_id"])
    w = Window.partitionBy("playlist_id", "track_id")
    marked = (days.withColumn("_first", F.min("snapshot_date").over(w))
              .withColumn("_last", F.max("snapshot_date").over(w)))
    return (marked.groupBy("playlist_id", "snapshot_date").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.count_if(F.col("snapshot_date") == F.col("_first")).alias("new_tracks"),
        F.count_if(F.col("snapshot_date") == F.col("_last")).alias("last_tracks")))


def track_first_last_seen(history: DataFrame) -> DataFrame:
    """First and last date, days featured, playlists and span per track."""
    rows = (history.where(F.col("track_id").isNotNull())
            .select("track_id", "playlist_id", snapshot_date(TS).alias("d")))
    return (rows.groupBy("track_id").agg(
        F.min("d").alias("first_date"), F.max("d").alias("last_date"),
        F.count_distinct("d").alias("days"), F.count_distinct("playlist_id").alias("playlists"))
        .withColumn("span_days",
                    (F.datediff("last_date", "first_date") + 1).cast("int")))


def snapshot_diff(history: DataFrame) -> DataFrame:
    """Tracks entering and leaving each playlist between consecutive snapshots.

    A snapshot's track set is collected per snapshot (bounded by playlist
    size), then compared with the previous snapshot's set.
    """
    sets = (history.groupBy("playlist_id", F.col(TS).alias("snapshot_ts"))
            .agg(F.array_sort(F.collect_set("track_id")).alias("_set")))
    w = Window.partitionBy("playlist_id").orderBy("snapshot_ts")
    paired = (sets.withColumn("prev_snapshot_ts", F.lag("snapshot_ts").over(w))
              .withColumn("_prev", F.lag("_set").over(w))
              .where(F.col("prev_snapshot_ts").isNotNull()))
    entered = F.array_except("_set", "_prev")
    exited = F.array_except("_prev", "_set")
    return paired.select("playlist_id", "snapshot_ts", "prev_snapshot_ts",
                         F.size(entered).alias("n_entered"), F.size(exited).alias("n_exited"),
                         entered.alias("entered"), exited.alias("exited"))


def track_chart_runs(history: DataFrame) -> DataFrame:
    """Runs of consecutive days each track stayed in each playlist.

    Gaps and islands: within a run, date minus its row number is constant.
    """
    days = _track_days(history, ["playlist_id"])
    w = Window.partitionBy("playlist_id", "track_id").orderBy("snapshot_date")
    island = F.date_sub("snapshot_date", F.row_number().over(w))
    return (days.withColumn("_island", island)
            .groupBy("playlist_id", "track_id", "_island")
            .agg(F.min("snapshot_date").alias("run_start"), F.max("snapshot_date").alias("run_end"))
            .select("playlist_id", "track_id", "run_start", "run_end",
                    (F.datediff("run_end", "run_start") + 1).cast("int").alias("days")))


def daily_popularity(history: DataFrame) -> DataFrame:
    """Mean of each track's distinct popularity values per calendar date."""
    return (history.where(F.col("track_id").isNotNull() & F.col("popularity").isNotNull())
            .select("track_id", snapshot_date(TS).alias("snapshot_date"), "popularity")
            .distinct()
            .groupBy("track_id", "snapshot_date").agg(F.avg("popularity").alias("daily")))


def popularity_moving_average(history: DataFrame) -> DataFrame:
    """Daily popularity per track and its mean over the trailing seven days."""
    daily = daily_popularity(history).withColumn(
        "_day", F.datediff("snapshot_date", F.lit(EPOCH)))
    w = Window.partitionBy("track_id").orderBy("_day").rangeBetween(-6, 0)
    return daily.select("track_id", "snapshot_date", "daily",
                        F.avg("daily").over(w).alias("ma7"),
                        F.count(F.lit(1)).over(w).cast("int").alias("days_in_window"))


def popularity_trend_slope(history: DataFrame) -> DataFrame:
    """Least-squares slope of daily popularity on days since 2025-01-01."""
    daily = daily_popularity(history).withColumn(
        "x", F.datediff("snapshot_date", F.lit(EPOCH)).cast("double"))
    return (daily.groupBy("track_id").agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        F.regr_slope("daily", "x").alias("slope"),
        F.avg("daily").alias("mean_popularity"))
        .where(F.col("days") >= 2))


def playlist_state_as_of(history: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each playlist's tracks in its latest snapshot at or before ``as_of``."""
    before = history.where(F.col(TS) <= stamp_literal(as_of))
    latest = before.groupBy("playlist_id").agg(F.max(TS).alias(TS))
    rows = (before.join(latest, ["playlist_id", TS], "left_semi")
            .where(F.col("track_id").isNotNull()))
    return (rows.groupBy("playlist_id", "track_id").agg(
        F.first(TS).alias("snapshot_ts"),
        F.min_by("track_name", "unique_no").alias("track_name"),
        F.array_sort(F.collect_set("artist_id")).alias("artists")))
