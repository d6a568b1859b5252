"""Report jobs over the history table, with equivalent SQL statements.

The SQL constants read tables registered as views under their own names
(``history_rows``, ``artists``, ``playlists``).  Rounding is written in
integer arithmetic there, and the day label is assembled from parts, so the
statements mean the same in any SQL engine with these functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.operators import reports
from chartlake.session import run_dir
from chartlake.sources import tables

# Day label '2025-01-3' of the history stamp, as SQL.
_DT = ("(cast(year(data_last_refreshed_ts6) as varchar) || '-' || "
       "lpad(cast(month(data_last_refreshed_ts6) as varchar), 2, '0') || '-' || "
       "cast(day(data_last_refreshed_ts6) as varchar))")


def daily_top_artists(spark: SparkSession, root: str) -> DataFrame:
    """Each playlist snapshot's most-credited artists, ties kept."""
    return reports.daily_top_artists(tables.history_rows(spark, root))


DAILY_TOP_ARTISTS_SQL = f"""
WITH c AS (
  SELECT playlist_id, data_last_refreshed_ts6, artist_name,
         count(track_name) AS NoOfTracksFeatured
  FROM history_rows GROUP BY ALL),
m AS (
  SELECT *, max(NoOfTracksFeatured) OVER (PARTITION BY playlist_id, data_last_refreshed_ts6) AS mx
  FROM c)
SELECT playlist_id, data_last_refreshed_ts6 AS snapshot_ts, {_DT} AS dt, artist_name,
       NoOfTracksFeatured
FROM m WHERE NoOfTracksFeatured = mx
"""


def artist_track_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a track name per artist in every playlist snapshot."""
    return reports.artist_track_counts(tables.history_rows(spark, root))


ARTIST_TRACK_COUNTS_SQL = """
SELECT playlist_id, data_last_refreshed_ts6, artist_name,
       count(track_name) AS NoOfTracksFeatured
FROM history_rows GROUP BY ALL
"""


def album_track_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct track names per album, playlist and day, with their dense rank."""
    return reports.album_track_counts(tables.history_rows(spark, root))


ALBUM_TRACK_COUNTS_SQL = f"""
WITH d AS (
  SELECT DISTINCT playlist_id, data_last_refreshed_ts6, album_name, track_name FROM history_rows),
c AS (
  SELECT playlist_id, {_DT} AS dt, album_name, count(track_name) AS tracksFeatured
  FROM d GROUP BY ALL)
SELECT *, CAST(dense_rank() OVER (PARTITION BY playlist_id, dt ORDER BY tracksFeatured DESC) AS INTEGER) AS rnk
FROM c
"""


def daily_top_albums(spark: SparkSession, root: str) -> DataFrame:
    """Albums with the most distinct track names per playlist and day."""
    return reports.daily_top_albums(tables.history_rows(spark, root))


DAILY_TOP_ALBUMS_SQL = f"SELECT * FROM ({ALBUM_TRACK_COUNTS_SQL}) WHERE rnk = 1"

# Minutes in whole hundredths, rounded half away from zero, in integers.
_HUNDREDTHS = ("CASE WHEN duration_ms >= 0 THEN (duration_ms + 300) // 600 "
               "ELSE -((300 - duration_ms) // 600) END")


def daily_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Longest, shortest and mean track minutes per playlist and day."""
    return reports.daily_duration_stats(tables.history_rows(spark, root))


DAILY_DURATION_STATS_SQL = f"""
WITH d AS (
  SELECT DISTINCT playlist_id, {_DT} AS dt, track_id, {_HUNDREDTHS} AS h FROM history_rows)
SELECT playlist_id, dt,
       max(h) / 100.0::DOUBLE AS maxDuration,
       min(h) / 100.0::DOUBLE AS minDuration,
       sum(h)::DOUBLE / (count(h) * 100)::DOUBLE AS avgDuration
FROM d GROUP BY ALL
"""


def artist_trend(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Daily distinct tracks and mean popularity per artist name."""
    return reports.artist_trend(tables.history_rows(spark, root), names)


ARTIST_TREND_SQL = """
WITH d AS (
  SELECT DISTINCT CAST(data_last_refreshed_ts6 AS DATE) AS snapshot_date, artist_name,
         track_id, popularity FROM history_rows)
SELECT snapshot_date, artist_name, count(DISTINCT track_id) AS tracks,
       avg(popularity) AS avg_popularity
FROM d GROUP BY ALL
"""


def artist_distinct_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tracks ever featured per artist name."""
    return reports.artist_distinct_tracks(tables.history_rows(spark, root))


ARTIST_DISTINCT_TRACKS_SQL = """
SELECT artist_name, count(DISTINCT track_id) AS tracks FROM history_rows GROUP BY ALL
"""


def track_appearances(spark: SparkSession, root: str) -> DataFrame:
    """Distinct days each track was featured in any playlist."""
    return reports.track_appearances(tables.history_rows(spark, root))


TRACK_APPEARANCES_SQL = """
SELECT track_id, track_name, count(DISTINCT CAST(data_last_refreshed_ts6 AS DATE)) AS appearances
FROM history_rows GROUP BY ALL
"""


def weekly_top_artist(spark: SparkSession, root: str) -> DataFrame:
    """Per playlist and week, the artists with the most distinct tracks."""
    return reports.weekly_top_artist(tables.history_rows(spark, root))


WEEKLY_TOP_ARTIST_SQL = """
WITH c AS (
  SELECT playlist_id, CAST(date_trunc('week', CAST(data_last_refreshed_ts6 AS DATE)) AS DATE) AS week_start,
         artist_name, count(DISTINCT track_id) AS tracks
  FROM history_rows GROUP BY ALL)
SELECT playlist_id, week_start, artist_name, tracks FROM (
  SELECT *, max(tracks) OVER (PARTITION BY playlist_id, week_start) AS mx FROM c)
WHERE tracks = mx
"""


def most_featured_albums(spark: SparkSession, root: str) -> DataFrame:
    """Per playlist, the albums featured on the most distinct days."""
    return reports.most_featured_albums(tables.history_rows(spark, root))


MOST_FEATURED_ALBUMS_SQL = """
WITH c AS (
  SELECT playlist_id, album_name, count(DISTINCT CAST(data_last_refreshed_ts6 AS DATE)) AS days
  FROM history_rows GROUP BY ALL)
SELECT playlist_id, album_name, days FROM (
  SELECT *, max(days) OVER (PARTITION BY playlist_id) AS mx FROM c) WHERE days = mx
"""


def most_popular_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Per playlist and day, the tracks with the highest popularity."""
    return reports.most_popular_tracks(tables.history_rows(spark, root))


MOST_POPULAR_TRACKS_SQL = """
WITH d AS (
  SELECT DISTINCT playlist_id, CAST(data_last_refreshed_ts6 AS DATE) AS snapshot_date,
         track_id, track_name, popularity
  FROM history_rows WHERE popularity IS NOT NULL)
SELECT playlist_id, snapshot_date, track_id, track_name, popularity FROM (
  SELECT *, max(popularity) OVER (PARTITION BY playlist_id, snapshot_date) AS mx FROM d)
WHERE popularity = mx
"""


def top_genres(spark: SparkSession, root: str) -> DataFrame:
    """Daily genre ranking by distinct tracks featured."""
    return reports.top_genres(tables.history_rows(spark, root), tables.artists(spark, root))


TOP_GENRES_SQL = """
WITH g AS (SELECT DISTINCT artist_id, unnest(genres) AS genre FROM artists),
c AS (
  SELECT CAST(h.data_last_refreshed_ts6 AS DATE) AS snapshot_date, g.genre,
         count(DISTINCT h.track_id) AS tracks, count(*) AS rows
  FROM history_rows h JOIN g ON h.artist_id = g.artist_id GROUP BY ALL)
SELECT *, CAST(dense_rank() OVER (PARTITION BY snapshot_date ORDER BY tracks DESC) AS INTEGER) AS rnk FROM c
"""


def playlist_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard rows: one per playlist snapshot, named from the catalog."""
    return reports.playlist_daily_summary(tables.history_rows(spark, root),
                                          tables.playlists(spark, root))


PLAYLIST_DAILY_SUMMARY_SQL = """
WITH b AS (
  SELECT playlist_id, data_last_refreshed_ts6 AS snapshot_ts, count(*) AS rows,
         count(DISTINCT track_id) AS tracks, count(DISTINCT artist_id) AS artists,
         max(followers) AS followers
  FROM history_rows GROUP BY ALL),
p AS (
  SELECT playlist_id, snapshot_ts, avg(popularity) AS avg_popularity FROM (
    SELECT DISTINCT playlist_id, data_last_refreshed_ts6 AS snapshot_ts, track_id, popularity
    FROM history_rows WHERE track_id IS NOT NULL AND popularity IS NOT NULL) GROUP BY ALL)
SELECT b.playlist_id, pl.name AS playlist_name, b.snapshot_ts, b.rows, b.tracks, b.artists,
       b.followers, p.avg_popularity
FROM b LEFT JOIN p USING (playlist_id, snapshot_ts) LEFT JOIN playlists pl USING (playlist_id)
"""


def artist_playlist_reach(spark: SparkSession, root: str) -> DataFrame:
    """Daily distinct playlists featuring each artist, ranked."""
    return reports.artist_playlist_reach(tables.history_rows(spark, root))


ARTIST_PLAYLIST_REACH_SQL = """
WITH c AS (
  SELECT CAST(data_last_refreshed_ts6 AS DATE) AS snapshot_date, artist_id,
         count(DISTINCT playlist_id) AS playlists, count(DISTINCT track_id) AS tracks
  FROM history_rows WHERE artist_id IS NOT NULL GROUP BY ALL)
SELECT *, CAST(dense_rank() OVER (PARTITION BY snapshot_date ORDER BY playlists DESC) AS INTEGER) AS rnk FROM c
"""


def album_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of distinct featured tracks by album type."""
    return reports.album_type_mix(tables.history_rows(spark, root))


ALBUM_TYPE_MIX_SQL = """
WITH d AS (
  SELECT DISTINCT CAST(data_last_refreshed_ts6 AS DATE) AS snapshot_date, album_type, track_id
  FROM history_rows WHERE track_id IS NOT NULL),
t AS (SELECT snapshot_date, count(DISTINCT track_id) AS tracks_day FROM d GROUP BY ALL)
SELECT d.snapshot_date, d.album_type, count(*) AS tracks, count(*) / any_value(t.tracks_day) AS share
FROM d JOIN t USING (snapshot_date) GROUP BY d.snapshot_date, d.album_type
"""


def analysis_report_run(spark: SparkSession, root: str) -> DataFrame:
    """The daily analysis: each report written to its own folder in line order, then read as one."""
    folder = run_dir(spark, "analysis")
    lines = None
    for name, report in reports.analysis_reports(tables.history_rows(spark, root)).items():
        report.orderBy("line").write.parquet(f"{folder}/{name}")
        stored = spark.read.parquet(f"{folder}/{name}").withColumn("report", F.lit(name))
        lines = stored if lines is None else lines.unionByName(stored, allowMissingColumns=True)
    return lines.select("report", "line", "playlist_id", "dt", "name", "tracks",
                        "maxDuration", "minDuration", "avgDuration")


ANALYSIS_REPORT_RUN_SQL = f"""
SELECT 'top_artists' AS report,
       row_number() OVER (ORDER BY snapshot_ts, playlist_id, artist_name NULLS FIRST) AS line,
       playlist_id, dt, artist_name AS name, NoOfTracksFeatured AS tracks,
       NULL::DOUBLE AS maxDuration, NULL::DOUBLE AS minDuration, NULL::DOUBLE AS avgDuration
FROM ({DAILY_TOP_ARTISTS_SQL})
UNION ALL
SELECT 'top_albums', row_number() OVER (ORDER BY dt, album_name NULLS FIRST, tracksFeatured DESC, playlist_id),
       playlist_id, dt, album_name, tracksFeatured, NULL, NULL, NULL
FROM ({DAILY_TOP_ALBUMS_SQL})
UNION ALL
SELECT 'durations', row_number() OVER (ORDER BY dt, playlist_id), playlist_id, dt, NULL, NULL,
       maxDuration, minDuration, avgDuration
FROM ({DAILY_DURATION_STATS_SQL})
"""
