"""Upkeep jobs: missed days, corrections, trimming of stage, and the tables that dashboards read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.operators import keys
from chartlake.operators.backfill import backfill
from chartlake.plans.ingest import RESPONSE_ROWS_SQL, flatten_documents_sql
from chartlake.plans.loads import KEYED_STAGE_SQL, MERGE_HISTORY_SQL, incoming_dates, stage_catalog_table
from chartlake.session import run_dir
from chartlake.sources import corrections, dashboards, star, tables, trimming
from chartlake.sources.history import merge_into_history, read_history, write_history
from chartlake.sources.stage import repair_table


def backfill_missed_days(spark: SparkSession, root: str) -> DataFrame:
    """Every playlist day that history lacks, and what was recovered for it from earlier layers."""
    return backfill(spark, tables.playlists(spark, root), tables.stage_rows(spark, root),
                    tables.playlist_snapshots(spark, root), tables.playlist_responses(spark, root),
                    run_dir(spark, "history"), base=tables.history_rows(spark, root))


BACKFILL_MISSED_DAYS_SQL = f"""
WITH last AS (
  SELECT max(d) AS last_date FROM (
    SELECT max(CAST(data_last_refreshed_ts6 AS DATE)) AS d FROM history_rows
    UNION ALL SELECT max(CAST(data_last_refreshed AS DATE)) FROM stage_rows
    UNION ALL SELECT max(CAST(snapshot_ts AS DATE)) FROM playlist_snapshots
    UNION ALL SELECT max(CAST(snapshot_ts AS DATE)) FROM playlist_responses)),
tracked AS (
  SELECT DISTINCT playlist_id, CAST(unnest(generate_series(tracked_from, last_date, INTERVAL 1 DAY)) AS DATE) AS missed_date
  FROM playlists, last),
missed AS (
  SELECT * FROM tracked t WHERE NOT EXISTS (
    SELECT 1 FROM history_rows h WHERE h.playlist_id = t.playlist_id
    AND CAST(h.data_last_refreshed_ts6 AS DATE) = t.missed_date)),
rows_of AS (
  SELECT 1 AS layer, playlist_id, data_last_refreshed_ts6 AS stamp, count(*) AS n FROM ({KEYED_STAGE_SQL}) GROUP BY ALL
  UNION ALL
  SELECT 2, playlist_id, data_last_refreshed, count(*) FROM ({flatten_documents_sql("false")}) GROUP BY ALL
  UNION ALL
  SELECT 3, playlist_id, data_last_refreshed, count(*) FROM ({RESPONSE_ROWS_SQL}) GROUP BY ALL),
snapshots AS (
  SELECT DISTINCT 1 AS layer, playlist_id, data_last_refreshed AS stamp FROM stage_rows WHERE data_last_refreshed IS NOT NULL
  UNION ALL
  SELECT DISTINCT 2, playlist_id, snapshot_ts FROM playlist_snapshots WHERE snapshot_ts IS NOT NULL
  UNION ALL
  SELECT DISTINCT 3, split_part(split_part(url, '?', 1), '/', -1), snapshot_ts FROM playlist_responses
  WHERE status = 200 AND snapshot_ts IS NOT NULL AND (CASE WHEN json_valid(body)
    THEN json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0 ELSE false END)),
days AS (
  SELECT layer, playlist_id, CAST(stamp AS DATE) AS missed_date, count(*) AS snapshots, sum(coalesce(n, 0)) AS n
  FROM snapshots LEFT JOIN rows_of USING (layer, playlist_id, stamp) GROUP BY ALL),
best AS (
  SELECT playlist_id, missed_date, min(layer) AS layer FROM missed JOIN days USING (playlist_id, missed_date) GROUP BY ALL)
SELECT playlist_id, missed_date, CASE layer WHEN 1 THEN 'stage' WHEN 2 THEN 'landed' WHEN 3 THEN 'response' END AS source,
       coalesce(snapshots, 0) AS snapshots, CAST(coalesce(n, 0) AS BIGINT) AS rows_added
FROM missed LEFT JOIN best USING (playlist_id, missed_date) LEFT JOIN days USING (playlist_id, missed_date, layer)
"""


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The artist trend after stage was loaded into history, with the dates that the load renewed."""
    stored, added = run_dir(spark, "dashboards"), run_dir(spark, "history")
    history, stage = tables.history_rows(spark, root), tables.stage_rows(spark, root)
    dashboards.refresh(spark, history, stored)
    merge_into_history(spark, keys.keyed_stage(stage), added, dates=incoming_dates(stage), base=history)
    renewed = dashboards.refresh(spark, history.unionByName(read_history(spark, added)), stored)
    return dashboards.trend(spark, stored).withColumn("refreshed", F.col("snapshot_date").isin(renewed))


DASHBOARD_REFRESH_SQL = f"""
WITH added AS ({MERGE_HISTORY_SQL}),
grown AS (
  SELECT data_last_refreshed_ts6, artist_name, track_id, popularity FROM history_rows
  UNION ALL SELECT data_last_refreshed_ts6, artist_name, track_id, popularity FROM added),
d AS (SELECT DISTINCT CAST(data_last_refreshed_ts6 AS DATE) AS snapshot_date, artist_name, track_id, popularity FROM grown)
SELECT snapshot_date, artist_name, count(DISTINCT track_id) AS tracks, avg(popularity) AS avg_popularity,
       snapshot_date IN (SELECT CAST(data_last_refreshed_ts6 AS DATE) FROM added) AS refreshed
FROM d GROUP BY ALL
"""


# Rows of one append per distinct row that stage or history holds of the snapshots in both.
COMPARED_SQL = """
WITH s AS (SELECT * EXCLUDE (data_last_refreshed), data_last_refreshed AS snapshot_ts, count(*) AS copies
           FROM stage_rows WHERE data_last_refreshed IS NOT NULL GROUP BY ALL),
a AS (SELECT playlist_id, snapshot_ts, list_reduce(list(copies), lambda x, y: gcd(x, y)) AS appends FROM s GROUP BY ALL),
both_sides AS (
  SELECT s.* EXCLUDE (copies), copies // appends AS staged, 0 AS stored FROM s JOIN a USING (playlist_id, snapshot_ts)
  UNION ALL BY NAME
  SELECT * EXCLUDE (data_last_refreshed_ts6, data_last_refreshed, unique_no), data_last_refreshed_ts6 AS snapshot_ts,
         0 AS staged, 1 AS stored FROM history_rows),
r AS (SELECT * EXCLUDE (staged, stored), sum(staged) AS staged, sum(stored) AS stored FROM both_sides GROUP BY ALL)
SELECT playlist_id, snapshot_ts, CAST(sum(stored) AS BIGINT) AS rows_before, CAST(sum(staged) AS BIGINT) AS rows_after,
       CAST(sum(greatest(stored - staged, 0)) AS BIGINT) AS rows_gone,
       CAST(sum(greatest(staged - stored, 0)) AS BIGINT) AS rows_new
FROM r GROUP BY ALL HAVING sum(stored) > 0 AND sum(staged) > 0
"""


def correct_history(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots whose stage rows were corrected after loading, now replaced in a copy of history."""
    path = run_dir(spark, "history")
    write_history(tables.history_rows(spark, root), path, "overwrite")
    return corrections.correct_history(spark, tables.stage_rows(spark, root), path)


CORRECT_HISTORY_SQL = f"SELECT * FROM ({COMPARED_SQL}) WHERE rows_gone > 0 OR rows_new > 0"


def trim_loaded_stage(spark: SparkSession, root: str) -> DataFrame:
    """Rows removed from and kept in each day of stage, once loaded snapshots are cleared."""
    name = stage_catalog_table(spark, root)
    repair_table(spark, name)
    return trimming.trim_loaded_stage(spark, name, tables.history_rows(spark, root), run_dir(spark, "stage"))


TRIM_LOADED_STAGE_SQL = f"""
WITH loaded AS (SELECT * FROM ({COMPARED_SQL}) WHERE rows_gone = 0 AND rows_new = 0),
d AS (SELECT s.year, s.month, s.day, count(*) AS rows_before, count(l.playlist_id) AS rows_removed
      FROM stage_rows s LEFT JOIN loaded l ON s.playlist_id = l.playlist_id AND s.data_last_refreshed = l.snapshot_ts GROUP BY ALL)
SELECT *, rows_before - rows_removed AS rows_kept, rows_before = rows_removed AS dropped FROM d
"""


def publish_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Sizes of the five dashboard tables that history was published as."""
    return star.publish(spark, tables.history_rows(spark, root), run_dir(spark, "star"))


PUBLISH_STAR_SCHEMA_SQL = """
WITH albums AS (SELECT DISTINCT album_type, album_name, release_date, total_tracks FROM history_rows),
tracks AS (SELECT DISTINCT track_id, track_name, disc_number, duration_ms, track_number,
                  album_type, album_name, release_date, total_tracks FROM history_rows),
artists AS (SELECT DISTINCT artist_id, artist_name FROM history_rows),
snapshots AS (SELECT DISTINCT playlist_id, data_last_refreshed_ts6, data_last_refreshed, followers, year, month, day FROM history_rows)
SELECT 'snapshots' AS table_name, count(*) AS rows FROM snapshots UNION ALL SELECT 'artists', count(*) FROM artists
UNION ALL SELECT 'albums', count(*) FROM albums UNION ALL SELECT 'tracks', count(*) FROM tracks
UNION ALL SELECT 'credits', count(*) FROM history_rows
"""
