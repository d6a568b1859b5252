"""Track dimension and track attribute history jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartlake.operators import dimensions
from chartlake.session import run_dir
from chartlake.sources import tables, versioned


def upsert_track_dimension(spark: SparkSession, history: DataFrame, root: str) -> DataFrame:
    """Upsert tracks seen in ``history`` into the dimension at ``root``."""
    current = versioned.read_latest(spark, root)
    merged = dimensions.upsert_latest(current, dimensions.latest_attributes(history))
    return versioned.write_next(merged, spark, root)


def merge_track_versions(spark: SparkSession, history: DataFrame, root: str,
                         incoming: DataFrame | None = None) -> DataFrame:
    """Bring the track version table at ``root`` up to date with ``history``.

    ``incoming`` names the rows that a load added to history, so that only
    their tracks are rebuilt; without it every track in history is.
    """
    current = versioned.read_latest(spark, root)
    merged = dimensions.merge_versions(current, history, history if incoming is None else incoming)
    return versioned.write_next(merged, spark, root)


def track_dimension_latest(spark: SparkSession, root: str) -> DataFrame:
    """Each track's latest attributes and first and last sighting."""
    dim = upsert_track_dimension(spark, tables.history_rows(spark, root), run_dir(spark, "track_dim"))
    return dim.select(*dimensions.DIMENSION_COLUMNS)


TRACK_DIMENSION_LATEST_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY data_last_refreshed_ts6 DESC,
                                 playlist_id DESC, unique_no DESC) AS rn,
         min(data_last_refreshed_ts6) OVER (PARTITION BY track_id) AS first_seen,
         max(data_last_refreshed_ts6) OVER (PARTITION BY track_id) AS last_seen
  FROM history_rows WHERE track_id IS NOT NULL)
SELECT track_id, track_name, duration_ms, album_name, album_type, release_date, popularity,
       first_seen, last_seen
FROM r WHERE rn = 1
"""


def track_attribute_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of each track's name, duration and album."""
    versions = merge_track_versions(spark, tables.history_rows(spark, root),
                                    run_dir(spark, "track_versions"))
    return versions.select(*dimensions.VERSION_COLUMNS)


TRACK_ATTRIBUTE_HISTORY_SQL = """
WITH r AS (
  SELECT track_id, data_last_refreshed_ts6, playlist_id, unique_no, track_name, duration_ms, album_name,
         lag(track_name) OVER w AS p_name, lag(duration_ms) OVER w AS p_dur, lag(album_name) OVER w AS p_album,
         row_number() OVER w AS k
  FROM history_rows WHERE track_id IS NOT NULL
  WINDOW w AS (PARTITION BY track_id ORDER BY data_last_refreshed_ts6, playlist_id, unique_no)),
s AS (
  SELECT track_id, data_last_refreshed_ts6 AS valid_from, playlist_id, unique_no,
         track_name, duration_ms, album_name FROM r
  WHERE k = 1 OR track_name IS DISTINCT FROM p_name OR duration_ms IS DISTINCT FROM p_dur
     OR album_name IS DISTINCT FROM p_album)
SELECT track_id, valid_from, track_name, duration_ms, album_name,
       lead(valid_from) OVER v AS valid_to, lead(valid_from) OVER v IS NULL AS is_current
FROM s WINDOW v AS (PARTITION BY track_id ORDER BY valid_from, playlist_id, unique_no)
"""
