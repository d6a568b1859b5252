"""Spot-check and data-quality jobs over stage and history, with SQL equivalents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.operators import profiles
from chartlake.operators.keys import keyed_stage
from chartlake.operators.ordering import with_global_position
from chartlake.session import run_dir
from chartlake.sources import tables

_STAGE_COLS = ("data_last_refreshed, followers, added_at, artist_id, artist_name, disc_number, "
               "duration_ms, track_id, track_name, popularity, track_number, album_type, "
               "album_name, release_date, total_tracks, year, month, day, playlist_id")


def stage_artist_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stamp and artist name of every stage row."""
    return profiles.stage_artist_rows(tables.stage_rows(spark, root))


STAGE_ARTIST_ROWS_SQL = "SELECT data_last_refreshed, artist_name FROM stage_rows"


def distinct_stage_artists(spark: SparkSession, root: str) -> DataFrame:
    """Distinct artist names in stage."""
    return profiles.distinct_stage_artists(tables.stage_rows(spark, root))


DISTINCT_STAGE_ARTISTS_SQL = "SELECT DISTINCT artist_name FROM stage_rows"


def latest_stage_rows(spark: SparkSession, root: str) -> DataFrame:
    """The ten newest stage rows under a total order."""
    return profiles.latest_stage_rows(tables.stage_rows(spark, root))


LATEST_STAGE_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY data_last_refreshed DESC NULLS LAST, playlist_id NULLS LAST,
       track_id NULLS LAST, artist_id NULLS LAST, added_at NULLS LAST) AS INTEGER) AS rank, {_STAGE_COLS}
FROM stage_rows
ORDER BY data_last_refreshed DESC NULLS LAST, playlist_id NULLS LAST, track_id NULLS LAST,
         artist_id NULLS LAST, added_at NULLS LAST
LIMIT 10
"""


def stage_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null counts per folder day and stage column."""
    return profiles.stage_null_profile(tables.stage_rows(spark, root))


STAGE_NULL_PROFILE_SQL = """
SELECT year, month, day, substr(column_name, 3) AS column_name, CAST(nulls AS BIGINT) AS nulls, rows FROM (
  UNPIVOT (
    SELECT year, month, day, count(*) AS rows,
      """ + ",\n      ".join(
    f"count_if({c} IS NULL) AS n_{c}" for c in _STAGE_COLS.split(", ")) + """
    FROM stage_rows GROUP BY year, month, day)
  ON """ + ", ".join(f"n_{c}" for c in _STAGE_COLS.split(", ")) + """
  INTO NAME column_name VALUE nulls)
"""


def quarantine_bad_stage_rows(spark: SparkSession, root: str) -> DataFrame:
    """Split stage into loadable and quarantined rows; return the quarantine.

    Both parts are written as tables: the quarantine for inspection, and the
    loadable rows keyed for history.
    """
    good, bad = profiles.split_bad_rows(tables.stage_rows(spark, root))
    path = run_dir(spark, "quarantine")
    bad.write.mode("overwrite").parquet(f"{path}/quarantined")
    keyed_stage(good).write.mode("overwrite").parquet(f"{path}/keyed")
    return spark.read.parquet(f"{path}/quarantined")


QUARANTINE_BAD_STAGE_ROWS_SQL = f"""
SELECT * FROM (
  SELECT {_STAGE_COLS}, list_filter([
    CASE WHEN release_date IS NOT NULL AND NOT regexp_full_match(release_date, '[0-9]{{4}}(-[0-9]{{2}}(-[0-9]{{2}})?)?')
         THEN 'bad_release_date' END,
    CASE WHEN artist_id IS NULL THEN 'null_artist_id' END,
    CASE WHEN data_last_refreshed IS NULL THEN 'null_stamp' END,
    CASE WHEN track_id IS NULL THEN 'null_track_id' END,
    CASE WHEN track_name IS NULL THEN 'null_track_name' END], lambda x: x IS NOT NULL) AS reasons
  FROM stage_rows)
WHERE len(reasons) > 0
"""


def late_folder_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stage snapshots filed under a folder of another day."""
    return profiles.late_folder_rows(tables.stage_rows(spark, root))


LATE_FOLDER_ROWS_SQL = """
SELECT playlist_id, data_last_refreshed, folder_date, rows,
       CAST(date_diff('day', folder_date, CAST(data_last_refreshed AS DATE)) AS INTEGER) AS days_off
FROM (
  SELECT playlist_id, data_last_refreshed, make_date(year, month, day) AS folder_date, count(*) AS rows
  FROM stage_rows WHERE data_last_refreshed IS NOT NULL GROUP BY ALL)
WHERE folder_date <> CAST(data_last_refreshed AS DATE)
"""


def snapshot_day_labels(spark: SparkSession, root: str) -> DataFrame:
    """Day label, parts and folder check per stage snapshot."""
    return profiles.snapshot_day_labels(tables.stage_rows(spark, root))


SNAPSHOT_DAY_LABELS_SQL = """
SELECT playlist_id, data_last_refreshed,
       cast(year(data_last_refreshed) AS varchar) || '-' || lpad(cast(month(data_last_refreshed) AS varchar), 2, '0')
         || '-' || cast(day(data_last_refreshed) AS varchar) AS dt,
       CAST(year(data_last_refreshed) AS INTEGER) AS y, CAST(month(data_last_refreshed) AS INTEGER) AS m,
       CAST(day(data_last_refreshed) AS INTEGER) AS d, CAST(data_last_refreshed AS DATE) AS snapshot_date,
       bool_and(coalesce(s.year = year(data_last_refreshed) AND s.month = month(data_last_refreshed)
                AND s.day = day(data_last_refreshed), false)) AS folder_matches
FROM stage_rows s WHERE data_last_refreshed IS NOT NULL
GROUP BY playlist_id, data_last_refreshed
"""


def track_duration_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct track duration in minutes rounded to hundredths."""
    return profiles.track_duration_minutes(tables.history_rows(spark, root))


TRACK_DURATION_MINUTES_SQL = """
SELECT track_id, duration_ms,
       (CASE WHEN duration_ms >= 0 THEN (duration_ms + 300) // 600
             ELSE -((300 - duration_ms) // 600) END) / 100.0::DOUBLE AS minutes
FROM (SELECT DISTINCT track_id, duration_ms FROM history_rows)
"""


def release_date_precision(spark: SparkSession, root: str) -> DataFrame:
    """Release-date precision profile."""
    return profiles.release_date_precision(tables.history_rows(spark, root))


RELEASE_DATE_PRECISION_SQL = """
WITH p AS (
  SELECT CASE WHEN release_date IS NULL THEN 'null'
              WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'day'
              WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}') THEN 'month'
              WHEN regexp_full_match(release_date, '[0-9]{4}') THEN 'year'
              ELSE 'invalid' END AS precision, track_id, release_date
  FROM history_rows)
SELECT precision, count(*) AS rows, count(DISTINCT track_id) AS tracks,
       min(CASE WHEN precision IN ('day', 'month', 'year') THEN CAST(substr(release_date, 1, 4) AS INTEGER) END) AS min_year,
       max(CASE WHEN precision IN ('day', 'month', 'year') THEN CAST(substr(release_date, 1, 4) AS INTEGER) END) AS max_year
FROM p GROUP BY precision
"""


def namesake_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Track names shared by several track ids."""
    return profiles.namesake_tracks(tables.history_rows(spark, root))


NAMESAKE_TRACKS_SQL = """
SELECT track_name, count(*) AS n, list_sort(list(track_id)) AS ids
FROM (SELECT DISTINCT track_name, track_id FROM history_rows
      WHERE track_name IS NOT NULL AND track_id IS NOT NULL)
GROUP BY track_name HAVING count(*) >= 2
"""


def artist_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Artist ids seen under several spellings."""
    return profiles.artist_name_variants(tables.history_rows(spark, root),
                                         tables.artists(spark, root))


ARTIST_NAME_VARIANTS_SQL = """
WITH p AS (
  SELECT DISTINCT artist_id, artist_name FROM history_rows
  WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL),
v AS (
  SELECT artist_id, count(*) AS n, list_sort(list(artist_name)) AS names,
         count(DISTINCT lower(regexp_replace(nfc_normalize(artist_name), '^\\s+|\\s+$', '', 'g'))) AS normal_forms
  FROM p GROUP BY artist_id HAVING count(*) >= 2)
SELECT v.artist_id, n, names, normal_forms, a.name AS catalog_name
FROM v LEFT JOIN artists a ON a.artist_id = v.artist_id
"""


def orphan_artist_ids(spark: SparkSession, root: str) -> DataFrame:
    """Credited artist ids missing from the artist catalog."""
    return profiles.orphan_artist_ids(tables.history_rows(spark, root),
                                      tables.artists(spark, root))


ORPHAN_ARTIST_IDS_SQL = """
SELECT artist_id, count(*) AS rows, list_sort(list(DISTINCT artist_name) FILTER (WHERE artist_name IS NOT NULL)) AS names
FROM history_rows h
WHERE artist_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM artists a WHERE a.artist_id = h.artist_id)
GROUP BY artist_id
"""


def stamp_text_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Each history stamp through text and back."""
    return profiles.stamp_text_round_trip(tables.history_rows(spark, root))


STAMP_TEXT_ROUND_TRIP_SQL = """
SELECT data_last_refreshed_ts6, text, CAST(text AS TIMESTAMP) AS back,
       CAST(text AS TIMESTAMP) = data_last_refreshed_ts6 AS lossless, stored_matches
FROM (
  SELECT data_last_refreshed_ts6, strftime(data_last_refreshed_ts6, '%Y-%m-%d %H:%M:%S.%f') AS text,
         bool_and(data_last_refreshed IS NOT DISTINCT FROM strftime(data_last_refreshed_ts6, '%Y-%m-%d %H:%M:%S.%f')) AS stored_matches
  FROM history_rows GROUP BY data_last_refreshed_ts6)
"""


def history_in_key_order(spark: SparkSession, root: str) -> DataFrame:
    """The whole history in key order with each row's position."""
    keys = tables.history_rows(spark, root).select("data_last_refreshed", "playlist_id", "unique_no")
    order = [F.col("data_last_refreshed").asc_nulls_last(), F.col("playlist_id").asc_nulls_last(),
             F.col("unique_no").asc_nulls_last()]
    return with_global_position(keys, order).select(
        "position", "data_last_refreshed", "playlist_id", "unique_no")


HISTORY_IN_KEY_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY data_last_refreshed, playlist_id, unique_no) AS position,
       data_last_refreshed, playlist_id, unique_no
FROM history_rows
"""
