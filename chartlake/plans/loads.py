"""Load jobs: keying stage, creating and merging history, stage upkeep.

Jobs that write tables put them in a fresh folder under the session's
shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions.time import snapshot_date
from chartlake.operators import keys, merge
from chartlake.schemas import VALUE_COLUMNS
from chartlake.session import run_dir
from chartlake.sources import history as history_table
from chartlake.sources import stage as stage_table
from chartlake.sources import tables


def incoming_dates(stage: DataFrame) -> list[dt.date]:
    """Calendar dates of the non-null stamps in ``stage``.

    Bounded by the calendar, not by the data, so it is safe to bring to the
    driver; it lets the merge read only those history partitions.
    """
    return [r[0] for r in (stage.where(F.col("data_last_refreshed").isNotNull())
                           .select(snapshot_date("data_last_refreshed").alias("d"))
                           .distinct().collect())]


def keyed_stage(spark: SparkSession, root: str) -> DataFrame:
    """Stage rows keyed for history (null stamps rejected, replays removed)."""
    return keys.keyed_stage(tables.stage_rows(spark, root))


def create_history(spark: SparkSession, root: str) -> DataFrame:
    """Build the day-partitioned history table from the whole stage table."""
    path = run_dir(spark, "history")
    return history_table.create_history(spark, keys.keyed_stage(tables.stage_rows(spark, root), by_day=True), path, by_day=True)


# Keyed stage in SQL: copies per distinct row, replay factor per snapshot,
# rows repeated copies / factor times, then numbered in the key order.
KEYED_STAGE_SQL = """
WITH c AS (
  SELECT *, count(*) AS copies FROM stage_rows WHERE data_last_refreshed IS NOT NULL GROUP BY ALL),
k AS (
  SELECT *, list_reduce(list(copies) OVER (PARTITION BY playlist_id, data_last_refreshed),
                        lambda a, b: gcd(a, b)) AS appends FROM c),
e AS (
  SELECT * EXCLUDE (copies, appends, r) FROM (
    SELECT *, unnest(range(copies // appends)) AS r FROM k)),
n AS (
  SELECT *, row_number() OVER (
    PARTITION BY playlist_id, data_last_refreshed
    ORDER BY track_id ASC NULLS LAST, artist_id ASC NULLS LAST, data_last_refreshed ASC NULLS LAST,
             followers ASC NULLS LAST, added_at ASC NULLS LAST, artist_name ASC NULLS LAST,
             disc_number ASC NULLS LAST, duration_ms ASC NULLS LAST, track_name ASC NULLS LAST,
             popularity ASC NULLS LAST, track_number ASC NULLS LAST, album_type ASC NULLS LAST,
             album_name ASC NULLS LAST, release_date ASC NULLS LAST, total_tracks ASC NULLS LAST,
             year ASC NULLS LAST, month ASC NULLS LAST, day ASC NULLS LAST,
             playlist_id ASC NULLS LAST) AS unique_no
  FROM e)
SELECT data_last_refreshed AS data_last_refreshed_ts6, unique_no,
       strftime(data_last_refreshed, '%Y-%m-%d %H:%M:%S.%f') AS data_last_refreshed,
       followers, added_at, artist_id, artist_name, disc_number, duration_ms, track_id, track_name,
       popularity, track_number, album_type, album_name, release_date, total_tracks,
       year, month, day, playlist_id
FROM n
"""

CREATE_HISTORY_SQL = KEYED_STAGE_SQL


def keyed_stage_view(spark: SparkSession, root: str) -> DataFrame:
    """Stage as the keyed view the merge reads: key, stamp text and stage columns."""
    stage_table.register_keyed_view(tables.stage_rows(spark, root), "keyed_stage")
    return spark.table("keyed_stage")


KEYED_STAGE_VIEW_SQL = f"SELECT * EXCLUDE (data_last_refreshed_ts6) FROM ({KEYED_STAGE_SQL})"


def merge_history(spark: SparkSession, root: str) -> DataFrame:
    """Merge keyed stage into history; return the rows inserted.

    Inserted rows go to a day-partitioned folder of their own beside the given
    history, of which only the keys of the days that stage touches are read.
    """
    stage = tables.stage_rows(spark, root)
    return history_table.merge_into_history(spark, keys.keyed_stage(stage), run_dir(spark, "history"),
                                            dates=incoming_dates(stage),
                                            base=tables.history_rows(spark, root))


MERGE_HISTORY_SQL = f"""
SELECT s.* FROM ({KEYED_STAGE_SQL}) s
ANTI JOIN history_rows h USING (playlist_id, data_last_refreshed_ts6, unique_no)
"""


def merge_matched_rows(spark: SparkSession, root: str) -> DataFrame:
    """Audit: keyed stage rows whose key is in history but whose values differ."""
    stage, history = keys.in_both(tables.stage_rows(spark, root), tables.history_rows(spark, root))
    return merge.changed_matches(keys.keyed_stage(stage), history)


def _changed_sql() -> str:
    flags = ", ".join(
        f"CASE WHEN s.{c} IS DISTINCT FROM h.{c} THEN '{c}' END" for c in sorted(VALUE_COLUMNS))
    return f"""
SELECT playlist_id, data_last_refreshed_ts6, unique_no, changed FROM (
  SELECT s.playlist_id, s.data_last_refreshed_ts6, s.unique_no,
         list_filter([{flags}], lambda x: x IS NOT NULL) AS changed
  FROM ({KEYED_STAGE_SQL}) s JOIN history_rows h USING (playlist_id, data_last_refreshed_ts6, unique_no))
WHERE len(changed) > 0
"""


MERGE_MATCHED_ROWS_SQL = _changed_sql()


def stage_history_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot, keyed stage row counts against history row counts."""
    return merge.reconcile(tables.stage_rows(spark, root), tables.history_rows(spark, root))


STAGE_HISTORY_RECONCILIATION_SQL = """
WITH c AS (
  SELECT *, count(*) AS copies FROM stage_rows WHERE data_last_refreshed IS NOT NULL GROUP BY ALL),
s AS (
  SELECT playlist_id, data_last_refreshed AS stamp,
         sum(copies) // list_reduce(list(copies), lambda a, b: gcd(a, b)) AS stage_rows
  FROM c GROUP BY ALL),
h AS (
  SELECT playlist_id, data_last_refreshed_ts6 AS stamp, count(*) AS history_rows
  FROM history_rows GROUP BY ALL)
SELECT playlist_id, stamp, CAST(coalesce(s.stage_rows, 0) AS BIGINT) AS stage_rows,
       CAST(coalesce(h.history_rows, 0) AS BIGINT) AS history_rows,
       CASE WHEN h.history_rows IS NULL THEN 'stage_only'
            WHEN s.stage_rows IS NULL THEN 'history_only'
            WHEN s.stage_rows = h.history_rows THEN 'equal' ELSE 'differ' END AS status
FROM s FULL OUTER JOIN h USING (playlist_id, stamp)
"""


def stage_replay_audit(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots appended to stage more than once under one stamp."""
    return keys.replay_audit(tables.stage_rows(spark, root))


STAGE_REPLAY_AUDIT_SQL = """
WITH c AS (
  SELECT *, count(*) AS copies FROM stage_rows WHERE data_last_refreshed IS NOT NULL GROUP BY ALL),
s AS (
  SELECT playlist_id, data_last_refreshed, list_reduce(list(copies), lambda a, b: gcd(a, b)) AS appends,
         sum(copies) AS stored_rows
  FROM c GROUP BY ALL)
SELECT playlist_id, data_last_refreshed, appends, CAST(stored_rows AS BIGINT) AS stored_rows,
       CAST(stored_rows // appends AS BIGINT) AS rows_per_append
FROM s WHERE appends > 1
"""


def dedupe_stage_rows(spark: SparkSession, root: str) -> DataFrame:
    """Lay stage out as folders, rewrite the folders holding replays, read it back."""
    path = run_dir(spark, "stage")
    stage_table.write_stage(tables.stage_rows(spark, root), path, "overwrite")
    stage_table.rewrite_replayed_days(spark, path)
    return stage_table.read_stage(spark, path)


DEDUPE_STAGE_ROWS_SQL = """
WITH c AS (SELECT *, count(*) AS copies FROM stage_rows GROUP BY ALL),
k AS (
  SELECT *, list_reduce(list(copies) OVER (PARTITION BY playlist_id, data_last_refreshed),
                        lambda a, b: gcd(a, b)) AS appends FROM c)
SELECT * EXCLUDE (copies, appends, r) FROM (
  SELECT *, unnest(range(copies // appends)) AS r FROM k)
"""


def stage_catalog_table(spark: SparkSession, root: str) -> str:
    """Lay stage out as day folders under a new catalog table, and return its name."""
    path = run_dir(spark, "stage")
    stage_table.write_stage(tables.stage_rows(spark, root), path, "overwrite")
    name = f"stage_{uuid.uuid4().hex[:12]}"
    stage_table.register_table(spark, name, path)
    return name


def register_and_repair_stage(spark: SparkSession, root: str) -> DataFrame:
    """Register stage folders as a catalog table, repair it, count each partition."""
    name = stage_catalog_table(spark, root)
    stage_table.repair_table(spark, name)
    return stage_table.partition_counts(spark, name)


PARTITION_COUNTS_SQL = """
SELECT year, month, day, count(*) AS rows FROM stage_rows GROUP BY ALL
"""
REGISTER_AND_REPAIR_STAGE_SQL = PARTITION_COUNTS_SQL

# The stage day removed by the drop job when none is given.
DROP_DAY = dt.date(2025, 2, 20)


def drop_stage_day(spark: SparkSession, root: str, day: dt.date = DROP_DAY) -> DataFrame:
    """Drop one day partition from the repaired stage table; count what remains."""
    name = stage_catalog_table(spark, root)
    stage_table.repair_table(spark, name)
    stage_table.drop_day(spark, name, day.year, day.month, day.day)
    return stage_table.partition_counts(spark, name)


DROP_STAGE_DAY_SQL = """
SELECT year, month, day, count(*) AS rows FROM stage_rows
WHERE NOT (year = 2025 AND month = 2 AND day = 20) GROUP BY ALL
"""
