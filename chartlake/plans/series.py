"""Time-series and document jobs, with SQL equivalents where exact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from chartlake.operators import agreement, breaks, documents, entries, series, survival
from chartlake.sources import tables

_DATE = "CAST(data_last_refreshed_ts6 AS DATE)"


def follower_growth(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day follower change per playlist."""
    return series.follower_growth(tables.history_rows(spark, root))


FOLLOWER_GROWTH_SQL = f"""
WITH d AS (
  SELECT playlist_id, {_DATE} AS snapshot_date,
         max({{'t': data_last_refreshed_ts6, 'f': followers}}).f AS followers
  FROM history_rows WHERE followers IS NOT NULL GROUP BY ALL),
l AS (
  SELECT *, lag(snapshot_date) OVER w AS prev_date, lag(followers) OVER w AS prev
  FROM d WINDOW w AS (PARTITION BY playlist_id ORDER BY snapshot_date))
SELECT playlist_id, snapshot_date, followers, prev_date, followers - prev AS change,
       CASE WHEN prev <> 0 THEN (followers - prev) / prev END AS pct_change
FROM l
"""


def new_entries_per_day(spark: SparkSession, root: str) -> DataFrame:
    """New and last-seen tracks per playlist and day."""
    return series.new_entries_per_day(tables.history_rows(spark, root))


NEW_ENTRIES_PER_DAY_SQL = f"""
WITH d AS (
  SELECT DISTINCT playlist_id, track_id, {_DATE} AS snapshot_date FROM history_rows
  WHERE track_id IS NOT NULL),
m AS (
  SELECT *, min(snapshot_date) OVER w AS f, max(snapshot_date) OVER w AS l
  FROM d WINDOW w AS (PARTITION BY playlist_id, track_id))
SELECT playlist_id, snapshot_date, count(*) AS tracks,
       count_if(snapshot_date = f) AS new_tracks, count_if(snapshot_date = l) AS last_tracks
FROM m GROUP BY ALL
"""


def track_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """First and last date, days and playlists per track."""
    return series.track_first_last_seen(tables.history_rows(spark, root))


TRACK_FIRST_LAST_SEEN_SQL = f"""
SELECT track_id, min({_DATE}) AS first_date, max({_DATE}) AS last_date,
       count(DISTINCT {_DATE}) AS days, count(DISTINCT playlist_id) AS playlists,
       CAST(date_diff('day', min({_DATE}), max({_DATE})) + 1 AS INTEGER) AS span_days
FROM history_rows WHERE track_id IS NOT NULL GROUP BY track_id
"""


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Tracks entering and leaving between consecutive snapshots."""
    return series.snapshot_diff(tables.history_rows(spark, root))


SNAPSHOT_DIFF_SQL = """
WITH s AS (
  SELECT playlist_id, data_last_refreshed_ts6 AS snapshot_ts,
         list_sort(coalesce(list(DISTINCT track_id) FILTER (WHERE track_id IS NOT NULL), [])) AS cur
  FROM history_rows GROUP BY ALL),
p AS (
  SELECT *, lag(snapshot_ts) OVER w AS prev_snapshot_ts, lag(cur) OVER w AS prev
  FROM s WINDOW w AS (PARTITION BY playlist_id ORDER BY snapshot_ts))
SELECT playlist_id, snapshot_ts, prev_snapshot_ts,
       CAST(len(list_filter(cur, lambda x: NOT list_contains(prev, x))) AS INTEGER) AS n_entered,
       CAST(len(list_filter(prev, lambda x: NOT list_contains(cur, x))) AS INTEGER) AS n_exited,
       list_filter(cur, lambda x: NOT list_contains(prev, x)) AS entered,
       list_filter(prev, lambda x: NOT list_contains(cur, x)) AS exited
FROM p WHERE prev_snapshot_ts IS NOT NULL
"""


def track_chart_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive days per playlist and track."""
    return series.track_chart_runs(tables.history_rows(spark, root))


TRACK_CHART_RUNS_SQL = f"""
WITH d AS (
  SELECT DISTINCT playlist_id, track_id, {_DATE} AS snapshot_date FROM history_rows
  WHERE track_id IS NOT NULL),
g AS (
  SELECT *, snapshot_date - CAST(row_number() OVER (PARTITION BY playlist_id, track_id ORDER BY snapshot_date) AS INTEGER) AS island
  FROM d)
SELECT playlist_id, track_id, min(snapshot_date) AS run_start, max(snapshot_date) AS run_end,
       CAST(date_diff('day', min(snapshot_date), max(snapshot_date)) + 1 AS INTEGER) AS days
FROM g GROUP BY playlist_id, track_id, island
"""

_DAILY = f"""
SELECT track_id, snapshot_date, avg(popularity) AS daily FROM (
  SELECT DISTINCT track_id, {_DATE} AS snapshot_date, popularity FROM history_rows
  WHERE track_id IS NOT NULL AND popularity IS NOT NULL) GROUP BY ALL
"""


def popularity_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Daily popularity per track and its seven-day moving average."""
    return series.popularity_moving_average(tables.history_rows(spark, root))


POPULARITY_MOVING_AVERAGE_SQL = f"""
SELECT track_id, snapshot_date, daily, avg(daily) OVER w AS ma7,
       CAST(count(*) OVER w AS INTEGER) AS days_in_window
FROM ({_DAILY})
WINDOW w AS (PARTITION BY track_id ORDER BY snapshot_date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""


def popularity_trend_slope(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares popularity trend per track, points per day."""
    return series.popularity_trend_slope(tables.history_rows(spark, root))


POPULARITY_TREND_SLOPE_SQL = f"""
SELECT track_id, CAST(count(*) AS INTEGER) AS days,
       regr_slope(daily, CAST(date_diff('day', DATE '2025-01-01', snapshot_date) AS DOUBLE)) AS slope,
       avg(daily) AS mean_popularity
FROM ({_DAILY}) GROUP BY track_id HAVING count(*) >= 2
"""

# The moment the as-of job looks at when none is given.
AS_OF = dt.datetime(2025, 2, 15, 12, 0, 0)


def playlist_state_as_of(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Each playlist's tracks in its latest snapshot at or before ``as_of``."""
    return series.playlist_state_as_of(tables.history_rows(spark, root), as_of)


PLAYLIST_STATE_AS_OF_SQL = """
WITH b AS (SELECT * FROM history_rows WHERE data_last_refreshed_ts6 <= TIMESTAMP '2025-02-15 12:00:00'),
l AS (SELECT playlist_id, max(data_last_refreshed_ts6) AS ts FROM b GROUP BY playlist_id),
s AS (
  SELECT b.*, first_value(b.track_name) OVER (
           PARTITION BY b.playlist_id, b.track_id ORDER BY b.unique_no) AS first_name
  FROM b JOIN l ON b.playlist_id = l.playlist_id AND b.data_last_refreshed_ts6 = l.ts
  WHERE b.track_id IS NOT NULL)
SELECT playlist_id, track_id, any_value(data_last_refreshed_ts6) AS snapshot_ts,
       any_value(first_name) AS track_name,
       list_sort(coalesce(list(DISTINCT artist_id) FILTER (WHERE artist_id IS NOT NULL), [])) AS artists
FROM s GROUP BY playlist_id, track_id
"""


def snapshot_item_counts(spark: SparkSession, root: str) -> DataFrame:
    """Item and artist-credit counts per landed document."""
    return documents.item_counts(tables.playlist_snapshots(spark, root))


SNAPSHOT_ITEM_COUNTS_SQL = """
SELECT playlist_id, snapshot_ts, landed_at,
  CAST(len(coalesce(tracks.items, [])) AS INTEGER) AS items,
  CAST(len(list_filter(coalesce(tracks.items, []), lambda i: i.track IS NULL)) AS INTEGER) AS null_tracks,
  CAST(len(list_filter(coalesce(tracks.items, []),
      lambda i: i.track IS NOT NULL AND coalesce(len(i.track.artists), 0) = 0)) AS INTEGER) AS no_artists,
  CAST(coalesce(list_sum(list_transform(list_filter(coalesce(tracks.items, []), lambda i: i.track IS NOT NULL),
      lambda i: coalesce(len(i.track.artists), 0))), 0) AS BIGINT) AS flat_rows
FROM playlist_snapshots
"""

# The day the day-scan job reads when none is given.
SCAN_DAY = dt.date(2025, 3, 20)


def scan_day_partition(spark: SparkSession, root: str, day: dt.date = SCAN_DAY) -> DataFrame:
    """Summaries of the documents stamped on one day."""
    return documents.scan_day(tables.playlist_snapshots(spark, root), day)


SCAN_DAY_PARTITION_SQL = """
SELECT playlist_id, snapshot_ts, landed_at,
  CAST(len(coalesce(tracks.items, [])) AS INTEGER) AS items,
  CAST(coalesce(list_sum(list_transform(list_filter(coalesce(tracks.items, []), lambda i: i.track IS NOT NULL),
      lambda i: coalesce(len(i.track.artists), 0))), 0) AS BIGINT) AS artist_credits
FROM playlist_snapshots WHERE CAST(snapshot_ts AS DATE) = DATE '2025-03-20'
"""


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """On-time and late landings per snapshot day."""
    return documents.late_arrivals(tables.playlist_snapshots(spark, root))


LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(snapshot_ts AS DATE) AS snapshot_date, count(*) AS documents,
       count_if(landed_at - snapshot_ts > INTERVAL 24 HOURS) AS late,
       max(epoch_us(landed_at) - epoch_us(snapshot_ts)) / 3600000000.0::DOUBLE AS max_delay_hours
FROM playlist_snapshots WHERE snapshot_ts IS NOT NULL GROUP BY ALL
"""


def track_rank_movement(spark: SparkSession, root: str) -> DataFrame:
    """Chart position per snapshot and movement since the previous snapshot."""
    return documents.rank_movement(tables.playlist_snapshots(spark, root))


TRACK_RANK_MOVEMENT_SQL = """
WITH f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY playlist_id, snapshot_ts ORDER BY landed_at) AS rn
    FROM playlist_snapshots WHERE snapshot_ts IS NOT NULL) WHERE rn = 1),
s AS (
  SELECT playlist_id, snapshot_ts,
         lag(snapshot_ts) OVER (PARTITION BY playlist_id ORDER BY snapshot_ts) AS prev_ts FROM f),
i AS (
  SELECT playlist_id, snapshot_ts, unnest(tracks.items) AS item, unnest(range(1, len(tracks.items) + 1)) AS pos
  FROM f),
p AS (
  SELECT playlist_id, snapshot_ts, item.track.id AS track_id, CAST(min(pos) AS INTEGER) AS position
  FROM i WHERE item.track.id IS NOT NULL GROUP BY ALL)
SELECT p.playlist_id, p.snapshot_ts, p.track_id, p.position, q.position AS prev_position,
       q.position - p.position AS movement
FROM p JOIN s USING (playlist_id, snapshot_ts)
LEFT JOIN p q ON q.playlist_id = p.playlist_id AND q.snapshot_ts = s.prev_ts AND q.track_id = p.track_id
"""


def explode_items(spark: SparkSession, root: str) -> DataFrame:
    """Every item of every landed snapshot, with its chart position."""
    return documents.playlist_items(tables.playlist_snapshots(spark, root))


EXPLODE_ITEMS_SQL = """
WITH f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY playlist_id, snapshot_ts ORDER BY landed_at) AS rn
    FROM playlist_snapshots WHERE snapshot_ts IS NOT NULL) WHERE rn = 1),
i AS (
  SELECT playlist_id, snapshot_ts, unnest(tracks.items) AS item,
         unnest(range(1, len(tracks.items) + 1)) AS pos FROM f)
SELECT playlist_id, snapshot_ts, CAST(pos AS INTEGER) AS position, item.added_at AS added_at,
       item.track.id AS track_id, item.track.name AS track_name,
       CAST(coalesce(len(item.track.artists), 0) AS INTEGER) AS artists
FROM i
"""


def track_survival_by_position(spark: SparkSession, root: str) -> DataFrame:
    """How long tracks stay on a playlist, by the position at which they entered."""
    return survival.survival_by_position(tables.history_rows(spark, root), tables.chart_positions(spark, root))


TRACK_SURVIVAL_BY_POSITION_SQL = """
WITH s AS (
  SELECT playlist_id, data_last_refreshed_ts6, row_number() OVER w AS number, lead(data_last_refreshed_ts6) OVER w AS next
  FROM (SELECT DISTINCT playlist_id, data_last_refreshed_ts6 FROM history_rows)
  WINDOW w AS (PARTITION BY playlist_id ORDER BY data_last_refreshed_ts6)),
t AS (
  SELECT playlist_id, track_id, number, data_last_refreshed_ts6 AS stamp, next, min(position) AS position
  FROM history_rows JOIN s USING (playlist_id, data_last_refreshed_ts6)
  LEFT JOIN chart_positions USING (playlist_id, data_last_refreshed_ts6, unique_no)
  WHERE track_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, number - row_number() OVER (PARTITION BY playlist_id, track_id ORDER BY number) AS run FROM t),
stays AS (
  SELECT arg_min(coalesce(position, -1), number) AS position, CAST(min(stamp) AS DATE) AS entered, max(stamp) AS last,
         arg_max(coalesce(next, TIMESTAMP 'infinity'), number) AS next
  FROM r GROUP BY playlist_id, track_id, run HAVING min(number) > 1),
d AS (
  SELECT (position - 1) // 10 * 10 + 1 AS band, isfinite(next) AS finished,
         date_diff('day', entered, CAST(CASE WHEN isfinite(next) THEN next ELSE last END AS DATE)) AS days
  FROM stays WHERE position > 0),
n AS (SELECT band, days, count(*) AS stays, count(*) FILTER (WHERE finished) AS exits FROM d GROUP BY ALL),
a AS (SELECT *, sum(stays) OVER (PARTITION BY band ORDER BY days DESC) AS at_risk FROM n)
SELECT band, CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, exits,
       product(1 - exits / at_risk) OVER (PARTITION BY band ORDER BY days) AS survival
FROM a WHERE exits > 0
"""


def playlist_order_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How far each playlist's chart order agrees with its previous snapshot."""
    return agreement.order_agreement(tables.history_rows(spark, root), tables.chart_positions(spark, root))


PLAYLIST_ORDER_AGREEMENT_SQL = """
WITH s AS (
  SELECT playlist_id, data_last_refreshed_ts6 AS stamp,
         lag(data_last_refreshed_ts6) OVER (PARTITION BY playlist_id ORDER BY data_last_refreshed_ts6) AS previous
  FROM (SELECT DISTINCT playlist_id, data_last_refreshed_ts6 FROM history_rows)),
p AS (
  SELECT playlist_id, data_last_refreshed_ts6 AS stamp, track_id, min(position) AS place
  FROM history_rows JOIN chart_positions USING (playlist_id, data_last_refreshed_ts6, unique_no)
  WHERE track_id IS NOT NULL GROUP BY ALL),
c AS (
  SELECT s.playlist_id, s.stamp, n.track_id, n.place, b.place AS before
  FROM s JOIN p n ON n.playlist_id = s.playlist_id AND n.stamp = s.stamp
  JOIN p b ON b.playlist_id = s.playlist_id AND b.stamp = s.previous AND b.track_id = n.track_id),
k AS (
  SELECT a.playlist_id, a.stamp, count(*) FILTER (WHERE (a.place - b.place) * (a.before - b.before) > 0) AS concordant,
         count(*) FILTER (WHERE (a.place - b.place) * (a.before - b.before) < 0) AS discordant
  FROM c a JOIN c b ON a.playlist_id = b.playlist_id AND a.stamp = b.stamp AND a.track_id < b.track_id GROUP BY ALL),
m AS (SELECT playlist_id, stamp, count(*) AS common FROM c GROUP BY ALL)
SELECT playlist_id, stamp AS snapshot_ts, previous AS prev_snapshot_ts, coalesce(common, 0) AS common,
       coalesce(concordant, 0) AS concordant, coalesce(discordant, 0) AS discordant,
       CASE WHEN common > 1 THEN (coalesce(concordant, 0) - coalesce(discordant, 0)) / (common * (common - 1) / 2) END AS tau
FROM s LEFT JOIN m USING (playlist_id, stamp) LEFT JOIN k USING (playlist_id, stamp)
WHERE previous IS NOT NULL
"""


def chart_state_at_entry(spark: SparkSession, root: str) -> DataFrame:
    """What each playlist looked like just before a track was added to it."""
    return entries.state_at_entry(tables.history_rows(spark, root))


CHART_STATE_AT_ENTRY_SQL = """
WITH e AS (
  SELECT DISTINCT playlist_id, track_id, try_strptime(added_at, '%Y-%m-%dT%H:%M:%SZ') AS added_ts FROM history_rows
  WHERE track_id IS NOT NULL AND regexp_full_match(added_at, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z')),
s AS (
  SELECT playlist_id, data_last_refreshed_ts6 AS stamp, max(followers) AS followers, count(DISTINCT track_id) AS tracks
  FROM history_rows GROUP BY ALL),
p AS (
  SELECT e.*, (SELECT max(stamp) FROM s WHERE s.playlist_id = e.playlist_id AND s.stamp < e.added_ts) AS snapshot_ts
  FROM e WHERE added_ts IS NOT NULL)
SELECT p.playlist_id, p.track_id, added_ts, snapshot_ts, followers, tracks,
       CASE WHEN snapshot_ts IS NOT NULL THEN EXISTS (
         SELECT 1 FROM history_rows h WHERE h.playlist_id = p.playlist_id AND h.data_last_refreshed_ts6 = p.snapshot_ts
         AND h.track_id = p.track_id) END AS was_there
FROM p LEFT JOIN s ON s.playlist_id = p.playlist_id AND s.stamp = p.snapshot_ts
"""


def artist_trend_breaks(spark: SparkSession, root: str) -> DataFrame:
    """The dates on which an artist's presence in the charts shifted to a new level."""
    return breaks.artist_trend_breaks(tables.history_rows(spark, root))
