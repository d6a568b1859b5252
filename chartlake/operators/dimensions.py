"""Track dimension (latest attributes) and track attribute history (versions).

Both are derived from history rows ordered by (stamp, playlist_id,
unique_no).  The attribute history first collapses each track's rows within
one snapshot into runs of equal values (a snapshot lists a track once per
credited artist), so the per-track window that finds version boundaries sees
about one row per snapshot rather than one per credit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.operators.ordering import with_previous

TS = "data_last_refreshed_ts6"
LATEST = ["track_name", "duration_ms", "album_name", "album_type", "release_date", "popularity"]
VERSIONED = ["track_name", "duration_ms", "album_name"]
ORDER = [TS, "playlist_id", "unique_no"]
DIMENSION_COLUMNS = ["track_id"] + LATEST + ["first_seen", "last_seen"]
VERSION_COLUMNS = ["track_id", "valid_from"] + VERSIONED + ["valid_to", "is_current"]
# Several versions can start within one snapshot, so a version's start keeps
# the full row order (stamp, playlist, unique_no) of its first row.
START_ORDER = ["valid_from", "from_playlist", "from_unique_no"]


def latest_attributes(history: DataFrame) -> DataFrame:
    """Per track: attributes of its latest row, first and last sighting, order key."""
    order = F.struct(*[F.col(c) for c in ORDER])
    return (history.where(F.col("track_id").isNotNull())
            .groupBy("track_id").agg(
                F.max_by(F.struct(*LATEST), order).alias("attrs"),
                F.max(order).alias("latest_key"),
                F.min(TS).alias("first_seen"), F.max(TS).alias("last_seen"))
            .select("track_id", *[F.col(f"attrs.{c}").alias(c) for c in LATEST],
                    "first_seen", "last_seen", "latest_key"))


def upsert_latest(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge a dimension (with ``latest_key``) with newly derived rows.

    Attributes are replaced only where the incoming latest row is newer;
    sightings widen.  Upserting the same input again changes nothing.
    """
    if current is None:
        return incoming
    c = current.select("track_id", *[F.col(x).alias(f"c_{x}") for x in current.columns if x != "track_id"])
    i = incoming.select("track_id", *[F.col(x).alias(f"i_{x}") for x in incoming.columns if x != "track_id"])
    j = c.join(i, "track_id", "full_outer")
    take_new = F.col("c_latest_key").isNull() | (F.col("i_latest_key").isNotNull()
                                                   & (F.col("i_latest_key") > F.col("c_latest_key")))
    pick = [F.when(take_new, F.col(f"i_{x}")).otherwise(F.col(f"c_{x}")).alias(x)
            for x in LATEST + ["latest_key"]]
    return j.select("track_id", *pick,
                    F.least("c_first_seen", "i_first_seen").alias("first_seen"),
                    F.greatest("c_last_seen", "i_last_seen").alias("last_seen")).select(
        "track_id", *LATEST, "first_seen", "last_seen", "latest_key")


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def value_runs(history: DataFrame) -> DataFrame:
    """Rows where a track's (name, duration, album) differ from its previous row.

    Within a snapshot the rows are collapsed in ``unique_no`` order first;
    then a window per track compares each run's start with the row before.
    """
    rows = history.where(F.col("track_id").isNotNull())
    per_snapshot = (rows.groupBy("track_id", TS, "playlist_id").agg(
        F.array_sort(F.collect_list(F.struct("unique_no", *VERSIONED))).alias("rs")))

    def starts(x, i):
        prev = F.element_at(F.col("rs"), i)
        return (i == 0) | ~(_same(x["track_name"], prev["track_name"])
                            & _same(x["duration_ms"], prev["duration_ms"])
                            & _same(x["album_name"], prev["album_name"]))
    runs = (per_snapshot.select("track_id", TS, "playlist_id",
                                F.explode(F.filter("rs", starts)).alias("r"))
            .select("track_id", TS, "playlist_id", "r.*"))
    order = [F.col(c).asc_nulls_last() for c in ORDER]
    linked = with_previous(runs, ["track_id"], order, VERSIONED)
    changed = ~F.col("prev__exists") | ~(
        _same(F.col("track_name"), F.col("prev_track_name"))
        & _same(F.col("duration_ms"), F.col("prev_duration_ms"))
        & _same(F.col("album_name"), F.col("prev_album_name")))
    return (linked.where(changed)
            .select("track_id", F.col(TS).alias("valid_from"),
                    F.col("playlist_id").alias("from_playlist"),
                    F.col("unique_no").alias("from_unique_no"), *VERSIONED))


def close_versions(starts: DataFrame) -> DataFrame:
    """Give each version its end: the next version's start, null for the open one.

    The next start is the previous one in descending order, found without a
    per-track window (see ``with_previous``).
    """
    order = [F.col(c).desc_nulls_last() for c in START_ORDER]
    linked = with_previous(starts, ["track_id"], order, ["valid_from"], prefix="next_")
    return (linked.withColumn("valid_to", F.col("next_valid_from"))
            .withColumn("is_current", ~F.col("next__exists"))
            .select(*VERSION_COLUMNS))


def attribute_versions(history: DataFrame) -> DataFrame:
    """One row per run of unchanged (name, duration, album) per track."""
    return close_versions(value_runs(history))


def merge_versions(current: DataFrame | None, history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Bring a version table up to date after ``history`` gained the ``incoming`` rows.

    A late row can split a version, and where its second half starts is known
    only to history.  So the versions of the incoming tracks are rebuilt from
    all their history rows and every other track's versions stay as they are.
    Batches may come late, in any order or more than once.  Without a current
    table all tracks are built.
    """
    if current is None:
        return attribute_versions(history)
    tracks = incoming.where(F.col("track_id").isNotNull()).select("track_id").distinct()
    rebuilt = attribute_versions(history.join(tracks, "track_id", "left_semi"))
    return (current.select(*VERSION_COLUMNS).join(tracks, "track_id", "left_anti")
            .unionByName(rebuilt))
