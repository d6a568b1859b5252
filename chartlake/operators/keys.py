"""Keying stage rows: replay removal and the per-snapshot surrogate key.

A snapshot is the set of stage rows sharing (playlist_id, stamp).  If the
flatten job appends the same snapshot k times, every distinct row of it
occurs a multiple of k times; k is the greatest common divisor of the
occurrence counts, and dividing each count by k restores one append while
keeping items that genuinely repeat inside the playlist.

``unique_no`` numbers a snapshot's rows 1..n in a total order (track id,
artist id, then every other stage column, nulls last), so it is stable as
long as the snapshot's rows are, and rerunning the load yields the same keys.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.time import stamp_text
from chartlake.session import shared_dir
from chartlake.schemas import HISTORY_COLUMNS, STAGE_COLUMNS

STAMP = "data_last_refreshed"
SNAPSHOT = ["playlist_id", STAMP]
LARGE_SNAPSHOT = 500_000  # stored rows from which on a snapshot is not left to one task
SHORT_LIST = 1_000_000  # snapshots or days that every task can hold

# Sort order of the surrogate key: track id, artist id, then the rest in stage order.
KEY_ORDER = ["track_id", "artist_id"] + [c for c in STAGE_COLUMNS
                                         if c not in ("track_id", "artist_id")]


def listed(snapshots: DataFrame) -> DataFrame:
    """A stored copy of a list of snapshots or days.  Rows joined to a short one stay where they are."""
    shared_dir(snapshots.sparkSession)
    stored = snapshots.checkpoint()
    return F.broadcast(stored) if stored.count() <= SHORT_LIST else stored


def in_both(stage: DataFrame, history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``stage`` and of ``history`` whose snapshot the other one holds too."""
    of_history = "data_last_refreshed_ts6"
    common = listed(stage.where(F.col(STAMP).isNotNull()).select("playlist_id", STAMP).distinct()
                    .intersect(history.select("playlist_id", of_history).distinct()).toDF("_playlist", "_stamp"))
    playlist = F.col("playlist_id").eqNullSafe(F.col("_playlist"))
    return (stage.join(common, playlist & (F.col(STAMP) == F.col("_stamp")), "left_semi"),
            history.join(common, playlist & (F.col(of_history) == F.col("_stamp")), "left_semi"))


def gcd_of(counts: Column) -> Column:
    """Greatest common divisor of an array of positive longs, in SQL expressions.

    Euclid's algorithm needs fewer than 92 steps for any pair of 64-bit
    values, so a fixed-length fold is exact.
    """
    def pair_gcd(a: Column, b: Column) -> Column:
        start = F.struct(a.alias("a"), b.alias("b"))
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(92)), start,
            lambda s, _: F.when(s["b"] == 0, s).otherwise(
                F.struct(s["b"].alias("a"), (s["a"] % s["b"]).alias("b"))),
            lambda s: s["a"])
    folded = F.aggregate(counts, F.lit(0).cast("bigint"), pair_gcd)
    # A snapshot with any single-copy row was appended once: skip the fold.
    return F.when(F.array_contains(counts, F.lit(1).cast("bigint")), F.lit(1).cast("bigint")) \
        .otherwise(folded)


def tasks_for(stored: int) -> int:
    """Number of tasks that so many stage rows are dealt over."""
    # Up to 200 partitions are written without being sorted first, so more are used only for rows that need them.
    return max(1, min(200, math.ceil(stored / 50_000)), math.ceil(stored / 1_000_000))


def row_copies(stage: DataFrame) -> DataFrame:
    """Distinct full stage rows with their number of occurrences, ``copies``.

    Few rows are copies, so they are dealt out first, over more tasks the more there are: a task only
    holds its own share of them.
    """
    return (stage.repartition(max(2, tasks_for(stage.count())), *SNAPSHOT, "track_id", "artist_id")
            .groupBy(*STAGE_COLUMNS).agg(F.count(F.lit(1)).alias("copies")))


def with_replay_factor(copies: DataFrame) -> DataFrame:
    """Add ``appends``: the gcd of ``copies`` over each snapshot's distinct rows.

    The factor is an aggregate per snapshot (partial sets of counts merge
    across tasks) joined back on the snapshot key, so no task has to hold a
    whole snapshot; a very large snapshot makes a skewed join key, which
    adaptive execution splits.
    """
    factors = (copies.groupBy(*[F.col(c).alias(f"_k_{c}") for c in SNAPSHOT])
               .agg(gcd_of(F.collect_set("copies")).alias("appends")))
    # A null stamp is a snapshot of its own, so the keys match null-safely.
    on = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in SNAPSHOT]
    return copies.join(factors, on).drop(*[f"_k_{c}" for c in SNAPSHOT])


def replayed_snapshots(stage: DataFrame) -> DataFrame:
    """Keys of the snapshots, null stamps included, that were appended more than once."""
    return (row_copies(stage).groupBy(*SNAPSHOT).agg(gcd_of(F.collect_set("copies")).alias("_appends"))
            .where("_appends > 1").select(*SNAPSHOT))


def dedupe_replays(stage: DataFrame) -> DataFrame:
    """Stage rows as if every snapshot had been appended once.

    A null stamp is its own snapshot.  Applying this twice equals applying it
    once, because a de-duplicated snapshot has a replay factor of 1.
    """
    rows = with_replay_factor(row_copies(stage))
    return (rows.withColumn("_n", F.explode(F.array_repeat(
        F.lit(True), (F.col("copies") / F.col("appends")).cast("int"))))
        .select(*STAGE_COLUMNS))


def replay_audit(stage: DataFrame) -> DataFrame:
    """Snapshots appended more than once under one stamp."""
    rows = row_copies(stage.where(F.col(STAMP).isNotNull()))
    per_snapshot = (rows.groupBy(*SNAPSHOT).agg(
        gcd_of(F.collect_set("copies")).alias("appends"),
        F.sum("copies").alias("stored_rows")))
    return (per_snapshot.where(F.col("appends") > 1)
            .select("playlist_id", STAMP, "appends", "stored_rows",
                    (F.col("stored_rows") / F.col("appends")).cast("bigint")
                    .alias("rows_per_append")))


def to_history_rows(numbered: DataFrame) -> DataFrame:
    """History layout: typed stamp, key, stamp text, then the stage columns."""
    return (numbered
            .withColumn("data_last_refreshed_ts6", F.col(STAMP))
            .withColumn(STAMP, stamp_text(STAMP))
            .select(*HISTORY_COLUMNS))


def _expand(ends: DataFrame) -> DataFrame:
    """Turn (row, multiplicity, last key) into rows numbered end - m + 1 .. end."""
    return (ends.withColumn("unique_no", F.explode(F.sequence(
        F.col("_end") - F.col("_m") + 1, F.col("_end"))))
        .select(*STAGE_COLUMNS, "unique_no"))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Each distinct stage row once, with ``_m``, how often it occurs; counted in each task before moving."""
    return rows.groupBy(*STAGE_COLUMNS).agg(F.count(F.lit(1)).alias("_m"))


def key_snapshots(rows: DataFrame, drop_replays: bool = True, by_day: bool = False) -> DataFrame:
    """Number every snapshot's rows 1..n, optionally dividing out replays.

    Snapshots are dealt over the tasks, each of them whole, and sorted, numbered and rid of replays
    where they then are: a row moves once, and a task keeps no table of its rows.  ``by_day`` keeps the rows of a day together, for writing them
    by day; otherwise they lie so that a join on the snapshot need not move them again.  Snapshots of over ``LARGE_SNAPSHOT`` stored rows are instead spread over many tasks.
    """
    sizes = rows.groupBy(*SNAPSHOT).agg(F.count(F.lit(1)).alias("_size"))
    is_large = F.col("_size") > LARGE_SNAPSHOT
    stored, large = sizes.agg(F.coalesce(F.sum("_size"), F.lit(0)), F.count(F.when(is_large, 1))).first()
    if not large:
        return _numbered_whole(rows, stored, drop_replays, by_day)
    shared_dir(rows.sparkSession)
    apart = F.broadcast(sizes.where(is_large).select(*SNAPSHOT).checkpoint())
    return (_numbered_whole(rows.join(apart, SNAPSHOT, "left_anti"), stored, drop_replays, by_day)
            .unionByName(_numbered_across(rows.join(apart, SNAPSHOT, "left_semi"), drop_replays)))


def _numbered_whole(rows: DataFrame, stored: int, drop_replays: bool, by_day: bool) -> DataFrame:
    """Number snapshots that fit into a task; ``stored`` is about how many rows there are."""
    tasks = tasks_for(stored)
    dealt = rows.repartitionByRange(tasks, STAMP, "playlist_id") if by_day else rows.repartition(tasks, *SNAPSHOT)
    snapshot = Window.partitionBy(*SNAPSHOT).orderBy(*[F.col(c).asc_nulls_last() for c in KEY_ORDER])
    numbered = dealt.withColumn("unique_no", F.row_number().over(snapshot).cast("bigint"))
    if not drop_replays:
        return numbered
    # Equal rows lie together, and of each kind there are a multiple of the factor: every so manieth row stays.
    alike = snapshot.rangeBetween(Window.currentRow, Window.currentRow)
    whole = snapshot.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (numbered.withColumn("_copies", F.count(F.lit(1)).over(alike))
            .withColumn("_appends", gcd_of(F.collect_set("_copies").over(whole))).where("unique_no % _appends = 0")
            .withColumn("unique_no", F.expr("unique_no div _appends")).select(*STAGE_COLUMNS, "unique_no"))


def _numbered_across(rows: DataFrame, drop_replays: bool) -> DataFrame:
    """Number snapshots of any size, each spread over many tasks.

    Identical rows are counted first.  That aggregation runs partially in
    each task before its shuffle, so a snapshot replayed many times shrinks
    to one row per distinct row before it moves.  The distinct rows, with
    their multiplicities, are then numbered by a prefix sum: they are
    range-partitioned on (snapshot, key order), so a snapshot of any size
    spans evenly sized partitions.  Each partition sums multiplicities
    locally; per (partition, snapshot) totals, one row each, give every
    partition the offset of the rows before it.  Offset plus local running
    sum is each row's last key, and the row is expanded into its range.
    """
    sized = distinct_rows(rows)
    if drop_replays:
        appends = sized.groupBy(*SNAPSHOT).agg(gcd_of(F.collect_set("_m")).alias("_appends"))
        sized = (sized.join(appends, SNAPSHOT)
                 .withColumn("_m", (F.col("_m") / F.col("_appends")).cast("bigint")).drop("_appends"))
    order = [F.col(c).asc_nulls_last() for c in (*SNAPSHOT, *KEY_ORDER)]
    shared_dir(rows.sparkSession)
    ranged = (sized.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint())
    local = ranged.withColumn("_local", F.sum("_m").over(
        Window.partitionBy("_part", *SNAPSHOT).orderBy("_pos")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    totals = ranged.groupBy("_part", *SNAPSHOT).agg(F.sum("_m").alias("_total"))
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(
        Window.partitionBy(*SNAPSHOT).orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ends = (local.join(offsets.select("_part", *SNAPSHOT, "_offset"), ["_part", *SNAPSHOT])
            .withColumn("_end", F.col("_offset") + F.col("_local")))
    return _expand(ends)


def keyed_stage(stage: DataFrame, by_day: bool = False) -> DataFrame:
    """Stage rows ready for history: null stamps rejected, replays removed, keyed.

    See ``key_snapshots`` for how copies are collapsed and rows numbered, and for ``by_day``.
    """
    valid = stage.where(F.col(STAMP).isNotNull()).select(*STAGE_COLUMNS)
    return to_history_rows(key_snapshots(valid, by_day=by_day))


def keyed_snapshots(rows: DataFrame) -> DataFrame:
    """Key whole snapshots as they are, without replay removal.

    For rows the ingest path staged itself: it never appends a snapshot
    twice, and a playlist whose every item is listed twice must keep both.
    """
    valid = rows.where(F.col(STAMP).isNotNull()).select(*STAGE_COLUMNS)
    return to_history_rows(key_snapshots(valid, drop_replays=False))
