"""Filling days that history lacks because a run was missed or its rows never loaded.

A missed day is a tracked playlist and a date without any of its snapshots in history.  It is
filled from the layer closest to history that has one: stage rows, then landed documents, then
raw responses.  Each layer is only asked for the days that the ones before it could not fill.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions.text import playlist_id_from_url
from chartlake.functions.time import snapshot_date
from chartlake.operators import documents, keys, payloads
from chartlake.schemas import HISTORY_COLUMNS
from chartlake.sources.history import merge_into_history, read_history

DAY = ["playlist_id", "missed_date"]


def missed_days(playlists: DataFrame, history: DataFrame, stamps: list[DataFrame]) -> DataFrame:
    """``playlist_id`` and ``missed_date``, from each playlist's first tracked day to the last stamp anywhere."""
    latest = [rows.agg(F.max(snapshot_date(rows.columns[0]))).first()[0] for rows in stamps]
    last = max((day for day in latest if day is not None), default=None)
    tracked = playlists.where(F.col("tracked_from") <= F.lit(last)).select(
        "playlist_id", F.explode(F.sequence("tracked_from", F.lit(last))).alias("missed_date"))
    loaded = history.select("playlist_id", snapshot_date("data_last_refreshed_ts6").alias("missed_date")).distinct()
    return tracked.distinct().join(loaded, DAY, "left_anti")


def backfill(spark: SparkSession, playlists: DataFrame, stage: DataFrame, snapshots: DataFrame, responses: DataFrame,
             history_root: str, base: DataFrame | None = None) -> DataFrame:
    """Append what earlier layers hold of the missed days to history, and report every missed day.

    Returns ``playlist_id``, ``missed_date``, ``source`` (``stage``, ``landed``, ``response`` or
    null), ``snapshots`` (how many the source has that day) and ``rows_added``.  Rows already in
    history stay as they are, so a second run adds nothing.  ``base`` is history kept elsewhere,
    which the table at ``history_root`` extends.
    """
    history = read_history(spark, history_root)
    if base is not None:
        history = history.unionByName(base.select(*HISTORY_COLUMNS))
    missed = keys.listed(missed_days(playlists, history, [
        history.select("data_last_refreshed_ts6"), stage.select("data_last_refreshed"),
        snapshots.select("snapshot_ts"), responses.select("snapshot_ts")]))

    def of_days(rows: DataFrame, days: DataFrame, stamp: str) -> DataFrame:
        rows = rows.withColumn("missed_date", snapshot_date(stamp))
        return rows.join(days, DAY, "left_semi").drop("missed_date")

    def snapshots_of(rows: DataFrame, stamp: str, source: str) -> DataFrame:
        return (rows.select("playlist_id", F.col(stamp).alias("stamp")).distinct()
                .groupBy("playlist_id", snapshot_date("stamp").alias("missed_date"))
                .agg(F.lit(source).alias("source"), F.count("*").alias("snapshots")).checkpoint())

    staged = of_days(stage, missed, "data_last_refreshed")
    from_stage = snapshots_of(staged, "data_last_refreshed", "stage")
    left = missed.join(from_stage, DAY, "left_anti")
    landed = documents.first_landings(of_days(snapshots, left, "snapshot_ts"))
    from_landed = snapshots_of(landed, "snapshot_ts", "landed")
    left = left.join(from_landed, DAY, "left_anti")
    named = responses.withColumn("playlist_id", playlist_id_from_url("url"))
    fetched = payloads.documents_from_responses(of_days(named, left, "snapshot_ts").select(*responses.columns))[0]
    from_responses = snapshots_of(fetched, "snapshot_ts", "response")

    keyed = [keys.keyed_stage(staged), keys.keyed_snapshots(documents.flatten(landed)),
             keys.keyed_snapshots(documents.flatten(fetched))]
    dates = [r[0] for r in missed.select("missed_date").distinct().collect()]
    if base is not None:
        base = of_days(base, missed, "data_last_refreshed_ts6")  # other days gain no rows
    added = merge_into_history(spark, reduce(DataFrame.unionByName, keyed), history_root, dates=dates, base=base)
    rows_added = (added.groupBy("playlist_id", snapshot_date("data_last_refreshed_ts6").alias("missed_date"))
                  .agg(F.count("*").alias("rows_added")))
    found = from_stage.unionByName(from_landed).unionByName(from_responses)
    none = F.lit(0).cast("bigint")
    return (missed.join(found, DAY, "left").join(rows_added, DAY, "left")
            .select(*DAY, "source", F.coalesce("snapshots", none).alias("snapshots"),
                    F.coalesce("rows_added", none).alias("rows_added")))
