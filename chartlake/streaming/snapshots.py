"""Streams over landed documents: first-arrival dedupe and live top artists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartlake.functions.time import day_label, stamp_literal
from chartlake.operators import documents
from chartlake.operators.ranking import keep_leaders
from chartlake.schemas import DOCUMENT
from chartlake.streaming.epochs import document_stream, read_epochs, run_batches, write_epoch

SNAPSHOT = ["playlist_id", "snapshot_ts"]

FIRST = T.StructType([
    T.StructField("playlist_id", T.StringType()),
    T.StructField("snapshot_ts", T.TimestampNTZType()),
    T.StructField("first_landed", T.TimestampNTZType()),
    T.StructField("items", T.IntegerType()),
])
COPIES = T.StructType([
    T.StructField("playlist_id", T.StringType()),
    T.StructField("snapshot_ts", T.TimestampNTZType()),
    T.StructField("copies", T.LongType()),
])
TOP = T.StructType([
    T.StructField("playlist_id", T.StringType()),
    T.StructField("snapshot_ts", T.TimestampNTZType()),
    T.StructField("dt", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("NoOfTracksFeatured", T.LongType()),
])
SEEN = T.StructType([
    T.StructField("playlist_id", T.StringType()),
    T.StructField("snapshot_ts", T.TimestampNTZType()),
])


def _new_snapshots(spark: SparkSession, batch: DataFrame, seen_root: str, epoch_id: int, stream: str,
                   seen_schema: T.StructType) -> DataFrame:
    """This batch's first landings of snapshots that no earlier epoch or other stream has seen.

    What they saw is read only within the batch's stamp range, a filter
    Parquet applies from its column statistics.
    """
    first = documents.first_landings(batch)
    bounds = batch.agg(F.min("snapshot_ts").alias("lo"), F.max("snapshot_ts").alias("hi")).first()
    seen = read_epochs(spark, seen_root, seen_schema, before=(stream, epoch_id))
    if bounds["lo"] is not None:
        seen = seen.where(F.col("snapshot_ts").between(stamp_literal(bounds["lo"]),
                                                       stamp_literal(bounds["hi"])))
    return first.join(seen.select(*SNAPSHOT), SNAPSHOT, "left_anti")


def dedupe_batch(spark: SparkSession, batch: DataFrame, epoch_id: int, root: str, stream: str = "batch") -> None:
    """Emit first arrivals once; log every copy for the per-snapshot count."""
    valid = batch.where(F.col("snapshot_ts").isNotNull()).persist()
    try:
        fresh = _new_snapshots(spark, valid, f"{root}/first", epoch_id, stream, FIRST)
        write_epoch(fresh.select(*SNAPSHOT, F.col("landed_at").alias("first_landed"),
                                 F.greatest(F.size("tracks.items"), F.lit(0)).cast("int")
                                 .alias("items")), f"{root}/first", epoch_id, stream)
        write_epoch(valid.groupBy(*SNAPSHOT).agg(F.count(F.lit(1)).alias("copies")),
                    f"{root}/copies", epoch_id, stream)
    finally:
        valid.unpersist()


def snapshot_dedupe(spark: SparkSession, source: str, root: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Run the dedupe stream over everything now in ``source``, then stop."""
    stream = document_stream(spark, source, DOCUMENT, max_files_per_trigger)
    run_batches(spark, stream, checkpoint, lambda df, epoch, name: dedupe_batch(spark, df, epoch, root, name))


def dedupe_result(spark: SparkSession, root: str) -> DataFrame:
    """First arrivals with their total number of copies so far."""
    first = read_epochs(spark, f"{root}/first", FIRST).drop("stream", "epoch")
    copies = (read_epochs(spark, f"{root}/copies", COPIES).groupBy(*SNAPSHOT)
              .agg(F.sum("copies").alias("copies")))
    return (first.join(copies, SNAPSHOT)
            .select("playlist_id", "snapshot_ts", "first_landed", "copies", "items"))


def top_artists_batch(spark: SparkSession, batch: DataFrame, epoch_id: int, root: str, stream: str = "batch") -> None:
    """Top artists of every snapshot first seen in this batch."""
    valid = batch.where(F.col("snapshot_ts").isNotNull())
    fresh = _new_snapshots(spark, valid, f"{root}/seen", epoch_id, stream, SEEN).cache()
    try:
        flat = documents.flatten(fresh)
        counts = (flat.groupBy("playlist_id", F.col("data_last_refreshed").alias("snapshot_ts"),
                               "artist_name")
                  .agg(F.count("track_name").alias("NoOfTracksFeatured")))
        top = keep_leaders(counts, SNAPSHOT, "NoOfTracksFeatured")
        write_epoch(top.select("playlist_id", "snapshot_ts", day_label("snapshot_ts").alias("dt"),
                               "artist_name", "NoOfTracksFeatured"), f"{root}/top", epoch_id, stream)
        write_epoch(fresh.select(*SNAPSHOT), f"{root}/seen", epoch_id, stream)
    finally:
        fresh.unpersist()


def top_artists(spark: SparkSession, source: str, root: str, checkpoint: str,
                max_files_per_trigger: int | None = None) -> None:
    """Run the top-artists stream over everything now in ``source``, then stop."""
    stream = document_stream(spark, source, DOCUMENT, max_files_per_trigger)
    run_batches(spark, stream, checkpoint, lambda df, epoch, name: top_artists_batch(spark, df, epoch, root, name))


def top_artists_result(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot's top artists found so far."""
    return read_epochs(spark, f"{root}/top", TOP).drop("stream", "epoch")
