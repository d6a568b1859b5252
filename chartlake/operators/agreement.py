"""How far a playlist's order agrees with its previous snapshot: Kendall's tau by merge sort."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.operators.ordering import with_chart_position
from chartlake.schemas import HISTORY_KEY

STAMP = "data_last_refreshed_ts6"


def inversions(values: np.ndarray) -> int:
    """Pairs of which the first is larger, counted while halves are merged."""
    if len(values) <= 64:
        return int(np.triu(values[:, None] > values[None, :], 1).sum())
    half = len(values) // 2
    left, right = values[:half], values[half:]
    across = half - np.searchsorted(np.sort(left), right, "right")
    return inversions(left) + inversions(right) + int(across.sum())


def pairs_in_order(before: np.ndarray, now: np.ndarray) -> tuple[int, int]:
    """Pairs in the same and in opposite order; those that share a place in either are neither."""
    def tied(*places: np.ndarray) -> int:
        counts = np.unique(np.stack(places), axis=1, return_counts=True)[1]
        return int((counts * (counts - 1) // 2).sum())

    opposite = inversions(now[np.lexsort((now, before))])
    everything = len(now) * (len(now) - 1) // 2
    return everything - tied(before) - tied(now) + tied(before, now) - opposite, opposite


def order_agreement(history: DataFrame, positions: DataFrame) -> DataFrame:
    """Every snapshot but a playlist's first, compared with the one before it.

    ``common`` tracks have a place in both; of their pairs ``concordant`` are in the same order and
    ``discordant`` in opposite order.  ``tau`` is their difference as a share of all pairs, null
    for fewer than two common tracks.  A task holds one playlist's places at a time.
    """
    by_stamp = Window.partitionBy("playlist_id").orderBy(STAMP)
    stamps = history.select("playlist_id", STAMP).distinct().withColumn("previous", F.lag(STAMP).over(by_stamp))
    snapshots = stamps.where("previous is not null")
    listed = history.where("track_id is not null").select(*HISTORY_KEY, "track_id")
    places = (with_chart_position(listed, positions).where("places > 0")
              .groupBy("playlist_id", STAMP, "track_id").agg(F.min("position").alias("place")))
    by_track = Window.partitionBy("playlist_id", "track_id").orderBy(STAMP)
    compared = (places.join(stamps, ["playlist_id", STAMP])
                .withColumns({"before": F.lag("place").over(by_track), "seen": F.lag(STAMP).over(by_track)})
                .where("seen = previous")
                .groupBy("playlist_id", STAMP).agg(F.collect_list(F.struct("before", "place")).alias("places")))

    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            counted = []
            for i in range(len(frame)):
                pairs = frame.column(2).slice(i, 1).flatten()
                counted.append(pairs_in_order(*(side.to_numpy() for side in pairs.flatten())))
            same, opposite = zip(*counted) if counted else ((), ())
            sizes = frame.column(2).value_lengths().cast(pa.int64())
            yield pa.RecordBatch.from_arrays([frame.column(0), frame.column(1), sizes, pa.array(same, pa.int64()),
                                              pa.array(opposite, pa.int64())],
                                             ["playlist_id", STAMP, "common", "concordant", "discordant"])

    counts = compared.mapInArrow(
        batches, f"playlist_id string, {STAMP} timestamp_ntz, common bigint, concordant bigint, discordant bigint")
    none, common = F.lit(0).cast("bigint"), F.col("common")
    return (snapshots.join(counts, ["playlist_id", STAMP], "left")
            .select("playlist_id", F.col(STAMP).alias("snapshot_ts"), F.col("previous").alias("prev_snapshot_ts"),
                    *[F.coalesce(c, none).alias(c) for c in ("common", "concordant", "discordant")],
                    F.when(common > 1, (F.col("concordant") - F.col("discordant")) / (common * (common - 1) / 2)).alias("tau")))
