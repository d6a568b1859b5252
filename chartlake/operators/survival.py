"""How long tracks stay on a playlist, by the position at which they entered.

The product-limit estimate counts tracks that are still charting for as long as they were seen,
without calling their stay finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.time import snapshot_date
from chartlake.schemas import HISTORY_KEY

STAMP = "data_last_refreshed_ts6"
BAND = 10  # entry positions that are looked at together


def stays(history: DataFrame, positions: DataFrame) -> DataFrame:
    """Each track's unbroken runs over a playlist's successive snapshots.

    Returns ``playlist_id``, ``track_id``, ``position`` (the best in its first snapshot, null if
    unknown), ``entered`` and ``ended`` (dates) and ``finished``: whether a snapshot without the
    track followed, which is then the end.  Runs from a playlist's first snapshot on are left out,
    as nobody saw them begin.
    """
    by_stamp = Window.partitionBy("playlist_id").orderBy(STAMP)
    snapshots = (history.select("playlist_id", STAMP).distinct()
                 .select("playlist_id", STAMP, F.row_number().over(by_stamp).alias("number"), F.lead(STAMP).over(by_stamp).alias("next")))
    seen = (history.where("track_id is not null").select(*HISTORY_KEY, "track_id").join(positions, HISTORY_KEY, "left")
            .repartition("playlist_id", STAMP)  # serves both the grouping and the join with snapshots
            .groupBy("playlist_id", STAMP, "track_id").agg(F.min("position").alias("position"))
            .join(snapshots, ["playlist_id", STAMP]))
    run = F.col("number") - F.row_number().over(Window.partitionBy("playlist_id", "track_id").orderBy("number"))
    last = F.max(F.struct("number", STAMP, "next"))
    return (seen.withColumn("run", run).groupBy("playlist_id", "track_id", "run")
            .agg(F.min(F.struct("number", STAMP, "position")).alias("first"), last.alias("last")).where("first.number > 1")
            .select("playlist_id", "track_id", "first.position", snapshot_date(f"first.{STAMP}").alias("entered"),
                    snapshot_date(F.coalesce("last.next", f"last.{STAMP}")).alias("ended"),
                    F.col("last.next").isNotNull().alias("finished")))


def survival_by_position(history: DataFrame, positions: DataFrame) -> DataFrame:
    """Product-limit estimate per band of ten entry positions.

    One row per ``band`` (its first position) and number of ``days`` after which a track left:
    ``at_risk`` stays lasted at least so long, ``exits`` ended then, and ``survival`` is the
    estimated share of stays that last longer.  Stays without a known position are left out.
    """
    band = (F.floor((F.col("position") - 1) / BAND) * BAND + 1).cast("bigint")
    lengths = (stays(history, positions).where("position is not null")
               .groupBy(band.alias("band"), F.datediff("ended", "entered").alias("days"))
               .agg(F.count("*").alias("stays"), F.count_if("finished").alias("exits")))
    longer = Window.partitionBy("band").orderBy(F.desc("days"))
    so_far = Window.partitionBy("band").orderBy("days")
    return (lengths.withColumn("at_risk", F.sum("stays").over(longer)).where("exits > 0")
            .withColumn("survival", F.product(1 - F.col("exits") / F.col("at_risk")).over(so_far))
            .select("band", "days", "at_risk", "exits", "survival"))
