"""Comparing the snapshots that stage and history both hold, copies counted, without pairing rows.

Only rows of snapshots in both tables move, as digests.  Equal ones are counted together, in each task before they move.  A snapshot is
then judged from how many of its rows occur how often on either side, which stays a short list
however large the snapshot is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.time import stamped_within
from chartlake.operators.keys import STAMP, gcd_of, in_both
from chartlake.schemas import STAGE_COLUMNS

SNAPSHOT = ["playlist_id", "snapshot_ts"]
VALUES = [c for c in STAGE_COLUMNS if c not in (STAMP, "playlist_id")]


def compare_snapshots(stage: DataFrame, history: DataFrame) -> DataFrame:
    """One row per snapshot that is in both tables, with what replacing its history rows would change.

    Repeated appends of a snapshot to stage count once.  ``rows_before`` and ``rows_after`` are its
    rows in history and in stage, ``rows_gone`` and ``rows_new`` those without an equal row on the
    other side; both are 0 if the snapshot is loaded as it is.
    """
    first, last = stage.agg(F.min(STAMP), F.max(STAMP)).first()
    days = [] if first is None else [first.date(), last.date()]
    stage, history = in_both(stage, history.where(stamped_within("data_last_refreshed_ts6", days)))
    digest = F.unhex(F.sha2(F.to_json(F.struct(*VALUES)), 256)).alias("digest")
    staged = stage.select("playlist_id", F.col(STAMP).alias("snapshot_ts"), digest, F.lit(1).alias("staged"), F.lit(0).alias("stored"))
    stored = history.select("playlist_id", F.col("data_last_refreshed_ts6").alias("snapshot_ts"), digest,
                            F.lit(0).alias("staged"), F.lit(1).alias("stored"))
    copies = (staged.unionByName(stored).groupBy(*SNAPSHOT, "digest")
              .agg(F.sum("staged").alias("staged"), F.sum("stored").alias("stored")))
    alike = copies.groupBy(*SNAPSHOT, "staged", "stored").agg(F.count("*").alias("rows"))
    both = (alike.groupBy(*SNAPSHOT)
            .agg(gcd_of(F.collect_set(F.when(F.col("staged") > 0, F.col("staged")))).alias("appends"),
                 F.collect_list(F.struct("staged", "stored", "rows")).alias("alike"),
                 F.sum(F.col("stored") * F.col("rows")).alias("rows_before"))
            .where("appends > 0 and rows_before > 0"))

    def total(rows: str) -> str:
        return f"aggregate(alike, 0L, (sum, a) -> sum + a.rows * ({rows}))"

    return both.selectExpr(
        *SNAPSHOT, "rows_before", f"{total('a.staged div appends')} AS rows_after",
        f"{total('greatest(a.stored - a.staged div appends, 0L)')} AS rows_gone",
        f"{total('greatest(a.staged div appends - a.stored, 0L)')} AS rows_new")
