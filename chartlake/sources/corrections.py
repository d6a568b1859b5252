"""Bringing stored history in line with snapshots that were corrected in stage after loading.

The daily merge only adds keys, so it never changes a loaded snapshot.  A correction first writes
the rows that it is about to replace, then the whole new content of the dates concerned, both to a
hidden folder under the table.  Only then does Spark replace these dates from there.  A correction
without its ``_settled`` mark was interrupted, and the next run completes it, keeping what was
loaded meanwhile.  One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions.time import snapshot_date
from chartlake.operators.comparison import compare_snapshots
from chartlake.operators.keys import keyed_stage, listed
from chartlake.schemas import HISTORY, HISTORY_COLUMNS, HISTORY_PARTITION
from chartlake.sources.compaction import put_back, stored_rows
from chartlake.sources.files import folder_names, mark, path_exists
from chartlake.sources.history import read_history, write_history

SNAPSHOT = ["playlist_id", "data_last_refreshed_ts6"]


def new_correction(path: str) -> str:
    return f"{path.rstrip('/')}/_corrections/{uuid.uuid4().hex}"


def complete_corrections(spark: SparkSession, path: str) -> list[str]:
    """Folders of the corrections whose new content was written to the end."""
    root = f"{path.rstrip('/')}/_corrections"
    return [f"{root}/{name}" for name in folder_names(spark, root) if path_exists(spark, f"{root}/{name}/rows/_SUCCESS")]


def replace_dates(spark: SparkSession, path: str, correction: str) -> None:
    """Replace the table's dates that the correction holds, and mark it as settled."""
    (stored_rows(spark, f"{correction}/rows")  # already in few files a date
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(HISTORY_PARTITION).parquet(path))
    mark(spark, f"{correction}/_settled")


def finish_interrupted(spark: SparkSession, path: str) -> None:
    """Complete corrections that were cut off; snapshots loaded into their dates since then stay."""
    for correction in complete_corrections(spark, path):
        if path_exists(spark, f"{correction}/_settled"):
            continue
        rows = stored_rows(spark, f"{correction}/rows")
        dates = [r[0] for r in rows.select(HISTORY_PARTITION).distinct().collect()]
        corrected = rows.select(*HISTORY_COLUMNS)
        since = read_history(spark, path, dates).join(rows.select(*SNAPSHOT).distinct(), SNAPSHOT, "left_anti")
        following = new_correction(path)
        write_history(corrected.unionByName(since), f"{following}/rows", "error")
        mark(spark, f"{correction}/_settled")
        replace_dates(spark, path, following)


def correct_history(spark: SparkSession, stage: DataFrame, path: str) -> DataFrame:
    """Replace the history rows of snapshots whose stage rows differ; return one row per corrected snapshot.

    ``rows_before`` and ``rows_after`` are its history rows before and after, ``rows_gone`` and
    ``rows_new`` those without an equal row on the other side.  Snapshots that only one of the tables
    holds are left alone, and a second run corrects nothing.  See ``replaced_rows`` for the old values.
    """
    put_back(spark, path)
    finish_interrupted(spark, path)
    differing = listed(compare_snapshots(stage, read_history(spark, path)).where("rows_gone > 0 or rows_new > 0"))
    dates = [r[0] for r in differing.select(snapshot_date("snapshot_ts")).distinct().collect()]
    if dates:
        correction, old = new_correction(path), read_history(spark, path, dates)
        snapshots = differing.select("playlist_id", F.col("snapshot_ts").alias("data_last_refreshed_ts6"))
        staged = snapshots.withColumnRenamed("data_last_refreshed_ts6", "data_last_refreshed")
        old.join(snapshots, SNAPSHOT, "left_semi").select(*HISTORY_COLUMNS).write.parquet(f"{correction}/replaced")
        new = keyed_stage(stage.join(staged, staged.columns, "left_semi"))
        write_history(old.join(snapshots, SNAPSHOT, "left_anti").select(*HISTORY_COLUMNS).unionByName(new),
                      f"{correction}/rows", "error")
        replace_dates(spark, path, correction)
    return differing


def replaced_rows(spark: SparkSession, path: str) -> DataFrame:
    """All rows that corrections took out of history, with their old values."""
    folders = [f"{c}/replaced" for c in complete_corrections(spark, path) if path_exists(spark, f"{c}/replaced")]
    return spark.read.schema(HISTORY).parquet(*folders) if folders else spark.createDataFrame([], HISTORY)
