"""Clearing from the registered stage table what history already holds.

No file is deleted or overwritten.  The rows that stay of a day are written to a new folder, and
the catalog table is pointed at it; days that lose no row keep their files where they are.  A run
that is cut off leaves each day with its old or its new files, both of which hold every row that
history lacks, and the next run completes it.  Read stage through the table afterwards; the
old folders of trimmed days can go once nothing else reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.operators.comparison import compare_snapshots
from chartlake.operators.keys import listed
from chartlake.sources.stage import FOLDERS, day_folder, write_stage


def point_table(spark: SparkSession, name: str, folder: str, kept: list[tuple], emptied: list[tuple]) -> None:
    """Read the ``kept`` days from ``folder``, make it the table's own and drop the ``emptied`` days."""
    def partition(day: tuple) -> str:
        return "PARTITION (year={}, month={}, day={})".format(*day)

    for day in kept:
        spark.sql(f"ALTER TABLE {name} {partition(day)} SET LOCATION '{day_folder(folder, *day)}'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    for day in emptied:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {partition(day)}")
    spark.catalog.refreshTable(name)


def trim_loaded_stage(spark: SparkSession, name: str, history: DataFrame, folder: str) -> DataFrame:
    """Remove every snapshot from stage table ``name`` whose rows history holds unchanged.

    Snapshots with a null stamp, and those that history lacks or holds in part or with other values,
    stay as they are, repeated appends included.  ``folder`` must be new.  Returns, for every day
    folder, ``rows_before``, ``rows_removed``, ``rows_kept`` and ``dropped`` (no row was kept).
    """
    stage = spark.table(name)
    loaded = listed(compare_snapshots(stage, history).where("rows_gone = 0 and rows_new = 0")
                    .select("playlist_id", F.col("snapshot_ts").alias("data_last_refreshed"), F.lit(1).alias("loaded")))
    marked = stage.join(loaded, ["playlist_id", "data_last_refreshed"], "left")
    days = [tuple(r) for r in marked.groupBy(*FOLDERS).agg(F.count("*"), F.count("loaded")).collect()]
    trimmed = [d for d in days if d[4] > 0]
    kept, emptied = [d[:3] for d in trimmed if d[4] < d[3]], [d[:3] for d in trimmed if d[4] == d[3]]
    if trimmed:
        rewritten = spark.createDataFrame(kept, "year int, month int, day int")
        write_stage(marked.where("loaded is null").join(F.broadcast(rewritten), FOLDERS, "left_semi"), folder, "error")
        point_table(spark, name, folder, kept, emptied)
    return spark.createDataFrame(
        [(*d[:3], d[3], d[4], d[3] - d[4], d[3] == d[4]) for d in days],
        "year int, month int, day int, rows_before bigint, rows_removed bigint, rows_kept bigint, dropped boolean")
