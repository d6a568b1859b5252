"""Incremental ingest: landed documents stream into history.

Per micro-batch: documents with a null stamp go to quarantine; snapshots
already in history are skipped; each new snapshot (earliest landing in the
batch) is flattened, keyed and appended to the day-partitioned history.
The batch's keyed rows are first written to ``_loads/<name>-<stream>-<epoch>``,
where ``stream`` is the id that Spark keeps in the checkpoint, so streams with
other checkpoints never take each other's batches for their own; a
retried epoch finds that folder complete and only finishes the append
(rows whose key is still missing), so nothing is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions.time import stamped_within
from chartlake.operators import documents, keys
from chartlake.schemas import DOCUMENT, HISTORY_COLUMNS
from chartlake.sources import history as history_table
from chartlake.sources.files import path_exists
from chartlake.streaming.epochs import document_stream, run_batches, write_epoch


def _stage_batch(spark: SparkSession, batch: DataFrame, load_dir: str, history_root: str,
                 quarantine_root: str, epoch_id: int, stream: str, base: DataFrame | None) -> None:
    """Quarantine null stamps and key this batch's new snapshots into ``load_dir``.

    ``batch`` is persisted by the caller because several actions read it;
    it is released here once the keyed rows are written.
    """
    try:
        write_epoch(batch.where(F.col("snapshot_ts").isNull()), quarantine_root, epoch_id, stream)
        first = documents.first_landings(batch)
        dates = [r[0] for r in batch.where("snapshot_ts is not null").select(F.col("snapshot_ts").cast("date"))
                 .distinct().collect()]
        snapshot = ["playlist_id", F.col("data_last_refreshed_ts6").alias("snapshot_ts")]
        seen = history_table.read_history(spark, history_root, dates).select(*snapshot)
        if base is not None:
            seen = seen.unionByName(base.where(stamped_within("data_last_refreshed_ts6", dates))
                                    .select(*snapshot))
        fresh = first.join(seen.distinct(), ["playlist_id", "snapshot_ts"], "left_anti")
        keyed = keys.keyed_snapshots(documents.flatten(fresh))
        keyed.write.mode("overwrite").parquet(load_dir)
    finally:
        batch.unpersist()


def ingest_batch(spark: SparkSession, batch: DataFrame, epoch_id: int, history_root: str,
                 quarantine_root: str, name: str, stream: str = "batch", base: DataFrame | None = None) -> None:
    """Load one micro-batch of documents into history, idempotently."""
    load_dir = f"{history_root.rstrip('/')}/_loads/{name}-{stream}-{int(epoch_id)}"
    if not path_exists(spark, f"{load_dir}/_SUCCESS"):
        _stage_batch(spark, batch.persist(), load_dir, history_root, quarantine_root, epoch_id, stream, base)
    rows = spark.read.parquet(load_dir).select(*HISTORY_COLUMNS)
    dates = [r[0] for r in rows.select(F.col("data_last_refreshed_ts6").cast("date"))
             .distinct().collect()]
    if not dates:
        return
    existing = history_table.read_history(spark, history_root, dates)
    missing = rows.join(existing.select("playlist_id", "data_last_refreshed_ts6", "unique_no"),
                        ["playlist_id", "data_last_refreshed_ts6", "unique_no"], "left_anti")
    history_table.write_history(missing, history_root, "append")


def incremental_ingest(spark: SparkSession, source: str, history_root: str,
                       quarantine_root: str, checkpoint: str, name: str = "ingest",
                       max_files_per_trigger: int | None = None, base: DataFrame | None = None) -> None:
    """Run the ingest stream over everything now in ``source``, then stop.

    Run it again later (same checkpoint) to pick up newly landed files.
    Snapshots in ``base``, history kept elsewhere, count as already loaded.
    """
    run_batches(spark, document_stream(spark, source, DOCUMENT, max_files_per_trigger), checkpoint,
                lambda df, epoch, stream: ingest_batch(spark, df, epoch, history_root, quarantine_root, name, stream, base))
