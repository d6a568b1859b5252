"""Global positions without funnelling all rows through one task.

A window with no partition key would sort every row in a single task.
Instead the rows are range-partitioned and sorted in parallel, each
partition's size is counted, and a row's position is its partition's offset
plus its index inside the partition.  The sorted rows are checkpointed once
so that counting and numbering see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.schemas import HISTORY_KEY
from chartlake.session import shared_dir


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1..n in ``order``; the order must be total."""
    shared_dir(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint())
    # monotonically_increasing_id packs the partition index in the upper bits.
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + local + 1).cast("bigint"))
            .drop("_part", "_mono", "_offset"))


def with_chart_position(history: DataFrame, positions: DataFrame) -> DataFrame:
    """Add ``position``, the smallest that ``positions`` holds for the row's key, and ``places``, how many it holds.

    Both tables are dealt out by snapshot and meet there, so what is then grouped by snapshot, or by
    parts of one, stays where it is.  Rows without a position have null and 0.
    """
    snapshot, number = HISTORY_KEY[:2], HISTORY_KEY[2]
    placed = positions.select(*HISTORY_KEY, F.col("position").alias("_position"), F.lit(False).alias("_listed")).dropna(subset=HISTORY_KEY)
    same = Window.partitionBy(*snapshot, number)
    return (history.withColumn("_listed", F.lit(True)).unionByName(placed, allowMissingColumns=True)
            .repartition(*snapshot)
            .withColumn("position", F.min("_position").over(same))
            .withColumn("places", F.count(F.when(~F.col("_listed"), 1)).over(same))
            .where("_listed").drop("_listed", "_position"))


def with_previous(df: DataFrame, key: list[str], order: list[Column], values: list[str],
                  prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v``: each value of the previous row with the same key, in ``order``.

    A window partitioned by ``key`` would put every row of one key in one
    task.  Instead the rows are range-partitioned on (key, order), so a
    very large key spans many evenly sized partitions; ``lag`` runs inside
    each partition, and each partition's first row takes the last row of the
    nearest non-empty partition before it (one row per partition, so that
    table stays small) when the key matches.  ``order`` must be total
    within a key.
    """
    shared_dir(df.sparkSession)
    ranged = (df.repartitionByRange(*[F.col(k).asc_nulls_last() for k in key], *order)
              .sortWithinPartitions(*[F.col(k).asc_nulls_last() for k in key], *order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint())
    carried = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(key)],
                       *[F.col(v).alias(f"v{i}") for i, v in enumerate(values)])
    local = ranged.withColumn("_lag", F.lag(carried).over(Window.partitionBy("_part").orderBy("_pos")))
    tails = ranged.groupBy("_part").agg(F.max_by(carried, "_pos").alias("_tail"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select("_part", F.last("_tail", ignorenulls=True).over(before).alias("_carry"))
    joined = local.join(F.broadcast(carry), "_part", "left")
    prev = F.coalesce(F.col("_lag"), F.col("_carry"))
    same_key = F.lit(True)
    for i, k in enumerate(key):
        same_key = same_key & prev[f"k{i}"].eqNullSafe(F.col(k))
    out = joined
    for i, v in enumerate(values):
        out = out.withColumn(f"{prefix}{v}", F.when(prev.isNotNull() & same_key, prev[f"v{i}"]))
    return out.withColumn(f"{prefix}_exists", prev.isNotNull() & same_key).drop(
        "_part", "_pos", "_lag", "_carry")
