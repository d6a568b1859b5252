"""Connected groups of a link table, by joins and minimums only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.session import shared_dir


def connected(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """For every id in ``links`` (a, b): ``id`` and ``label``, the smallest id it reaches.

    Each round gives an id the smallest label among its neighbours and then
    follows that label once more, so long chains shrink by about half.  Rounds
    are checkpointed to the shared folder, and one flag comes back to stop.
    An empty table gives an empty result.
    """
    shared_dir(links.sparkSession)
    edges = (links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint())
    labels = edges.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("label"))
    labels = labels.checkpoint()
    for _ in range(max_rounds):
        offered = edges.join(labels, edges.b == labels.id).select(F.col("a").alias("id"), "label")
        best = labels.union(offered).groupBy("id").agg(F.min("label").alias("label"))
        onward = labels.select(F.col("id").alias("label"), F.col("label").alias("next"))
        moved = (best.join(onward, "label").select("id", F.least("label", "next").alias("label"))
                 .checkpoint())
        old = labels.withColumnRenamed("label", "old")
        settled = moved.join(old, "id").where("label < old").isEmpty()
        labels = moved
        if settled:
            return labels
    raise RuntimeError(f"groups did not settle in {max_rounds} rounds")
