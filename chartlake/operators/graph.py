"""The artist collaboration graph: pairs, connected components and PageRank.

Vertices are artist ids; two artists are linked when they are credited on a
common track, weighted by the number of such tracks.  Iterative algorithms
run as DataFrame joins and aggregations, one round per iteration, and
checkpoint their state every round (to ``spark.checkpoint.dir``) so lineage
stays short and a lost executor costs one round, not the whole job.  Each
round brings back a single number (rows changed, or the rank delta) to
decide whether to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.time import snapshot_date
from chartlake.session import shared_dir

TS = "data_last_refreshed_ts6"


def credits(history: DataFrame) -> DataFrame:
    """Distinct (track, artist) credits with the track's first calendar date."""
    rows = (history.where(F.col("track_id").isNotNull() & F.col("artist_id").isNotNull())
            .select("track_id", "artist_id", snapshot_date(TS).alias("d")))
    per_credit = rows.groupBy("track_id", "artist_id").agg(F.min("d").alias("d"))
    first = per_credit.groupBy("track_id").agg(F.min("d").alias("track_first"))
    return per_credit.join(first, "track_id").select("track_id", "artist_id", "track_first")


def collaboration_pairs(history: DataFrame) -> DataFrame:
    """Unordered artist pairs sharing tracks: count of common tracks, first date.

    The self-join is on the track, after reducing history to distinct
    credits, so its size is the number of co-credited pairs per track.
    """
    c = credits(history)
    a = c.select("track_id", F.col("artist_id").alias("artist_a"), "track_first")
    b = c.select("track_id", F.col("artist_id").alias("artist_b"))
    return (a.join(b, "track_id").where(F.col("artist_a") < F.col("artist_b"))
            .groupBy("artist_a", "artist_b").agg(
                F.count(F.lit(1)).alias("tracks"), F.min("track_first").alias("first_date")))


def artist_vertices(history: DataFrame) -> DataFrame:
    return (history.where(F.col("artist_id").isNotNull())
            .select(F.col("artist_id").alias("id")).distinct())


def _both_ways(pairs: DataFrame, weight: str | None = None) -> DataFrame:
    cols = [F.col(weight).alias("w")] if weight else []
    return (pairs.select(F.col("artist_a").alias("src"), F.col("artist_b").alias("dst"), *cols)
            .unionByName(pairs.select(F.col("artist_b").alias("src"),
                                      F.col("artist_a").alias("dst"), *cols)))


def _checkpointed(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(vertices: DataFrame, pairs: DataFrame,
                         max_rounds: int = 200) -> DataFrame:
    """Label every vertex with the smallest id reachable from it.

    Each round takes the minimum label over a vertex and its neighbours,
    then jumps each label to its own label's label, which roughly halves
    long chains per round.  Stops when a round changes nothing.
    """
    edges = _both_ways(pairs).cache()
    labels = _checkpointed(vertices.select("id", F.col("id").alias("label")))
    for _ in range(max_rounds):
        offered = edges.join(labels, edges.src == labels.id).select(
            F.col("dst").alias("id"), "label")
        hooked = (labels.unionByName(offered).groupBy("id")
                  .agg(F.min("label").alias("label")))
        parent = hooked.select(F.col("id").alias("label"), F.col("label").alias("grand"))
        jumped = (hooked.join(parent, "label", "left")
                  .select("id", F.least("label", F.coalesce("grand", "label")).alias("label")))
        jumped = _checkpointed(jumped)
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "id")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    edges.unpersist()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "label")
            .select(F.col("id").alias("artist_id"), F.col("label").alias("component"), "size"))


def chebyshev_weights(rho: float, steps: int) -> list[float]:
    """Weights of the Chebyshev semi-iterative method for a spectrum in [-rho, rho]."""
    weights = [1.0, 2.0 / (2.0 - rho * rho)]
    while len(weights) < steps:
        weights.append(1.0 / (1.0 - rho * rho * weights[-1] / 4.0))
    return weights[:steps]


def pagerank(vertices: DataFrame, pairs: DataFrame, damping: float = 0.85,
             tol: float = 1e-11, steps_per_checkpoint: int = 3, max_rounds: int = 400) -> DataFrame:
    """Weighted PageRank; rank mass of vertices without edges is spread evenly.

    The fixed point of r(v) = (1-d)/N + d * (sum over neighbours u of
    r(u) w(u,v) / W(u) + D/N), with D the rank held by vertices without
    edges, equals the fixed point of x = (1-d)/N + d * P'x (the same update
    without the D/N term) rescaled to sum to 1, so no global sum is needed
    per step.  On an undirected weighted graph P = D^-1 W is similar to a
    symmetric matrix, so d * P' has a real spectrum within [-d, d], and the
    Chebyshev semi-iterative method reaches the fixed point at a rate of
    about d / (1 + sqrt(1 - d^2)) per step (0.56 for d = 0.85) instead of d.
    A few steps are chained per checkpoint (shallow plans plan fast; deep
    ones do not) and the summed change after each checkpoint decides
    whether to stop.
    """
    edges = _both_ways(pairs, "tracks")
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("total_w"))
    edges = _checkpointed(edges.join(out_weight, "src")
                          .select("src", "dst", (F.col("w") / F.col("total_w")).alias("share")))
    degree = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("degree"))
    nodes = _checkpointed(vertices.join(degree, "id", "left").select(
        "id", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree")))
    n = nodes.count()
    teleport = (1.0 - damping) / n
    weights = chebyshev_weights(damping, max_rounds * steps_per_checkpoint)

    x = _checkpointed(nodes.select("id", F.lit(1.0 / n).alias("x"), F.lit(1.0 / n).alias("x_prev"),
                                   F.lit(1.0).alias("change")))
    step = 0
    for _ in range(max_rounds):
        for _ in range(steps_per_checkpoint):
            inflow = (edges.join(x.select(F.col("id").alias("src"), "x"), "src")
                      .groupBy(F.col("dst").alias("id"))
                      .agg(F.sum(F.col("x") * F.col("share")).alias("inflow")))
            jacobi = F.lit(teleport) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))
            omega = weights[step]
            new_x = F.lit(omega) * (jacobi - F.col("x_prev")) + F.col("x_prev")
            x = x.join(inflow, "id", "left").select(
                "id", new_x.alias("x"), F.col("x").alias("x_prev"),
                F.abs(new_x - F.col("x")).alias("change"))
            step += 1
        x = _checkpointed(x)
        delta = x.agg(F.sum("change").alias("d")).first()["d"]
        if delta is None or delta < tol:
            break
    else:
        raise RuntimeError(f"ranks did not settle in {max_rounds} rounds")
    total = x.agg(F.sum("x").alias("t")).first()["t"]
    return (x.join(nodes, "id")
            .select(F.col("id").alias("artist_id"), (F.col("x") / F.lit(total)).alias("rank"),
                    "degree"))
