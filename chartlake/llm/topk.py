"""Exact nearest neighbours by inner product, with KD-trees per shard.

Vectors are split into shards of bounded size, each indexed by a KD-tree with median
splits and tight bounding boxes.  A query visits a tree best first: the largest inner
product that a box could hold orders the visits and ends them once it falls below the
query's k-th best score.  Each query first searches one shard, and the k-th score found
there is its starting bound in all others.

Queries are a stated set against all vectors, so the work is their product; it is done
in blocks of queries by shards, each small enough for one task.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 20_000
BLOCK_QUERIES = 5_000
LEAF = 128
NO_BOUND = -(1 << 62)


class KdTree:
    """Median splits over the widest dimension; every node keeps its rows' tight box."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray):
        self.order, self.nodes = np.arange(len(rows)), []
        self.rows, self.ids = rows, ids
        self._split(0, len(rows))
        self.rows, self.ids = rows[self.order], ids[self.order]
        self.low = np.stack([n[0] for n in self.nodes])
        self.high = np.stack([n[1] for n in self.nodes])

    def _split(self, start: int, stop: int) -> int:
        held = self.rows[self.order[start:stop]]
        low, high = held.min(axis=0), held.max(axis=0)
        at = len(self.nodes)
        self.nodes.append((low, high, start, stop, None))
        wide = int(np.argmax(high - low)) if held.shape[1] else 0
        if stop - start > LEAF and held.shape[1] and high[wide] > low[wide]:
            half = (stop - start) // 2
            self.order[start:stop] = self.order[start:stop][np.argpartition(held[:, wide], half)]
            self.nodes[at] = (low, high, start, stop,
                              [self._split(start, start + half), self._split(start + half, stop)])
        return at

    def search(self, query: np.ndarray, own: int, k: int, bound: int) -> list[tuple[int, int]]:
        """The best (score, id) of at least ``bound``, without ``own``; ties go to the smaller id."""
        best: list[tuple[int, int]] = []  # a heap of (score, -id): the worst comes first
        waiting = [(-(1 << 62), 0)]
        while waiting:
            reach, at = heapq.heappop(waiting)
            if -reach < bound:
                break
            _, _, start, stop, parts = self.nodes[at]
            if parts:
                most = np.maximum(self.low[parts] * query, self.high[parts] * query).sum(axis=1)
                for part, reach in zip(parts, most.tolist()):
                    if reach >= bound:
                        heapq.heappush(waiting, (-reach, part))
                continue
            scores = self.rows[start:stop] @ query
            for i in np.flatnonzero(scores >= bound).tolist():
                found = (int(scores[i]), -int(self.ids[start + i]))
                if -found[1] == own:
                    continue
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
                if len(best) == k:
                    bound = max(bound, best[0][0])
        return [(score, -minus) for score, minus in sorted(best, reverse=True)]


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vec`` = floor(256 x) of each component; rows with a null or non-finite part are left out."""
    x = F.col(vector_column).cast("array<double>")
    usable = x.isNotNull() & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.where(usable & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("bigint").alias("id"), F.transform(x, lambda v: F.floor(v * 256)).alias("vec"))


def _searched(queries: DataFrame, vectors: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Best ``k`` of each group's vectors for each of its queries."""
    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            tree = KdTree(np.stack(held["vec"].to_numpy()).astype(np.int64), held["id"].to_numpy())
            for own, query, bound in zip(asked["own"], asked["query"], asked["bound"]):
                found += [(own, i, s) for s, i in tree.search(np.asarray(query, np.int64), own, k, bound)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    named = queries.select(F.col("id").alias("own"), F.col("vec").alias("query"), "bound",
                           *[F.col(key).alias(key) for key in keys])
    return named.groupBy(*keys).cogroup(vectors.groupBy(*keys)).applyInPandas(
        search, "query_id bigint, vec_id bigint, score bigint")


def _spread(n: int, name: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(name)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` best inner products of every query with all other vectors.

    ``vectors`` has ``id`` and ``vec`` (array of whole numbers); ``is_query`` marks the
    queries among them.  Returns ``query_id``, ``rank`` from 1, ``vec_id``, ``score``; ties
    go to the smaller id, and fewer than ``k`` candidates give fewer rows.  Vectors of
    another length than the query's are no candidates.  A repeated query is searched once, with
    the smallest of its vectors; repeated candidates count once each.  An empty table gives no rows.
    """
    dims = F.size("vec").alias("dims")
    total = vectors.agg(F.count("*").alias("n"), F.count(F.when(is_query, 1)).alias("q")).first()
    shards = max(1, math.ceil(total["n"] / SHARD_VECTORS))
    blocks = max(1, math.ceil(total["q"] / BLOCK_QUERIES))
    held = vectors.select("id", "vec", dims, _spread(shards, "shard"))
    queries = vectors.where(is_query).groupBy("id").agg(F.min("vec").alias("vec"))
    asked = queries.select("id", "vec", dims, _spread(shards, "shard"), _spread(blocks, "block"))
    in_blocks = held.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["dims", "shard", "block"]
    if shards > 1:
        home = _searched(asked.withColumn("bound", F.lit(NO_BOUND)), in_blocks, keys, k)
        reached = (home.groupBy(F.col("query_id").alias("id"))
                   .agg(F.when(F.count("*") >= k, F.min("score")).alias("bound")))
        asked = asked.join(reached, "id", "left").withColumn("bound", F.coalesce("bound", F.lit(NO_BOUND)))
    else:
        asked = asked.withColumn("bound", F.lit(NO_BOUND))
    everywhere = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (_searched(everywhere, in_blocks, keys, k).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
