"""Collaboration-graph jobs over history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartlake.operators import graph
from chartlake.sources import tables


def artist_collaboration_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Artist pairs credited on common tracks, with counts and first date."""
    return graph.collaboration_pairs(tables.history_rows(spark, root))


ARTIST_COLLABORATION_PAIRS_SQL = """
WITH r AS (
  SELECT track_id, artist_id, CAST(data_last_refreshed_ts6 AS DATE) AS d FROM history_rows
  WHERE track_id IS NOT NULL AND artist_id IS NOT NULL),
c AS (SELECT DISTINCT track_id, artist_id FROM r),
t AS (SELECT track_id, min(d) AS first FROM r GROUP BY track_id)
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS tracks, min(t.first) AS first_date
FROM c a JOIN c b ON a.track_id = b.track_id AND a.artist_id < b.artist_id
JOIN t ON t.track_id = a.track_id
GROUP BY ALL
"""


def artist_collaboration_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of artists linked by shared track credits."""
    history = tables.history_rows(spark, root)
    return graph.connected_components(graph.artist_vertices(history),
                                      graph.collaboration_pairs(history))


ARTIST_COLLABORATION_COMPONENTS_SQL = """
WITH RECURSIVE
c AS (SELECT DISTINCT track_id, artist_id FROM history_rows
      WHERE track_id IS NOT NULL AND artist_id IS NOT NULL),
e AS (SELECT DISTINCT a.artist_id AS src, b.artist_id AS dst FROM c a JOIN c b USING (track_id)),
v AS (SELECT DISTINCT artist_id AS id FROM history_rows WHERE artist_id IS NOT NULL),
reach(id, r) USING KEY (id) AS (
  SELECT id, id FROM v
  UNION
  SELECT e.dst, min(reach.r) FROM reach JOIN e ON e.src = reach.id GROUP BY e.dst),
l AS (SELECT id, min(r) AS component FROM reach GROUP BY id)
SELECT id AS artist_id, component, count(*) OVER (PARTITION BY component) AS size FROM l
"""


def artist_influence_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of artists on the weighted collaboration graph."""
    history = tables.history_rows(spark, root)
    return graph.pagerank(graph.artist_vertices(history), graph.collaboration_pairs(history))
