"""Collaboration graph jobs against brute-force versions."""

import numpy as np
import pytest

from chartlake.operators import graph
from chartlake.plans import graphs
from tests.conftest import assert_same_rows


def test_pairs_match_sql(spark, sf_dir, duck):
    assert_same_rows(graphs.artist_collaboration_pairs(spark, sf_dir), duck,
                     graphs.ARTIST_COLLABORATION_PAIRS_SQL)


def _union_find(vertices, pairs):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def test_components_match_union_find(spark, sf_dir, duck):
    got = {r.artist_id: (r.component, r.size)
           for r in graphs.artist_collaboration_components(spark, sf_dir).collect()}
    vertices = [r[0] for r in duck.sql(
        "SELECT DISTINCT artist_id FROM history_rows WHERE artist_id IS NOT NULL").fetchall()]
    pairs = duck.sql(graphs.ARTIST_COLLABORATION_PAIRS_SQL).fetchall()
    assert got == _union_find(vertices, [(p[0], p[1]) for p in pairs])


def test_components_join_long_chains(spark):
    # A path of 40 artists, plus an isolated one: a single long chain tests convergence.
    ids = [f"a{i:03d}" for i in range(41)]
    vertices = spark.createDataFrame([(i,) for i in ids], "id string")
    pairs = spark.createDataFrame([(ids[i], ids[i + 1], 1) for i in range(39)],
                                  "artist_a string, artist_b string, tracks long")
    got = {r.artist_id: (r.component, r.size)
           for r in graph.connected_components(vertices, pairs).collect()}
    assert got == {**{i: ("a000", 40) for i in ids[:40]}, "a040": ("a040", 1)}


def _dense_pagerank(ids, pairs, d=0.85):
    idx = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for a, b, t in pairs:
        w[idx[a], idx[b]] += t
        w[idx[b], idx[a]] += t
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        share = np.divide(r, out, out=np.zeros(n), where=out > 0)
        new = (1 - d) / n + d * (w.T @ share + dangling / n)
        if np.abs(new - r).sum() < 1e-14:
            r = new
            break
        r = new
    return {v: r[idx[v]] for v in ids}, {v: int((w[idx[v]] > 0).sum()) for v in ids}


def test_pagerank_matches_dense_power_iteration(spark, small_dir):
    import duckdb
    con = duckdb.connect()
    con.execute(f"CREATE VIEW history_rows AS SELECT * FROM read_parquet('{small_dir}/history_rows.parquet')")
    ids = [r[0] for r in con.sql(
        "SELECT DISTINCT artist_id FROM history_rows WHERE artist_id IS NOT NULL").fetchall()]
    pairs = con.sql(graphs.ARTIST_COLLABORATION_PAIRS_SQL).fetchall()
    want, degree = _dense_pagerank(ids, [(p[0], p[1], p[2]) for p in pairs])
    got = graphs.artist_influence_rank(spark, small_dir).collect()
    assert len(got) == len(ids)
    assert sum(r["rank"] for r in got) == pytest.approx(1.0, abs=1e-9)
    for r in got:
        assert r["rank"] == pytest.approx(want[r.artist_id], rel=1e-7, abs=1e-12)
        assert r.degree == degree[r.artist_id]


def test_components_match_sql(spark, sf_dir, duck):
    assert_same_rows(graphs.artist_collaboration_components(spark, sf_dir), duck,
                     graphs.ARTIST_COLLABORATION_COMPONENTS_SQL)


def test_pagerank_on_star_chain_and_isolated_vertices(spark):
    # Made-up graph: a hub linked to 30 artists, a 6-artist chain, 3 isolated artists.
    ids = ["hub"] + [f"s{i:02d}" for i in range(30)] + [f"c{i}" for i in range(6)] + ["i0", "i1", "i2"]
    pairs = [("hub", f"s{i:02d}", 1 + i % 4) for i in range(30)]
    pairs += [(f"c{i}", f"c{i + 1}", 2) for i in range(5)]
    want, degree = _dense_pagerank(ids, pairs)
    vertices = spark.createDataFrame([(i,) for i in ids], "id string")
    edges = spark.createDataFrame(pairs, "artist_a string, artist_b string, tracks long")
    got = graph.pagerank(vertices, edges).collect()
    assert len(got) == len(ids)
    for r in got:
        assert r["rank"] == pytest.approx(want[r.artist_id], rel=1e-8)
        assert r.degree == degree[r.artist_id]
