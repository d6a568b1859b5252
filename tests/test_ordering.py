"""Distributed previous-row lookup and global positions against plain windows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chartlake.operators.ordering import with_global_position, with_previous


def _lag_reference(df):
    w = Window.partitionBy("k").orderBy("t", "u")
    return df.withColumn("ref", F.lag("v").over(w)).withColumn("ref_exists", F.lag("t").over(w).isNotNull())


@pytest.mark.parametrize("rows", [3, 200, 6000])
def test_previous_matches_window_lag(spark, rows):
    # Made-up rows: key "hot" holds most of them, so it spans several range partitions.
    data = [("hot" if i % 7 else f"k{i % 5}", i // 3, i % 3, None if i % 11 == 0 else f"v{i}")
            for i in range(rows)]
    df = spark.createDataFrame(data, "k string, t int, u int, v string")
    got = with_previous(df, ["k"], [F.col("t"), F.col("u")], ["v"])
    want = _lag_reference(df)
    cols = ["k", "t", "u", "v"]
    g = {tuple(r[c] for c in cols): (r.prev_v, r.prev__exists) for r in got.collect()}
    w = {tuple(r[c] for c in cols): (r.ref, r.ref_exists) for r in want.collect()}
    assert g == w


def test_previous_with_descending_order_is_next(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("b", 1)], "k string, t int")
    got = {(r.k, r.t): r.next_t for r in
           with_previous(df, ["k"], [F.col("t").desc()], ["t"], prefix="next_").collect()}
    assert got == {("a", 1): 2, ("a", 2): 3, ("a", 3): None, ("b", 1): None}


def test_global_positions_are_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("x"))
    rows = with_global_position(df, [F.col("x")]).collect()
    assert sorted((r.position, r.x) for r in rows) == [(i + 1, i) for i in range(5000)]
