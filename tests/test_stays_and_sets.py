"""Track survival and frequent artist sets against SQL, a hand-worked case and brute force."""

import datetime as dt
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from chartlake.operators import itemsets, survival
from chartlake.plans import series
from tests.conftest import assert_same_rows


def test_survival_matches_sql(spark, sf_dir, duck):
    assert_same_rows(series.track_survival_by_position(spark, sf_dir), duck, series.TRACK_SURVIVAL_BY_POSITION_SQL)


def test_survival_counts_unfinished_stays_by_hand(spark):
    # Made-up charts on five days: "a" is there from the start, "d" returns, "c" and "e" are still charting.
    charts = {1: ["a"], 2: ["a", "b", "c", "d"], 3: ["a", "c", "d"], 4: ["c", "e"], 5: ["c", "e", "d"]}
    rows = [("p", dt.datetime(2025, 1, day, 7), i, track) for day, tracks in charts.items() for i, track in enumerate(tracks, 1)]
    key = "playlist_id string, data_last_refreshed_ts6 timestamp_ntz, unique_no bigint"
    positions = spark.createDataFrame([(*r[:3], r[2]) for r in rows], f"{key}, position bigint")
    got = survival.survival_by_position(spark.createDataFrame(rows, f"{key}, track_id string"), positions).orderBy("days").collect()
    # Stays: b 1 day, d 2 days, c 3 days or more, e 1 day or more, d again 0 days or more.
    assert [tuple(r) for r in got] == [(1, 1, 4, 1, 0.75), (1, 2, 2, 1, 0.375)]


def brute_force(lists, least, share):
    counts = Counter(s for items in lists for size in range(1, 5)
                     for s in combinations(sorted({i for i in items or [] if i is not None}), size))
    n, out = len(lists), {}
    for items, c in counts.items():
        if len(items) > 1 and c >= least and c >= share * n:
            chance = 1.0
            for i in items:
                chance *= counts[i,] / n
            out[items] = (len(items), c, pytest.approx(c / n / chance))
    return out


def test_artist_sets_equal_brute_force(spark):
    lists = [["a", "b", "c", "d"]] * 6 + [["a", "b", "b", None]] * 5 + [["c", "a"]] * 3 + [["d"], None, [], [None]]
    frame = spark.createDataFrame([(x,) for x in lists], "artist_ids array<string>")
    for least, share in ((6, 0.0), (1, 0.5), (9, 0.1), (50, 0.1)):
        got = itemsets.frequent_sets(frame, "artist_ids", least, share).collect()
        assert {tuple(r.artist_ids): tuple(r)[1:] for r in got} == brute_force(lists, least, share)


def test_items_collect_who_stands_beside_them():
    # "b" is the rarest item; "x" is not frequent.
    lists = pa.array([["c", "b", "a"], ["x"], None, ["c", "a"], ["b", "x", "c"]])
    rows = [(n, held, items.tolist(), bits) for n, held, items, bits in itemsets.companions(lists, pa.array(["b", "a", "c"]))]
    assert rows == [(0, 2, [1, 2], bytes([0b10000000, 0b11000000])), (1, 2, [2], bytes([0b11000000]))]


def test_sets_are_counted_over_all_parts_of_the_lists(spark):
    # Made-up lists: no part of them holds a set often enough by itself.
    lists = [["a", "b", "c"], ["c", "b", "a", "d"], ["b", "c"], ["a", "c"]] * 5
    frame = spark.createDataFrame([(x,) for x in lists], "artist_ids array<string>").repartition(7)
    got = itemsets.frequent_sets(frame, "artist_ids", 10, 0.001).collect()
    assert {tuple(r.artist_ids): tuple(r)[1:] for r in got} == brute_force(lists, 10, 0.001)


def test_stays_are_grouped_where_they_meet_their_snapshots(spark):
    key = "playlist_id string, data_last_refreshed_ts6 timestamp_ntz, unique_no bigint"
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = survival.stays(spark.createDataFrame([], f"{key}, track_id string"), spark.createDataFrame([], f"{key}, position bigint"))
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    by_track = [line for line in plan.splitlines() if "Exchange hashpartitioning(playlist_id" in line and "track_id" in line]
    assert len(by_track) == 1  # only the runs of a track, not its row in each snapshot
