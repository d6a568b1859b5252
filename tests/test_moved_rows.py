"""Comparisons and merges of stage and history only move the rows, and the parts of them, that they need."""

import datetime as dt

import pytest

from chartlake.operators import agreement, keys, learning, ordering
from chartlake.operators.comparison import compare_snapshots
from chartlake.plans import loads
from chartlake.schemas import HISTORY, STAGE, STAGE_COLUMNS

STAMPS = [None, *(dt.datetime(2025, 1, day, 7) for day in (1, 2, 3))]


def staged(spark, rows):
    """Made-up stage rows from (playlist, day, track name, album name)."""
    blank = dict.fromkeys(STAGE_COLUMNS)
    return spark.createDataFrame([tuple((blank | {"playlist_id": p, "data_last_refreshed": STAMPS[day], "track_name": track,
                                                  "album_name": album}).values()) for p, day, track, album in rows], STAGE)


def plan_of(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_only_snapshots_in_both_tables_are_kept(spark):
    stage = staged(spark, [("p", 1, "a", "x"), ("p", 2, "a", "x"), (None, 1, "a", "x"), ("p", 0, "a", "x")])
    history = keys.keyed_stage(staged(spark, [("p", 1, "b", "x"), ("p", 3, "a", "x"), (None, 1, "a", "x")]))
    for rows in keys.in_both(stage, history):
        assert sorted(str(r.playlist_id) for r in rows.collect()) == ["None", "p"] and "Exchange hash" not in plan_of(rows)


def test_matched_rows_are_keyed_for_common_snapshots_only(spark, monkeypatch):
    stage = staged(spark, [("p", 1, "a", "x"), ("p", 1, "b", None), ("q", 2, "a", "x")])
    history = keys.keyed_stage(staged(spark, [("p", 1, "a", "y"), ("p", 1, "b", None), ("q", 3, "a", "x")]))
    keyed, whole = [], keys.keyed_stage
    monkeypatch.setattr(loads.tables, "stage_rows", lambda *_: stage)
    monkeypatch.setattr(loads.tables, "history_rows", lambda *_: history)
    monkeypatch.setattr(keys, "keyed_stage", lambda rows: keyed.append(rows.count()) or whole(rows))
    assert [r.changed for r in loads.merge_matched_rows(spark, "").collect()] == [["album_name"]] and keyed == [2]


def test_compared_rows_move_as_digests(spark):
    # A value that changes its column is a difference, though the same values are there.
    stage = staged(spark, [("p", 1, "a", None), ("p", 1, "b", "x"), ("q", 2, "a", "x")])
    history = keys.keyed_stage(staged(spark, [("p", 1, None, "a"), ("p", 1, "b", "x"), ("q", 2, "a", "x")]))
    compared = compare_snapshots(stage, history)
    assert {r.playlist_id: tuple(r)[2:] for r in compared.collect()} == {"p": (2, 2, 1, 1), "q": (1, 1, 0, 0)}
    assert not [line for line in plan_of(compared).splitlines() if "Exchange hash" in line and "track_name" in line]


def test_rows_joined_to_a_short_list_stay_where_they_are(spark):
    stage = staged(spark, [("p", 1, "a", "x"), ("q", 1, "a", "x")])
    kept = stage.join(keys.listed(stage.where("playlist_id = 'p'").select("playlist_id")), "playlist_id", "left")
    assert kept.count() == 2 and "Exchange hash" not in plan_of(kept)


def test_rows_are_numbered_without_a_table_of_them(spark):
    # Made-up snapshots: "p" was appended twice and lists "a" twice itself.
    stage = staged(spark, [("p", 1, "a", "x")] * 4 + [("p", 1, "b", None)] * 2 + [("q", 1, "a", "x"), ("q", 1, "a", "x"), ("q", 1, "b", "x")])
    keyed = keys.keyed_stage(stage)
    assert "HashAggregate" not in plan_of(keyed) and plan_of(keyed).count("Sort ") == 1
    assert sorted((r.playlist_id, r.unique_no, r.track_name) for r in keyed.collect()) == [
        ("p", 1, "a"), ("p", 2, "a"), ("p", 3, "b"), ("q", 1, "a"), ("q", 2, "a"), ("q", 3, "b")]


def test_more_rows_are_counted_in_more_tasks(spark):
    # Made-up rows, all of one snapshot.
    stage = spark.range(120_000).selectExpr("string(id) AS track_id", "'p' AS playlist_id", "timestamp_ntz'2025-01-01 07:00:00' AS data_last_refreshed")
    stage = stage.selectExpr(*[c if c in stage.columns else f"CAST(NULL AS {STAGE[c].dataType.simpleString()}) AS {c}" for c in STAGE_COLUMNS])
    assert ", 3), REPARTITION_BY_NUM" in plan_of(keys.row_copies(stage))


KEY = "playlist_id string, data_last_refreshed_ts6 timestamp_ntz, unique_no bigint"


@pytest.fixture
def without_broadcasts(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_rows_get_the_smallest_position_of_their_key(spark):
    rows = spark.createDataFrame([("p", STAMPS[1], 1, "a"), ("p", STAMPS[1], 2, "b"), ("p", STAMPS[2], 1, "a")], f"{KEY}, track_id string")
    positions = spark.createDataFrame([("p", STAMPS[1], 1, 7), ("p", STAMPS[1], 1, 4), ("q", STAMPS[2], 1, 1)], f"{KEY}, position bigint")
    got = ordering.with_chart_position(rows, positions).select("track_id", "data_last_refreshed_ts6", "position", "places").collect()
    assert sorted(map(tuple, got), key=str) == [("a", STAMPS[1], 4, 2), ("a", STAMPS[2], None, 0), ("b", STAMPS[1], None, 0)]


def test_tracks_move_once_to_be_followed_through_a_playlist(spark, without_broadcasts):
    positions = spark.createDataFrame([], f"{KEY}, position bigint")
    history = spark.createDataFrame([], HISTORY)
    for rows in (learning.exit_features(history, positions), agreement.order_agreement(history, positions)):
        moves = [line.split("hashpartitioning(")[1].split(")")[0] for line in plan_of(rows).splitlines() if "Exchange hashpartitioning(" in line]
        assert sum("track_id" in move for move in moves) == 1 and not any("unique_no" in move for move in moves)
