"""Track dimension and attribute history: SQL, idempotence and batch-order laws."""

import datetime as dt

from pyspark.sql import functions as F

from chartlake.operators import dimensions
from chartlake.plans import dimensions as jobs
from chartlake.sources import tables
from tests.conftest import assert_same_rows

CUT = dt.datetime(2025, 2, 20)


def test_dimension_matches_sql(spark, sf_dir, duck):
    assert_same_rows(jobs.track_dimension_latest(spark, sf_dir), duck, jobs.TRACK_DIMENSION_LATEST_SQL)


def test_versions_match_sql(spark, sf_dir, duck):
    assert_same_rows(jobs.track_attribute_history(spark, sf_dir), duck, jobs.TRACK_ATTRIBUTE_HISTORY_SQL)


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def test_dimension_upsert_is_idempotent_and_order_free(spark, sf_dir, tmp_path):
    history = tables.history_rows(spark, sf_dir)
    early = history.where(F.col("data_last_refreshed_ts6") < CUT)
    late = history.where(F.col("data_last_refreshed_ts6") >= CUT)
    once = str(tmp_path / "once")
    jobs.upsert_track_dimension(spark, history, once)
    again = jobs.upsert_track_dimension(spark, history, once)
    stepwise = str(tmp_path / "steps")
    jobs.upsert_track_dimension(spark, late, stepwise)
    steps = jobs.upsert_track_dimension(spark, early, stepwise)
    want = _rows(jobs.upsert_track_dimension(spark, history, str(tmp_path / "all")),
                 dimensions.DIMENSION_COLUMNS)
    assert _rows(again, dimensions.DIMENSION_COLUMNS) == want
    assert _rows(steps, dimensions.DIMENSION_COLUMNS) == want


def test_versions_merged_in_two_batches_equal_one(spark, sf_dir, tmp_path):
    history = tables.history_rows(spark, sf_dir)
    root = str(tmp_path / "v")
    jobs.merge_track_versions(spark, history.where(F.col("data_last_refreshed_ts6") < CUT), root)
    two = jobs.merge_track_versions(spark, history, root,
                                    history.where(F.col("data_last_refreshed_ts6") >= CUT))
    one = dimensions.attribute_versions(history)
    assert _rows(two, dimensions.VERSION_COLUMNS) == _rows(one, dimensions.VERSION_COLUMNS)


def test_versions_stay_right_when_batches_come_late_or_twice(spark, tmp_path):
    # Made-up rows: one track changes its name and back, another never changes.
    schema = ("track_id string, data_last_refreshed_ts6 timestamp_ntz, playlist_id string, "
              "unique_no long, track_name string, duration_ms long, album_name string")
    days = {d: spark.createDataFrame(
        [("t1", dt.datetime(2025, 1, d), "p", 1, name, 1000, "A"),
         ("t2", dt.datetime(2025, 1, d), "p", 2, "same", 1000, "A")], schema)
        for d, name in ((1, "x"), (2, "x"), (3, "y"), (4, "x"), (5, "x"))}
    root, loaded = str(tmp_path / "v"), None
    for d in (1, 5, 5, 3, 4, 2, 3):
        loaded = days[d] if loaded is None else loaded.unionByName(days[d]).distinct()
        got = jobs.merge_track_versions(spark, loaded, root, days[d])
    expected = [("t1", 1, "x", 3), ("t1", 3, "y", 4), ("t1", 4, "x", None), ("t2", 1, "same", None)]
    assert [(r.track_id, r.valid_from.day, r.track_name, r.valid_to and r.valid_to.day)
            for r in got.orderBy("track_id", "valid_from").collect()] == expected


def test_versions_on_odd_rows_match_sql(spark, data_root):
    import os
    from tests.conftest import duck_views
    odd = os.path.join(data_root, "odd")
    assert_same_rows(jobs.track_attribute_history(spark, odd), duck_views(odd),
                     jobs.TRACK_ATTRIBUTE_HISTORY_SQL)


def test_values_returning_later_start_a_new_version(spark):
    # Made-up rows: a track renamed and renamed back, across three snapshots.
    rows = [("t1", dt.datetime(2025, 1, d), "p", 1, n, 1000, "A")
            for d, n in ((1, "x"), (2, "y"), (3, "x"))]
    df = spark.createDataFrame(rows, "track_id string, data_last_refreshed_ts6 timestamp_ntz, "
                                     "playlist_id string, unique_no long, track_name string, "
                                     "duration_ms long, album_name string")
    got = [(r.track_name, r.is_current) for r in
           dimensions.attribute_versions(df).orderBy("valid_from").collect()]
    assert got == [("x", False), ("y", False), ("x", True)]


def test_first_version_may_hold_only_nulls(spark):
    # Made-up rows: a track first seen without name, duration or album.
    rows = [("t1", dt.datetime(2025, 1, 1), "p", 1, None, None, None),
            ("t1", dt.datetime(2025, 1, 2), "p", 1, "x", 1000, "A")]
    df = spark.createDataFrame(rows, "track_id string, data_last_refreshed_ts6 timestamp_ntz, "
                                     "playlist_id string, unique_no long, track_name string, "
                                     "duration_ms long, album_name string")
    got = [(r.track_name, r.is_current) for r in
           dimensions.attribute_versions(df).orderBy("valid_from").collect()]
    assert got == [(None, False), ("x", True)]
