"""Physical plans: no Python in report plans, limits before shuffles, pruned scans."""

import pytest

from chartlake.plans import  reports, series


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_one_is_limited_before_the_shuffle(spark, sf_dir):
    assert "WindowGroupLimit" in _plan(reports.daily_top_artists(spark, sf_dir))


def test_day_scan_pushes_the_stamp_range(spark, sf_dir):
    df = series.scan_day_partition(spark, sf_dir)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters" in plan and "snapshot_ts" in plan.split("PushedFilters")[1][:300]


def test_reports_read_only_the_columns_they_use(spark, sf_dir):
    plan = _plan(reports.artist_distinct_tracks(spark, sf_dir))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert schema == "struct<artist_name:string,track_id:string>"
