"""Missed days, dashboards, compaction and document files: SQL, hand-made cases, second and interrupted runs."""

import datetime as dt
import json
import shutil

import pytest

from chartlake.operators import keys, reports
from chartlake.plans import loads, upkeep
from chartlake.schemas import  STAGE
from chartlake.sources import dashboards, tables
from tests.conftest import assert_same_rows

CASES = [(upkeep.backfill_missed_days, upkeep.BACKFILL_MISSED_DAYS_SQL), (upkeep.dashboard_refresh, upkeep.DASHBOARD_REFRESH_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_upkeep_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


def stage_row(playlist, stamp, track="t1", artist="a1", popularity=50):
    """A made-up stage row."""
    return (stamp, 10, "2025-01-01T00:00:00Z", artist, artist.upper(), 1, 1000, track, track.upper(), popularity, 1,
            "album", "A", "2020", 1, stamp.year, stamp.month, stamp.day, playlist)


def test_dashboards_follow_history_and_leave_other_dates_alone(spark, tmp_path):
    root, day = str(tmp_path / "dashboards"), lambda d: dt.datetime(2025, 1, d, 7)
    load = lambda rows: keys.keyed_stage(spark.createDataFrame(rows, STAGE))
    first = load([stage_row("p", day(1)), stage_row("p", day(2)), stage_row("p", day(2), "t2", "a2", None)])
    assert dashboards.refresh(spark, first, root) == [dt.date(2025, 1, 1), dt.date(2025, 1, 2)]
    files = lambda d: {f.name for f in (tmp_path / "dashboards" / "trend" / f"snapshot_date=2025-01-0{d}").iterdir()}
    kept, renewed = files(1), files(2)
    grown = first.unionByName(load([stage_row("q", day(2), "t3"), stage_row("q", day(3))]))
    assert dashboards.refresh(spark, grown, root) == [dt.date(2025, 1, 2), dt.date(2025, 1, 3)]
    assert files(1) == kept and not files(2) & renewed
    assert dashboards.refresh(spark, grown, root) == []
    same = lambda a, b: sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    assert same(dashboards.trend(spark, root), reports.artist_trend(grown))
    assert same(dashboards.artist_tracks(spark, root), reports.artist_distinct_tracks(grown))
    assert {tuple(r) for r in dashboards.track_days(spark, root).collect()} == {("t1", 3), ("t2", 1), ("t3", 1)}


def test_loadable_stage_rows_go_on_to_keying(spark, small_dir, tmp_path, monkeypatch):
    from chartlake.plans import profiles
    monkeypatch.setattr(profiles, "run_dir", lambda spark, name: str(tmp_path / name))
    bad = profiles.quarantine_bad_stage_rows(spark, small_dir)
    keyed = spark.read.parquet(str(tmp_path / "quarantine" / "keyed"))
    assert bad.count() > 0 and keyed.count() > 0
    assert keyed.where("track_id is null or artist_id is null or track_name is null").isEmpty()
    assert keyed.select("playlist_id", "data_last_refreshed_ts6", "unique_no").distinct().count() == keyed.count()
