"""Time-series and document jobs match their SQL statements."""

import pytest

from chartlake.plans import series
from tests.conftest import assert_same_rows

CASES = [
    (series.follower_growth, series.FOLLOWER_GROWTH_SQL),
    (series.new_entries_per_day, series.NEW_ENTRIES_PER_DAY_SQL),
    (series.track_first_last_seen, series.TRACK_FIRST_LAST_SEEN_SQL),
    (series.snapshot_diff, series.SNAPSHOT_DIFF_SQL),
    (series.track_chart_runs, series.TRACK_CHART_RUNS_SQL),
    (series.popularity_moving_average, series.POPULARITY_MOVING_AVERAGE_SQL),
    (series.popularity_trend_slope, series.POPULARITY_TREND_SLOPE_SQL),
    (series.playlist_state_as_of, series.PLAYLIST_STATE_AS_OF_SQL),
    (series.snapshot_item_counts, series.SNAPSHOT_ITEM_COUNTS_SQL),
    (series.scan_day_partition, series.SCAN_DAY_PARTITION_SQL),
    (series.late_arrival_report, series.LATE_ARRIVAL_REPORT_SQL),
    (series.track_rank_movement, series.TRACK_RANK_MOVEMENT_SQL),
    (series.explode_items, series.EXPLODE_ITEMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_series_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)
