"""Order agreement and the state at entry against SQL, brute force and hand-made rows."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from chartlake.operators import agreement, entries
from chartlake.plans import series
from tests.conftest import assert_same_rows

CASES = [(series.playlist_order_agreement, series.PLAYLIST_ORDER_AGREEMENT_SQL),
         (series.chart_state_at_entry, series.CHART_STATE_AT_ENTRY_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("size,places", [(0, 5), (1, 5), (2, 1), (40, 12), (300, 90), (300, 10_000)])
def test_pairs_equal_brute_force(size, places):
    before, now = np.random.default_rng(size + places).integers(0, places, (2, size))
    signs = [np.sign((before[i] - before[j]) * (now[i] - now[j])) for i, j in combinations(range(size), 2)]
    assert agreement.pairs_in_order(before, now) == (signs.count(1), signs.count(-1))


def test_snapshots_at_the_moment_of_entry_do_not_count(spark):
    # Made-up history: "b" is added at the very moment of the second snapshot, "c" before any, "d" at no valid moment.
    day = lambda d: dt.datetime(2025, 1, d, 7)
    rows = [("p", day(1), "a", "2025-01-02T00:00:00Z", 5), ("p", day(1), "x", None, 6), ("p", day(2), "b", "2025-01-02T07:00:00Z", 9),
            ("p", day(2), "c", "2024-12-31T00:00:00Z", 9), ("p", day(2), "d", "2025-02-30T00:00:00Z", 9), ("q", day(1), "b", "2025-01-02", 1)]
    frame = spark.createDataFrame(rows, "playlist_id string, data_last_refreshed_ts6 timestamp_ntz, track_id string, added_at string, followers bigint")
    got = {r.track_id: tuple(r)[3:] for r in entries.state_at_entry(frame).collect()}
    assert got == {"a": (day(1), 6, 2, True), "b": (day(1), 6, 2, False), "c": (None, None, None, None)}
