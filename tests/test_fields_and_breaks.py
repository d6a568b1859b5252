"""The field inventory of raw bodies, and level shifts in artists' daily series."""

import datetime as dt
import itertools
import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from chartlake.operators.breaks import artist_trend_breaks, stretch_starts
from chartlake.operators.fields import field_inventory, fields_of
from chartlake.plans import series
from chartlake.schemas import RESPONSE


def test_every_kind_of_value_is_listed():
    # Made-up body with repeated keys, escapes and numbers in every notation.
    body = r'{"a": [1, -0, 2.0, 1e3, [true, null]], "b": 1, "b": "x", "c": {"": {}, "d.e": []}, "n": ' + "9" * 5000 + "}"
    assert fields_of(body) == {
        ("a", "array"), ("a[]", "integer"), ("a[]", "decimal"), ("a[]", "array"), ("a[][]", "boolean"), ("a[][]", "null"),
        ("b", "string"), ("c", "object"), ("c.", "object"), ("c.d.e", "array"), ("n", "integer")}
    for other in ("", "{}", "[1]", "null", '{"a": 1', '{"a": NaN}', '{"a": 1} {"a": 1}', "{'a': 1}", '{"a":' * 200_000):
        assert fields_of(other) == set()


def test_inventory_counts_documents_and_dates(spark):
    day = lambda n: dt.datetime(2025, 1, n, 23, 59)
    rows = [(1, "u", 200, '{"a": [1, 2]}', day(3)), (2, "u", 200, '{"a": [3], "\\ud800": 1}', day(1)), (3, "u", 200, '{"b": 1}', None),
            (4, "u", 500, '{"z": 1}', day(1)), (5, "u", None, '{"z": 1}', day(1)), (6, "u", 200, None, day(1))]
    got = {tuple(r) for r in field_inventory(spark.createDataFrame(rows, RESPONSE)).collect()}
    first, last = dt.date(2025, 1, 1), dt.date(2025, 1, 3)
    assert got == {("a", "array", 2, first, last), ("a[]", "integer", 2, first, last), ("?", "integer", 1, first, first),
                   ("b", "integer", 1, None, None)}
    assert field_inventory(spark.createDataFrame([], RESPONSE)).isEmpty()


def cheapest_starts(values):
    """The best of all divisions, tried one by one."""
    n = len(values)
    penalty = math.log(n) * float(np.mean(np.diff(values) ** 2.0)) if n > 1 else 0.0
    tried = []
    for size in range(n):
        for cuts in itertools.combinations(range(1, n), size):
            parts = np.split(np.array(values, float), cuts)
            tried.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * size, size, cuts))
    least = min(cost for cost, _, _ in tried)
    return [0, *min((size, cuts) for cost, size, cuts in tried if cost < least + 1e-6)[1]]


@settings(max_examples=150, deadline=None)
@given(st.integers(1, 9).flatmap(lambda n: st.lists(st.lists(st.integers(0, 6), min_size=n, max_size=n), min_size=1, max_size=4)))
def test_breaks_equal_exhaustive_search(rows):
    got = stretch_starts(np.array(rows, np.int64))
    assert [np.flatnonzero(r).tolist() for r in got] == [cheapest_starts(r) for r in rows]


def test_planted_shift_is_found_with_its_levels(spark):
    start, levels = dt.datetime(2025, 1, 1, 7), [2] * 10 + [9] * 8 + [0] * 7
    rows = [("p", start + dt.timedelta(days=d), name, f"t{i}") for d, level in enumerate(levels)
            for name, count in (("shifting", level), (None, 3)) for i in range(count)]
    history = spark.createDataFrame(rows, "playlist_id string, data_last_refreshed_ts6 timestamp_ntz, artist_name string, track_id string")
    got = {(r.artist_name, r.start_date.day, r.end_date.day, r.mean_tracks, r.change) for r in artist_trend_breaks(history).collect()}
    assert got == {("shifting", 1, 10, 2.0, None), ("shifting", 11, 18, 9.0, 7.0), ("shifting", 19, 25, 0.0, -9.0), (None, 1, 25, 3.0, None)}
    assert artist_trend_breaks(history.limit(0)).isEmpty()


def test_stretches_cover_every_day_once(spark, sf_dir, duck):
    days = [r[0] for r in duck.sql("SELECT DISTINCT CAST(data_last_refreshed_ts6 AS DATE) AS d FROM history_rows ORDER BY d").fetchall()]
    names = duck.sql("SELECT count(DISTINCT artist_name) + max(CAST(artist_name IS NULL AS INT)) FROM history_rows").fetchall()[0][0]
    stretches = {}
    for r in series.artist_trend_breaks(spark, sf_dir).collect():
        stretches.setdefault(r.artist_name, []).append((r.start_date, r.end_date))
    assert len(stretches) == names
    for spans in stretches.values():
        assert [d for first, last in sorted(spans) for d in days if first <= d <= last] == days
