"""A small hand-made playlist run through flatten, keying and the reports.

The tracks, artists and stamps below are made up for the test.  They cover a
track with two artists, an empty artist list, a null track, a track listed
twice, namesake tracks, a null name and duration, and a same-day rerun.
"""

import datetime as dt

import pytest

from chartlake.operators import keys, reports

ALBUM = {"First": ("album", "First", "2020-01-01", 10), "Second": ("single", "Second", "2021", 1),
         "Third": ("album", "Third", "2022-05", 8)}
TRACKS = {
    "t1": ("Dawn", ["Ada", "Bo"], "First", 180000),
    "t2": ("Dusk", ["Ada"], "First", 128100),
    "t3": ("Dawn", ["Cy"], "First", 240000),
    "t4": ("Echo", ["Bo"], "Second", 210000),
    "t5": ("Void", [], "Second", 60000),
    "t6": (None, ["Cy"], "Third", None),
}
SNAPSHOTS = [
    (dt.datetime(2025, 1, 3, 7), ["t1", "t2", "t3", "t4", "t5", None]),
    (dt.datetime(2025, 1, 10, 7), ["t1", "t4", "t4", "t6"]),
    (dt.datetime(2025, 1, 10, 9), ["t1", "t4", "t4", "t6"]),
]


def _item(tid):
    if tid is None:
        return ("2025-01-01T00:00:00Z", None)
    name, artists, album, ms = TRACKS[tid]
    return ("2025-01-01T00:00:00Z",
            (tid, name, 1, ms, 50, 1, [(a.lower(), a) for a in artists], ALBUM[album]))


def test_keys_do_not_depend_on_the_partitions(spark, small_dir):
    from chartlake.sources import tables
    stage = tables.stage_rows(spark, small_dir)
    settings = {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    got = []
    for partitions in ("1", "13"):
        for k, v in (settings | {"spark.sql.shuffle.partitions": partitions}).items():
            spark.conf.set(k, v)
        try:
            got.append(sorted(map(tuple, keys.keyed_stage(stage).collect()), key=str))
        finally:
            for k, v in before.items():
                spark.conf.set(k, v)
    assert got[0] == got[1]
