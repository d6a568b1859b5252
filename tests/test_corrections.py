"""Comparing stage with history: corrected snapshots, trimmed stage days and interrupted runs."""

import datetime as dt
import shutil

import pytest

from chartlake.operators import keys
from chartlake.plans import upkeep
from chartlake.schemas import STAGE_COLUMNS
from chartlake.sources import tables
from chartlake.sources.trimming import trim_loaded_stage
from tests.conftest import assert_same_rows

CASES = [
    (upkeep.correct_history, upkeep.CORRECT_HISTORY_SQL),
    (upkeep.trim_loaded_stage, upkeep.TRIM_LOADED_STAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


def row(playlist, day, track, popularity=5):
    values = dict.fromkeys(STAGE_COLUMNS) | {
        "data_last_refreshed": None if day is None else dt.datetime(2025, 1, day, 7), "track_id": track, "artist_id": "a",
        "popularity": popularity, "year": 2025, "month": 1, "day": day or 1, "playlist_id": playlist}
    return tuple(values.values())


def contents(rows):
    return sorted(map(tuple, rows.collect()), key=str)
