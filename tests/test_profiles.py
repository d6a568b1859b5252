"""Spot checks and profiles match their SQL statements."""

import pytest

from chartlake.plans import profiles
from tests.conftest import assert_same_rows

CASES = [
    (profiles.stage_artist_rows, profiles.STAGE_ARTIST_ROWS_SQL),
    (profiles.distinct_stage_artists, profiles.DISTINCT_STAGE_ARTISTS_SQL),
    (profiles.latest_stage_rows, profiles.LATEST_STAGE_ROWS_SQL),
    (profiles.stage_null_profile, profiles.STAGE_NULL_PROFILE_SQL),
    (profiles.quarantine_bad_stage_rows, profiles.QUARANTINE_BAD_STAGE_ROWS_SQL),
    (profiles.late_folder_rows, profiles.LATE_FOLDER_ROWS_SQL),
    (profiles.snapshot_day_labels, profiles.SNAPSHOT_DAY_LABELS_SQL),
    (profiles.track_duration_minutes, profiles.TRACK_DURATION_MINUTES_SQL),
    (profiles.release_date_precision, profiles.RELEASE_DATE_PRECISION_SQL),
    (profiles.namesake_tracks, profiles.NAMESAKE_TRACKS_SQL),
    (profiles.orphan_artist_ids, profiles.ORPHAN_ARTIST_IDS_SQL),
    (profiles.stamp_text_round_trip, profiles.STAMP_TEXT_ROUND_TRIP_SQL),
    (profiles.history_in_key_order, profiles.HISTORY_IN_KEY_ORDER_SQL),
    (profiles.artist_name_variants, profiles.ARTIST_NAME_VARIANTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


def test_history_positions_follow_key_order(spark, sf_dir):
    rows = profiles.history_in_key_order(spark, sf_dir).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.data_last_refreshed, r.playlist_id, r.unique_no) for r in rows]
    assert keys == sorted(keys)


def test_latest_rows_are_ranked_in_order(spark, sf_dir):
    rows = profiles.latest_stage_rows(spark, sf_dir).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 11))
    stamps = [r.data_last_refreshed for r in rows]
    assert stamps == sorted(stamps, reverse=True)


def test_name_variants_match_python(spark, data_root):
    import os
    import unicodedata
    from tests.conftest import duck_views
    odd = os.path.join(data_root, "odd")
    con = duck_views(odd)
    pairs = con.sql("SELECT DISTINCT artist_id, artist_name FROM history_rows "
                    "WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL").fetchall()
    catalog = dict(con.sql("SELECT artist_id, name FROM artists").fetchall())
    names = {}
    for aid, name in pairs:
        names.setdefault(aid, []).append(name)
    want = {}
    for aid, ns in names.items():
        if len(ns) >= 2:
            forms = {unicodedata.normalize("NFC", n).strip().lower() for n in ns}
            want[aid] = (len(ns), sorted(ns, key=lambda s: s.encode("utf-8")), len(forms),
                         catalog.get(aid))
    got = {r.artist_id: (r.n, list(r.names), r.normal_forms, r.catalog_name)
           for r in profiles.artist_name_variants(spark, odd).collect()}
    assert got == want and want
