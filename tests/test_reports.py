"""Report jobs match their SQL statements over the sf0.01 tables."""

import pytest

from chartlake.plans import reports
from tests.conftest import assert_same_rows

CASES = [
    (reports.daily_top_artists, reports.DAILY_TOP_ARTISTS_SQL),
    (reports.artist_track_counts, reports.ARTIST_TRACK_COUNTS_SQL),
    (reports.album_track_counts, reports.ALBUM_TRACK_COUNTS_SQL),
    (reports.daily_top_albums, reports.DAILY_TOP_ALBUMS_SQL),
    (reports.daily_duration_stats, reports.DAILY_DURATION_STATS_SQL),
    (reports.artist_trend, reports.ARTIST_TREND_SQL),
    (reports.artist_distinct_tracks, reports.ARTIST_DISTINCT_TRACKS_SQL),
    (reports.track_appearances, reports.TRACK_APPEARANCES_SQL),
    (reports.weekly_top_artist, reports.WEEKLY_TOP_ARTIST_SQL),
    (reports.most_featured_albums, reports.MOST_FEATURED_ALBUMS_SQL),
    (reports.most_popular_tracks, reports.MOST_POPULAR_TRACKS_SQL),
    (reports.top_genres, reports.TOP_GENRES_SQL),
    (reports.playlist_daily_summary, reports.PLAYLIST_DAILY_SUMMARY_SQL),
    (reports.artist_playlist_reach, reports.ARTIST_PLAYLIST_REACH_SQL),
    (reports.album_type_mix, reports.ALBUM_TYPE_MIX_SQL),
    (reports.analysis_report_run, reports.ANALYSIS_REPORT_RUN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)
