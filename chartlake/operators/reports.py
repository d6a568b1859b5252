"""Chart reports over the keyed history table.

The three daily reports (top artists, top albums, duration statistics) and
the dashboard datasets (artist trend, distinct tracks per artist, track
appearances), plus the weekly, album, popularity, genre and reach reports
that build on them.  Names compare exactly: case, white space and Unicode
form matter, and a null name is its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.numeric import duration_hundredths
from chartlake.functions.time import day_label, snapshot_date, week_start
from chartlake.operators.ordering import with_global_position
from chartlake.operators.ranking import dense_rank_by_values, keep_leaders, with_dense_rank

TS = "data_last_refreshed_ts6"


def artist_track_counts(history: DataFrame) -> DataFrame:
    """Rows with a track name per artist name in each playlist snapshot.

    Repeated items count each time; an artist whose rows all lack a track
    name gets zero.
    """
    return (history.groupBy("playlist_id", TS, "artist_name")
            .agg(F.count("track_name").alias("NoOfTracksFeatured")))


def daily_top_artists(history: DataFrame) -> DataFrame:
    """Artists credited on the most rows of each snapshot, ties kept.

    Same-day reruns are separate snapshots, so one day can list an artist
    twice under the same ``dt`` label.
    """
    leaders = keep_leaders(artist_track_counts(history), ["playlist_id", TS],
                           "NoOfTracksFeatured")
    return leaders.select(
        "playlist_id", F.col(TS).alias("snapshot_ts"), day_label(TS).alias("dt"),
        "artist_name", "NoOfTracksFeatured")


def album_track_counts(history: DataFrame) -> DataFrame:
    """Distinct track names per album for each playlist and day, dense-ranked.

    Names are de-duplicated per stamp but counted per day, so a same-day
    rerun adds its counts again; the artist fan-out never inflates them.
    """
    distinct = history.select("playlist_id", TS, "album_name", "track_name").distinct()
    counts = (distinct.groupBy("playlist_id", day_label(TS).alias("dt"), "album_name")
              .agg(F.count("track_name").alias("tracksFeatured")))
    return with_dense_rank(counts, ["playlist_id", "dt"], "tracksFeatured")


def daily_top_albums(history: DataFrame) -> DataFrame:
    """Albums with the most distinct track names per playlist and day, ties kept."""
    return album_track_counts(history).where(F.col("rnk") == 1)


def daily_duration_stats(history: DataFrame) -> DataFrame:
    """Longest, shortest and mean minutes per playlist and day.

    Each (day, track id, rounded duration) counts once.  Durations are
    rounded to hundredths of a minute first, in exact decimal arithmetic,
    and the mean of the rounded values is left unrounded.  The sums run over
    whole hundredths so the mean does not depend on summation order.
    """
    hundredths = (history.select("playlist_id", day_label(TS).alias("dt"), "track_id",
                                 duration_hundredths("duration_ms").alias("h"))
                  .distinct())
    return (hundredths.groupBy("playlist_id", "dt").agg(
        (F.max("h") / 100.0).alias("maxDuration"),
        (F.min("h") / 100.0).alias("minDuration"),
        (F.sum("h").cast("double") / (F.count("h") * 100.0)).alias("avgDuration")))


def artist_trend(history: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Daily distinct tracks and mean popularity per artist name.

    ``names`` selects artists by exact name; by default every name is kept.
    The mean runs over distinct (day, artist, track, popularity) values, so
    repeated items, reruns and playlists do not weight it.
    """
    rows = history
    if names is not None:
        rows = rows.where(F.col("artist_name").isin(list(names)))
    distinct = rows.select(snapshot_date(TS).alias("snapshot_date"), "artist_name",
                           "track_id", "popularity").distinct()
    return (distinct.groupBy("snapshot_date", "artist_name").agg(
        F.count_distinct("track_id").alias("tracks"),
        F.avg("popularity").alias("avg_popularity")))


def artist_distinct_tracks(history: DataFrame) -> DataFrame:
    """Distinct tracks each artist name has ever had featured.

    The distinct aggregate is planned in two phases keyed first on
    (artist, track), so one very frequent artist is spread over many tasks.
    """
    return (history.groupBy("artist_name")
            .agg(F.count_distinct("track_id").alias("tracks")))


def track_appearances(history: DataFrame) -> DataFrame:
    """Distinct days each (track id, track name) pair was featured anywhere."""
    return (history.groupBy("track_id", "track_name")
            .agg(F.count_distinct(snapshot_date(TS)).alias("appearances")))


def weekly_top_artist(history: DataFrame) -> DataFrame:
    """Per playlist and Monday-started week, the artists with most distinct tracks."""
    counts = (history.groupBy("playlist_id",
                              week_start(snapshot_date(TS)).alias("week_start"),
                              "artist_name")
              .agg(F.count_distinct("track_id").alias("tracks")))
    return keep_leaders(counts, ["playlist_id", "week_start"], "tracks")


def most_featured_albums(history: DataFrame) -> DataFrame:
    """Per playlist, the albums featured on the most distinct days, ties kept."""
    days = (history.groupBy("playlist_id", "album_name")
            .agg(F.count_distinct(snapshot_date(TS)).alias("days")))
    return keep_leaders(days, ["playlist_id"], "days")


def most_popular_tracks(history: DataFrame) -> DataFrame:
    """Per playlist and day, the tracks with the highest popularity, ties kept."""
    distinct = (history.where(F.col("popularity").isNotNull())
                .select("playlist_id", snapshot_date(TS).alias("snapshot_date"),
                        "track_id", "track_name", "popularity").distinct())
    return keep_leaders(distinct, ["playlist_id", "snapshot_date"], "popularity")


def top_genres(history: DataFrame, artists: DataFrame) -> DataFrame:
    """Daily genre ranking by distinct tracks, via the artist catalog.

    History is first reduced to (day, artist, track) row counts, so a very
    frequent artist reaches the join as a handful of rows per track and day.
    Each row counts once under every distinct genre of its artist.
    """
    per_track = (history.where(F.col("artist_id").isNotNull())
                 .groupBy(snapshot_date(TS).alias("snapshot_date"), "artist_id", "track_id")
                 .agg(F.count(F.lit(1)).alias("n")))
    genres = (artists.select("artist_id", F.explode("genres").alias("genre"))
              .distinct())
    joined = per_track.join(genres, "artist_id")
    ranked = (joined.groupBy("snapshot_date", "genre").agg(
        F.count_distinct("track_id").alias("tracks"),
        F.sum("n").alias("rows")))
    return with_dense_rank(ranked, ["snapshot_date"], "tracks")


def playlist_daily_summary(history: DataFrame, playlists: DataFrame) -> DataFrame:
    """One row per playlist snapshot: size, variety, followers, mean popularity."""
    base = (history.groupBy("playlist_id", F.col(TS).alias("snapshot_ts")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("track_id").alias("tracks"),
        F.count_distinct("artist_id").alias("artists"),
        F.max("followers").alias("followers")))
    popularity = (history.where(F.col("track_id").isNotNull() & F.col("popularity").isNotNull())
                  .select("playlist_id", F.col(TS).alias("snapshot_ts"), "track_id", "popularity")
                  .distinct()
                  .groupBy("playlist_id", "snapshot_ts")
                  .agg(F.avg("popularity").alias("avg_popularity")))
    names = playlists.select("playlist_id", F.col("name").alias("playlist_name"))
    return (base.join(popularity, ["playlist_id", "snapshot_ts"], "left")
            .join(names, "playlist_id", "left")
            .select("playlist_id", "playlist_name", "snapshot_ts", "rows", "tracks",
                    "artists", "followers", "avg_popularity"))


def artist_playlist_reach(history: DataFrame) -> DataFrame:
    """Daily distinct playlists and tracks per artist id, ranked by playlists."""
    reach = (history.where(F.col("artist_id").isNotNull())
             .groupBy(snapshot_date(TS).alias("snapshot_date"), "artist_id").agg(
                 F.count_distinct("playlist_id").alias("playlists"),
                 F.count_distinct("track_id").alias("tracks")))
    return dense_rank_by_values(reach, ["snapshot_date"], "playlists")


def album_type_mix(history: DataFrame) -> DataFrame:
    """Daily share of distinct featured tracks by album type."""
    rows = (history.where(F.col("track_id").isNotNull())
            .select(snapshot_date(TS).alias("snapshot_date"), "album_type", "track_id")
            .distinct())
    per_type = (rows.groupBy("snapshot_date", "album_type")
                .agg(F.count(F.lit(1)).alias("tracks")))
    per_day = (rows.groupBy("snapshot_date")
               .agg(F.count_distinct("track_id").alias("tracks_day")))
    return (per_type.join(per_day, "snapshot_date")
            .select("snapshot_date", "album_type", "tracks",
                    (F.col("tracks") / F.col("tracks_day")).alias("share")))


def analysis_reports(history: DataFrame) -> dict[str, DataFrame]:
    """The three daily reports by name, ``line`` numbering each one's rows in its order.

    Top artists follow the snapshot's time, top albums and durations the day
    label as text, which puts day 10 before day 3.  Null names come first.
    """
    artists = daily_top_artists(history).select(
        "playlist_id", "snapshot_ts", "dt", F.col("artist_name").alias("name"),
        F.col("NoOfTracksFeatured").alias("tracks"))
    albums = daily_top_albums(history).select(
        "playlist_id", "dt", F.col("album_name").alias("name"), F.col("tracksFeatured").alias("tracks"))
    by_time = [F.col("snapshot_ts"), F.col("playlist_id"), F.col("name")]
    by_album = [F.col("dt"), F.col("name"), F.col("tracks").desc(), F.col("playlist_id")]
    by_day = [F.col("dt"), F.col("playlist_id")]
    return {
        "top_artists": with_global_position(artists, by_time, "line").drop("snapshot_ts"),
        "top_albums": with_global_position(albums, by_album, "line"),
        "durations": with_global_position(daily_duration_stats(history), by_day, "line"),
    }
