"""Schemas of the four layers: raw documents, stage, keyed stage and history."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one credited artist and one album, as read from a playlist document.
ARTIST = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
])
ALBUM = T.StructType([
    T.StructField("album_type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("total_tracks", T.LongType()),
])
TRACK = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("disc_number", T.LongType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("popularity", T.LongType()),
    T.StructField("track_number", T.LongType()),
    T.StructField("artists", T.ArrayType(ARTIST)),
    T.StructField("album", ALBUM),
])
ITEM = T.StructType([
    T.StructField("added_at", T.StringType()),
    T.StructField("track", TRACK),
])
FOLLOWERS = T.StructType([T.StructField("total", T.LongType())])
TRACKS = T.StructType([T.StructField("items", T.ArrayType(ITEM))])

# A playlist API body: only the fields the jobs read.  Unknown fields are
# ignored by the reader; ``snapshot_ts`` is the run's stamp as text.
BODY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("snapshot_ts", T.StringType()),
    T.StructField("followers", FOLLOWERS),
    T.StructField("tracks", TRACKS),
])

# A landed document, as stored by the landing job and read by flatten.
DOCUMENT = T.StructType([
    T.StructField("playlist_id", T.StringType()),
    T.StructField("snapshot_ts", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("followers", FOLLOWERS),
    T.StructField("tracks", TRACKS),
])

RESPONSE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("snapshot_ts", T.TimestampNTZType()),
])

# Stage columns in stored order; the folder columns come last but one.
STAGE_COLUMNS = [
    "data_last_refreshed", "followers", "added_at", "artist_id", "artist_name",
    "disc_number", "duration_ms", "track_id", "track_name", "popularity",
    "track_number", "album_type", "album_name", "release_date", "total_tracks",
    "year", "month", "day", "playlist_id",
]
STAGE = T.StructType([
    T.StructField("data_last_refreshed", T.TimestampNTZType()),
    T.StructField("followers", T.LongType()),
    T.StructField("added_at", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("disc_number", T.LongType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("popularity", T.LongType()),
    T.StructField("track_number", T.LongType()),
    T.StructField("album_type", T.StringType()),
    T.StructField("album_name", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("total_tracks", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("playlist_id", T.StringType()),
])

# Stage columns compared by the merge audit: followers through day.
VALUE_COLUMNS = STAGE_COLUMNS[1:18]

# History: the typed stamp and the surrogate key, then stage with the stamp as text.
HISTORY_COLUMNS = ["data_last_refreshed_ts6", "unique_no"] + STAGE_COLUMNS
HISTORY = T.StructType(
    [T.StructField("data_last_refreshed_ts6", T.TimestampNTZType()),
     T.StructField("unique_no", T.LongType()),
     T.StructField("data_last_refreshed", T.StringType())]
    + [f for f in STAGE.fields if f.name != "data_last_refreshed"])

HISTORY_KEY = ["playlist_id", "data_last_refreshed_ts6", "unique_no"]

# Partition column of the history table: the stamp's calendar date.
HISTORY_PARTITION = "snapshot_date"
