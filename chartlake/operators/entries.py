"""The state of a playlist just before each track was added to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAMP = "data_last_refreshed_ts6"
MOMENT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def state_at_entry(history: DataFrame) -> DataFrame:
    """Each distinct entry with its playlist's latest snapshot strictly before it was added.

    Of that snapshot: ``followers``, the number of distinct ``tracks`` and whether the track
    ``was_there`` already; all null if there is none.  Rows without a track or a valid UTC
    ``added_at`` make no entry.  A playlist's stamps, a few a day, travel as one array, so the
    entries of a large playlist can be spread over many tasks.
    """
    added = F.when(F.col("added_at").rlike(MOMENT), F.substring("added_at", 1, 19).try_cast("timestamp_ntz"))
    entries = (history.where("track_id is not null").select("playlist_id", "track_id", added.alias("added_ts"))
               .where("added_ts is not null").distinct())
    stamps = history.groupBy("playlist_id").agg(F.collect_set(STAMP).alias("stamps"))
    earlier = F.array_max(F.filter("stamps", lambda stamp: stamp < F.col("added_ts")))
    placed = entries.join(stamps, "playlist_id").select("playlist_id", "track_id", "added_ts", earlier.alias("snapshot_ts"))
    tracks = history.select("playlist_id", F.col(STAMP).alias("snapshot_ts"), "track_id", "followers").groupBy(
        "playlist_id", "snapshot_ts", "track_id").agg(F.max("followers").alias("followers"))
    state = tracks.groupBy("playlist_id", "snapshot_ts").agg(F.max("followers").alias("followers"), F.count("track_id").alias("tracks"))
    there = tracks.select("playlist_id", "snapshot_ts", "track_id", F.lit(True).alias("there"))
    return (placed.join(state, ["playlist_id", "snapshot_ts"], "left").join(there, ["playlist_id", "snapshot_ts", "track_id"], "left")
            .select("playlist_id", "track_id", "added_ts", "snapshot_ts", "followers", "tracks",
                    F.when(F.col("snapshot_ts").isNotNull(), F.coalesce("there", F.lit(False))).alias("was_there")))
