"""Spot checks and data-quality profiles over stage and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.numeric import duration_minutes
from chartlake.functions.text import normal_form, release_date_precision as precision_of
from chartlake.functions.time import day_label, snapshot_date, stamp_text, text_to_stamp
from chartlake.schemas import STAGE_COLUMNS

STAMP = "data_last_refreshed"
TS = "data_last_refreshed_ts6"


def stage_artist_rows(stage: DataFrame) -> DataFrame:
    """Stamp and artist name of every stage row, duplicates kept."""
    return stage.select(STAMP, "artist_name")


def distinct_stage_artists(stage: DataFrame) -> DataFrame:
    """Each distinct artist name in stage, exact spelling, null included."""
    return stage.select("artist_name").distinct()


def latest_order() -> list:
    """Sort order of the newest-rows spot check: newest stamp first, then ids."""
    return [F.col(STAMP).desc_nulls_last(), F.col("playlist_id").asc_nulls_last(),
            F.col("track_id").asc_nulls_last(), F.col("artist_id").asc_nulls_last(),
            F.col("added_at").asc_nulls_last()]


def latest_stage_rows(stage: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest stage rows with their rank; a top-k, planned as one.

    ``orderBy().limit()`` becomes ``TakeOrderedAndProject``: each task keeps
    its own top n and only those reach the final merge.
    """
    top = stage.select(*STAGE_COLUMNS).orderBy(*latest_order()).limit(n)
    # The window below sees at most n rows.
    w = Window.orderBy(*latest_order())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *STAGE_COLUMNS)


def stage_null_profile(stage: DataFrame) -> DataFrame:
    """Null count per folder day and stage column, with the day's row count.

    One pass computes every column's count, then the wide row is unpivoted.
    """
    counts = stage.groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in STAGE_COLUMNS])
    stacked = counts.unpivot(["year", "month", "day", "rows"],
                             [f"n_{c}" for c in STAGE_COLUMNS], "column_name", "nulls")
    return stacked.select("year", "month", "day",
                          F.substring("column_name", 3, 64).alias("column_name"),
                          F.col("nulls").cast("bigint").alias("nulls"), "rows")


# Quarantine rules, named in sorted order, and the release-date shapes allowed.
RULES = ["bad_release_date", "null_artist_id", "null_stamp", "null_track_id", "null_track_name"]


def quarantine_reasons(stage: DataFrame) -> DataFrame:
    """Every stage row with its sorted list of failed rules (possibly empty)."""
    checks = {
        "bad_release_date": F.col("release_date").isNotNull()
        & (precision_of("release_date") == "invalid"),
        "null_artist_id": F.col("artist_id").isNull(),
        "null_stamp": F.col(STAMP).isNull(),
        "null_track_id": F.col("track_id").isNull(),
        "null_track_name": F.col("track_name").isNull(),
    }
    flags = F.array(*[F.when(checks[r], F.lit(r)) for r in RULES])
    return stage.select(*STAGE_COLUMNS,
                        F.filter(flags, lambda x: x.isNotNull()).alias("reasons"))


def split_bad_rows(stage: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable rows, quarantined rows with reasons)."""
    checked = quarantine_reasons(stage)
    good = checked.where(F.size("reasons") == 0).select(*STAGE_COLUMNS)
    bad = checked.where(F.size("reasons") > 0)
    return good, bad


def late_folder_rows(stage: DataFrame) -> DataFrame:
    """Snapshots written to a folder whose date is not their stamp's date."""
    folder = F.make_date("year", "month", "day").alias("folder_date")
    rows = (stage.where(F.col(STAMP).isNotNull())
            .groupBy("playlist_id", STAMP, folder)
            .agg(F.count(F.lit(1)).alias("rows")))
    return (rows.where(F.col("folder_date") != snapshot_date(STAMP))
            .withColumn("days_off", F.datediff(snapshot_date(STAMP), "folder_date").cast("int")))


def snapshot_day_labels(stage: DataFrame) -> DataFrame:
    """Each stage snapshot's label, date parts, partition date and folder check."""
    ts = F.col(STAMP)
    matches = ((F.col("year") == F.year(ts)) & (F.col("month") == F.month(ts))
               & (F.col("day") == F.dayofmonth(ts)))
    per = (stage.where(ts.isNotNull()).groupBy("playlist_id", STAMP)
           .agg(F.bool_and(F.coalesce(matches, F.lit(False))).alias("folder_matches")))
    return per.select("playlist_id", STAMP, day_label(STAMP).alias("dt"),
                      F.year(STAMP).alias("y"), F.month(STAMP).alias("m"),
                      F.dayofmonth(STAMP).alias("d"), snapshot_date(STAMP).alias("snapshot_date"),
                      "folder_matches")


def track_duration_minutes(history: DataFrame) -> DataFrame:
    """Each distinct (track id, duration) with the duration in rounded minutes."""
    return (history.select("track_id", "duration_ms").distinct()
            .withColumn("minutes", duration_minutes("duration_ms")))


def release_date_precision(history: DataFrame) -> DataFrame:
    """History rows, distinct tracks and year range per release-date precision."""
    prec = precision_of("release_date")
    year = F.when(prec.isin("day", "month", "year"),
                  F.substring("release_date", 1, 4).cast("int"))
    return (history.select(prec.alias("precision"), "track_id", year.alias("y"))
            .groupBy("precision").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct("track_id").alias("tracks"),
                F.min("y").alias("min_year"), F.max("y").alias("max_year")))


def namesake_tracks(history: DataFrame) -> DataFrame:
    """Track names shared by several track ids, with the sorted ids."""
    pairs = (history.where(F.col("track_name").isNotNull() & F.col("track_id").isNotNull())
             .select("track_name", "track_id").distinct())
    return (pairs.groupBy("track_name")
            .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("track_id")).alias("ids"))
            .where(F.col("n") >= 2))


def artist_name_variants(history: DataFrame, artists: DataFrame) -> DataFrame:
    """Artist ids seen under several spellings, with normalised-form agreement.

    Normalising runs only on distinct (id, spelling) pairs.
    """
    pairs = (history.where(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull())
             .select("artist_id", "artist_name").distinct())
    per_id = (pairs.withColumn("nf", normal_form("artist_name"))
              .groupBy("artist_id").agg(
                  F.count(F.lit(1)).alias("n"),
                  F.array_sort(F.collect_list("artist_name")).alias("names"),
                  F.count_distinct("nf").alias("normal_forms"))
              .where(F.col("n") >= 2))
    catalog = artists.select("artist_id", F.col("name").alias("catalog_name"))
    return (per_id.join(catalog, "artist_id", "left")
            .select("artist_id", "n", "names", "normal_forms", "catalog_name"))


def orphan_artist_ids(history: DataFrame, artists: DataFrame) -> DataFrame:
    """Credited artist ids missing from the catalog, with rows and spellings.

    History is reduced to (id, name) counts before the anti-join, so a very
    frequent id reaches it as one row per spelling.
    """
    per_name = (history.where(F.col("artist_id").isNotNull())
                .groupBy("artist_id", "artist_name").agg(F.count(F.lit(1)).alias("n")))
    orphans = per_name.join(artists.select("artist_id"), "artist_id", "left_anti")
    return (orphans.groupBy("artist_id").agg(
        F.sum("n").alias("rows"),
        F.array_sort(F.collect_list("artist_name")).alias("names")))


def stamp_text_round_trip(history: DataFrame) -> DataFrame:
    """Each distinct stamp, its text, the text parsed back, and both checks."""
    per = (history.groupBy(TS).agg(
        F.bool_and(F.col(STAMP).eqNullSafe(stamp_text(TS))).alias("stored_matches")))
    text = stamp_text(TS)
    return per.select(TS, text.alias("text"), text_to_stamp(text).alias("back"),
                      (text_to_stamp(text) == F.col(TS)).alias("lossless"), "stored_matches")
