"""History published for dashboards as a star schema with lasting keys.

``credits`` holds one row per history row and points to ``snapshots``, ``artists`` and ``tracks``;
tracks point to ``albums``.  Publishing again numbers only values that no earlier run published and
adds only credits of new history rows, so keys never change.  The credits come last: a run that was
cut off is completed by the next.  One writer at a time; after corrections to history, which change
rows that are published already, publish to a new folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartlake.functions.time import snapshot_date
from chartlake.operators.merge import new_rows
from chartlake.operators.ordering import with_global_position
from chartlake.schemas import HISTORY, HISTORY_COLUMNS, HISTORY_PARTITION
from chartlake.session import shared_dir
from chartlake.sources.files import path_exists

# The columns that make up a row of each table besides its own key.
VALUES = {
    "snapshots": ["playlist_id", "data_last_refreshed_ts6", "data_last_refreshed", "followers", "year", "month", "day"],
    "artists": ["artist_id", "artist_name"],
    "albums": ["album_type", "album_name", "release_date", "total_tracks"],
    "tracks": ["track_id", "track_name", "disc_number", "duration_ms", "track_number", "album_key"],
    "credits": ["unique_no", "added_at", "popularity", "snapshot_key", "artist_key", "track_key"],
}
REFERENCES = [("tracks", "albums"), ("credits", "snapshots"), ("credits", "artists"), ("credits", "tracks")]


def key_of(table: str) -> str:
    """``snapshots`` are found by ``snapshot_key``, and so on."""
    return f"{table[:-1]}_key"


def read_star(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One of the published tables; empty if it was not published yet."""
    key = HISTORY_PARTITION if table == "credits" else key_of(table)
    types = {f.name: f.dataType for f in HISTORY.fields} | {HISTORY_PARTITION: T.DateType()}
    schema = T.StructType([T.StructField(c, types.get(c, T.LongType())) for c in (*VALUES[table], key)])
    path = f"{root.rstrip('/')}/{table}"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def same_values(rows: DataFrame, known: DataFrame, columns: list[str]) -> Column:
    """All ``columns`` are equal, nulls included."""
    return reduce(Column.__and__, [rows[c].eqNullSafe(known[f"known_{c}"]) for c in columns])


def with_keys(spark: SparkSession, rows: DataFrame, root: str, table: str) -> DataFrame:
    """Publish the values that ``table`` lacks, and replace the values in ``rows`` by its key."""
    columns, key = VALUES[table], key_of(table)

    def known() -> DataFrame:
        return read_star(spark, root, table).select(*[F.col(c).alias(f"known_{c}") for c in columns], key)

    distinct, published = rows.select(*columns).distinct(), known()
    fresh = distinct.join(published, same_values(distinct, published, columns), "left_anti")
    last = published.agg(F.max(key)).first()[0] or 0
    (with_global_position(fresh, [F.col(c) for c in columns], key).withColumn(key, F.col(key) + last)
     .write.mode("append").parquet(f"{root.rstrip('/')}/{table}"))
    published = known()
    return rows.join(published, same_values(rows, published, columns), "left").drop(
        *columns, *[f"known_{c}" for c in columns])


def unpublished(spark: SparkSession, history: DataFrame, root: str) -> DataFrame:
    """History rows without a credit; only dates whose number of rows differs are compared by key."""
    credits = read_star(spark, root, "credits")
    rows = history.select(*HISTORY_COLUMNS).withColumn(HISTORY_PARTITION, snapshot_date("data_last_refreshed_ts6"))
    published = credits.groupBy(HISTORY_PARTITION).agg(F.count("*").alias("published"))
    dates = [r[0] for r in rows.groupBy(HISTORY_PARTITION).agg(F.count("*").alias("rows"))
             .join(published, HISTORY_PARTITION, "left").where("published is null or published <> rows").collect()]
    of_dates = F.col(HISTORY_PARTITION).isin(dates)
    return new_rows(rows.where(of_dates), credits.where(of_dates).join(read_star(spark, root, "snapshots"), "snapshot_key"))


def check_references(spark: SparkSession, root: str) -> None:
    """Raise an error unless every key that a table uses exists in the table that it points to."""
    for table, target in REFERENCES:
        key = key_of(target)
        used = read_star(spark, root, table).select(key).distinct()
        if not used.join(read_star(spark, root, target), key, "left_anti").isEmpty():
            raise RuntimeError(f"{table} under {root} use a {key} that {target} lack")


def publish(spark: SparkSession, history: DataFrame, root: str) -> DataFrame:
    """Bring the five tables under ``root`` up to date; return ``table_name`` and ``rows`` of each."""
    shared_dir(spark)
    rows = unpublished(spark, history, root).checkpoint()
    for table in ("albums", "tracks", "artists"):
        rows = with_keys(spark, rows, root, table)
    rows = rows.withColumn(HISTORY_PARTITION, snapshot_date("data_last_refreshed_ts6"))
    rows = with_keys(spark, rows, root, "snapshots")
    (rows.select(*VALUES["credits"], HISTORY_PARTITION).hint("rebalance", HISTORY_PARTITION)
     .write.mode("append").partitionBy(HISTORY_PARTITION).parquet(f"{root.rstrip('/')}/credits"))
    check_references(spark, root)
    return reduce(DataFrame.unionByName, [
        read_star(spark, root, table).agg(F.count("*").alias("rows")).select(F.lit(table).alias("table_name"), "rows")
        for table in VALUES])


def published_history(spark: SparkSession, root: str) -> DataFrame:
    """The history rows again, from the five tables joined by their keys."""
    rows = read_star(spark, root, "credits").drop(HISTORY_PARTITION)
    for table in ("snapshots", "artists", "tracks", "albums"):
        rows = rows.join(read_star(spark, root, table), key_of(table))
    return rows.select(*HISTORY_COLUMNS)
