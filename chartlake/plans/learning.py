"""Learning jobs over history and the artist catalog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.operators import learning
from chartlake.sources import tables


def training_cutoff(history: DataFrame, share: float = 0.8) -> dt.date:
    """The date before which ``share`` of the snapshot days fall (one number)."""
    days = history.select(F.col("data_last_refreshed_ts6").cast("date").alias("d")).distinct()
    q = days.select(F.percentile_approx(F.datediff("d", F.lit(dt.date(1970, 1, 1))), share)
                    .alias("q")).first()["q"]
    return dt.date(1970, 1, 1) + dt.timedelta(days=int(q))


def chart_exit_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Exit probabilities for the latest fifth of snapshot days, learned from the rest."""
    history = tables.history_rows(spark, root)
    return learning.chart_exit_prediction(history, training_cutoff(history), tables.chart_positions(spark, root))


def artist_genre_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Genre group per artist: from the catalog, or suggested by collaborators."""
    return learning.genre_clusters(tables.artists(spark, root), tables.history_rows(spark, root))
