"""Learning jobs: chart-exit prediction and genre suggestion.

Chart exit: for every track in a playlist snapshot, predict whether it is
gone from that playlist's next snapshot.  Features are its popularity and
that one's change since the track's previous appearance, days and snapshots
since it entered the playlist, its popularity rank inside the snapshot, how
many artists it credits, and its chart position: as a share of the chart, and
how far it fell since the previous appearance.  A logistic regression (Spark ML,
distributed) is trained on earlier snapshots and scored on the later ones.

Genre suggestion: genres spread over the artist collaboration graph from
the artists tagged in the catalog.  Each artist's strongest genre becomes
its group; a tagged artist's group is always one of its own tags.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.operators.graph import _checkpointed, collaboration_pairs
from chartlake.operators.ordering import with_chart_position
from chartlake.schemas import HISTORY_KEY
from chartlake.session import shared_dir

TS = "data_last_refreshed_ts6"
FEATURES = ["popularity", "popularity_change", "days_on_chart", "appearances",
            "popularity_rank", "artists", "depth", "fall"]


def exit_examples(history: DataFrame, positions: DataFrame | None = None) -> DataFrame:
    """The rows of ``exit_features`` whose playlist has a next snapshot, and so a label."""
    return exit_features(history, positions).where(F.col("label").isNotNull())


def exit_features(history: DataFrame, positions: DataFrame | None = None) -> DataFrame:
    """One row per (playlist, snapshot, track); the label is null in a playlist's newest snapshot.

    ``positions`` has the chart position of each history row.  A track without one counts as
    standing in the middle of the chart, and as not having moved.
    """
    history = history.select(*HISTORY_KEY, "track_id", "artist_id", "popularity")
    if positions is None:
        placed = history.withColumns({"position": F.lit(None).cast("bigint"), "places": F.lit(0)})
    else:
        placed = with_chart_position(history, positions)
    # A row whose key has several positions counts as often.
    often = F.greatest("places", F.lit(1))
    known = F.when(F.col("popularity").isNotNull(), often)
    per_track = (placed.where(F.col("track_id").isNotNull())
                 .groupBy("playlist_id", TS, "track_id").agg(
                     F.coalesce(F.sum(F.col("popularity") * often).cast("double") / F.sum(known), F.lit(0.0)).alias("popularity"),
                     F.min("position").alias("position"),
                     F.size(F.collect_set("artist_id")).cast("double").alias("artists")))
    snaps = history.select("playlist_id", TS).distinct()
    nxt = snaps.withColumn("next_ts", F.lead(TS).over(Window.partitionBy("playlist_id").orderBy(TS)))
    track_w = Window.partitionBy("playlist_id", "track_id").orderBy(TS)
    snap_w = Window.partitionBy("playlist_id", TS).orderBy(F.col("popularity").desc())
    # What needs the whole snapshot comes first, while its tracks lie together; then each track's rows meet.
    return (per_track
            .withColumn("popularity_rank", F.percent_rank().over(snap_w))
            .withColumn("depth", F.coalesce(
                F.col("position") / F.max("position").over(Window.partitionBy("playlist_id", TS)), F.lit(0.5)))
            .join(nxt, ["playlist_id", TS])
            .withColumn("label", F.when(F.lead(TS).over(track_w) == F.col("next_ts"), 0.0)
                        .when(F.col("next_ts").isNotNull(), 1.0))
            .withColumn("popularity_change", F.coalesce(
                F.col("popularity") - F.lag("popularity").over(track_w), F.lit(0.0)))
            .withColumn("days_on_chart", F.datediff(
                F.col(TS).cast("date"), F.min(F.col(TS).cast("date")).over(track_w)).cast("double"))
            .withColumn("appearances", (F.row_number().over(track_w) - 1).cast("double"))
            .withColumn("fall", F.coalesce(
                (F.col("position") - F.lag("position").over(track_w)).cast("double"), F.lit(0.0)))
            .select("playlist_id", F.col(TS).alias("snapshot_ts"), "track_id", *FEATURES, "label"))


def chart_exit_prediction(history: DataFrame, cutoff: dt.date, positions: DataFrame | None = None) -> DataFrame:
    """Exit probability for snapshots on or after ``cutoff``, trained on those before.

    Every playlist's newest snapshot is scored too, whatever its date: its tracks' ``exited``
    is null, for the next snapshot is still to come.
    """
    shared_dir(history.sparkSession)
    examples = exit_features(history, positions).checkpoint()
    early = F.col("snapshot_ts").cast("date") < F.lit(cutoff)
    train = examples.where(early & F.col("label").isNotNull())
    test = examples.where(~early | F.col("label").isNull())
    # Exits are rare; weighting each class by the other's share keeps the
    # predicted flag from always saying "stays".
    share = train.agg(F.avg("label").alias("p")).first()["p"] or 0.5
    train = train.withColumn("weight", F.when(F.col("label") == 1.0, 1.0 - share).otherwise(share))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           maxIter=50, regParam=0.01),
    ]).fit(train)
    scored = model.transform(test)
    return scored.select(
        "playlist_id", "snapshot_ts", "track_id",
        vector_to_array("probability")[1].alias("exit_probability"),
        (F.col("prediction") == 1.0).alias("predicted_exit"),
        (F.col("label") == 1.0).alias("exited"))


def genre_seeds(artists: DataFrame) -> DataFrame:
    """(artist, genre, score) from the catalog, each artist's genres sharing 1."""
    g = artists.select("artist_id", F.explode("genres").alias("genre")).where(
        F.col("genre").isNotNull()).distinct()
    n = g.groupBy("artist_id").agg(F.count(F.lit(1)).alias("n"))
    return g.join(n, "artist_id").select("artist_id", "genre", (1.0 / F.col("n")).alias("score"))


def _shares(masses: DataFrame) -> DataFrame:
    """Scale each artist's genre masses so that they sum to 1."""
    total = masses.groupBy("artist_id").agg(F.sum("mass").alias("total"))
    return masses.join(total, "artist_id").select(
        "artist_id", "genre", (F.col("mass") / F.col("total")).alias("score"))


def _offered(edges: DataFrame, scores: DataFrame) -> DataFrame:
    """Genre mass that scored artists lend to their collaborators, by common tracks."""
    return (edges.join(scores.withColumnRenamed("artist_id", "src"), "src")
            .groupBy(F.col("dst").alias("artist_id"), "genre")
            .agg(F.sum(F.col("w") * F.col("score")).alias("mass")))


def propagate_genres(seeds: DataFrame, pairs: DataFrame) -> DataFrame:
    """Genre scores of tagged artists and of everyone linked to them by collaborations.

    Among a tagged artist's own tags, those its tagged collaborators share weigh more.
    Then scores spread outwards: each step gives a mix of its scored neighbours to every
    artist next to the last ones reached, until a step reaches nobody new.
    """
    weight = F.col("tracks").cast("double").alias("w")
    edges = _checkpointed(
        pairs.select(F.col("artist_a").alias("src"), F.col("artist_b").alias("dst"), weight)
        .unionByName(pairs.select(F.col("artist_b").alias("src"), F.col("artist_a").alias("dst"), weight)))
    backing = _shares(_offered(edges, seeds)).withColumnRenamed("score", "backing")
    latest = _checkpointed(_shares(seeds.join(backing, ["artist_id", "genre"], "left").select(
        "artist_id", "genre", (F.col("score") + F.coalesce("backing", F.lit(0.0))).alias("mass"))))
    scores, before = latest, latest.limit(0)
    while not latest.isEmpty():
        # Neighbours of the latest artists are new, or among the latest, or were reached just before them.
        seen = latest.select("artist_id").unionByName(before.select("artist_id"))
        reached = _shares(_offered(edges, latest).join(seen, "artist_id", "left_anti"))
        before, latest = latest, _checkpointed(reached)
        scores = scores.unionByName(latest)
    return scores


def genre_clusters(artists: DataFrame, history: DataFrame) -> DataFrame:
    """Each artist's genre group: one of its catalog genres, or one suggested by neighbours."""
    seeds = genre_seeds(artists)
    scores = propagate_genres(seeds, collaboration_pairs(history))
    best = Window.partitionBy("artist_id").orderBy(F.col("score").desc(), F.col("genre"))
    top = (scores.withColumn("_r", F.row_number().over(best)).where("_r = 1")
           .select("artist_id", "genre", "score"))
    seeded = seeds.select("artist_id", F.lit("catalog").alias("source")).distinct()
    known = (history.where(F.col("artist_id").isNotNull()).select("artist_id")
             .unionByName(artists.select("artist_id")).distinct())
    return (known.join(top, "artist_id", "left").join(seeded, "artist_id", "left")
            .select("artist_id", F.col("genre").alias("genre_group"), "score",
                    F.when(F.col("source").isNotNull(), "catalog")
                    .when(F.col("genre").isNotNull(), "neighbours").alias("source")))
