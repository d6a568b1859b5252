"""Learning jobs: labels against SQL, and held-out quality against baselines."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from chartlake.operators import learning
from chartlake.plans import learning as jobs
from chartlake.sources import tables

EXIT_LABELS_SQL = """
WITH t AS (SELECT DISTINCT playlist_id, data_last_refreshed_ts6 AS ts, track_id FROM history_rows
           WHERE track_id IS NOT NULL),
s AS (SELECT playlist_id, ts, lead(ts) OVER (PARTITION BY playlist_id ORDER BY ts) AS nxt
      FROM (SELECT DISTINCT playlist_id, data_last_refreshed_ts6 AS ts FROM history_rows))
SELECT t.playlist_id, t.ts, t.track_id,
       NOT EXISTS (SELECT 1 FROM t u WHERE u.playlist_id = t.playlist_id AND u.ts = s.nxt
                   AND u.track_id = t.track_id) AS exited
FROM t JOIN s USING (playlist_id, ts) WHERE s.nxt IS NOT NULL
"""


def test_exit_labels_match_sql(spark, sf_dir, duck):
    got = {(r.playlist_id, r.snapshot_ts, r.track_id): r.label == 1.0
           for r in learning.exit_examples(tables.history_rows(spark, sf_dir)).collect()}
    want = {(a, b, c): d for a, b, c, d in duck.sql(EXIT_LABELS_SQL).fetchall()}
    assert got == want


def test_exit_model_beats_chance_on_later_days(spark, sf_dir):
    scored = jobs.chart_exit_prediction(spark, sf_dir)
    auc = BinaryClassificationEvaluator(rawPredictionCol="exit_probability", labelCol="y").evaluate(
        scored.where(F.col("exited").isNotNull()).withColumn("y", F.col("exited").cast("double")))
    assert auc > 0.6


def test_genre_suggestions_beat_majority_on_held_out_artists(spark, sf_dir):
    artists = tables.artists(spark, sf_dir)
    history = tables.history_rows(spark, sf_dir)
    held = F.abs(F.xxhash64("artist_id")) % 3 == 0
    hidden = artists.withColumn("genres", F.when(held, F.array().cast("array<string>"))
                                .otherwise(F.col("genres")))
    got = learning.genre_clusters(hidden, history).where(F.col("source") == "neighbours")
    truth = artists.where(held & (F.size("genres") > 0)).select("artist_id", "genres")
    scored = got.join(truth, "artist_id").select(
        F.array_contains("genres", F.col("genre_group")).alias("hit"))
    rows = scored.collect()
    assert rows, "no held-out artist reached by propagation"
    accuracy = sum(r.hit for r in rows) / len(rows)
    majority = (artists.where(~held).select(F.explode("genres").alias("g")).groupBy("g").count()
                .orderBy(F.desc("count"), "g").first()["g"])
    baseline = truth.where(F.array_contains("genres", majority)).count() / truth.count()
    assert accuracy >= baseline


def test_newest_snapshots_are_scored(spark, small_dir):
    newest = tables.history_rows(spark, small_dir).where("track_id is not null").groupBy("playlist_id").agg(
        F.max("data_last_refreshed_ts6").alias("snapshot_ts"))
    coming = jobs.chart_exit_prediction(spark, small_dir).where("exited is null")
    assert not coming.isEmpty()
    assert coming.join(newest, ["playlist_id", "snapshot_ts"], "left_anti").isEmpty()


def test_collaborators_choose_among_tags_and_reach_far(spark):
    # Made-up artists: x is tagged folk and jazz and plays with jazz artists; c0 to c7 form an untagged chain from x.
    seeds = learning.genre_seeds(spark.createDataFrame(
        [("x", ["folk", "jazz"]), ("y", ["jazz"]), ("z", ["rock"])], "artist_id string, genres array<string>"))
    chain = [("x", "c0", 1)] + [(f"c{i}", f"c{i + 1}", 1) for i in range(7)]
    pairs = spark.createDataFrame([("x", "y", 3), *chain], "artist_a string, artist_b string, tracks long")
    best = {}
    for r in learning.propagate_genres(seeds, pairs).orderBy("score").collect():
        best[r.artist_id] = r.genre
    assert best == {"x": "jazz", "y": "jazz", "z": "rock", **{f"c{i}": "jazz" for i in range(8)}}
