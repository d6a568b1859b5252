"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir) and works on all that its predecessor kept; its
result is written as Parquet and read again as the next one's documents.  ``sf_dir`` holds
the tables, ``labels`` among them, which the two classifiers learn from.

Rows are judged one by one, not by their id: a row with a null or repeated doc_id is treated
like any other, and of rows that are equal throughout, near-duplicate removal keeps one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm import jobs, packing, quality, repeats, simhash, toxicity
from chartlake.session import run_dir
from chartlake.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
NO_ID = (1 << 63) - 1  # stands for a null id, so that any other comes first


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are predicted to be toxic."""
    model = jobs.toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score(docs, model, keep=COLUMNS[1:]).where("predicted = 0").select(*COLUMNS)


def of_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are predicted to be of low quality."""
    model = jobs.quality_model(docs, read_table(spark, sf_dir, "labels"))
    return quality.score(docs, model, keep=COLUMNS[1:]).where("predicted = 1").select(*COLUMNS)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    row = ["id", "content"]
    rows = docs.select(*COLUMNS, F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64(*COLUMNS[1:]).alias("content"))
    groups = simhash.near_duplicates(rows, words=3, max_bits=3, keep=("id", "content"))
    first = groups.groupBy("group").agg(F.min(F.struct(*row)).alias("first")).select("first.*")
    return rows.join(first, row, "left_semi").dropDuplicates(row).select(*COLUMNS)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes and more that occur more than once; a character cut in two goes too."""
    cut = repeats.without_repeats(docs, keep=COLUMNS[1:])
    left = F.col("kept").cast("string")
    whole = F.coalesce(F.try_validate_utf8(left), F.regexp_replace(F.make_valid_utf8(left), "\ufffd", ""))
    return (cut.withColumn("text", F.when(F.col("n_removed") > 0, whole).otherwise(F.col("text")))
            .withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars")))
            .select(*COLUMNS))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place what is left into training sequences."""
    return packing.pack(jobs.sequence_sizes(docs))


STAGES = [
    ("toxicity", without_toxic),
    ("quality", of_good_quality),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
