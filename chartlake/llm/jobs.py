"""Runnable jobs over the tables under a root folder, one per operator."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm import (
    bpe, filter_audit, packing, quality, ranked_search, repeats, simhash, sketch, suffix_tree, topk, toxicity, warc, whole_tokens,
)
from chartlake.llm.labelled import labelled_sample, remainder
from chartlake.session import run_dir
from chartlake.sources.tables import read_table


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page as WARC, read the archives back and list their records."""
    folder = run_dir(spark, "warc")
    warc.write_archives(read_table(spark, root, "pages"), folder)
    return warc.read_archives(spark, folder)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), words=3, max_bits=3)


def tokenizer_definition(tokenizer: str | None = None) -> str:
    """Content of a tokenizer file; by default byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    return Path(tokenizer or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text(encoding="utf-8")


def sequence_sizes(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens``: its model tokens plus one end mark; null text is empty.

    They are stored, as packing reads them twice and encoding is the dear part.
    """
    folder = run_dir(docs.sparkSession, "sizes")
    counts = bpe.token_counts(docs, tokenizer_definition(tokenizer))
    counts.withColumn("n_tokens", F.col("n_tokens") + 1).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document placed into training sequences of the permitted lengths."""
    return packing.pack(sequence_sizes(read_table(spark, root, "documents")))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches, among all vectors, of every vector whose id is divisible by 50."""
    vectors = topk.whole_vectors(read_table(spark, root, "embeddings"), "vec_id", "embedding")
    return topk.top_k(vectors, F.col("id") % 50 == 0, k=5)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are."""
    return sketch.edited_fingerprints(read_table(spark, root, "documents"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learned from the labelled documents outside the held-out fold."""
    sample = labelled_sample(docs, labels, "toxic", remainder(4) != 2)
    return toxicity.fit(sample["text"].tolist(), sample["label"].to_numpy())


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with its worst sentence."""
    docs = read_table(spark, root, "documents")
    model = toxicity_model(docs, read_table(spark, root, "labels"))
    return toxicity.score(docs, model).withColumn("held_out", remainder(4) == 2).select(
        "doc_id", "held_out", "score", "predicted", "worst_sentence", "worst_score")


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Learned from the labelled documents outside the held-out fold."""
    sample = labelled_sample(docs, labels, "quality", remainder(5) != 0)
    lengths = sample["n_chars"].fillna(sample["text"].str.len()).to_numpy("int64")
    return quality.fit(sample["text"].tolist(), lengths, sample["label"].to_numpy())


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document."""
    docs = read_table(spark, root, "documents")
    model = quality_model(docs, read_table(spark, root, "labels"))
    return quality.score(docs, model).withColumn("held_out", remainder(5) == 0).select(
        "doc_id", "held_out", "score", "predicted")


def encoded_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again.

    ``tokenizer`` is a tokenizer file, as for ``tokenizer_definition``.
    """
    return bpe.encoded(read_table(spark, root, "documents"), tokenizer_definition(tokenizer))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere too."""
    cut = repeats.without_repeats(read_table(spark, root, "documents"), length=200)
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model learned from four fifths of them."""
    return suffix_tree.score(read_table(spark, root, "documents"), remainder(5) == 1)


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), k=10)


def document_token_counts(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Model tokens of every document, and whether they exceed a context of 512.

    ``tokenizer`` is a tokenizer file, as for ``tokenizer_definition``.
    """
    return whole_tokens.count_tokens(read_table(spark, root, "documents"), tokenizer_definition(tokenizer), limit=512)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from each source, in every order that they could run in."""
    return filter_audit.audit(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
