"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_DOCUMENTS = 8000
SAMPLE_CHARACTERS = 14_000_000


def remainder(n: int) -> Column:
    """crc32 of the decimal ``doc_id``, modulo ``n``: a fold that never changes."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column,
                    documents: int = SAMPLE_DOCUMENTS, characters: int = SAMPLE_CHARACTERS) -> pd.DataFrame:
    """``text``, ``n_chars`` and ``label`` of labelled documents where ``learn_from`` holds.

    They are picked by a hash of the id, at most ``documents`` of them and of ``characters``
    together: both bound what the driver receives.  Texts of every length are among them, but
    for single ones that would take a twentieth of it.  Only fitting uses this sample; every
    document is scored.  Of a repeated row or id, each copy is taken.
    """
    order = Window.orderBy(F.xxhash64("doc_id"), "doc_id")
    marked = (labels.where(learn_from & F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents))
    sizes = (docs.select("doc_id", F.length("text").alias("size")).where(F.col("size") <= characters // 20)
             .join(F.broadcast(marked), "doc_id"))
    chosen = (sizes.groupBy("doc_id", "label").agg(F.sum("size").alias("size"))
              .withColumn("so_far", F.sum("size").over(order)).where(F.col("so_far") <= characters).select("doc_id", "label"))
    return (docs.where(F.length("text") <= characters // 20).join(F.broadcast(chosen), "doc_id")
            .select("text", "n_chars", "label").toPandas())
