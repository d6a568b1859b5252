"""Document fingerprints that keep every shingle hash below a fixed fraction of the hash range.

Such sketches grow with their documents, merge by union, and estimate containment as
well as resemblance between documents of very unequal length.  A sketch is complete up to its
``reach``: the fraction, or the 16th smallest hash where that is higher, so that short texts
have something to compare too.  Two sketches are compared, and merged, up to the lower reach.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.session import run_dir

SHINGLE_WORDS = 5
FRACTION = 1 / 16
LEAST = 16
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
BLOCK_DOCUMENTS = 2000


def with_sketch(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: a struct of ``hashes`` (distinct, below ``reach``) and ``reach``.

    Shingles are five white-space separated words, or the whole text if it has fewer;
    a null or blank text has no hashes.
    """
    below = LOWEST + int(2**64 * FRACTION)
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    docs = docs.withColumn("_words", words)
    starts = F.sequence(F.lit(0), F.greatest(F.size("_words") - SHINGLE_WORDS, F.lit(0)))
    shingle = F.transform(starts, lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(SHINGLE_WORDS)]))
    docs = docs.withColumn("_all", F.when(F.size("_words") > 0, shingle).otherwise(F.array().cast("array<bigint>")))
    docs = docs.withColumn("_low", F.array_distinct(F.filter("_all", lambda h: h < below)))
    few = F.slice(F.sort_array(F.array_distinct("_all")), 1, LEAST)
    docs = docs.withColumn("_few", F.when(F.size("_low") < LEAST, few))
    reach = (F.when(F.col("_few").isNull(), below).when(F.size("_few") < LEAST, HIGHEST)
             .otherwise(F.greatest(F.array_max("_few") + 1, F.lit(below))))
    return docs.withColumn(name, F.struct(F.coalesce("_few", "_low").alias("hashes"), reach.alias("reach"))).drop(
        "_words", "_all", "_low", "_few")


def merged(a: str, b: str) -> Column:
    """The sketch of two texts' shingles together, complete up to the lower reach."""
    reach = F.least(f"{a}.reach", f"{b}.reach")
    hashes = F.filter(F.array_union(f"{a}.hashes", f"{b}.hashes"), lambda h: h < reach)
    return F.struct(hashes.alias("hashes"), reach.alias("reach"))


def printed(sketch: str) -> Column:
    """A sketch's hashes in ascending order as hex text."""
    return F.array_join(F.transform(F.sort_array(f"{sketch}.hashes"), F.hex), ",")


def likeness(a: str, b: str, of_smaller: bool = False) -> Column:
    """Estimated share of common shingles, 0 to 1: of all, or of the smaller text's.

    Two texts without words are alike; one without and one with words are not.
    """
    reach = F.least(f"{a}.reach", f"{b}.reach")
    one = F.filter(f"{a}.hashes", lambda h: h < reach)
    two = F.filter(f"{b}.hashes", lambda h: h < reach)
    common = F.size(F.array_intersect(one, two))
    total = F.least(F.size(one), F.size(two)) if of_smaller else F.size(one) + F.size(two) - common
    neither = (F.size(f"{a}.hashes") == 0) & (F.size(f"{b}.hashes") == 0)
    return F.when(neither, 1.0).when(total == 0, 0.0).otherwise(common / total)


def with_next(docs: DataFrame, values: list[str]) -> DataFrame:
    """Add ``next_<v>``: each value of the document that follows in descending ``doc_id``.

    The one after the last is the first.  Documents are cut into blocks of neighbouring
    ids, so a window sorts a bounded number of them; the highest document of each block is
    also placed below the next block, where it follows that block's lowest one.
    """
    span = docs.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n")).first()
    low, high = span["low"] or 0, span["high"] or 0
    width = max(1, math.ceil((high - low + 1) * BLOCK_DOCUMENTS / max(span["n"], 1)))
    block = F.floor((F.col("doc_id") - low) / width)
    tops = docs.where("doc_id is not null").groupBy(block.alias("_top")).agg(F.max("doc_id").alias("_id"))
    above = F.lead("_top").over(Window.orderBy("_top"))
    first = F.min("_top").over(Window.partitionBy())
    # Read back from files, its size is known when the join is planned: while it is small, texts stay in place.
    folder = run_dir(docs.sparkSession, "blocks")
    tops.select("_id", F.coalesce(above, first).alias("_lent")).write.parquet(folder)
    lent = docs.sparkSession.read.parquet(folder)
    placed = (docs.withColumn("_block", block).join(lent, docs.doc_id == F.col("_id"), "left")
              .withColumn("_in", F.explode(F.array(
                  F.struct(F.lit(True).alias("own"), F.col("_block").alias("block")),
                  F.struct(F.lit(False).alias("own"), F.col("_lent").alias("block")))))
              .where("_in.own or _in.block is not null"))
    order = Window.partitionBy("_in.block").orderBy("_in.own", "doc_id")
    has_id = F.col("doc_id").isNotNull()
    return (placed.select("*", *[F.when(has_id, F.lag(v).over(order)).alias(f"next_{v}") for v in values])
            .where("_in.own").drop("_block", "_id", "_lent", "_in"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited text whose second half comes from its neighbour.

    The last half of the code points (rounded down) is replaced by as many from the start of
    the next document in descending ``doc_id``.  Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, both fingerprints, the likeness of the own sketch to the edited text's
    and to the next document's, and the share of the smaller text's shingles that they have in
    common.  Null text is empty; a row without a doc_id has an empty neighbour.
    """
    rows = with_sketch(docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")),
                       "text", "sketch")
    rows = with_next(rows, ["text", "sketch"])
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half),
                      F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    rows = with_sketch(rows.withColumn("edited", edited), "edited", "edited_sketch")
    return rows.select(
        "doc_id", n.cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        printed("sketch").alias("fingerprint"), printed("edited_sketch").alias("edited_fingerprint"),
        likeness("sketch", "edited_sketch").alias("near_edited"),
        F.coalesce(likeness("sketch", "next_sketch"), F.lit(0.0)).alias("near_next"),
        likeness("sketch", "edited_sketch", of_smaller=True).alias("shared_with_edited"),
        F.coalesce(likeness("sketch", "next_sketch", of_smaller=True), F.lit(0.0)).alias("shared_with_next"))
