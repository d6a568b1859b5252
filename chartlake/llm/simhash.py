"""Near-duplicate documents by SimHash fingerprints and deletion-variant signatures.

A fingerprint summarises a text's word shingles in 64 bits; texts are linked when
their fingerprints differ in at most ``max_bits`` bits.  To find the links without
comparing everything, the 64 bits are cut into so few segments that for any link
one segment differs in at most one bit.  Every segment is indexed once for each of
its bits with that bit deleted, so two such segments meet under an equal key, where
the whole distance is verified.

Equal fingerprints are merged first, so a text copied a million times costs one row.
In a key's group, a breadth-first walk over the fingerprints not yet reached gives a
spanning forest of the links: every link's ends stay connected, and a large group of
near copies yields about one row a member instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.arrays import fields_of
from chartlake.llm.components import connected
from chartlake.session import shared_dir

SEED = 42


def shingle_hashes(text: bytes, words: int) -> list[int]:
    """XXH64 of each run of ``words`` lower-cased words; of the whole text if it has fewer."""
    found = text.lower().split()
    if len(found) < words:
        return [xxhash.xxh64_intdigest(b" ".join(found), SEED)] if found else []
    digest = xxhash.xxh64_intdigest
    return [digest(run, SEED) for run in map(b" ".join, zip(*(found[i:] for i in range(words))))]


def fingerprint(hashes: list[int]) -> int:
    """The bits set in more than half of the hashes; 0 for none."""
    if not hashes:
        return 0
    rows = np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8)
    votes = np.zeros(64, np.int64)
    for k in range(0, len(rows), 1 << 16):
        votes += np.unpackbits(rows[k:k + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``fp`` (the fingerprint's 64 bits as a bigint) and ``keep`` of every row; null text is empty."""
    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            made = [fingerprint(shingle_hashes(text or b"", words))
                    for text in frame.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [frame.column(0), pa.array(np.array(made, np.uint64).view(np.int64)), *frame.columns[2:]], ["doc_id", "fp", *keep])

    return docs.select(F.col("doc_id").cast("bigint"), "text", *keep).mapInArrow(
        batches, "doc_id bigint, fp bigint" + fields_of(docs.select(*keep)))


def spanning_links(members: np.ndarray, max_bits: int) -> list[tuple[int, np.ndarray]]:
    """Links (one end, its other ends) that connect all members within reach of each other."""
    links, left = [], members
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            if near.any():
                links.append((at, left[near]))
                queue.extend(left[near])
                left = left[~near]
    return links


def _linked(keys: np.ndarray, fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal keys."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    two = starts[sizes == 2]
    two = two[np.bitwise_count(fps[two] ^ fps[two + 1]) <= max_bits]
    a, b = [fps[two]], [fps[two + 1]]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        for at, others in spanning_links(fps[start:start + size], max_bits):
            a.append(np.full(len(others), at))
            b.append(others)
    return np.concatenate(a), np.concatenate(b)


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``fp``, enough to connect every linked pair."""
    segments = max_bits // 2 + 1
    cuts = [64 * i // segments for i in range(segments + 1)]
    variants = [F.struct(F.lit(64 * i + bit).alias("place"),
                         F.col("fp").bitwiseAND(_signed(((1 << hi) - (1 << lo)) & ~(1 << bit))).alias("kept"))
                for i, (lo, hi) in enumerate(zip(cuts, cuts[1:])) for bit in range(lo, hi)]
    keyed = (distinct.select("fp", F.explode(F.array(*variants)).alias("v"))
             .select(F.xxhash64("v.place", "v.kept").alias("key"), "fp"))

    def link(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            a, b = _linked(np.concatenate([k for k, _ in held]), np.concatenate([f for _, f in held]), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for frame in frames:
            keys = frame.column(0).to_numpy(zero_copy_only=False)
            fps = frame.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            if not len(keys):
                continue
            cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            if cut or (held and held[-1][0][-1] != keys[0]):
                held.append((keys[:cut], fps[:cut]))
                yield flush()
                held = []
            held.append((keys[cut:], fps[cut:]))
        if held:
            yield flush()

    return (keyed.repartition("key").sortWithinPartitions("key", "fp")
            .mapInArrow(link, "a bigint, b bigint").distinct())


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``.

    ``component_id`` is the smallest doc_id reachable over links, the row's own
    included.  Null and blank texts have fingerprint zero and are linked like any
    other; repeated rows come out repeated; a null doc_id keeps its row and never
    names a group unless the group has no other id.  ``keep`` names columns to hand on, with
    ``group``, a number that tells groups apart even where ids are null or repeated; further
    columns are ignored.
    """
    shared_dir(docs.sparkSession)
    made = fingerprints(docs, words, keep).checkpoint()
    distinct = made.groupBy("fp").agg(F.min("doc_id").alias("first"))
    labels = connected(fingerprint_links(distinct, max_bits)).select(F.col("id").alias("fp"), "label")
    placed = distinct.join(labels, "fp", "left").withColumn("label", F.coalesce("label", "fp"))
    lowest = placed.groupBy("label").agg(F.min("first").alias("component_id"))
    groups = placed.join(lowest, "label").select("fp", "component_id", F.col("label").alias("group"))
    # One row per fingerprint on this side: adaptive execution can split a hot one on the other.
    return made.join(groups, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id",
        *(("group", *keep) if keep else ()))
