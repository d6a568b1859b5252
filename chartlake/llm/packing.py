"""Packing documents into training sequences of several permitted lengths.

Best fit over bins of variable capacity: pieces are placed longest first into the open
bin that they fill best.  If none fits, a bin is opened, and its length is chosen by what is
left to pack: for each permitted length the pieces still to come are tried as its filling, and
the length with the least cost per token is opened.  At the end every bin shrinks to the
shortest permitted length that holds its contents.

Documents are spread over shards of a fixed number of pieces, each packed by one task;
a shard has tens of thousands of pieces, so packing them apart costs next to nothing.
"""

from __future__ import annotations

import bisect
import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTHS = (512, 1024, 2048, 4096, 8192)
SHARD_PIECES = 50_000


def sequence_cost(length: int) -> float:
    """Relative training cost of one sequence: linear work, attention's square term, a fixed overhead."""
    return length * (1 + length / 65_536) + 16


def shrunk(used: int, lengths: tuple[int, ...]) -> int:
    """The shortest permitted length that holds ``used`` tokens."""
    return lengths[bisect.bisect_left(lengths, used)]


def opened(falling: list[int], item: int, lengths: tuple[int, ...]) -> int:
    """The length with the least cost per token for a bin that starts with ``item``.

    ``falling`` has the negated sizes of all pieces, longest first, so that it ascends.
    """
    best = (math.inf, 0)
    for length in lengths[bisect.bisect_left(lengths, -falling[item]):]:
        used, at = -falling[item], item + 1
        while used < length and (at := bisect.bisect_left(falling, used - length, at)) < len(falling):
            used -= falling[at]
            at += 1
        best = min(best, (sequence_cost(shrunk(used, lengths)) / used, length))
    return best[1]


def packed(sizes: list[int], lengths: tuple[int, ...]) -> list[tuple[int, list[int]]]:
    """Final length and positions in ``sizes`` (sorted longest first) of each bin."""
    falling = [-size for size in sizes]
    bins: list[list[int]] = []
    room: dict[int, list[int]] = {}  # free space -> bins
    free: list[int] = []  # the keys of room, sorted
    for item, size in enumerate(sizes):
        at = bisect.bisect_left(free, size)
        if at < len(free):
            space = free[at]
            chosen = room[space].pop()
            if not room[space]:
                del room[space], free[at]
        else:
            space, chosen = opened(falling, item, lengths), len(bins)
            bins.append([])
        bins[chosen].append(item)
        left = space - size
        if left:
            if left not in room:
                bisect.insort(free, left)
            room.setdefault(left, []).append(chosen)
    return [(shrunk(sum(sizes[i] for i in held), lengths), held) for held in bins]


def pack(docs: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Place every document of ``docs`` (``doc_id``, ``n_tokens``) into a sequence.

    Returns a row per piece: ``doc_id``, ``piece`` from 0, ``start`` (its first token in the
    document), ``n_tokens``, ``bin_id``, ``bin_length`` and ``bin_offset``.  A document longer
    than the longest permitted length is cut into full sequences and a rest; one without
    tokens (null counts as none) keeps a row of 0 tokens with a null bin.  Repeated rows are
    packed repeatedly; bins never mix shards, and equal input gives equal bins.
    """
    lengths = tuple(sorted(lengths))
    longest = lengths[-1]
    last = F.greatest(F.ceil(F.col("total") / longest), F.lit(1)) - 1
    pieces = (docs.select(F.col("doc_id").cast("bigint"),
                          F.greatest("n_tokens", F.lit(0)).cast("bigint").alias("total"))
              .select("doc_id", "total", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("piece"))
              .select("doc_id", "piece", (F.col("piece") * longest).alias("start"),
                      F.least(F.col("total") - F.col("piece") * longest, F.lit(longest)).alias("n_tokens")))
    shards = max(1, math.ceil(pieces.count() / SHARD_PIECES))

    def place(key: tuple, held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values(["n_tokens", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        held["bin_id"] = pd.array([None] * len(held), "Int64")
        held["bin_length"], held["bin_offset"] = held["bin_id"], held["bin_id"]
        sizes = [s for s in held["n_tokens"].tolist() if s]
        number, length, offset = [0] * len(sizes), [0] * len(sizes), [0] * len(sizes)
        for at, (bin_length, items) in enumerate(packed(sizes, lengths) if sizes else []):
            used = 0
            for i in items:
                number[i], length[i], offset[i] = key[0] + at * shards, bin_length, used
                used += sizes[i]
        for name, values in (("bin_id", number), ("bin_length", length), ("bin_offset", offset)):
            held[name] = pd.array(values + [None] * (len(held) - len(sizes)), "Int64")
        return held.drop(columns="shard")

    return (pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
            .groupBy("shard").applyInPandas(place, "doc_id bigint, piece bigint, start bigint, n_tokens bigint, "
                                                   "bin_id bigint, bin_length bigint, bin_offset bigint"))
