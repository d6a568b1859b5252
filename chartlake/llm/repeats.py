"""Passages that occur more than once in a corpus, found with sparse suffix arrays.

Every byte is removed that lies in a string of ``length`` bytes which also starts anywhere
else, in the same document or another.  Sorting all suffixes of a corpus would show these
strings side by side, but costs many times its size.  Two facts cut the work:

* Each window of ``length`` bytes has an anchor, its 32-byte run with the least hash.  Equal
  windows have equal anchors at equal places, so windows whose anchor occurs once are unique.
  Neighbouring windows share anchors: a text has about one for every 90 bytes.
* Windows around one anchor form a context.  A context that occurs twice, byte for byte, is
  repeated as a whole, and only its hash is needed to see that.

What is left are the edges of repeated passages, where contexts share an anchor but differ.
Their suffixes are sorted deep-shallow: by their first bytes with a multikey sort, and groups
that still agree by blind tries, which look only at the places where strings part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.arrays import fields_of, mixed, powers
from chartlake.session import shared_dir

LENGTH = 200
GRAM = 32
SHALLOW_WORDS = 3  # words of eight bytes that the multikey sort looks at
SORTED_BYTES = 1 << 20  # context bytes sorted at a time
_BASE = int(powers(2)[1])


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_BASE, n, 1 << 64))


def run_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` bytes, put together from runs of powers of two."""
    n = len(data) - size + 1
    total, done, width = np.zeros(n, np.uint64), 0, 1
    have = data.astype(np.uint64) + np.uint64(1)
    while True:
        if size & width:
            total = total * _power(width) + have[done:done + n]
            done += width
        if done == size:
            return mixed(total)
        have = have[:-width] * _power(width) + have[width:]
        width *= 2


def sliding(least, values: np.ndarray, width: int) -> np.ndarray:
    """np.minimum or np.maximum over every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = least(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return least(values[:len(values) - rest], values[rest:]) if rest else values


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of a text of at least ``length`` bytes, in order.

    First the hash at every place that anchors a window; then, for every run of windows with one
    anchor hash, that hash, its first and last window, and whether it may occur again within them,
    as in text that repeats itself.
    """
    width = length - GRAM + 1
    grams = run_hashes(np.frombuffer(text, np.uint8), GRAM)
    low = sliding(np.minimum, grams, width)
    first = np.flatnonzero(np.r_[True, low[1:] != low[:-1]])
    last = np.r_[first[1:], len(low)] - 1
    edge = np.zeros(width - 1, np.uint64)
    places = np.flatnonzero(grams == sliding(np.maximum, np.r_[edge, low, edge], width))
    found = grams[places]
    same = np.cumsum(np.r_[0, found[1:] == found[:-1]])
    inside = np.searchsorted(places, last + width, "left") - 1
    again = same[inside] > same[np.searchsorted(places, first)]
    return found, low[first], first, last, again


def shallow_groups(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that agree with another in their first words: their order and group numbers."""
    words = data.astype(np.uint64)
    for width in (1, 2, 4):
        words = (words[:-width] << np.uint64(8 * width)) | words[width:]
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(0, 8 * SHALLOW_WORDS, 8):
        order, group = _parted(order, group, words[starts[order] + depth])
    return order, group


def _parted(order: np.ndarray, group: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split groups by a key and drop those of one member."""
    at = np.lexsort((key, group)) if group.any() else np.argsort(key, kind="stable")
    order, group, key = order[at], group[at], key[at]
    new = np.r_[True, (group[1:] != group[:-1]) | (key[1:] != key[:-1])][:len(order)]
    number = np.cumsum(new) - 1
    kept = np.bincount(number)[number] > 1 if len(number) else new
    return order[kept], number[kept]


def repeated_starts(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings of ``length`` bytes at ``starts`` occur more than once among them."""
    repeated = np.zeros(len(starts), dtype=bool)
    order, group = shallow_groups(data, starts)
    if not len(order):
        return repeated
    spans = [1 << k for k in range(length.bit_length() - 1, -1, -1)]
    runs = {span: run_hashes(data, span) for span in spans}
    while len(order):
        # One path of each group's blind trie: all members against the first, by where they part from it.
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        sizes = np.diff(np.r_[first, len(order)])
        lead = np.repeat(starts[order[first]], sizes)
        own = starts[order]
        common = np.zeros(len(order), np.int64)
        for span in spans:
            fits = common + span <= length
            at = np.where(fits, common, 0)
            common += span * (fits & (runs[span][own + at] == runs[span][lead + at]))
        same = common == length
        repeated[order[same & (np.repeat(np.add.reduceat(same.astype(np.int64), first), sizes) > 1)]] = True
        # Those that part elsewhere form the branches: one for each place and next byte.
        rest = ~same
        branch = common[rest] * 256 + data[own[rest] + common[rest]]
        order, group = _parted(order[rest], group[rest] + 1, branch)
    return repeated


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), "text")


def _contexts(docs: DataFrame, length: int, hashed: bool) -> DataFrame:
    """The anchor at every place; or, if ``hashed``, every run of windows with one and its context's hash."""
    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            made: list[list[np.ndarray]] = []
            size = 0
            for key, text in zip(frame.column(0).to_numpy(), frame.column(1).cast(pa.binary())):
                text = text.as_py() or b""
                if len(text) < length:
                    continue
                found, gram, first, last, again = anchors(text, length)
                row = [(gram if hashed else found).view(np.int64)]
                if hashed:
                    context = [hashlib.blake2b(text[a:b], digest_size=8).digest()
                               for a, b in zip(first.tolist(), (last + length).tolist())]
                    row += [np.frombuffer(b"".join(context), np.int64), np.full(len(gram), key),
                            first.astype(np.int32), last.astype(np.int32), again]
                made.append(row)
                size += len(row[0])
                if size > 100_000:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*made)], names)
                    made, size = [], 0
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*made)], names)

    schema = "gram bigint" + ", context bigint, key bigint, first int, last int, inner boolean" * hashed
    names = [part.split()[0] for part in schema.split(", ")]
    return _keyed(docs).mapInArrow(batches, schema)


def _cut_contexts(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the contexts asked for in each text."""
    for frame in frames:
        for row in frame.to_pylist():
            text = row["text"].encode()
            out = {"gram": [], "key": [], "first": [], "windows": [], "open": [], "bytes": []}
            for want in row["wanted"]:
                out["gram"].append(want["gram"])
                out["key"].append(row["key"])
                out["first"].append(want["first"])
                out["windows"].append(want["last"] - want["first"] + 1)
                out["open"].append(want["open"])
                out["bytes"].append(text[want["first"]:want["last"] + want["length"]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(out["gram"], pa.int64()), pa.array(out["key"], pa.int64()), pa.array(out["first"], pa.int32()),
                 pa.array(out["windows"], pa.int32()), pa.array(out["open"], pa.bool_()),
                 pa.array(out["bytes"], pa.binary())], list(out))


def _sorted_contexts(length: int):
    """Sort the suffixes of contexts that share an anchor; return the repeated windows of open ones."""
    def spans(held: list[dict]) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(r["bytes"] for r in held), np.uint8)
        windows = np.array([r["windows"] for r in held])
        before = np.cumsum([0, *(len(r["bytes"]) for r in held)])[:-1]
        place = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        owner = np.repeat(np.arange(len(held)), windows)
        found = repeated_starts(data, place + before[owner], length)
        found &= np.array([r["open"] for r in held])[owner]
        at, owner = place[found], owner[found]
        new = np.r_[True, (owner[1:] != owner[:-1]) | (at[1:] != at[:-1] + 1)][:len(at)]
        first = np.flatnonzero(new)
        last = np.r_[first[1:], len(at)][:len(first)] - 1
        offset = np.array([r["first"] for r in held])[owner[first]]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array([r["key"] for r in held], np.int64)[owner[first]]),
             pa.array((at[first] + offset).astype(np.int32)), pa.array((at[last] + offset).astype(np.int32))],
            ["key", "first", "last"])

    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for frame in frames:
            for row in frame.to_pylist():
                if size > SORTED_BYTES and row["gram"] != held[-1]["gram"]:
                    yield spans(held)
                    held, size = [], 0
                held.append(row)
                size += len(row["bytes"])
        if held:
            yield spans(held)

    return batches


def repeated_windows(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Runs of window starts (``key``, ``first``, ``last``) whose strings also start elsewhere."""
    shared_dir(docs.sparkSession)
    again = _contexts(docs, length, hashed=False).groupBy("gram").count().where("count > 1").select("gram")
    found = _contexts(docs, length, hashed=True).join(again, "gram", "left_semi").checkpoint()
    kinds = found.groupBy("gram", "context").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "first", "last")).alias("at"), F.max("inner").alias("inner"))
    whole = found.join(kinds.where("n > 1").select("gram", "context"), ["gram", "context"], "left_semi")
    several = kinds.groupBy("gram").agg(F.count("*").alias("kinds"), F.min("n").alias("least"), F.max(F.col("inner") & (F.col("n") == 1)).alias("inner")).where(
        "kinds > 1 and least = 1 or inner").select("gram")
    wanted = (kinds.join(several, "gram", "left_semi").groupBy(F.col("at.key").alias("key")).agg(F.collect_list(
        F.struct("gram", "at.first", "at.last", (F.col("n") == 1).alias("open"), F.lit(length).alias("length")))
        .alias("wanted")))
    edges = (_keyed(docs).join(wanted, "key").mapInArrow(
        _cut_contexts, "gram bigint, key bigint, first int, windows int, open boolean, bytes binary")
        .repartition("gram").sortWithinPartitions("gram")
        .mapInArrow(_sorted_contexts(length), "key bigint, first int, last int"))
    return whole.select("key", "first", "last").union(edges)


def without_repeats(docs: DataFrame, length: int = LENGTH, keep: tuple[str, ...] = ()) -> DataFrame:
    """Remove repeated passages: ``doc_id``, ``kept`` (the bytes left), ``n_bytes``, ``n_removed``, ``spans``.

    ``spans`` holds the removed runs as (start, end) in bytes; runs that touch are one.  Matches never
    cross documents, and all of them are judged on the input.  A null text is empty; texts shorter than
    ``length`` stay whole.  Of repeated rows each loses the text that they share.
    ``keep`` names columns to hand on.
    """
    runs = (repeated_windows(docs, length).groupBy("key")
            .agg(F.collect_list(F.struct("first", "last")).alias("runs")))

    def cut(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            out = []
            for row in frame.select(["doc_id", "text", "runs"]).to_pylist():
                text, spans = (row["text"] or "").encode(), []
                for run in sorted(row["runs"] or [], key=lambda r: r["first"]):
                    start, end = run["first"], run["last"] + length
                    if spans and start <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], end)
                    else:
                        spans.append({"start": start, "end": end})
                edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append({"doc_id": row["doc_id"], "kept": kept, "n_bytes": len(text),
                            "n_removed": len(text) - len(kept), "spans": spans})
            made = pa.RecordBatch.from_pylist(out, schema)
            yield pa.RecordBatch.from_arrays([*made.columns, *frame.columns[3:]], [*schema.names, *keep])

    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    schema = pa.schema([("doc_id", pa.int64()), ("kept", pa.binary()), ("n_bytes", pa.int64()),
                        ("n_removed", pa.int64()), ("spans", span)])
    handed = [F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)]
    keyed = docs.select(F.col("doc_id").cast("bigint"), "text", *handed, F.xxhash64("doc_id", "text").alias("key"))
    return keyed.join(runs, "key", "left").select("doc_id", "text", "runs", *[f"kept_{i}" for i in range(len(keep))]).mapInArrow(
        cut, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, spans array<struct<start:int,end:int>>"
             + fields_of(docs.select(*keep)))
