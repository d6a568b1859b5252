"""How text filters interact: what each removes in every order that they could run in.

Word counts come from a sparse document-term matrix.  Tasks first count the words of a shard
of texts under the shard's own word numbers.  The shards' distinct words are then brought
together by hash ranges, where every word gets one number for the whole corpus, and each
shard takes these numbers over.  A matrix row's sum is the text's number of words, its
number of entries that of distinct words.

The filters' effects depend only on which of them a document fails.  So documents are counted
by that set first, at most 32 sets a part, and all orders are worked out on those counts.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.llm.arrays import text_groups, word_borders, word_hashes
from chartlake.session import run_dir

SHARD_BYTES = 4 << 20
SHARDS_AT_ONCE = 4  # shards that a task holds while it writes or reads them
RANGE_CHARACTERS = 8_000_000  # text a hash range of the dictionary stands for

NO_ID = (1 << 63) - 1  # stands for a null id: any other is smaller

FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT = 65  # distinct words in a hundred
MOST_CAPITALS = 5  # capitals in a hundred characters
SYMBOLS = b"#$%&*|"
CAPITALS = bytes(range(65, 91))
CONTINUED = bytes(range(128, 192))  # every byte of a character but its first


def strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The slices of ``data`` as an array of strings."""
    sizes = ends - starts
    offsets = np.r_[0, np.cumsum(sizes)]
    taken = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(taken)).cast(pa.string())


def counted_words(data: np.ndarray, offsets: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """A shard's matrix: row starts, columns, counts, and the columns' words by hash range.

    Columns are numbered in the order of the words' hashes, so each range has a run of them.
    """
    starts, ends, text = word_borders(data, offsets)
    hashes = word_hashes(data, starts, ends)
    order = np.argsort(hashes)
    hashes = hashes[order]
    new_word = np.ones(len(order), bool)
    new_word[1:] = hashes[1:] != hashes[:-1]
    first, hashes = order[new_word], hashes[new_word]
    size = max(len(first), 1)
    place = text[order] * size  # a word's row and column in one number, so that sorting brings entries together
    del text, order
    place += np.cumsum(new_word) - 1
    place.sort()
    entry = np.flatnonzero(np.r_[True, place[1:] != place[:-1]][:len(place)])
    counts = np.diff(np.r_[entry, len(place)])
    row, column = np.divmod(place[entry], size)
    of_range = (hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    borders = np.searchsorted(of_range, np.arange(ranges + 1, dtype=np.uint64))
    words = pa.ListArray.from_arrays(pa.array(borders, pa.int32()), strings(data, starts[first], ends[first]))
    return np.searchsorted(row, np.arange(len(offsets))), column, counts, words


def bytes_among(data: np.ndarray, offsets: np.ndarray, chosen: bytes) -> pa.Array:
    """How many bytes of each text are among ``chosen``."""
    held = np.zeros(256, bool)
    held[list(chosen)] = True
    return pa.array(np.diff(np.searchsorted(np.flatnonzero(held[data]), offsets)), pa.int64())


def one_list(values: pa.Array) -> pa.Array:
    """All ``values`` as the only list of an array."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def counted_shards(docs: DataFrame, ranges: int, tallies: dict[str, bytes]) -> DataFrame:
    """Shards of ``docs`` with their own word numbers; ``docs`` also has all columns but ``text``.

    ``tallies`` names further columns: how many of these bytes a text has.
    """
    kept = [c for c in docs.columns if c != "text"]

    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 33
        for frame in frames:
            for first, data, offsets in text_groups(frame.column("text"), SHARD_BYTES):
                starts, columns, counts, words = counted_words(data, offsets, ranges)
                rows = pa.StructArray.from_arrays(
                    [*(frame.column(c).slice(first, len(offsets) - 1) for c in kept),
                     *(bytes_among(data, offsets, chosen) for chosen in tallies.values())], [*kept, *tallies])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard]), one_list(rows), one_list(pa.array(starts, pa.int32())),
                     one_list(pa.array(columns, pa.int32())), one_list(pa.array(counts, pa.int32())), one_list(words)],
                    ["shard", "docs", "starts", "columns", "counts", "words"])
                shard += 1

    fields = docs.select(*kept, *(F.lit(0).cast("bigint").alias(name) for name in tallies)).schema.simpleString()
    return docs.mapInArrow(batches, f"shard bigint, docs array<{fields}>, starts array<int>, columns array<int>, "
                                    "counts array<int>, words array<array<string>>")


def numbered_words(lists: DataFrame, ranges: int) -> DataFrame:
    """Give every word one number; ``lists`` has ``shard``, ``range`` and that range's ``words``.

    Returns each list's numbers, in its order, and the dictionary: rows without a shard, which
    hold ``words`` and their numbers.  A task remembers the distinct words of its ranges only,
    however many shards a word occurs in.
    """
    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, dict[str, int]] = {}
        for frame in frames:
            shards, places, numbers, added = [], [], [], []
            for shard, place, listed in zip(*(frame.column(c) for c in ("shard", "range", "words"))):
                shard, place, words = shard.as_py(), place.as_py(), listed.as_py()  # one list at a time
                held = known.setdefault(place, {})
                size = len(held)
                numbers.append(np.array([held.setdefault(w, len(held)) for w in words], np.int64) * ranges + place)
                shards.append(shard)
                places.append(place)
                added.append(None)
                if len(held) > size:
                    shards.append(None)
                    places.append(place)
                    numbers.append(np.arange(size, len(held)) * ranges + place)
                    added.append([w for w in words if held[w] >= size])
            yield pa.RecordBatch.from_arrays(
                [pa.array(shards, pa.int64()), pa.array(places, pa.int32()), pa.array(added, pa.list_(pa.string())),
                 pa.array(numbers, pa.list_(pa.int64()))], ["shard", "range", "words", "numbers"])

    return lists.repartition(ranges, "range").mapInArrow(
        batches, "shard bigint, range int, words array<string>, numbers array<bigint>")


def term_matrix(docs: DataFrame, tallies: dict[str, bytes] | None = None) -> tuple[DataFrame, DataFrame]:
    """The document-term matrix of ``text``, in shards of compressed sparse rows, and its dictionary.

    A shard has ``docs`` (the other columns of its texts), ``starts`` (where each text's entries
    start, and the end of the last), ``words`` (each entry's word number) and ``counts``.  The
    dictionary has ``word`` and ``number``.  Words are white-space separated and case-sensitive.
    ``tallies`` adds columns to ``docs``: by name, how many of these bytes a text has.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "matrix")
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    ranges = math.ceil(characters / RANGE_CHARACTERS) or 1
    # A shard is a row of megabytes: files are written and read in groups of rows, so these are kept small.
    (counted_shards(docs, ranges, tallies or {}).write.option("parquet.block.row.count.limit", SHARDS_AT_ONCE)
     .parquet(f"{folder}/shards"))
    shards = spark.read.parquet(f"{folder}/shards")
    lists = shards.select("shard", F.posexplode("words").alias("range", "words")).where(F.size("words") > 0)
    numbered_words(lists, ranges).write.parquet(f"{folder}/numbers")
    numbers = spark.read.parquet(f"{folder}/numbers")

    def renumbered(shard: pa.Table, lists: pa.Table) -> pa.Table:
        columns = shard.column("columns").combine_chunks().flatten().to_numpy()
        if len(columns):
            columns = lists.sort_by("range").column("numbers").combine_chunks().flatten().to_numpy()[columns]
        words = pa.chunked_array([one_list(pa.array(columns, pa.int64()))])
        return pa.table([shard.column("docs"), shard.column("starts"), words, shard.column("counts")],
                        ["docs", "starts", "words", "counts"])

    fields = shards.schema["docs"].dataType.simpleString()
    matrix = (shards.select("shard", "docs", "starts", "columns", "counts").groupBy("shard")
              .cogroup(numbers.where("shard is not null").select("shard", "range", "numbers").groupBy("shard"))
              .applyInArrow(renumbered, f"docs {fields}, starts array<int>, words array<bigint>, counts array<int>"))
    dictionary = (numbers.where("shard is null").select(F.explode(F.arrays_zip("words", "numbers")).alias("w"))
                  .select(F.col("w.words").alias("word"), F.col("w.numbers").alias("number")))
    return matrix, dictionary


def row_sizes(matrix: DataFrame) -> DataFrame:
    """The columns in ``docs`` with each text's ``n_words`` (row sum) and ``n_distinct`` (entries)."""
    fields = matrix.schema["docs"].dataType.elementType

    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            for i in range(len(frame)):
                docs, starts, counts = (frame.column(c).slice(i, 1).flatten() for c in ("docs", "starts", "counts"))
                starts = starts.to_numpy().astype(np.int64)
                total = np.r_[0, np.cumsum(counts.to_numpy(), dtype=np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [*docs.flatten(), pa.array(np.diff(total[starts])), pa.array(np.diff(starts))],
                    [*fields.names, "n_words", "n_distinct"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return matrix.select("docs", "starts", "counts").mapInArrow(batches, f"{columns}, n_words bigint, n_distinct bigint")


def failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by ``part`` and ``failed``, the set of filters that they fail.

    ``failed`` has one bit a filter, A the lowest.  ``n`` counts the documents, ``good`` and
    ``toxic`` those with that label.  Whether a text occurs under a smaller id is told by its
    digest; copies are counted together before they meet, so a text copied a million times
    comes to a few rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"), text.alias("text"),
        F.octet_length(text).alias("n_bytes"), F.unhex(F.sha2(text, 256)).alias("digest"))
    tallies = {"n_capitals": CAPITALS, "n_symbols": SYMBOLS, "n_continued": CONTINUED}
    sized = row_sizes(term_matrix(rows, tallies)[0])
    fails = [F.col("n_words") < LEAST_WORDS, 100 * F.col("n_distinct") < LEAST_DISTINCT * F.col("n_words"),
             100 * F.col("n_capitals") > MOST_CAPITALS * (F.col("n_bytes") - F.col("n_continued")), F.col("n_symbols") > 0]
    failed = sum((F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)), F.lit(0))
    known = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic"))

    kind = ["digest", "part", "failed", "good", "toxic"]
    by_id = (sized.select("doc_id", "part", "digest", failed.alias("failed")).join(known, "doc_id", "left")
             .groupBy("doc_id", *kind).agg(F.count("*").alias("n")))
    lowest = F.min(F.struct(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "n"))
    copies = by_id.groupBy(*kind).agg(F.sum("n").alias("n"), lowest.alias("lowest"))
    copies = copies.withColumn("first_id", F.min("lowest.id").over(Window.partitionBy("digest")))
    first = F.when(F.col("lowest.id") == F.col("first_id"), F.col("lowest.n")).otherwise(0)
    repeated = F.lit(1 << FILTERS.index("E"))
    split = F.array(F.struct("failed", first.alias("n")),
                    F.struct(F.col("failed").bitwiseOR(repeated).alias("failed"), (F.col("n") - first).alias("n")))
    return (copies.select("part", "good", "toxic", F.explode(split).alias("s")).groupBy("part", F.col("s.failed").alias("failed"))
            .agg(F.sum("s.n").alias("n"), F.sum(F.when(F.col("good") == 1, F.col("s.n")).otherwise(0)).alias("good"),
                 F.sum(F.when(F.col("toxic") == 1, F.col("s.n")).otherwise(0)).alias("toxic")))


def all_steps() -> list[dict[str, str | int]]:
    """Every order of the filters and step in it, with the filter's bit and those of the filters before it."""
    steps = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            steps.append({"filter_order": "".join(order), "step": step, "bit": bit, "before": before})
            before |= bit
    return steps


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes, in every order and step, per part (``source``; null is empty).

    Documents fail A with under 50 words, B if fewer than 65 in 100 words are distinct, C if more
    than 5 in 100 characters are A-Z, D if they hold one of ``#$%&*|``, and E if a smaller doc_id
    has the same text.  Per ``part``, ``filter_order`` and ``step``: ``kept`` after the step,
    ``removed`` in it, ``redundant`` (fails its filter, removed earlier), ``unique_fails`` (fails
    its filter only), ``good_lost`` and ``toxic_lost`` (removed, by label), ``shapley`` (removed by
    its filter over all orders).

    Null text is empty.  Rows with equal ids are not each other's copies; a null id counts as the
    largest and has no label.  If an id has several labels, one of 1 counts.  An empty table gives
    no rows.
    """
    steps = F.from_json(F.lit(json.dumps(all_steps())), "array<struct<filter_order: string, step: int, bit: int, before: int>>")
    counted = failures(docs, labels).select("*", F.inline(steps))
    has = F.col("failed").bitwiseAND(F.col("bit")) != 0
    earlier = F.col("failed").bitwiseAND(F.col("before")) != 0
    removed = has & ~earlier
    total = lambda condition, of="n": F.sum(F.when(condition, F.col(of)).otherwise(0))
    # Of the orders of k failed filters, one in k has this filter first.
    share = F.lit(math.factorial(len(FILTERS))) / F.greatest(F.bit_count("failed"), F.lit(1))
    return (counted.groupBy("part", "filter_order", "step").agg(
        total(~has & ~earlier).alias("kept"), total(removed).alias("removed"), total(has & earlier).alias("redundant"),
        total(F.col("failed") == F.col("bit")).alias("unique_fails"), total(removed, "good").alias("good_lost"),
        total(removed, "toxic").alias("toxic_lost"),
        F.sum(F.when(has, F.col("n") * share.cast("bigint")).otherwise(0)).alias("shapley")))
