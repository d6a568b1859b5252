"""A probabilistic suffix tree that scores texts by their words.

The tree predicts the next word, or a text's end, from the longest retained context: the words
before it, back to the text's start.  A context is retained if it occurs at least ``LEAST``
times and its next words diverge from those of the context one word shorter.  Contexts have up
to seven symbols.  Every context smooths its counts with the prediction of the next shorter
one; the last of these is word frequency alone.

Words, contexts and their counts grow with the corpus and stay in tables.  The driver holds
only bitmaps that tell most rare word sequences apart, so that these need not be counted or
looked up; what passes is counted exactly.  To score, documents are dealt into blocks; a
block asks for the counts of its own distinct words and contexts only.

Keys are 64-bit hashes.  They travel sorted, as arrays cut into ranges, and not as single rows:
whoever asks for a range's keys gets their counts back in the same order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.arrays import LOWER, distinct, powers, summed_by, text_groups, word_borders, word_hashes
from chartlake.session import run_dir

LEAST = 10
DIVERGENCE = 0.02  # nats between a context's distribution and its suffix's
SMOOTHING = 5.0  # tokens that the suffix's distribution counts for
BLOCK_CHARACTERS = 12_000_000
RANGE_CHARACTERS = 4_000_000  # text that a range of keys stands for
HELD_KEYS = 500_000  # keys that a task counts before it passes them on
LONGEST = (4, 8)  # symbols of a context and the next one, counted in two passes
MOST_BITS = 28  # a bitmap has up to 2^28 bits

MARK = np.uint64(0x5851F42D4C957F2D)  # stands for a text's end, and before its first word for its start
POWERS = powers(2)
INVERSE = np.uint64(pow(int(POWERS[1]), -1, 1 << 64))


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word, A-Z lower-cased."""
    low = LOWER[data]
    starts, ends, text = word_borders(low, offsets)
    return word_hashes(low, starts, ends), text


def symbols_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A mark, then every text's words and mark; their text numbers; how many symbols of context each has."""
    word, text = words_of(data, offsets)
    sizes = np.bincount(text, minlength=len(offsets) - 1) + 1
    symbol = np.full(len(word) + len(sizes) + 1, MARK)
    symbol[np.arange(len(word)) + text + 1] = word
    place = np.arange(1, len(symbol)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return symbol, np.r_[0, np.repeat(np.arange(len(sizes)), sizes)], np.r_[0, place]


def sequences(symbol: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each length up to ``longest``, the keys of the sequences that end at each symbol."""
    key, power = symbol.copy(), powers(longest + 1)
    for length in range(1, longest + 1):
        if length > 1:
            key[length - 1:] += symbol[:len(symbol) - length + 1] * power[length - 1]
        yield length, key


def bitmap(keys: DataFrame) -> np.ndarray:
    """Bits by the leading bits of each ``key``: all keys pass, and few others."""
    bits = min(MOST_BITS, max(10, math.ceil(math.log2(32 * (keys.count() or 1)))))
    bit = f"cast(shiftrightunsigned(key, {64 - bits}) & 63 as int)"
    rows = keys.groupBy(F.shiftrightunsigned("key", 70 - bits).alias("slot")).agg(
        F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("held")).toArrow()
    out = np.zeros(1 << (bits - 6), np.int64)
    out[rows.column("slot").to_numpy()] = rows.column("held").to_numpy()
    return out.view(np.uint64)


def passes(held: np.ndarray, key: np.ndarray) -> np.ndarray:
    at = key >> np.uint64(64 - (len(held) * 64).bit_length() + 1)
    return (held[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def in_ranges(columns: list[np.ndarray], names: list[str], ranges: int, **same: int) -> pa.RecordBatch:
    """Arrays of ``columns`` for each range of the first one, the keys in ascending order."""
    of_range = (columns[0] >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    borders = np.searchsorted(of_range, np.arange(ranges + 1, dtype=np.uint64))
    used = np.flatnonzero(np.diff(borders))
    offsets = pa.array(np.r_[borders[used], len(of_range)], pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(c.view(np.int64))) for c in columns]
    fixed = [pa.array(np.full(len(used), value, np.int32)) for value in same.values()]
    return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *fixed, *lists], ["range", *same, *names])


def joined(table: pa.Table, name: str) -> np.ndarray:
    """All elements of a column of arrays."""
    return np.concatenate([np.zeros(0, np.int64), *(c.flatten().to_numpy() for c in table.column(name).chunks)])


def in_order(table: pa.Table, name: str) -> np.ndarray:
    """All elements of a column of arrays, in the order of ``range``, copied once."""
    lists = table.column(name)
    return np.concatenate([np.zeros(0, np.int64), *(lists[int(i)].values.to_numpy() for i in np.argsort(table.column("range")))])


def added_up(columns: list[np.ndarray]) -> list[np.ndarray]:
    """One row for each key, in ascending order, with the sum of the last column."""
    if not len(columns[0]):
        return columns
    order = np.argsort(columns[0])
    key = columns[0][order]
    at = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    return [key[at], *(c[order[at]] for c in columns[1:-1]), np.add.reduceat(columns[-1][order], at)]


def tallied(training: DataFrame, found: Callable[[np.ndarray, np.ndarray], Iterator[list[np.ndarray]]], ranges: int,
            least: int = 1, details: tuple[str, ...] = ()) -> DataFrame:
    """``key`` and ``c``, as arrays by ``range``, of the keys that occur ``least`` times in all texts.

    ``found`` yields keys of a group of texts, with ``details`` that depend on the key.
    """
    names = ["key", *details, "c"]
    schema = "range int, " + ", ".join(f"{name} array<bigint>" for name in names)

    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for frame in frames:
            for _, data, offsets in text_groups(frame.column(0)):
                for columns in found(data, offsets):
                    held.append(added_up([*columns, np.ones(len(columns[0]), np.int64)]))
                    if sum(len(h[0]) for h in held) > HELD_KEYS:
                        held = [added_up([np.concatenate(c) for c in zip(*held)])]
                        if len(held[0][0]) > HELD_KEYS // 2:
                            yield in_ranges(held.pop(), names, ranges)
        if held:
            yield in_ranges(added_up([np.concatenate(c) for c in zip(*held)]), names, ranges)

    def totals(table: pa.Table) -> pa.Table:
        columns = added_up([joined(table, name).view(np.uint64) for name in names[:-1]] + [joined(table, "c")])
        often = columns[-1] >= least
        return pa.Table.from_batches([in_ranges([c[often] for c in columns], names, ranges)])

    return training.select("text").mapInArrow(batches, schema).groupBy("range").applyInArrow(totals, schema)


def as_rows(tally: DataFrame) -> DataFrame:
    """A row for each key of a tally."""
    names = [c for c in tally.columns if c != "range"]
    return tally.select(F.inline(F.arrays_zip(*names)))


def frequent_sequences(training: DataFrame, held: np.ndarray, part: int, lengths: range, ranges: int,
                       ends: bool = True) -> DataFrame:
    """Tally of the sequences of ``lengths`` that occur ``LEAST`` times.

    ``held`` is the bitmap of all frequent sequences of ``part`` symbols; a frequent sequence
    consists of such parts.  ``ends`` adds ``length`` and the ``first`` and ``last`` symbol.
    """
    shared = training.sparkSession.sparkContext.broadcast(held)

    def found(data: np.ndarray, offsets: np.ndarray) -> Iterator[list[np.ndarray]]:
        symbol, _, context = symbols_of(data, offsets)
        frequent = whole = np.zeros(len(symbol), bool)
        for length, key in sequences(symbol, lengths[-1]):
            if length == part:
                frequent = passes(shared.value, key) & (context >= part - 1)
                whole = frequent
            elif length > part:
                whole = frequent & np.r_[False, whole[:-1]] & (context >= length - 1)
            if length in lengths:
                at = np.flatnonzero(whole[1:]) + 1
                yield [key[at], np.full(len(at), length, np.uint64), symbol[at - length + 1], symbol[at]][:4 if ends else 1]

    return tallied(training, found, ranges, LEAST, ("length", "first", "last") if ends else ())


def with_parts(found: DataFrame) -> DataFrame:
    """Adds the keys of each sequence without its last symbol, without its first, and without both."""
    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            key, length, first, last = (frame.column(i).to_numpy().view(np.uint64) for i in range(4))
            power = powers(int(length.max(initial=1)) + 1)
            context = (key - last) * INVERSE
            parts = [context, key - first * power[length - np.uint64(1)], context - first * power[length - np.uint64(2)]]
            yield pa.RecordBatch.from_arrays(
                [frame.column(0), frame.column(1), frame.column(4), *(pa.array(p.view(np.int64)) for p in parts)],
                ["key", "length", "c", "context", "suffix", "inner"])

    return found.select("key", "length", "first", "last", "c").mapInArrow(
        batches, "key bigint, length bigint, c bigint, context bigint, suffix bigint, inner bigint")


def retained_contexts(found: DataFrame, counts: DataFrame) -> DataFrame:
    """Contexts of the sequences ``found`` whose next symbols diverge from those of their suffix.

    ``counts`` has ``key`` and ``c`` of all frequent sequences up to that length.  Next symbols
    that are not frequent after the context count together; ``rest`` is their number.
    """
    named = lambda key, c: counts.select(F.col("key").alias(key), F.col("c").alias(c))
    other = F.col("total") - F.col("seen")
    gain = F.col("gain") + F.when(other > 0, other * F.ln(other / (F.col("around") - F.col("shorter")))).otherwise(0.0)
    return (found.join(named("suffix", "after"), "suffix").groupBy("context", "inner", "length")
            .agg(F.sum("c").alias("seen"), F.sum("after").alias("shorter"),
                 F.sum(F.col("c") * F.ln(F.col("c") / F.col("after"))).alias("gain"))
            .join(named("context", "total"), "context").join(named("inner", "around"), "inner")
            .where(gain / F.col("total") + F.ln(F.col("around") / F.col("total")) >= DIVERGENCE)
            .select(F.col("context").alias("key"), (F.col("length") - 1).alias("length"),
                    F.col("total").alias("c"), other.alias("rest")))


@dataclass
class SuffixTree:
    """What every task needs; the counts are in ``nodes``."""

    held: np.ndarray  # bitmap of the sequences in nodes
    longest: int  # symbols of the longest sequence
    tokens: int
    distinct: int
    texts: int


def ranges_of(texts: DataFrame) -> int:
    """How many ranges the keys of ``texts`` are cut into."""
    characters = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    return math.ceil(characters / RANGE_CHARACTERS) or 1


def fit(training: DataFrame, folder: str, ranges: int) -> tuple[SuffixTree, DataFrame]:
    """Build the tree from all texts of ``training``, with its tables in ``folder``.

    The second result has arrays of ``key``, ``c`` and ``rest`` by ``range``, for all words and for
    the sequences that follow a retained context; ``rest`` is -1 but for retained contexts.
    """
    spark = training.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = training.count()
    words = stored(tallied(training, lambda data, offsets: iter([[words_of(data, offsets)[0]]]), ranges), "words")
    totals = words.agg(F.coalesce(F.sum(F.aggregate("c", F.lit(0).cast("bigint"), lambda a, c: a + c)), F.lit(0)),
                       F.coalesce(F.sum(F.size("key")), F.lit(0))).first()
    tokens, distinct = totals[0] + texts, totals[1] + (texts > 0)
    marks = spark.createDataFrame([(int(MARK.view(np.int64)), texts), (0, tokens)], "key bigint, c bigint")
    counts = as_rows(words).union(marks).where(F.col("c") >= LEAST)

    pairs = as_rows(stored(frequent_sequences(training, bitmap(counts), 1, range(2, 3), ranges, ends=False), "pairs"))
    held, part, nodes = bitmap(pairs), 2, None
    for longest in LONGEST:
        lengths = range(part + (part > 2), longest + 1)
        sequences = as_rows(frequent_sequences(training, held, part, lengths, ranges))
        found = stored(with_parts(sequences), f"sequences-{longest}")
        counts = counts.union(found.select("key", "c"))
        contexts = stored(retained_contexts(found, counts), f"contexts-{longest}")
        after = found.join(contexts.select(F.col("key").alias("context")), "context", "left_semi")
        level = contexts.union(after.select("key", "length", "c", F.lit(-1).cast("bigint")))
        nodes = level if nodes is None else nodes.union(level)
        if contexts.where(F.col("length") == longest - 1).isEmpty():
            break
        held, part = bitmap(found.where(F.col("length") == longest)), longest
    nodes = stored(nodes, "nodes")
    tree = SuffixTree(bitmap(nodes), nodes.agg(F.max("length")).first()[0] or 1, int(tokens), int(distinct), texts)

    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            columns = [c.to_numpy().view(np.uint64) for c in frame.columns]
            order = np.argsort(columns[0])
            yield in_ranges([c[order] for c in columns], ["key", "c", "rest"], ranges)

    packed = nodes.select("key", "c", "rest").mapInArrow(
        batches, "range int, key array<bigint>, c array<bigint>, rest array<bigint>")
    plain = F.transform("c", lambda c: F.lit(-1).cast("bigint"))
    return tree, packed.union(words.select("range", "key", "c", plain))


class Lookup:
    """Counts of distinct keys in ascending order."""

    def __init__(self, key: np.ndarray, c: np.ndarray, rest: np.ndarray, few: bool = False):
        self.key, self.c, self.rest = key, c, rest
        self.sieve = np.zeros(1 << 22 if few else 0, bool)  # where few keys are known, rules out most others
        if few:
            self.sieve[key & np.uint64(len(self.sieve) - 1)] = True

    def rows(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``key`` that are known, and their rows."""
        if not len(self.key):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        if len(self.sieve):
            may = np.flatnonzero(self.sieve[key & np.uint64(len(self.sieve) - 1)])
            key = key[may]
        at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        known = np.flatnonzero(self.key[at] == key)
        return may[known] if len(self.sieve) else known, at[known]

    def counts(self, key: np.ndarray) -> np.ndarray:
        out = np.zeros(len(key))
        known, row = self.rows(key)
        out[known] = self.c[row]
        return out

    def contexts(self) -> Lookup:
        """The retained contexts only."""
        held = self.rest >= 0
        return Lookup(self.key[held], self.c[held], self.rest[held], few=True)


def asked_keys(tree: SuffixTree, texts: pa.Table) -> np.ndarray:
    """The distinct words and sequences whose counts a block of texts needs, in ascending order."""
    found, held = [np.array([MARK])], 0
    for batch in texts.to_batches():
        for _, data, offsets in text_groups(batch.column("text")):
            symbol, _, context = symbols_of(data, offsets)
            for length, key in sequences(symbol, tree.longest):
                found.append(distinct(key if length == 1 else key[(context >= length - 1) & passes(tree.held, key)]))
            if sum(map(len, found)) > 2 * held + HELD_KEYS:  # most keys recur, so they are merged on the way
                found = [distinct(np.concatenate(found))]
                held = len(found[0])
    return distinct(np.concatenate(found))


def answered(asked: pa.Table, table: pa.Table) -> pa.Table:
    """For each array of keys in ``asked``, their counts from ``table``: 0 and -1 for unknown ones."""
    key, c, rest = joined(table, "key").view(np.uint64), joined(table, "c"), joined(table, "rest")
    order = np.lexsort((-rest, key))  # a context's own row comes before its row as a sequence
    key = key[order]
    first = np.ones(len(key), bool)
    first[1:] = key[1:] != key[:-1]
    known = Lookup(key[first], c[order][first], rest[order][first])
    found, row = known.rows(joined(asked, "key").view(np.uint64))
    columns = []
    for values, unknown in ((known.c, 0), (known.rest, -1)):
        out = np.full(len(joined(asked, "key")), unknown)
        out[found] = values[row]
        columns.append(out)
    sizes = pc.list_value_length(asked.column("key").combine_chunks()).to_numpy()
    offsets = pa.array(np.r_[0, np.cumsum(sizes)], pa.int32())
    return pa.table([asked.column("block"), asked.column("range"), *(pa.ListArray.from_arrays(offsets, pa.array(c)) for c in columns)],
                    ["block", "range", "c", "rest"])


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the rows where ``held_out`` is false and score all.

    Per row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that training has),
    ``train_tokens``, ``base_score`` (log10 probability by word frequency alone) and ``score``
    (by the tree).  Tokens are white-space separated words and one end a text; a null text has
    the end only.  With no training text every token is unknown.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    ranges = ranges_of(rows)
    fitted, counts = fit(rows.where(~F.col("held_out")).select("text"), run_dir(docs.sparkSession, "tree"), ranges)
    shared = docs.sparkSession.sparkContext.broadcast(fitted)

    characters = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(characters / BLOCK_CHARACTERS) or 1
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))

    def asked(texts: pa.Table) -> pa.Table:
        block = texts.column("block")[0].as_py()
        return pa.Table.from_batches([in_ranges([asked_keys(shared.value, texts)], ["key"], ranges, block=block)])

    def scored(texts: pa.Table, answers: pa.Table) -> pa.Table:
        tree, out = shared.value, []
        known = Lookup(asked_keys(tree, texts), in_order(answers, "c"), in_order(answers, "rest"))
        contexts = known.contexts()
        everything = tree.tokens + 0.5 * (tree.distinct + 1)
        for batch in texts.to_batches():
            for first, data, offsets in text_groups(batch.column("text")):
                n = len(offsets) - 1
                symbol, text, context = symbols_of(data, offsets)
                c = np.where(symbol == MARK, tree.texts, known.counts(symbol))
                chance = (c + 0.5) / everything
                base = np.log10(chance)
                before = symbol[:0]
                for length, key in sequences(symbol, tree.longest):
                    if length > 1:
                        at = np.flatnonzero(context >= length - 1)
                        hit, row = contexts.rows(before[at - 1])
                        at = at[hit]
                        chance[at] = ((known.counts(key[at]) + (contexts.rest[row] + SMOOTHING) * chance[at])
                                      / (contexts.c[row] + SMOOTHING))
                    before = key.copy()
                out.append(pa.table({
                    "doc_id": batch.column("doc_id").slice(first, n), "held_out": batch.column("held_out").slice(first, n),
                    "n_tokens": np.bincount(text[1:], minlength=n), "n_known": np.bincount(text[1:][c[1:] > 0], minlength=n),
                    "train_tokens": np.full(n, tree.tokens), "base_score": summed_by(base[1:], text[1:], n),
                    "score": summed_by(np.log10(chance[1:]), text[1:], n)}))
        return pa.concat_tables(out)

    answers = (dealt.groupBy("block").applyInArrow(asked, "range int, block int, key array<bigint>").groupBy("range")
               .cogroup(counts.groupBy("range"))
               .applyInArrow(answered, "block int, range int, c array<bigint>, rest array<bigint>"))
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        scored, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
                "base_score double, score double")
