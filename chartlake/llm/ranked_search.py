"""Ranked search over all documents with bit-sliced Bloom signatures.

A document's signature has bits set for its terms, and further ones for terms that it holds
twice, three times and so on.  The signatures of a shard of documents are stored in slices:
one bitmap over the documents for each signature bit.  ANDing a few slices gives the documents
that may hold a term, and how often at most; none that does is missed.  The weighted sum of
these bitmaps over a query's terms is an upper bound of every document's score.  Documents
whose bound cannot reach the query's k-th best score so far are left out, and all others are
scored exactly.

Queries are taken in blocks of a bounded number of terms; each block is compared with all
documents.  Terms are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.llm.arrays import LOWER, NOT_WORD, mixed, text_groups, word_borders, word_hashes
from chartlake.session import run_dir

BLOCK_TERMS = 1_000_000  # query terms that tasks receive at a time
SLICE_TERMS = 8_000  # query terms compared with a shard at a time
SHARD_DOCUMENTS = 512
TIMES = (1, 2, 3, 4, 6, 9, 16)  # a signature tells whether a term occurs at least so often
PROBES = 3  # signature bits a term sets
BITS_A_TERM = 8
MOST_BITS = 1 << 20
NO_ID = (1 << 63) - 1  # stands for a null id: ranked after all others


def terms_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every term: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    low = LOWER[data]
    starts, ends, text = word_borders(low, offsets, NOT_WORD)
    return word_hashes(low, starts, ends), text


def places(keys: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``keys`` are in the sorted array ``among``, and where."""
    if not len(among):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(among, keys), len(among) - 1)
    found = np.flatnonzero(among[at] == keys)
    return found, at[found]


@dataclass
class QuerySlice:
    """Queries ``first`` to ``last`` of a block, with their terms."""

    first: int
    last: int
    starts: np.ndarray  # where each query's terms start in ``term``
    term: np.ndarray  # positions in ``distinct``
    distinct: np.ndarray  # positions in the block's ``keys``


class Queries:
    """A block of queries from a table of their distinct terms (``id``, ``key``)."""

    def __init__(self, table: pa.Table):
        ids = table.column("id").fill_null(NO_ID).to_numpy()
        order = np.argsort(ids, kind="stable")
        self.ids, self.starts = np.unique(ids[order], return_index=True)
        self.starts = np.r_[self.starts, len(ids)]
        self.keys, self.term = np.unique(table.column("key").to_numpy()[order].view(np.uint64), return_inverse=True)
        self.weight = np.zeros(len(self.keys), np.int64)
        self.documents = self.terms = 0

    def slices(self) -> list[QuerySlice]:
        found, first = [], 0
        while first < len(self.ids):
            last = max(first + 1, int(np.searchsorted(self.starts, self.starts[first] + SLICE_TERMS, "right")) - 1)
            distinct, term = np.unique(self.term[self.starts[first]:self.starts[last]], return_inverse=True)
            found.append(QuerySlice(first, last, self.starts[first:last + 1] - self.starts[first], term, distinct))
            first = last
        return found

    def length_norm(self, sizes: np.ndarray) -> np.ndarray:
        return 10 + (90 * sizes * self.documents) // max(self.terms, 1)


def added(weight: np.ndarray, times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score; it grows with ``times``."""
    return weight * ((1_000_000_000 * times) // np.maximum(1000 * times + 8 * norm, 1))


class Shard:
    """Distinct terms of some documents, with counts, and their bit-sliced signatures."""

    def __init__(self, document: np.ndarray, key: np.ndarray, times: np.ndarray, documents: int):
        self.document, self.key, self.times, self.documents = document, key, times, documents
        held = [(times >= t, i) for i, t in enumerate(TIMES)]
        sizes = np.bincount(np.concatenate([document[h] for h, _ in held]), minlength=documents)
        self.bits = min(MOST_BITS, 1 << max(6, math.ceil(math.log2(BITS_A_TERM * max(int(sizes.max(initial=1)), 1)))))
        table = np.zeros((self.bits, documents), bool)
        for has, i in held:
            for bit in self.probes(key[has], i):
                table[bit, document[has]] = True
        self.slices = np.packbits(table, axis=1)

    def probes(self, key: np.ndarray, level: int) -> Iterator[np.ndarray]:
        spread = mixed(key + np.uint64(level))
        for i in range(PROBES):
            yield ((spread >> np.uint64(20 * i)) & np.uint64(self.bits - 1)).astype(np.int64)

    def most_times(self, keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """For each key and document, an upper bound of how often it occurs there."""
        most = np.zeros((len(keys), self.documents), np.int64)
        may = None
        for i, at_least in enumerate(TIMES):
            for bit in self.probes(keys, i):
                may = self.slices[bit] if may is None else may & self.slices[bit]
            held = np.unpackbits(may, axis=1, count=self.documents).view(bool)
            if i + 1 < len(TIMES):
                most += held * (TIMES[i + 1] - at_least)
            else:
                most = np.where(held, np.maximum(sizes, most), most)
        return most


class BestFound:
    """The best ``k`` (score, document) of every query so far; ties go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query = self.score = self.id = np.zeros(0, np.int64)
        self.least = np.zeros(queries, np.int64)  # a score must be higher,
        self.last = np.full(queries, -1 << 63)  # or equal with a smaller id

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        above = score > 0
        query, score, ids = (np.r_[old, new[above]] for old, new in
                             ((self.query, query), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        order, query, rank = order[rank < self.k], query[rank < self.k], rank[rank < self.k]
        self.query, self.score, self.id = query, score[order], ids[order]
        full = rank == self.k - 1
        self.least[query[full]], self.last[query[full]] = self.score[full], self.id[full]

    def within_reach(self, part: QuerySlice, bounds: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Which documents (columns of ``bounds``) may still be among each query's best."""
        least, last = self.least[part.first:part.last, None], self.last[part.first:part.last, None]
        return (bounds > least) | ((bounds == least) & (ids < last))


def scored(shard: Shard, held: np.ndarray, held_times: np.ndarray, queries: Queries, part: QuerySlice,
           norm: np.ndarray, query: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Exact scores of pairs of a query and a document.

    ``held`` has the shard's query terms as document * number of keys + key, ascending.
    """
    if not len(query):
        return np.zeros(0, np.int64)
    sizes = part.starts[query + 1] - part.starts[query]
    firsts = np.cumsum(sizes) - sizes
    term = part.distinct[part.term[np.arange(int(sizes.sum())) + np.repeat(part.starts[query] - firsts, sizes)]]
    owner = np.repeat(document, sizes)
    found, at = places(owner * len(queries.keys) + term, held)
    each = np.zeros(len(term), np.int64)
    each[found] = added(queries.weight[term[found]], held_times[at], norm[owner[found]])
    return np.add.reduceat(each, firsts)


def search_shard(shard: Shard, sizes: np.ndarray, ids: np.ndarray, queries: Queries, slices: list[QuerySlice],
                 best: BestFound) -> None:
    """Bound all documents' scores by the signatures and score those within reach, the most promising first."""
    norm = queries.length_norm(sizes)
    known, key = places(shard.key, queries.keys)
    held, held_times = shard.document[known] * len(queries.keys) + key, shard.times[known]
    for part in slices:
        most = added(queries.weight[part.distinct][:, None], shard.most_times(queries.keys[part.distinct], sizes), norm)
        bounds = np.add.reduceat(most[part.term], part.starts[:-1], axis=0)
        done = np.zeros(bounds.shape, bool)
        if bounds.shape[1] > best.k:
            leaders = np.argpartition(-bounds, best.k - 1, axis=1)[:, :best.k]
            np.put_along_axis(done, leaders, True, axis=1)
            done &= best.within_reach(part, bounds, ids)
            query, document = np.nonzero(done)
            best.add(query + part.first, scored(shard, held, held_times, queries, part, norm, query, document), ids[document])
        query, document = np.nonzero(best.within_reach(part, bounds, ids) & ~done)
        best.add(query + part.first, scored(shard, held, held_times, queries, part, norm, query, document), ids[document])


def shards(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, Shard]]:
    """Documents (as row numbers) of similar size, their numbers of terms, and their shard."""
    key, text = terms_of(data, offsets)
    sizes = np.bincount(text, minlength=len(offsets) - 1)
    order = np.lexsort((key, text))
    key, text = key[order], text[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    times, key, text = np.diff(np.r_[first, len(key)]), key[first], text[first]
    distinct = np.bincount(text, minlength=len(sizes))
    size_class = np.ceil(np.log2(np.maximum(distinct, 1)) / 2).astype(np.int64)
    for kind in np.unique(size_class[distinct > 0]):
        members = np.flatnonzero((size_class == kind) & (distinct > 0))
        for at in range(0, len(members), SHARD_DOCUMENTS):
            rows = members[at:at + SHARD_DOCUMENTS]
            number = np.full(len(sizes), -1)
            number[rows] = np.arange(len(rows))
            mine = number[text] >= 0
            yield rows, sizes[rows], Shard(number[text[mine]], key[mine], times[mine], len(rows))


def query_terms(queries: DataFrame) -> DataFrame:
    """``id`` and ``key`` of every query's distinct terms."""
    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            for first, data, offsets in text_groups(frame.column(1)):
                key, text = terms_of(data, offsets)
                yield pa.RecordBatch.from_arrays([frame.column(0).take(pa.array(text + first)), pa.array(key.view(np.int64))],
                                                 ["id", "key"])

    return queries.mapInArrow(batches, "id bigint, key bigint").distinct()


def weigh(texts: DataFrame, queries: Queries) -> None:
    """Set the weights of the queries' terms, and the numbers of documents and terms, from all ``texts``."""
    shared = texts.sparkSession.sparkContext.broadcast(queries.keys)

    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = shared.value
        holding, documents, terms = np.zeros(len(keys), np.int64), 0, 0
        for frame in frames:
            for _, data, offsets in text_groups(frame.column("text")):
                key, text = terms_of(data, offsets)
                found, at = places(key, keys)
                holding += np.bincount(np.unique(text[found] * len(keys) + at) % len(keys), minlength=len(keys))
                documents += len(np.unique(text))
                terms += len(text)
        counts = np.r_[documents, terms, holding]
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["place", "n"])

    totals = (texts.select("text").mapInArrow(batches, "place bigint, n bigint").groupBy("place")
              .agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(len(queries.keys) + 2, np.int64)
    counts[totals.column("place").to_numpy()] = totals.column("n").to_numpy()
    queries.documents, queries.terms = int(counts[0]), int(counts[1])
    queries.weight = np.floor(1000 * np.log((2 * queries.documents + 2) / (2 * counts[2:] + 1))).astype(np.int64)


def best_of_tasks(texts: DataFrame, queries: Queries, k: int) -> DataFrame:
    """Each task's best ``k`` documents for every query of the block."""
    shared = texts.sparkSession.sparkContext.broadcast(queries)

    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        slices, best = asked.slices(), BestFound(len(asked.ids), k)
        for frame in frames:
            ids = frame.column("id").fill_null(NO_ID).to_numpy()
            for first, data, offsets in text_groups(frame.column("text")):
                for rows, sizes, shard in shards(data, offsets):
                    search_shard(shard, sizes, ids[rows + first], asked, slices, best)
        item = asked.ids[best.query]
        yield pa.RecordBatch.from_arrays(
            [pa.array(item, mask=item == NO_ID), pa.array(best.id, mask=best.id == NO_ID), pa.array(best.score)],
            ["item_id", "doc_id", "score"])

    return texts.mapInArrow(batches, "item_id bigint, doc_id bigint, score bigint")


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents of every query: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``.  A query's
    terms count once; each adds its weight (rarer terms weigh more) times its saturating share of
    a document, which long documents get less of.  Ties go to the smaller doc_id.

    Null texts have no terms, and queries without terms no rows.  Query rows with one id, or with
    none, are one query.  Repeated document rows are ranked each; a null doc_id comes last of its
    ties.  Empty tables give no rows.  Other columns are ignored.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "search")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    query_terms(queries.select(F.col("item_id").cast("bigint"), "text")).write.parquet(folder)
    terms = spark.read.parquet(folder)
    blocks = math.ceil(terms.count() / BLOCK_TERMS)
    found = spark.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    for block in range(blocks):
        asked = terms.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        if len(asked):
            asked = Queries(asked)
            weigh(texts, asked)
            found = found.union(best_of_tasks(texts, asked, k))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
