"""Groups of artists that listeners often put into the same playlist.

Frequent items are numbered from the rarest on.  Each item collects, from all lists that hold it, which
more frequent items stand beside it, as one bit per item and list; the sets that start with it are found
by intersecting these bits.  So a set is looked for in the lists of its rarest item only.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def companions(lists: pa.ListArray, order: pa.Array) -> Iterator[tuple[int, int, np.ndarray, bytes]]:
    """For each item of ``order`` in ``lists``: its number, how many lists hold it, the later items
    beside it, and per later item a bit for every one of these lists."""
    number = pc.index_in(lists.flatten(), value_set=order).to_numpy(zero_copy_only=False)
    row = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
    known = ~np.isnan(number.astype(float))
    row, number = row[known], number[known].astype(np.int64)
    sort = np.lexsort((number, row))
    row, number = row[sort], number[sort]
    ends = np.searchsorted(row, row, "right")
    places = np.argsort(number, kind="stable")
    for held in np.split(places, np.flatnonzero(np.diff(number[places])) + 1) if len(places) else ():
        later = ends[held] - held - 1
        of_list = np.repeat(np.arange(len(held)), later)
        beside = number[np.arange(len(of_list)) + np.repeat(held + 1 - np.cumsum(later) + later, later)]
        if len(beside):
            items, at = np.unique(beside, return_inverse=True)
            bits = np.zeros((len(items), len(held)), bool)
            bits[at, of_list] = True
            yield int(number[held[0]]), len(held), items, np.packbits(bits, axis=1).tobytes()


def intersected(first: tuple[int, ...], items: np.ndarray, bits: np.ndarray, support: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Sets of ``first`` and one or more ``items`` that ``support`` lists hold, with their number of lists."""
    counts = np.bitwise_count(bits).sum(1, dtype=np.int64)
    often = np.flatnonzero(counts >= support)
    items, bits = items[often], bits[often]
    for i, count in enumerate(counts[often].tolist()):
        found = (*first, int(items[i]))
        yield found, count
        if i + 1 < len(items):
            yield from intersected(found, items[i + 1:], bits[i + 1:] & bits[i], support)


def sets_from(order: pa.Array, support: int) -> Callable[[pa.Table], pa.Table]:
    """A function from everything collected beside one item to the frequent sets that start with it."""
    def found(collected: pa.Table) -> pa.Table:
        sizes = [-(-n // 8) for n in collected["held"].to_pylist()]
        parts = [(np.asarray(items.values), np.frombuffer(bits.as_buffer(), np.uint8).reshape(-1, size))
                 for items, bits, size in zip(collected["items"], collected["bits"], sizes)]
        counts = np.zeros(len(order), np.int64)
        for items, bits in parts:
            counts[items] += np.bitwise_count(bits).sum(1, dtype=np.int64)
        often = np.flatnonzero(counts >= support)
        joined, start = np.zeros((len(often), -(-sum(sizes) // 8) * 8), np.uint8), 0
        for (items, bits), size in zip(parts, sizes):
            kept = counts[items] >= support
            joined[np.searchsorted(often, items[kept]), start:start + size] = bits[kept]
            start += size
        sets = list(intersected((collected["first"][0].as_py(),), often, joined.view(np.uint64), support))
        ends = np.cumsum([0, *(len(numbers) for numbers, _ in sets)])
        members = order.take(pa.array([n for numbers, _ in sets for n in numbers], pa.int32()))
        return pa.table({"found": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), members),
                         "freq": pa.array([count for _, count in sets], pa.int64())})

    return found


def frequent_sets(lists: DataFrame, items: str, least: int = 20, share: float = 0.001) -> DataFrame:
    """Sets of two or more ``items`` that at least ``least`` lists and a ``share`` of all lists contain.

    Returns the sorted set under the name of ``items``, its ``size``, the number of ``lists`` that
    hold it, and ``lift``: how many times as many that is as if items met by chance.  Null and
    empty lists count as lists; null and repeated items do not count.
    """
    total = lists.count()
    support = max(least, math.ceil(total * share - 1e-9))
    held = lists.select(F.array_distinct(F.array_compact(items)).alias(items))
    single = (held.select(F.explode(items).alias("item")).groupBy("item").agg(F.count("*").alias("freq"))
              .where(F.col("freq") >= support).checkpoint())
    # No more than the items of an average list divided by the share, however many lists there are.
    order = pa.array([r[0] for r in single.orderBy("freq", "item").select("item").collect()], pa.string())

    def collected(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            if rows := list(companions(frame.column(0), order)):
                first, size, beside, bits = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(first, pa.int32()), pa.array(size, pa.int32()), pa.array(beside, pa.list_(pa.int32())),
                     pa.array(bits, pa.binary())], ["first", "held", "items", "bits"])

    found = (held.where(F.size(items) > 1).mapInArrow(collected, "first int, held int, items array<int>, bits binary")
             .groupBy("first").applyInArrow(sets_from(order, support), "found array<string>, freq bigint")
             .select(F.sort_array("found").alias(items), "freq").checkpoint())
    parts = single.select("item", (F.col("freq") / total).alias("part"))
    return (found.select(items, "freq", F.explode(items).alias("item")).join(parts, "item")
            .groupBy(items, "freq").agg(F.product("part").alias("by_chance"))
            .select(items, F.size(items).alias("size"), F.col("freq").alias("lists"),
                    (F.col("freq") / total / F.col("by_chance")).alias("lift")))
