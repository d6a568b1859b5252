"""Whole texts as flat numpy arrays: word borders, word hashes and rolling hashes.

Tasks receive Arrow batches.  Working on the bytes of many texts at once keeps
the cost per byte to a few array operations; groups of texts are kept to a few
megabytes so that the work arrays stay small however large a batch is (a single
longer text forms its own group).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

GROUP_BYTES = 2 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# ASCII white space: tab, line feed, vertical tab, form feed, return and space.
BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True

# Everything but letters, digits and the bytes of non-ASCII characters.
NOT_WORD = np.ones(256, dtype=bool)
NOT_WORD[48:58] = NOT_WORD[97:123] = NOT_WORD[128:] = False

_BASE = np.uint64(0x9E3779B97F4A7C15)


def text_groups(texts: pa.Array, limit: int = GROUP_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of about ``limit`` bytes; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_borders(low: np.ndarray, offsets: np.ndarray,
                 blank: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word; words end at blanks and at a text's end."""
    if not len(low):
        none = np.zeros(0, np.int64)
        return none, none, none
    gap = blank[low]
    border = np.zeros(len(low) + 1, dtype=bool)
    border[offsets] = True
    begin = ~gap
    end = begin.copy()
    begin[1:] &= gap[:-1] | border[1:-1]
    end[:-1] &= gap[1:] | border[1:-1]
    starts = np.flatnonzero(begin)
    return starts, np.flatnonzero(end) + 1, np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit sums, so that every bit depends on all of them."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(n: int) -> np.ndarray:
    """The hash base to the powers 0..n-1, modulo 2^64."""
    return _powers_of(_BASE, n)


def _powers_of(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


STRETCH = 1 << 15  # bytes hashed at a time, or one longer word
_CODES = np.arange(1, 257, dtype=np.uint64)
_POWERS = powers(STRETCH)
_INVERSES = _powers_of(np.uint64(pow(int(_BASE), -1, 1 << 64)), STRETCH)


def word_hashes(low: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes; words are in the order of the text.

    A word's hash is the difference of two running sums, over stretches that fit the processor's cache.
    """
    out, first = np.zeros(len(starts), np.uint64), 0
    while first < len(starts):
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + STRETCH, "right")))
        size = int(ends[last - 1] - begin)
        power, inverse = (_POWERS, _INVERSES) if size <= STRETCH else (powers(size), _INVERSES)
        total = np.zeros(size + 1, np.uint64)
        np.multiply(_CODES[low[begin:begin + size]], power[:size], out=total[1:])
        np.cumsum(total, out=total)
        at = starts[first:last] - begin
        out[first:last] = (total[ends[first:last] - begin] - total[at]) * inverse[at]
        first = last
    return mixed(out)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct ``values`` in ascending order; sorting hashes is faster than looking them up."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]][:len(values)]]


def summed_by(values: np.ndarray, groups: np.ndarray, n: int) -> np.ndarray:
    """Sum of ``values`` for each group number below ``n``."""
    return np.bincount(groups, weights=values, minlength=n)


def fields_of(kept: DataFrame) -> str:
    """The columns of ``kept`` as the rest of a schema, for operators that hand columns on."""
    return "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
