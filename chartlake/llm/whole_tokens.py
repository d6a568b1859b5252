"""Token counts by looking up which words are tokens of their own.

Most words of ordinary text are single tokens.  Which strings of a vocabulary are is
proven once per tokenizer, by encoding each of them alone: a string that comes out as one
token does so wherever it is a whole word of a text, as byte-level BPE never merges across
words.  To count, words in that set need one look-up; only the others are merged.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import filterfalse

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.bpe import PIECES, PieceSizes, byte_characters


class MergeTable:
    """The merges of a byte-level BPE tokenizer file, applied lowest rank first."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("not a plain byte-level BPE tokenizer")
        self.vocabulary: dict[str, int] = model["vocab"]
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.to_byte = byte_characters()
        self.of_byte = {b: self.vocabulary[c] for c, b in self.to_byte.items() if c in self.vocabulary}
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}  # pair -> rank, merged token
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.merges[self.vocabulary[left], self.vocabulary[right]] = rank, self.vocabulary[left + right]

    def encode_piece(self, piece: bytes) -> list[int]:
        """The tokens of one word; of equal merges the leftmost goes first."""
        tokens: list[int | None] = [self.of_byte[b] for b in piece]
        after = list(range(1, len(tokens) + 1))
        before = list(range(-1, len(tokens) - 1))
        waiting = [(*self.merges[pair], i, pair) for i, pair in enumerate(zip(tokens, tokens[1:])) if pair in self.merges]
        waiting = [(rank, i, pair, made) for rank, made, i, pair in waiting]
        heapq.heapify(waiting)
        while waiting:
            _, i, pair, made = heapq.heappop(waiting)
            j = after[i]
            if j >= len(tokens) or (tokens[i], tokens[j]) != pair:
                continue  # one of the two has been merged since
            tokens[i], tokens[j] = made, None
            after[i] = after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(tokens) and (tokens[left], tokens[right]) in self.merges:
                    rank, made = self.merges[tokens[left], tokens[right]]
                    heapq.heappush(waiting, (rank, left, (tokens[left], tokens[right]), made))
        return [t for t in tokens if t is not None]

    def whole_tokens(self) -> frozenset[str]:
        """The vocabulary's strings that are one word and are encoded alone as one token."""
        words = regex.compile(PIECES)
        found = []
        for token, number in self.vocabulary.items():
            if token in self.special or not all(c in self.to_byte for c in token):
                continue
            piece = bytes(self.to_byte[c] for c in token)
            text = piece.decode("utf-8", "replace")
            if text.encode() == piece and words.fullmatch(text) and self.encode_piece(piece) == [number]:
                found.append(text)
        return frozenset(found)


class TokenCounter:
    """Counts tokens; ``whole`` has the words that are known to be one token."""

    def __init__(self, definition: str, whole: frozenset[str]):
        table = MergeTable(definition)
        self.is_whole = whole.__contains__
        self.sizes = PieceSizes(table.encode_piece)
        self.words = regex.compile(PIECES)
        self.specials = regex.compile("|".join(map(regex.escape, sorted(table.special, key=len, reverse=True)))) \
            if table.special else None

    def count(self, text: str) -> int:
        parts = self.specials.split(text) if self.specials else [text]
        total = len(parts) - 1
        for part in parts:
            words = self.words.findall(part)
            others = list(filterfalse(self.is_whole, words))
            total += len(words) - len(others) + sum(map(self.sizes.__getitem__, others))
        return total


@lru_cache(maxsize=1)
def counter_of(definition: str, whole: frozenset[str]) -> TokenCounter:
    """One counter a worker process, with the words it has merged in earlier tasks."""
    return TokenCounter(definition, whole)


def count_tokens(docs: DataFrame, definition: str, limit: int) -> DataFrame:
    """Per row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``definition`` is the content of a tokenizer file.  A special token's string inside a text
    counts as that token.  A null text is empty and has no tokens; repeated rows are counted
    repeatedly, a null doc_id stays null, and an empty table gives no rows.  Other columns are
    ignored.  What tasks receive is bounded by the vocabulary.
    """
    shared = docs.sparkSession.sparkContext.broadcast((definition, MergeTable(definition).whole_tokens()))

    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(*shared.value)
        for frame in frames:
            counts = pa.array([counter.count(text.as_py()) for text in frame.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [frame.column(0), pc.binary_length(frame.column(1)).cast(pa.int64()), counts, pc.greater(counts, limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        batches, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")
