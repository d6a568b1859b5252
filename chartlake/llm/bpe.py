"""Byte-level BPE by backtracking: exact merges in linear time, and decoding by offsets.

A sequence of tokens is what BPE makes of its bytes exactly if every two neighbours are
what BPE makes of theirs.  So a piece is encoded left to right with the longest token at
each place that fits its predecessor, stepping back where none does; a place that was
left once is never tried again.  An Aho-Corasick automaton finds all tokens in a piece,
and whether two tokens fit is looked up in a table that fills as pairs occur.

Decoding cuts every token's bytes out of one string by a table of offsets.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How a text is cut into pieces: contractions, words, numbers, signs (each with one leading space), white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_REMEMBERED = 400_000  # pieces, and pairs of tokens, that a task keeps the answer for


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file, and its byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class PieceSizes(dict):
    """Number of tokens of each piece, found when it is first asked for."""

    def __init__(self, encode_piece: Callable[[bytes], list[int]]):
        self.encode_piece = encode_piece

    def __missing__(self, piece: str) -> int:
        if len(self) >= MOST_REMEMBERED:
            self.clear()
        self[piece] = size = len(self.encode_piece(piece.encode()))
        return size


class BytePairCodec:
    """Encodes and decodes as the tokenizer file says (byte-level BPE, no normaliser)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, to_byte = spec["model"], byte_characters()
        if model["type"] != "BPE" or spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("not a plain byte-level BPE tokenizer")
        vocabulary = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocabulary.values(), *self.special.values()]) + 1
        texts = [b""] * size
        for token, i in vocabulary.items():
            texts[i] = bytes(to_byte[c] for c in token) if all(c in to_byte for c in token) else token.encode()
        for token, i in self.special.items():
            texts[i] = token.encode()
        self.offsets = np.cumsum([0, *map(len, texts)])
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.born = [-1] * size  # rank of the merge that makes a token
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, made = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self.merge_rank[pair] = rank
            if made not in self.parts:
                self.parts[made], self.born[made] = pair, rank
        self.sizes = [len(t) for t in texts]
        self.shorter = self._shorter_tokens(texts, vocabulary)
        self.automaton = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            if i not in self.special.values():
                self.automaton.add_word(texts[i].decode("latin-1"), (len(texts[i]), i))
        self.automaton.make_automaton()
        self.pieces = regex.compile(PIECES)
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) \
            if self.special else None
        self.fits: dict[tuple[int, int], bool] = {}
        self.known: dict[str, tuple[int, str, bytes]] = {}
        self.piece_sizes = PieceSizes(self.encode_piece)

    def _shorter_tokens(self, texts: list[bytes], vocabulary: dict[str, int]) -> list[int]:
        """For each token, the longest other one that it starts with, or -1."""
        numbers = {texts[i]: i for i in vocabulary.values() if i not in self.special.values()}
        shorter = [-1] * len(texts)
        for text, i in numbers.items():
            for size in range(len(text) - 1, 0, -1):
                if text[:size] in numbers:
                    shorter[i] = numbers[text[:size]]
                    break
        return shorter

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens at one edge while ``token`` is built, each with the rank that ends its time there."""
        found, until = [], float("inf")
        while True:
            found.append((token, until))
            if token not in self.parts:
                return found
            until = self.born[token]
            token = self.parts[token][side]

    def compatible(self, left: int, right: int) -> bool:
        """Whether BPE leaves these neighbours apart: no merge across them comes before those inside.

        Of equal merges the leftmost goes first, so one inside ``left`` wins a tie and one
        inside ``right`` loses it.
        """
        fits = True
        ends = self._edge(left, 1)
        for b, b_until in self._edge(right, 0):
            for a, a_until in ends:
                rank = self.merge_rank.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until:
                    fits = False
        if len(self.fits) >= MOST_REMEMBERED:
            self.fits.clear()
        self.fits[left, right] = fits
        return fits

    def encode_piece(self, piece: bytes) -> list[int]:
        """The tokens of one piece."""
        longest = [-1] * len(piece)
        for last, (size, token) in self.automaton.iter(piece.decode("latin-1")):
            longest[last + 1 - size] = token  # later matches are longer
        if self.sizes[longest[0]] == len(piece):
            return [longest[0]]
        path: list[int] = []
        left: set[int] = set()
        fits, sizes, at, before = self.fits, self.sizes, 0, -1
        while at < len(piece):
            token = longest[at]
            while token >= 0:
                if at + sizes[token] not in left:
                    if before < 0:
                        break
                    known = fits.get((before, token))
                    if known or known is None and self.compatible(before, token):
                        break
                token = self.shorter[token]
            if token >= 0:
                path.append(token)
                at += sizes[token]
                before = token
            elif path:
                left.add(at)
                at -= sizes[path.pop()]
                before = path[-1] if path else -1
            else:
                raise ValueError("the vocabulary lacks some bytes")
        return path

    def _parts(self, text: str) -> Iterator[tuple[int, str, bytes]]:
        """Per piece: number of tokens, their ids as text, and as 32-bit numbers."""
        known, at = self.known, 0
        for mark in [*(self.specials.finditer(text) if self.specials else ()), None]:
            for piece in self.pieces.findall(text, at, mark.start() if mark else len(text)) if at or mark \
                    else self.pieces.findall(text):
                found = known.get(piece)
                if found is None:
                    ids = self.encode_piece(piece.encode())
                    found = len(ids), ",".join(map(str, ids)), np.array(ids, np.int32).tobytes()
                    if len(known) >= MOST_REMEMBERED:
                        known.clear()
                    known[piece] = found
                yield found
            if mark:
                i = self.special[mark[0]]
                yield 1, str(i), np.array([i], np.int32).tobytes()
                at = mark.end()

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(ids for _, _, ids in self._parts(text)), np.int32)

    def count(self, text: str) -> int:
        between = self.specials.split(text) if self.specials else [text]
        size = self.piece_sizes.__getitem__
        return len(between) - 1 + sum(sum(map(size, self.pieces.findall(part))) for part in between)

    def decode(self, ids: np.ndarray) -> str:
        starts = self.offsets[ids]
        sizes = self.offsets[ids + 1] - starts
        place = np.arange(int(sizes.sum())) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        return self.bytes[place].tobytes().decode("utf-8", "replace")

    def digest(self, text: str) -> tuple[int, str, str]:
        """Number of tokens, SHA-256 of the ids joined by commas, and of the text decoded from them."""
        parts = list(self._parts(text))
        ids = np.frombuffer(b"".join([p[2] for p in parts]), np.int32)
        return (len(ids), hashlib.sha256(",".join([p[1] for p in parts]).encode()).hexdigest(),
                hashlib.sha256(self.decode(ids).encode()).hexdigest())


@lru_cache(maxsize=1)
def codec_of(definition: str) -> BytePairCodec:
    """One codec a worker process, with what it has learned in earlier tasks."""
    return BytePairCodec(definition)


def encoded(docs: DataFrame, definition: str, with_ids: bool = False) -> DataFrame:
    """Encode and decode every text: ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``.

    ``definition`` is the content of a tokenizer file.  A null text is empty and has no
    tokens.  ``with_ids`` adds the token ids.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        for frame in frames:
            for first in range(0, len(frame), 1000):
                texts = [t or "" for t in frame.column(1).slice(first, 1000).to_pylist()]
                made = [codec.digest(t) for t in texts]
                columns = [frame.column(0).slice(first, 1000), pa.array([m[0] for m in made], pa.int64()),
                           pa.array([m[1] for m in made]), pa.array([m[2] for m in made])]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if with_ids:
                    columns.append(pa.array([codec.encode(t) for t in texts], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        batches, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
                 + ", ids array<int>" * with_ids)


def token_counts(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id`` and ``n_tokens``, as ``encoded`` has them, without the work for digests and decoding."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        for frame in frames:
            counts = [codec.count(t.as_py() or "") for t in frame.column(1)]
            yield pa.RecordBatch.from_arrays([frame.column(0), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(batches, "doc_id bigint, n_tokens bigint")
