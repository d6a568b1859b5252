"""Text quality by a factorisation machine.

Features are hashed words, statistics of a text's structure, and the length recorded with
it.  Besides a weight, every feature has a short vector; the inner product of two vectors
weighs the pair.  With x the feature values, all pairs are summed in linear time:
sum over i<j of <v_i, v_j> x_i x_j = (|sum v_i x_i|^2 - sum |v_i|^2 x_i^2) / 2.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.arrays import BLANK, LOWER, NOT_WORD, fields_of, summed_by, text_groups, word_borders, word_hashes

BUCKETS = 1 << 16
FACTORS = 4
LEAST_DOCUMENTS = 5  # a word in fewer sample documents gets no weight
ROUNDS = 120
THRESHOLD = 0.3

KINDS = np.zeros((5, 256), dtype=bool)  # capitals, digits, other ASCII signs, non-ASCII, line feeds
KINDS[0, 65:91] = KINDS[1, 48:58] = KINDS[3, 128:] = KINDS[4, 10] = True
KINDS[2, 33:127] = NOT_WORD[LOWER[33:127]]
STRUCTURE = len(KINDS) + 7


@dataclass
class Features:
    text: np.ndarray  # text number, feature and value of every non-zero word feature
    word: np.ndarray
    value: np.ndarray
    structure: np.ndarray  # a row of statistics per text


def features(data: np.ndarray, offsets: np.ndarray, n_chars: np.ndarray) -> Features:
    n, size = len(offsets) - 1, np.diff(offsets)
    low = LOWER[data]
    starts, ends, text = word_borders(low, offsets, BLANK)
    hashes = word_hashes(low, starts, ends)
    words = np.bincount(text, minlength=n)
    share = lambda counts, of: counts / np.maximum(of, 1)
    columns = []
    for kind in KINDS:
        running = np.r_[0, np.cumsum(kind[data])]
        columns.append(share(running[offsets[1:]] - running[offsets[:-1]], size))
    again = np.r_[False, (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])]
    signed = NOT_WORD[low[ends - 1]] if len(ends) else again[:0]
    keys, counts = np.unique(text * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
    owner = keys // BUCKETS
    columns += [np.log1p(size), np.log1p(words), np.log1p(np.maximum(n_chars, 0)),
                share(summed_by(ends - starts, text, n), words), share(np.bincount(owner, minlength=n), words),
                share(summed_by(again[:len(text)], text, n), words), share(summed_by(signed, text, n), words)]
    return Features(owner, keys % BUCKETS, np.sqrt(counts / np.maximum(words[owner], 1)), np.stack(columns, axis=1))


@dataclass
class QualityModel:
    bias: float
    weights: np.ndarray  # of the words, then of the statistics
    factors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def dense(self, structure: np.ndarray) -> np.ndarray:
        return np.clip((structure - self.mean) / self.spread, -4, 4) / 4

    def logits(self, f: Features) -> np.ndarray:
        dense, n = self.dense(f.structure), len(f.structure)
        out = self.bias + summed_by(self.weights[f.word] * f.value, f.text, n) + dense @ self.weights[BUCKETS:]
        for v in self.factors:
            vx = v[f.word] * f.value
            total = summed_by(vx, f.text, n) + dense @ v[BUCKETS:]
            out += (total**2 - summed_by(vx**2, f.text, n) - dense**2 @ v[BUCKETS:]**2) / 2
        return out


def fit(texts: list[str], n_chars: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS) -> QualityModel:
    """Adam on the logistic loss; without both labels, a constant model at the base rate."""
    labels, size = np.asarray(labels, float), BUCKETS + STRUCTURE
    blank = QualityModel(0.0, np.zeros(size), np.zeros((FACTORS, size)), np.zeros(STRUCTURE), np.ones(STRUCTURE))
    if not len(labels) or labels.min() == labels.max():
        blank.bias = 0.0 if not len(labels) else 5.0 if labels[0] else -5.0
        return blank
    parts = []
    for first, data, offsets in text_groups(pa.array(texts)):
        f = features(data, offsets, n_chars[first:first + len(offsets) - 1])
        parts.append((f.text + first, f.word, f.value, f.structure))
    text, word, value, structure = (np.concatenate(p) for p in zip(*parts))
    kept = (np.bincount(word, minlength=BUCKETS) >= LEAST_DOCUMENTS)[word]
    f = Features(text[kept], word[kept], value[kept], structure)
    model = blank
    model.mean, model.spread = structure.mean(axis=0), structure.std(axis=0) + 1e-6
    dense, n = model.dense(structure), len(labels)
    params = np.zeros((1 + FACTORS, size))
    params[1:] = np.random.default_rng(0).normal(0, 0.05, (FACTORS, size))
    untouched = np.r_[np.bincount(f.word, minlength=BUCKETS) == 0, np.zeros(STRUCTURE, bool)]
    params[:, untouched] = 0
    model.bias = float(np.log(labels.mean() / (1 - labels.mean())))
    m, v = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, rounds + 1):
        model.weights, model.factors = params[0], params[1:]
        slope = (1 / (1 + np.exp(-np.clip(model.logits(f), -30, 30))) - labels) / n
        gx, gx2 = slope[f.text] * f.value, slope[f.text] * f.value**2
        squares = np.r_[np.bincount(f.word, weights=gx2, minlength=BUCKETS), slope @ dense**2]
        grad = np.empty_like(params)
        grad[0] = np.r_[np.bincount(f.word, weights=gx, minlength=BUCKETS), slope @ dense]
        for i, factor in enumerate(params[1:], 1):
            total = summed_by(factor[f.word] * f.value, f.text, n) + dense @ factor[BUCKETS:]
            grad[i] = np.r_[np.bincount(f.word, weights=gx * total[f.text], minlength=BUCKETS),
                            (slope * total) @ dense] - factor * squares
        grad += 1e-5 * params
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        params -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        model.bias -= 0.5 * float(slope.sum())
    model.weights, model.factors = params[0], params[1:]
    return model


def score(docs: DataFrame, model: QualityModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per row: ``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted``.

    A null text is empty, and a null ``n_chars`` is measured from the text; both are scored
    like any other, as are repeated rows and rows without an id.  ``keep`` names columns to hand
    on; others are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            lengths = frame.column(2).to_numpy(zero_copy_only=False)
            for first, data, offsets in text_groups(frame.column(1)):
                n = len(offsets) - 1
                z = shared.value.logits(features(data, offsets, lengths[first:first + n]))
                p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
                yield pa.RecordBatch.from_arrays(
                    [frame.column(0).slice(first, n), pa.array(p), pa.array((p >= THRESHOLD).astype(np.int32)),
                     *(c.slice(first, n) for c in frame.columns[3:])],
                    ["doc_id", "score", "predicted", *keep])

    measured = F.coalesce("n_chars", F.length("text"), F.lit(0)).cast("bigint")
    return docs.select(F.col("doc_id").cast("bigint"), "text", measured, *keep).mapInArrow(
        batches, "doc_id bigint, score double, predicted int" + fields_of(docs.select(*keep)))
