"""Toxic documents and their offending sentences, by multiple-instance learning.

Labels mark whole documents, yet a few sentences make a document toxic.  Every sentence
gets a logistic score from its hashed words and word stems; a document is toxic if at least one sentence
is, so its probability is the noisy-or of theirs: 1 - prod(1 - p).  The sentence model is
fitted through that formula, from document labels alone, over the features that are
clearly more common in toxic documents.

Thousands of harmless sentences must not add up to a toxic document.  So when documents are
scored, the first ``FAINT`` of every sentence's share counts apart, and all these together
for no more than ``FAINT_TOTAL``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.arrays import LOWER, NOT_WORD, fields_of, summed_by, text_groups, word_borders, word_hashes

STEMS = (4, 5, 6)  # bytes of a word's start that count as features beside the whole word
LEAST_TOXIC = 4  # toxic sample documents that a feature must occur in
LEAST_LIFT = 5.0  # times as common in toxic as in other documents
ROUNDS = 150
THRESHOLD = 0.3
FAINT = 0.03  # of -log(1 - p)
FAINT_TOTAL = 0.05

SENTENCE_END = np.zeros(256, dtype=bool)
SENTENCE_END[[10, 33, 46, 63]] = True  # line feed ! . ?


@dataclass
class Sentences:
    """The features of a group of texts and the sentences that hold them."""

    feature: np.ndarray  # hash of each word or stem
    sentence: np.ndarray  # its sentence's number
    text: np.ndarray  # text number of each sentence
    start: np.ndarray  # each sentence's first byte, in the group
    end: np.ndarray


def sentences(data: np.ndarray, offsets: np.ndarray) -> Sentences:
    low = LOWER[data]
    starts, ends, text = word_borders(low, offsets, NOT_WORD)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Sentences(none.astype(np.uint64), none, none, none, none)
    ended = np.cumsum(SENTENCE_END[low])[starts]
    new = np.r_[True, (ended[1:] != ended[:-1]) | (text[1:] != text[:-1])]
    first, number = np.flatnonzero(new), np.cumsum(new) - 1
    hashes, owners = [word_hashes(low, starts, ends)], [number]
    for size in STEMS:
        longer = ends - starts > size
        hashes.append(word_hashes(low, starts[longer], starts[longer] + size) + np.uint64(size))
        owners.append(number[longer])
    return Sentences(np.concatenate(hashes), np.concatenate(owners), text[first], starts[first],
                     ends[np.r_[first[1:], len(starts)] - 1])


@dataclass
class ToxicityModel:
    features: np.ndarray  # hashes in ascending order
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self.sieve = np.zeros(1 << 20, dtype=bool)  # most words are ruled out by one look-up
        self.sieve[self.features & np.uint64(len(self.sieve) - 1)] = True

    def known(self, s: Sentences) -> tuple[np.ndarray, np.ndarray]:
        """Position in ``features`` and sentence number of every known feature, once a sentence."""
        may = self.sieve[s.feature & np.uint64(len(self.sieve) - 1)]
        feature, sentence = s.feature[may], s.sentence[may]
        at = np.minimum(np.searchsorted(self.features, feature), max(len(self.features) - 1, 0))
        same = self.features[at] == feature if len(self.features) else np.zeros(len(at), bool)
        pairs = np.unique(sentence[same] * max(len(self.features), 1) + at[same])
        return pairs % max(len(self.features), 1), pairs // max(len(self.features), 1)

    def sentence_logits(self, s: Sentences) -> np.ndarray:
        feature, sentence = self.known(s)
        return summed_by(self.weights[feature], sentence, len(s.text)) + self.bias


def telling_features(parts: list[tuple[int, Sentences]], labels: np.ndarray) -> np.ndarray:
    """Features in at least LEAST_TOXIC toxic documents and LEAST_LIFT times as common there."""
    toxic_rows, clean_rows = [], []
    for first, s in parts:
        text = s.text[s.sentence] + first
        order = np.lexsort((text, s.feature))
        feature, text = s.feature[order], text[order]
        once = np.r_[True, (feature[1:] != feature[:-1]) | (text[1:] != text[:-1])][:len(feature)]
        toxic = labels[text[once]] > 0
        toxic_rows.append(feature[once][toxic])
        clean_rows.append(feature[once][~toxic])
    found, toxic = np.unique(np.concatenate(toxic_rows), return_counts=True)
    clean_rows = np.sort(np.concatenate(clean_rows))
    clean = np.searchsorted(clean_rows, found, "right") - np.searchsorted(clean_rows, found, "left")
    lift = (toxic / max((labels > 0).sum(), 1)) / ((clean + 0.5) / max((labels == 0).sum(), 1))
    return found[(toxic >= LEAST_TOXIC) & (lift >= LEAST_LIFT)]


def fit(texts: list[str], labels: np.ndarray, rounds: int = ROUNDS) -> ToxicityModel:
    """Adam on the noisy-or log likelihood; without both labels, a constant model."""
    labels = np.asarray(labels, float)
    nothing = np.zeros(0, np.uint64)
    if not len(labels) or labels.min() == labels.max():
        return ToxicityModel(nothing, np.zeros(0), 5.0 if len(labels) and labels[0] else -12.0)
    parts = [(first, sentences(data, offsets)) for first, data, offsets in text_groups(pa.array(texts))]
    model = ToxicityModel(telling_features(parts, labels), np.zeros(0), -6.0)
    size, at, rows = len(model.features), 0, []
    for first, s in parts:
        feature, sentence = model.known(s)
        rows.append((feature, sentence + at, s.text + first))
        at += len(s.text)
    feature, sentence, text = (np.concatenate([r[i] for r in rows]) for i in range(3))
    params, m, v = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    params[-1] = model.bias
    for step in range(1, rounds + 1):
        z = summed_by(params[feature], sentence, at) + params[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = summed_by(-np.log1p(-np.minimum(p, 1 - 1e-9)), text, len(labels))  # -log of no toxic sentence
        toxic = np.maximum(-np.expm1(-clean), 1e-9)
        slope = np.where(labels > 0, -np.exp(-clean) / toxic, 1.0)[text] * p / len(labels)
        grad = np.r_[np.bincount(feature, weights=slope[sentence], minlength=size), slope.sum()]
        grad[:-1] += 1e-5 * params[:-1]
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        params -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(model.features, params[:-1], float(params[-1]))


def any_toxic(logits: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Probability that each of ``n`` texts has a toxic sentence; faint signs count up to a limit."""
    share = np.logaddexp(0, logits)  # -log(1 - p)
    clear = summed_by(np.maximum(share - FAINT, 0), text, n)
    return -np.expm1(-clear + FAINT_TOTAL * np.expm1(-summed_by(share, text, n)))


def score(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per row: ``doc_id``, ``score`` (0 to 1), ``predicted`` and the worst sentence with its score.

    A null text or one without words has score 0 and no sentence.  Repeated rows and rows without
    an id are scored like others.  ``keep`` names columns to hand on; others are ignored.
    """
    kept = docs.select(*keep)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            for first, data, offsets in text_groups(frame.column(1)):
                n = len(offsets) - 1
                s = sentences(data, offsets)
                z = np.clip(shared.value.sentence_logits(s), -30, 30)
                total = any_toxic(z, s.text, n)
                order = np.lexsort((-z, s.text))
                lead = order[np.r_[True, s.text[order][1:] != s.text[order][:-1]]] if len(z) else order
                worst, worst_score = [None] * n, [None] * n
                for i in lead.tolist():
                    worst[s.text[i]] = data[s.start[i]:s.end[i]].tobytes().decode("utf-8", "replace")
                    worst_score[s.text[i]] = float(1 / (1 + np.exp(-z[i])))
                yield pa.RecordBatch.from_arrays(
                    [frame.column(0).slice(first, n), pa.array(total), pa.array((total >= THRESHOLD).astype(np.int32)),
                     pa.array(worst, pa.string()), pa.array(worst_score, pa.float64()),
                     *(c.slice(first, n) for c in frame.columns[2:])],
                    ["doc_id", "score", "predicted", "worst_sentence", "worst_score", *keep])

    return docs.select(F.col("doc_id").cast("bigint"), "text", *keep).mapInArrow(
        batches, "doc_id bigint, score double, predicted int, worst_sentence string, worst_score double" + fields_of(kept))
