"""Ranked search, token counts and the filter audit against plain Python versions.

All texts are made up for the tests: copies, null, empty, blank and very long ones, repeated and missing ids.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from itertools import permutations
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from chartlake.llm import filter_audit, ranked_search, whole_tokens

PICK = random.Random(3)
WORDS = ["".join(PICK.choice("abcdeéZ#") for _ in range(PICK.randrange(1, 7))) for _ in range(300)]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(n: int) -> str:
    return " ".join(PICK.choice(WORDS[:PICK.choice([20, 300])]) for _ in range(n))


COPY, LONG = prose(70), prose(250_000)
TEXTS = [(i, prose(PICK.randrange(1, 200))) for i in range(60)] + [
    (60, None), (61, ""), (62, " \t\n"), (63, COPY), (64, COPY), (65, COPY), (65, COPY), (None, COPY), (None, COPY),
    (66, LONG), (67, "a" * 5000), (68, "The quick brown fox, 12 times!<|endoftext|>'s  \n\n x")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s%d" % ((i or 0) % 3) if i != 5 else None, "clash") for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, score string").repartition(4).cache()


def ranked(texts, items, k):
    """Every document scored for every query."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    held = [Counter(terms(t)) for _, t in texts]
    n, total = sum(map(bool, held)), sum(map(Counter.total, held))
    asked: dict[int | None, set[str]] = {}
    for i, text in items:
        asked.setdefault(i, set()).update(terms(text))
    out = []
    for item, words in asked.items():
        weight = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(w in h for h in held) + 1))) for w in words}
        scores = []
        for (i, _), h in zip(texts, held):
            norm = 10 + 90 * h.total() * n // total
            score = sum(weight[w] * (10**9 * h[w] // (1000 * h[w] + 8 * norm)) for w in words if h[w])
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores, key=best_first)[:k], 1)]
    return out


def best_first(row):
    score, missing, i = row
    return score, missing, i or 0


def test_search_equals_scoring_everything(spark, docs, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 60)
    monkeypatch.setattr(ranked_search, "SLICE_TERMS", 20)
    items = [(1, prose(30)), (2, COPY[:60]), (3, None), (4, "none-such"), (5, WORDS[0]), (5, WORDS[1]), (None, prose(5)), (6, LONG[:900])]
    got = ranked_search.search(docs, spark.createDataFrame(items, "item_id bigint, text string"), k=4)
    assert Counter(map(tuple, got.collect())) == Counter(ranked(TEXTS, items, 4))


def test_signatures_miss_no_term():
    key = np.random.default_rng(2).integers(1, 1 << 63, 4000).astype(np.uint64)
    document, times = np.sort(np.arange(4000) % 7), np.arange(4000) % 30 + 1
    shard = ranked_search.Shard(document, key, times, 7)
    assert (shard.most_times(key, np.full(7, 40))[np.arange(4000), document] >= times).all()


def test_token_counts_equal_the_tokenizers_library(docs):
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(str(path))
    want = Counter()
    for i, text in TEXTS:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        want[i, len((text or "").encode()), n, n > 100] += 1
    assert Counter(map(tuple, whole_tokens.count_tokens(docs, path.read_text(encoding="utf-8"), limit=100).collect())) == want


def test_whole_tokens_are_single_and_none_is_missed():
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, whole = Tokenizer.from_file(str(path)), whole_tokens.MergeTable(path.read_text(encoding="utf-8")).whole_tokens()
    alone = {t for i in range(library.get_vocab_size()) if (t := library.decode([i], skip_special_tokens=False)) != "<|endoftext|>"
             and library.encode(t, add_special_tokens=False).ids == [i]}
    assert whole == alone and len(whole) > 40_000


def test_filter_audit_equals_applying_every_order(spark, docs):
    labels = [(0, 1, 0), (1, 0, 1), (3, 1, None), (63, 1, 1), (65, 1, 0), (65, 0, 0), (None, 1, 1)]
    got = filter_audit.audit(docs, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))
    last, lowest, rows = 1 << 70, {}, []
    for i, text in TEXTS:
        lowest[text or ""] = min(lowest.get(text or "", last), last if i is None else i)
    for i, text in TEXTS:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": (last if i is None else i) > lowest[text]}
        mine = [(q, t) for d, q, t in labels if d == i and i is not None]
        rows.append(("" if i == 5 else "s%d" % ((i or 0) % 3), {f for f in fails if fails[f]},
                     any(q == 1 for q, _ in mine), any(t == 1 for _, t in mine)))
    want, by_filter = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        left = rows
        for step, f in enumerate(order, 1):
            gone, kept = [r for r in left if f in r[1]], [r for r in left if f not in r[1]]
            for part in {r[0] for r in rows}:
                count = lambda some, rule=lambda r: True: sum(r[0] == part and rule(r) for r in some)
                by_filter[part, f] += count(gone)
                want[part, order, step] = [count(kept), count(gone), count(rows, lambda r: f in r[1]) - count(gone),
                                           count(rows, lambda r: r[1] == {f}), count(gone, lambda r: r[2]), count(gone, lambda r: r[3])]
            left = kept
    want = {k: (*v, by_filter[k[0], k[1][k[2] - 1]]) for k, v in want.items()}
    assert {tuple(r[:3]): tuple(r[3:]) for r in got.collect()} == want


def test_term_matrix_holds_every_word_count(docs, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE_CHARACTERS", 100_000)
    matrix, dictionary = filter_audit.term_matrix(docs.select("doc_id", "text"))
    numbered = dictionary.collect()
    words = {r["number"]: r["word"] for r in numbered}
    assert len(words) == len(numbered) == len(set(words.values()))
    got = Counter()
    for shard in matrix.collect():
        for doc, start, end in zip(shard["docs"], shard["starts"], shard["starts"][1:]):
            row = {words[w]: n for w, n in zip(shard["words"][start:end], shard["counts"][start:end])}
            got[doc["doc_id"], frozenset(row.items())] += 1
    assert got == Counter((i, frozenset(Counter((t or "").split()).items())) for i, t in TEXTS)


def test_empty_tables(spark, docs):
    none, definition = docs.limit(0), Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    items = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert ranked_search.search(none, items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0
    assert whole_tokens.count_tokens(none, definition, 512).count() == 0
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filter_audit.audit(none, labels).count() == 0
