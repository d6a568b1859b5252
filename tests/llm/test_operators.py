"""Operators on small made-up rows, odd ones included, against brute force and round trips."""

from __future__ import annotations

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chartlake.llm import bpe, jobs, packing, quality, repeats, simhash, sketch, suffix_tree, topk, toxicity, warc

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"


def made_up_texts() -> list[str | None]:
    """Made up for the test: copies, near copies, shared passages, repetition, null, empty and long texts."""
    pick = random.Random(7)
    word = lambda: "".join(pick.choice("abcdeé") for _ in range(pick.randrange(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    base, passage = prose(120), prose(60)
    return [None, "", " \t\n", "one", base, base, base + " end", f"{prose(30)} {passage} {prose(9)}",
            f"{prose(5)} {passage}", "ab " * 200, "a" * 700, prose(3000), prose(40), "two words"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, "s", None, "clash") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def test_near_duplicates_reach_every_link(docs):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: int(r["fingerprint"], 16) for i, r in got.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = min(group[a], group[b])
    assert {i: r["component_id"] for i, r in got.items()} == group
    assert prints[0] == prints[1] == prints[2] == 0


def test_repeated_passages_equal_brute_force(docs):
    texts = {i: (t or "").encode() for i, t in enumerate(made_up_texts())}
    seen: dict[bytes, int] = {}
    for t in texts.values():
        for i in range(len(t) - 199):
            seen[t[i:i + 200]] = seen.get(t[i:i + 200], 0) + 1
    for r in repeats.without_repeats(docs).collect():
        text = texts[r["doc_id"]]
        gone = {j for i in range(len(text) - 199) if seen[text[i:i + 200]] > 1 for j in range(i, i + 200)}
        assert bytes(r["kept"]) == bytes(c for i, c in enumerate(text) if i not in gone), r["doc_id"]


def test_edited_texts_follow_descending_ids(docs):
    texts = [t or "" for t in made_up_texts()]
    rows = {r["doc_id"]: r for r in sketch.edited_fingerprints(docs).collect()}
    for i, text in enumerate(texts):
        half = len(text) // 2
        edited = text[:len(text) - half] + texts[i - 1][:half]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i]["near_edited"] <= 1 and 0 <= rows[i]["near_next"] <= 1
    assert rows[4]["fingerprint"] == rows[5]["fingerprint"] and rows[5]["near_next"] == 1


def test_sketches_estimate_containment_and_merge(spark):
    pick = random.Random(9)
    words = [f"w{pick.randrange(10**6)}" for _ in range(6000)]  # made up for the test
    rows = [(" ".join(words), " ".join(words[:600])), (" ".join(words[:1350]), " ".join(words[900:3000])), ("a b", "a b"), ("", "a b")]
    frame = sketch.with_sketch(sketch.with_sketch(spark.createDataFrame(rows, "one string, two string"), "one", "a"), "two", "b")
    both = sketch.with_sketch(frame.withColumn("both", F.concat_ws(" ", "one", "two")), "both", "c").withColumn("m", sketch.merged("a", "b"))
    shingles = lambda t: {tuple(t.split()[i:i + 5]) for i in range(max(1, len(t.split()) - 4))} if t.split() else set()
    for row in both.select("one", "two", sketch.likeness("a", "b").alias("alike"), sketch.likeness("a", "b", True).alias("within"),
                           sketch.likeness("m", "c").alias("merged")).collect():
        a, b = shingles(row.one), shingles(row.two)
        assert row.alike == pytest.approx(len(a & b) / len(a | b), abs=0.05)
        assert row.within == pytest.approx(len(a & b) / min(len(a), len(b)) if a else 0, abs=0.08)
        assert len(a | b) < 5 or row.merged > 0.98


def test_rows_without_an_id_have_no_neighbour(spark):
    rows = [(1, "aaaa"), (2, "bbbb"), (None, "cccc"), (None, "dddd")]
    got = sketch.edited_fingerprints(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    edited = {hashlib.sha256(t.encode()).hexdigest() for t in ("aabb", "bbaa", "cc", "dd")}
    assert {r.edited_sha256 for r in got} == edited


def test_encoding_equals_the_tokenizers_library():
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    codec, library = bpe.BytePairCodec(path.read_text(encoding="utf-8")), Tokenizer.from_file(str(path))
    pick = random.Random(5)
    parts = ["a", "aa", " ", "  ", "\n", "the", "ing", "é", "中", "😀", "12", "<|endoftext|>", "'s", "!", "\x00"]
    for text in [*(t or "" for t in made_up_texts()), *("".join(pick.choices(parts, k=20)) for _ in range(500))]:
        ids = codec.encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text
        assert codec.count(text) == len(ids)


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "u", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "u", None), (4, "u", "é" * 9), (None, "u", "z")]
    folder = str(tmp_path / "warc")
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), folder)
    got = {r["page_id"]: r for r in warc.read_archives(spark, folder).collect()}
    assert {k: (r["record_type"], r["refers_to"], r["payload_bytes"]) for k, r in got.items()} == {
        1: ("revisit", 2, 8), 2: ("response", None, 8), 3: ("response", None, 0), 4: ("response", None, 18),
        None: ("response", None, 1)}
    data = Path(got[4]["bundle"].removeprefix("file:")).read_bytes()
    assert warc.parsed(warc.read_record(data, 4))[1].decode() == "é" * 9
    with zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True) as whole:
        assert whole.read().startswith(b"WARC/1.1\r\n")


def test_packing_places_every_token_once(spark):
    rows = [(i, n) for i, n in enumerate([None, 0, 1, 5, 16, 17, 40, 7, 7, 9])]
    got = packing.pack(spark.createDataFrame(rows, "doc_id bigint, n_tokens int"), lengths=(4, 8, 16)).toPandas()
    assert got.groupby("doc_id")["n_tokens"].sum().tolist() == [n or 0 for _, n in rows]
    bins = got.dropna().groupby("bin_id").agg(used=("n_tokens", "sum"), length=("bin_length", "first"))
    assert (bins["used"] <= bins["length"]).all() and ((bins["used"] > bins["length"] / 2) | (bins["length"] == 4)).all()


def least_cost(sizes: tuple[int, ...], lengths: tuple[int, ...]) -> float:
    """The cheapest of all ways to deal the pieces into sequences."""
    def deal(i: int, bins: list[int]) -> float:
        if i == len(sizes):
            return sum(packing.sequence_cost(packing.shrunk(used, lengths)) for used in bins)
        ways = [deal(i + 1, [*bins, sizes[i]])]
        for b, used in enumerate(bins):
            if used + sizes[i] <= lengths[-1]:
                ways.append(deal(i + 1, [*bins[:b], used + sizes[i], *bins[b + 1:]]))
        return min(ways)

    return deal(0, [])


def test_packing_is_close_to_the_least_cost():
    pick, lengths = random.Random(4), (64, 128, 256, 512)
    best = made = 0.0
    used: set[int] = set()
    for _ in range(60):
        sizes = sorted((pick.randrange(1, pick.choice([60, 200, 512])) for _ in range(7)), reverse=True)
        bins = packing.packed(sizes, lengths)
        assert sorted(i for _, held in bins for i in held) == list(range(7))
        cost = sum(packing.sequence_cost(n) for n, _ in bins)
        used |= {n for n, _ in bins}
        best, made = best + least_cost(tuple(sizes), lengths), made + cost
    assert best <= made < 1.05 * best and used == set(lengths)


def test_sequences_are_filled_by_model_tokens(docs):
    library = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    got = {r["doc_id"]: r["n_tokens"] for r in jobs.sequence_sizes(docs).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) + 1
                   for i, t in enumerate(made_up_texts())}


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_VECTORS", 60)
    values = np.random.default_rng(1).integers(-3, 3, (200, 4)) / 256
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (901, [float("nan")] * 4), (902, [None] * 4)]
    rows += rows[:1] + rows[50:51]  # two queries occur twice
    vectors = topk.whole_vectors(spark.createDataFrame(rows, "id bigint, v array<double>"), "id", "v")
    got = [tuple(r) for r in topk.top_k(vectors, F.col("id") % 50 == 0, k=5).orderBy("query_id", "rank").collect()]
    scores = np.floor(values * 256).astype(int) @ np.floor(values * 256).astype(int).T
    assert got == [(q, k + 1, i, -s) for q in range(0, 200, 50)
                   for k, (s, i) in enumerate(sorted((-int(scores[q, i]), i) for i in [*range(200), 0, 50] if i != q)[:5])]


def test_tree_beats_word_frequencies_on_held_out_text(spark):
    rows = [(i, "der hund und der mann " * 9 if i % 2 else "the dog and the man " * 9) for i in range(60)] + [(60, None)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = suffix_tree.score(frame, F.col("doc_id") % 5 == 1).toPandas()
    held = got[got["held_out"]]
    assert len(got) == 61 and (held["score"] > held["base_score"]).all()
    assert got.loc[got["doc_id"] == 60, "n_tokens"].item() == 1


def test_tree_knows_rare_words_by_long_contexts(spark):
    rare = ["p m n a", "q m n b"] * 40  # made up for the test: three words tell the fourth
    texts = [" ".join(f"w{i}" for i in range(k, k + 1000)) for k in range(0, 100_000, 1000)] + rare
    rows = [(i, t, False) for i, t in enumerate(texts)] + [(-1, "p m n a", True), (-2, "p m n b", True)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, held boolean")
    got = {r["doc_id"]: r for r in suffix_tree.score(frame, F.col("held")).where("held_out").collect()}
    assert got[-1]["base_score"] == pytest.approx(got[-2]["base_score"])
    assert got[-1]["score"] > got[-2]["score"] + 1


def test_classifiers_find_their_label():
    bad = ["All is well here. You vile toad! Good day."] * 8  # made up for the test
    good = ["All is well here. Good day to you."] * 40
    labels = np.array([1] * 8 + [0] * 40)
    model = toxicity.fit(bad + good, labels)
    assert len(model.features) and model.weights.max() > 1
    fitted = quality.fit(bad + good, np.full(48, 30), labels)
    data = np.frombuffer((bad[0] + good[0]).encode(), np.uint8)
    scores = fitted.logits(quality.features(data, np.array([0, len(bad[0]), len(data)]), np.full(2, 30)))
    assert scores[0] > scores[1]


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    assert simhash.near_duplicates(none).count() == 0
    assert repeats.without_repeats(none).count() == 0
    assert sketch.edited_fingerprints(none).count() == 0
    assert packing.pack(none.select("doc_id", F.lit(1).alias("n_tokens"))).count() == 0
    assert suffix_tree.score(none, F.lit(False)).count() == 0
    assert toxicity.score(none, toxicity.fit([], np.zeros(0))).count() == 0
    assert quality.score(none, quality.fit([], np.zeros(0), np.zeros(0))).count() == 0
