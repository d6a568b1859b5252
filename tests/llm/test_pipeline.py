"""The whole pipeline on made-up rows with null and repeated ids, and classifiers on very long texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chartlake.llm import labelled, toxicity

PICK = random.Random(11)
WORDS = ["".join(PICK.choice("abcdefgh") for _ in range(PICK.randrange(2, 8))) for _ in range(3000)]


def prose(n: int) -> str:
    return " ".join(PICK.choice(WORDS) for _ in range(n))


COPY, UNKNOWN, SHARED = prose(150), prose(150), prose(60)
TEXTS = [(i, prose(80)) for i in range(30)] + [
    (30, COPY), (30, COPY), (31, COPY), (None, COPY), (None, COPY + " end"),  # one stays, the first
    (None, UNKNOWN), (None, UNKNOWN),  # one stays, though it has no id
    (40, prose(90)), (40, prose(90)),  # different texts under one id both stay
    (41, f"{prose(50)} {SHARED} {prose(50)}"), (42, f"{prose(70)} {SHARED} {prose(70)}"), (43, None), (44, "")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The rows as a table, with labels that call every document clean and good."""
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "xx", "s", None if t is None else len(t), "clash") for i, t in TEXTS]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, score string").repartition(
        3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(10)], "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_stages_keep_one_row_of_each_group_with_its_text(spark, folder):
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
        seen[name] = docs.collect()
        if i < 4:
            assert tuple(docs.columns) == corpus_pipeline.COLUMNS
    assert len(seen["toxicity"]) == len(seen["quality"]) == len(TEXTS)
    once = sorted(((r.doc_id, r.text) for r in seen["near duplicates"]), key=str)
    gone = [(30, COPY), (31, COPY), (None, COPY), (None, COPY + " end"), (None, UNKNOWN), (44, "")]
    want = list(TEXTS)
    for row in gone:
        want.remove(row)
    assert once == sorted(want, key=str)
    cut = {(r.doc_id, r.text): r.n_chars for r in seen["repeated passages"]}
    assert len(cut) == len(want) and (30, COPY) in cut and (None, UNKNOWN) in cut
    assert not any(SHARED in (text or "") for _, text in cut) and all(n == (None if t is None else len(t)) for (_, t), n in cut.items())
    assert sum(r.piece == 0 for r in seen["packing"]) == len(want)


def test_pipeline_runs_on_an_empty_table(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_very_long_clean_texts_are_not_toxic(spark):
    clean = [f"{prose(6)}. {prose(7)}. {prose(5)}." for _ in range(300)]
    toxic = [f"{prose(6)}. You vile toad, {prose(3)}! {prose(5)}." for _ in range(40)]  # made up for the test
    model = toxicity.fit(clean + toxic, np.array([0] * 300 + [1] * 40))
    long = " ".join(f"{prose(8)}." for _ in range(5000))
    rows = [(1, long), (2, f"{long} You vile toad!"), (3, toxic[0]), (3, toxic[0]), (None, clean[0])]
    got = toxicity.score(spark.createDataFrame(rows, "doc_id bigint, text string"), model).collect()
    assert [(r.doc_id, r.predicted) for r in got] == [(1, 0), (2, 1), (3, 1), (3, 1), (None, 0)]


def test_noisy_or_of_sentences():
    p, text = np.array([0.9, 0.5, 0.2, 0.6]), np.array([0, 0, 1, 3])
    got = toxicity.any_toxic(np.log(p / (1 - p)), text, 4)
    want = [1 - 0.1 * 0.5, 0.2, 0, 0.6]
    assert np.abs(got - want).max() < 0.05 and got[2] == 0


def test_sample_has_long_texts_and_is_bounded(spark):
    docs = spark.createDataFrame([(i, "x" * (400 if i % 5 else 900), i) for i in range(40)], "doc_id bigint, text string, n_chars bigint")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id bigint, toxic int")
    whole = labelled.labelled_sample(docs, labels, "toxic", F.lit(True), characters=40_000)
    assert len(whole) == 40
    some = labelled.labelled_sample(docs, labels, "toxic", F.lit(True), characters=20_000)["text"].str.len()
    assert 18_000 < some.sum() <= 20_000 and some.max() == 900
