"""The document-term matrix is stored so that a task never holds many of its shards."""

import numpy as np
import pyarrow.parquet as pq

from chartlake.llm import arrays, filter_audit


def test_stored_shards_are_read_a_few_at_a_time(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(filter_audit, "SHARD_BYTES", 10)
    monkeypatch.setattr(filter_audit, "run_dir", lambda session, name: str(tmp_path))
    docs = spark.createDataFrame([(i, f"word number {i}") for i in range(40)], "doc_id bigint, text string").coalesce(1)
    matrix, dictionary = filter_audit.term_matrix(docs)
    assert {(r.doc_id, r.n_words, r.n_distinct) for r in filter_audit.row_sizes(matrix).collect()} == {(i, 3, 3) for i in range(40)}
    assert dictionary.count() == 42
    groups = [file.metadata.row_group(i).num_rows for file in map(pq.ParquetFile, (tmp_path / "shards").glob("*.parquet"))
              for i in range(file.metadata.num_row_groups)]
    assert sum(groups) == 40 and max(groups) <= filter_audit.SHARDS_AT_ONCE


def test_chosen_bytes_are_counted_beside_the_words(spark):
    docs = spark.createDataFrame([(1, "Über A#b & C"), (2, ""), (3, None), (4, "plain")], "doc_id bigint, text string")
    matrix, _ = filter_audit.term_matrix(docs, {"capitals": filter_audit.CAPITALS, "continued": filter_audit.CONTINUED})
    assert {(r.doc_id, r.capitals, r.continued, r.n_words) for r in filter_audit.row_sizes(matrix).collect()} == {
        (1, 2, 1, 4), (2, 0, 0, 0), (3, 0, 0, 0), (4, 0, 0, 1)}


def test_words_hash_alike_wherever_they_stand():
    long = b"y" * (arrays.STRETCH + 5)
    data = np.frombuffer(b"word " + long + b" word " + b"z " * arrays.STRETCH + b"word " + long, np.uint8)
    starts, ends, _ = arrays.word_borders(data, np.array([0, len(data)]))
    hashes = arrays.word_hashes(data, starts, ends)
    assert hashes[0] == hashes[2] == hashes[-2] and hashes[1] == hashes[-1] and len(set(hashes.tolist())) == 3
