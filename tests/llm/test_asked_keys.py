"""A block of texts gathers the keys that it asks for without piling up those that recur."""

import numpy as np
import pyarrow as pa

from chartlake.llm import suffix_tree


def test_recurring_keys_are_merged_on_the_way(monkeypatch):
    tree = suffix_tree.SuffixTree(np.full(16, 2**64 - 1, np.uint64), 2, 0, 0, 0)
    text = pa.table({"text": [" ".join(f"word{i}" for i in range(100))]})
    once, sizes, distinct = suffix_tree.asked_keys(tree, text), [], suffix_tree.distinct
    monkeypatch.setattr(suffix_tree, "HELD_KEYS", 100)
    monkeypatch.setattr(suffix_tree, "distinct", lambda keys: sizes.append(len(keys)) or distinct(keys))
    many = suffix_tree.asked_keys(tree, pa.concat_tables([text] * 50))
    assert np.array_equal(many, once) and max(sizes) < 5 * len(once)
