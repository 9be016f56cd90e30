"""Ranked search against a brute-force version. All texts are made up for the tests."""

from __future__ import annotations

import collections
import math
import re

import numpy as np
import pytest

from tidemark.llm import lexical_search

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(UPPER))


def brute_force(texts, item, k):
    docs = [collections.Counter(words(t)) for t in texts]
    n_docs, n_words = sum(bool(d) for d in docs), sum(d.total() for d in docs)
    ranked = []
    for i, doc in enumerate(docs):
        m, score = 100 - 25 + (25 * doc.total() * n_docs) // n_words, 0
        for word in words(item):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(word in d for d in docs) + 1)))
            score += weight * (1_000_000_000 * doc[word] // (1000 * doc[word] + 12 * m))
        if score > 0:
            ranked.append((-score, i))
    return [(rank, i, -score) for rank, (score, i) in enumerate(sorted(ranked)[:k], 1)]


@pytest.mark.parametrize(("block", "tree"), [(200_000, 8_000_000), (60, 2_000)])
def test_ranks_match_brute_force(spark, monkeypatch, block, tree):
    monkeypatch.setattr(lexical_search, "BLOCK_WORDS", block)
    monkeypatch.setattr(lexical_search, "TREE_COUNTS", tree)
    pick = np.random.default_rng(block)
    pool = [*(f"w{n}" for n in range(90)), "É", "é", "日本", "don't", "x\0y", "A_b", "7", "K"]  # the last is the Kelvin sign
    odds = 1 / np.arange(1, len(pool) + 1)

    def some(size):
        return " ".join(pick.choice(pool, size, p=odds / odds.sum()))

    texts = [some(pick.integers(1, 60)) for _ in range(700)] + [None, "", "?!", "w1 " * 50_000]
    texts += texts[:90] + texts[5:6] * 150
    items = [some(12) for _ in range(12)] + ["unknown words", None, "", "w1 W1 w1", texts[3]]
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, words string, rank int")
    benchmark = spark.createDataFrame([(i, t, 5) for i, t in enumerate(items)], "item_id int, text string, score int")
    found = collections.defaultdict(list)
    for r in lexical_search.search(documents.repartition(3), benchmark, k=20).orderBy("item_id", "rank").collect():
        found[r["item_id"]].append((r["rank"], r["doc_id"], r["score"]))
    assert found == {i: best for i, item in enumerate(items) if (best := brute_force(texts, item, 20))}


def test_missing_ids_repeated_items_and_no_rows(spark):
    documents = spark.createDataFrame([(2, "a b"), (None, "a b"), (1, "a b"), (1, "a b"), (4, "c d e f")], "doc_id int, text string")
    items = spark.createDataFrame([(7, "a"), (7, "a"), (None, "c")], "item_id int, text string")
    found = lexical_search.search(documents, items, k=3).collect()
    assert sorted((str(r["item_id"]), r["rank"], str(r["doc_id"])) for r in found) == [
        ("7", 1, "None"), ("7", 1, "None"), ("7", 2, "1"), ("7", 2, "1"), ("7", 3, "1"), ("7", 3, "1"), ("None", 1, "4"),
    ]
    assert lexical_search.search(documents.limit(0), items).collect() == []
    assert lexical_search.search(documents, items.limit(0)).collect() == []
