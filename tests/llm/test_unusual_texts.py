"""Text operators on long and templated input. All texts are made up for the tests."""

from __future__ import annotations

import resource
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from plans_text import plan_text

from tidemark.llm import decontamination, language


def peak_mb():
    return resource.getrusage(resource.RUSAGE_SELF).ru_maxrss / 1024


def test_vectors_of_many_letter_runs_take_little_memory():
    pick = np.random.default_rng(1)
    long = "".join(map(chr, pick.integers(0x4E00, 0x9F00, 1_000_000)))
    short = ["".join(map(chr, pick.integers(0x4E00, 0x9F00, 30))) for _ in range(1000)]
    language.text_vectors(["warm up"])
    before = peak_mb()
    alone = language.text_vectors([long])
    together = language.text_vectors(short)
    assert peak_mb() - before < 1000
    assert np.linalg.norm(alone) == pytest.approx(1, abs=1e-3)
    apart = np.concatenate([language.text_vectors([text]) for text in short[:20]])
    assert np.abs(together[:20] - apart).max() < 1e-5


def edited(pick, text, edits):
    text = list(text)
    for _ in range(edits):
        at = int(pick.integers(len(text)))
        text[at : at + 1] = [["", "#", text[at] + "#"][pick.integers(3)]]
    return "".join(text)


def test_items_that_share_a_sentence_are_all_found(monkeypatch):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", 5_000)
    monkeypatch.setattr(decontamination, "COMMON", 64)
    pick = np.random.default_rng(3)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz     "))

    def some(size):
        return "".join(pick.choice(letters, size)).replace("  ", " x")

    shared = "choose the best answer to the question below and explain it in one sentence: "
    items = [(i, shared + some(pick.integers(4, 150))) for i in range(100)] + [(100, shared), (101, some(6)), (102, some(90))]
    texts = []
    for item, text in items:
        budget = int(len(text) * decontamination.EDIT_RATE) if len(text) > 7 else 0
        texts.append(some(pick.integers(0, 80)) + edited(pick, text, pick.integers(0, budget + 1)) + some(pick.integers(0, 80)))
    found = set()
    codes, starts = decontamination.normalised(texts)
    for index in decontamination.benchmark_indexes(items):
        for text, item, start, stop, edits in index.matches(codes, starts):
            found.add((text, item))
            assert edits <= int(len(items[item][1]) * decontamination.EDIT_RATE)
    assert {(i, i) for i in range(len(items))} <= found


def test_templated_benchmark_takes_little_memory():
    pick = np.random.default_rng(4)
    shared = "choose the best answer to the question below and explain it in one sentence: "
    items = [(i, shared + " ".join(f"{n:x}" for n in pick.integers(0, 1 << 30, 14))) for i in range(10_000)]
    indexes = decontamination.benchmark_indexes(items)
    texts = [shared * 2_500 + items[7][1]]
    codes, starts = decontamination.normalised(texts)
    before = peak_mb()
    found = [match[:2] for index in indexes for match in index.matches(codes, starts)]
    assert found == [(0, 7)] and peak_mb() - before < 1000


def test_texts_with_very_many_kinds_of_runs_need_little_memory():
    letters = np.array([c for c in map(chr, range(0x100, 0x500)) if c.isalpha() and c.lower() == c])
    texts = ["".join(row) for row in np.random.default_rng(3).choice(letters, (1000, 200))]
    language.text_vectors(texts[:1])
    tracemalloc.start()
    try:
        vectors = language.text_vectors(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.allclose(vectors[:2], language.text_vectors(texts[:2]), atol=1e-6)
    assert peak < 64e6


def test_a_kept_text_is_sent_to_python_once(spark):
    profiles = language.LanguageProfiles(("en",), language.text_vectors(["alpha beta"]))
    docs = spark.createDataFrame([(1, "alpha", "x"), (2, None, "y")], "doc_id long, text string, source string")
    found = language.identify_languages(docs, profiles, keep=docs.columns)
    assert "_text" not in plan_text(found)
    assert [tuple(row)[:4] for row in found.orderBy("doc_id").collect()] == [(1, "alpha", "x", "en"), (2, None, "y", "und")]
