"""Line dedup against a brute-force version. All texts are made up for the tests."""

from __future__ import annotations

import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import line_dedup
from tidemark.workspace import new_workspace

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(texts, min_docs, min_chars):
    keyed = [[(line, line.strip("\t\n\v\f\r ").translate(UPPER)) for line in (t or "").split("\n")] for t in texts]
    held = collections.Counter(key for lines in keyed for key in {k for _, k in lines})
    gone = {key for key, n in held.items() if n >= min_docs and len(key) >= min_chars}
    return [(len(lines), sum(k in gone for _, k in lines), "\n".join(a for a, k in lines if k not in gone)) for lines in keyed]


@pytest.mark.parametrize(("min_docs", "min_chars", "deliveries"), [(10, 1, 4), (3, 4, 6), (2, 0, 1)])
def test_repeated_lines_match_brute_force(spark, min_docs, min_chars, deliveries):
    pick = np.random.default_rng(min_docs)
    pool = ["", " ", "\t", "One", "one ", " ONE\r", "é", "É", "日本語", "a b", "A  b", " x", "footer, all rights", "x\0y", *(f"line {n}" for n in range(60))]
    weights = 1 / np.arange(1, len(pool) + 1)
    texts = ["\n".join(pick.choice(pool, pick.integers(1, 12), p=weights / weights.sum())) for _ in range(120)]
    texts += [None, "", "\n", "\n\n", texts[0], texts[0], "footer, all rights\n" * 30_000 + "end"]
    rows = [(i, t, "k", 1, "d") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, kept string, delivery int, document string")
    found = line_dedup.drop_repeated_lines(documents, min_docs=min_docs, min_chars=min_chars, deliveries=deliveries)
    result = {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept"]) for r in found.collect()}
    assert result == dict(enumerate(brute_force(texts, min_docs, min_chars)))


def test_no_documents_and_no_keys(spark):
    documents = spark.createDataFrame([(None, "a\nb"), (None, "a\nb"), (None, "c"), (None, None)], "doc_id long, text string")
    found = line_dedup.drop_repeated_lines(documents, min_docs=2).collect()
    assert sorted((r["doc_id"] is None, r["n_lines"], r["n_dropped"], r["kept"]) for r in found) == [
        (True, 1, 0, ""), (True, 1, 0, "c"), (True, 2, 2, ""), (True, 2, 2, ""),
    ]
    assert line_dedup.drop_repeated_lines(documents.limit(0)).collect() == []


def test_runs_are_merged_by_levels_and_deliveries_counted_once(spark):
    runs = line_dedup.LineRuns(new_workspace(spark, "lines"), min_docs=3, fan=2)
    deliveries = [b"aab", b"ac", b"abd", b"ae", b"bc", b"c", b"f"]
    for number, lines in enumerate(deliveries):
        batch = spark.createDataFrame([(bytes([line]),) for line in lines], "line binary")
        runs.add(batch, number)
        runs.add(batch, number)
        assert len(runs.ranges()) == bin(number + 1).count("1")
    assert runs.ranges() == [(0, 3), (4, 5), (6, 6)]
    assert sorted(bytes(r["line"]) for r in runs.repeated().collect()) == [b"a", b"b", b"c"]
    # What a merge that was stopped before its clean-up leaves behind is not counted twice.
    runs._write(batch.groupBy("line").agg(F.lit(9).cast("long").alias("docs")), 1, 1)
    assert runs.ranges() == [(0, 3), (4, 5), (6, 6)]
    with pytest.raises(ValueError, match="came before"):
        runs.add(batch, 9)
