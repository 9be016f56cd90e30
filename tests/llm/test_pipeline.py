"""The first stages of the corpus pipeline on unusual rows."""

# All texts are made up for the test.

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = {
    "en": "the old house by the river was sold to a young family who wanted to live near the water and the woods",
    "de": "das alte haus am fluss wurde an eine junge familie verkauft die nahe am wasser und am wald leben wollte",
}


def documents(spark, texts, langs=None):
    rows = [(i, text, (langs or {}).get(i), None, None if text is None else len(text)) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def shuffled(draw, language, words):
    return " ".join(draw.choices(PROSE[language].split(), k=words))


def test_language_stage_drops_what_is_no_language(spark):
    draw = random.Random(3)
    prose = [shuffled(draw, language, 80) for language in ("en", "de") * 10]
    foreign = " ".join(draw.choices("старый дом у реки был продан молодой семье которая хотела жить рядом с водой".split(), k=80))
    encoded = [foreign, "".join(draw.choices("0123456789abcdef", k=5000))]
    texts = [*prose, *encoded, None, "", "12 34", "ok", shuffled(draw, "de", 60_000), prose[0]]
    docs = documents(spark, texts, {i: ("en", "de")[i % 2] for i in range(20)})
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [*range(20), 25, 26, 27]


@pytest.mark.parametrize("stage", ["keep_known_languages", "keep_one_of_each_group", "mask_personal_data"])
def test_stages_take_empty_tables(spark, stage):
    docs = documents(spark, ["x"]).limit(0)
    found = getattr(corpus_pipeline, stage)(spark, docs, "")
    assert found.columns == docs.columns and found.isEmpty()


def test_one_of_each_group_stays(spark):
    draw = random.Random(4)
    text = shuffled(draw, "en", 400)
    texts = [None, text, text + " again", "", "", text, None, shuffled(draw, "de", 400)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents(spark, texts), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 3, 4, 6, 7]


def test_personal_data_is_masked(spark):
    texts = ["write to jo@example.org now", None, "", "nothing here"]
    found = {r["doc_id"]: (r["text"], r["n_chars"]) for r in corpus_pipeline.mask_personal_data(spark, documents(spark, texts), "").collect()}
    assert found == {0: ("write to <email> now", 20), 1: (None, None), 2: ("", 0), 3: ("nothing here", 12)}
