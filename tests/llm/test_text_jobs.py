"""Text operators against brute-force versions, round trips and held-out accuracy.

All texts, addresses, numbers and conversations here are made up for the tests.
"""

from __future__ import annotations

import collections
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import (
    chat,
    decontamination,
    fingerprints,
    language,
    line_quality,
    packing,
    personal_data,
    sharding,
    url_filter,
)

DOCS = "doc_id long, text string, key string, size long, spans string"


def docs(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "k", 1, "s") for i, t in enumerate(texts)], DOCS)


def sentences(seed, count, words="alpha beta gamma delta one two three four red green blue".split()):
    pick = np.random.default_rng(seed)
    return " ".join(pick.choice(words, count))


def test_url_rules_and_model(spark):
    urls = ["http://A.com/x", "http://a.com", "http://www.example.com/en/1", "http://b.example.com/en/2?q", "no scheme", None, "x://net/fr/?a"]
    urls += [f"http://good{i}.com/shop/{i}" for i in range(40)] + [f"http://bad{i}.net/fr/{i}" for i in range(40)]
    urls += ["http://good.org/shop/5", "http://bad.org/fr/5", "http://bad.org/fr/5"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("gram", F.lit(1))
    rows = {r["page_id"]: r for r in url_filter.judge_urls(pages, url_filter.SITE_RULES, key="page_id", url="url").collect()}
    assert len(rows) == len(urls)
    assert [rows[i]["rule"] for i in range(7)] == ["com/", None, "www.example.com/en/", "example.com/en/", None, None, "net/fr/"]
    assert [(rows[i]["host"], rows[i]["path"]) for i in (0, 1, 3, 4, 5)] == [("a.com", "/x"), ("a.com", ""), ("b.example.com", "/en/2"), ("", ""), ("", "")]
    assert [rows[len(urls) - k]["verdict"] for k in (3, 2, 1)] == ["allow", "block", "block"]
    assert url_filter.judge_urls(pages.limit(0), url_filter.SITE_RULES, key="page_id", url="url").count() == 0


def test_sketches_recover_all_differences(spark):
    sets = [(set(range(a)), set(range(b, b + c))) for a, b, c in ((5, 0, 5), (9, 3, 9), (60, 30, 400), (1, 7, 1), (3000, 1, 3000))]
    rows = [(p, side, v) for p, pair in enumerate(sets) for side, s in enumerate(pair) for v in s]
    raw = spark.createDataFrame(rows, "pair long, side int, v long")
    digests = raw.select("pair", "side", F.element_at(fingerprints.paragraph_digests(F.col("v").cast("string")), 1).alias("digest"))
    pairs = fingerprints.sketch_tables(digests, ["pair"]).join(digests.groupBy("pair").agg(F.count("*").alias("held")), "pair")
    found = {r["pair"]: r["differing"] for r in fingerprints.count_differences(pairs, digests.select("pair", "digest")).collect()}
    assert found == {p: len(a ^ b) for p, (a, b) in enumerate(sets)}


def test_versions_and_next_documents_are_compared(spark):
    pick = np.random.default_rng(4)
    texts = ["".join(f"line {n}\n" for n in pick.integers(0, 90, size)) for size in (1, 5, 40, 80, 80)] + [None, ""]
    edited = [(t or "")[: len(t or "") // 14 * 7] + "new\n" for t in texts]
    edited[1] = texts[1]
    rows = [(i, t, e, "x") for i, (t, e) in enumerate(zip(texts, edited))]
    versions = spark.createDataFrame(rows, "doc_id long, text string, edited string, own string")
    following = spark.createDataFrame([(i, (i + 1) % len(texts)) for i in range(len(texts))], "doc_id long, next_id long")
    found = {r["doc_id"]: r for r in fingerprints.compare_versions(versions, following, keep=["own"]).collect()}

    def alike(a, b):
        a, b = (set((t or "").splitlines(True)) or {""} for t in (a, b))
        return len(a & b) / len(a | b)

    assert sorted(found) == list(range(len(texts)))
    for i, row in found.items():
        assert row["near_edited"] == pytest.approx(alike(texts[i], edited[i])) and row["own"] == "x"
        assert row["near_next"] == pytest.approx(alike(texts[i], texts[(i + 1) % len(texts)]))
    assert found[1]["fingerprint"] == found[1]["edited_fingerprint"] and found[5]["fingerprint"] == found[6]["fingerprint"]
    assert fingerprints.compare_versions(versions.limit(0), following).count() == 0


def brute_groups(texts, like):
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(upper))
        sets.append({tuple(words[i : i + like.words]) for i in range(max(len(words) - like.words + 1, 1))} if words else set())
    least = list(range(len(texts)))
    pairs = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if a and b and 100 * len(a & b) >= like.percent * len(a | b)]
    for _ in texts:
        for i, j in pairs:
            least[i] = least[j] = min(least[i], least[j])
    links = collections.Counter(i for i, j in pairs if i != j)
    return {i: (len(s), least[i], links[i]) for i, s in enumerate(sets)}


def test_packing_equals_the_tokenizers_ids(spark):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    exact = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [None, "", " ", "a  b", "a \n b   c ", "it's 12 é\u00a0x", "<|endoftext|> a<|endoftext|>", "\n \n x  ", sentences(1, 900), "\t a", "a \t b", "end  ", "one, two. three., ß. 1. x\n. <|endoftext|>. .", "one two, é,"]
    rows = packing.pack(docs(spark, texts), os.path.join(folder, packing.VOCABULARY), length=64).collect()
    ids = [np.array([*exact.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for t in texts]
    for r in rows:
        piece = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert (zlib.crc32(piece.tobytes()), len(ids[r["doc_id"]])) == (r["ids_crc32"], r["doc_tokens"])
    assert sum(r["length"] for r in rows) == sum(map(len, ids))
    places = sorted((r["sequence_id"] * 64 + r["offset"], r["length"]) for r in rows)
    assert all(at + size == after for (at, size), (after, _) in zip(places, places[1:]))
    assert packing.pack(docs(spark, []), os.path.join(folder, packing.VOCABULARY)).count() == 0


def test_quality_of_unseen_documents(spark, sf001):
    model_rows = line_quality.document_quality(spark, sf001.replace("sf0.001", "sf0.01"))
    labels = spark.read.parquet(sf001.replace("sf0.001", "sf0.01") + "/labels.parquet")
    rows = model_rows.where("held_out").join(labels, "doc_id").collect()
    good = np.array([r["score"] for r in rows if r["quality"] == 1])
    bad = np.array([r["score"] for r in rows if r["quality"] == 0])
    assert (good[:, None] > bad).mean() > 0.95
    assert (good >= 0.7).mean() > 0.97


def test_chain_marginals_match_enumeration():
    pick = np.random.default_rng(5)
    lines, logits, pairs = np.array([1, 4, 3]), pick.normal(size=8), pick.normal(size=(2, 2))
    found, expected = line_quality.chain_marginals(logits, lines, pairs)
    at, moves = 0, np.zeros((2, 2))
    for size in lines:
        total, good, joint = 0.0, np.zeros(size), np.zeros((2, 2))
        for state in np.ndindex(*[2] * size):
            weight = np.exp(sum(logits[at + i] * s for i, s in enumerate(state)) + sum(pairs[a, b] for a, b in zip(state, state[1:])))
            total, good = total + weight, good + weight * np.array(state)
            for a, b in zip(state, state[1:]):
                joint[a, b] += weight
        np.testing.assert_allclose(found[at : at + size], good / total)
        at, moves = at + size, moves + joint / total
    np.testing.assert_allclose(expected, moves)


def test_quality_without_labels_or_texts(spark):
    model = line_quality.learn_quality(docs(spark, ["a"]), spark.createDataFrame([], "doc_id long, quality int"))
    rows = line_quality.score_documents(docs(spark, [None, "", "x\n" * 5000]), model).collect()
    assert [round(r["score"], 6) for r in rows] == [0.5, 0.5, 0.5]


def test_quality_is_learned_from_very_long_documents(spark):
    texts = ["a calm line of plain words\n" * 2500, "$$ 50% !!! | >>\n" * 2500]
    model = line_quality.learn_quality(docs(spark, texts), spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int"))
    good, bad = line_quality.score_texts(model, texts)
    assert good > bad + 0.3
    places = line_quality.lines_to_fit(2500, 2000)
    assert len(set(places.tolist())) == 2000 and (places[0], places[-1]) == (0, 2499)


def test_languages(spark):
    english, code = sentences(1, 300), sentences(2, 300, "zur der und nicht ein wir ist auch über für".split())
    rows = [(english, "en"), (code, "de"), (None, "en"), ("12", None)]
    profiles = language.learn_profiles(spark.createDataFrame(rows, "text string, lang string"))
    texts = ["alpha gamma two", "DER und nicht für", None, "", "12 !", "beta " * 9000]
    found = language.identify_languages(docs(spark, texts), profiles, keep=["doc_id", "key"]).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r["score"] <= 1 for r in found)
    none = language.learn_profiles(spark.createDataFrame([], "text string, lang string"))
    assert {r["lang_pred"] for r in language.identify_languages(docs(spark, texts), none, keep=["doc_id"]).collect()} == {"und"}


def test_personal_data(spark):
    texts = ["mail a@b.com@c.org, ip 1.2.3.4 or 1.2.3.256", None, "", "é card 4111 1111 1111 1111", "1" * 30000, "call +49 (30) 1234-567 now"]
    texts += [f'secret token = "{i:040x}"' for i in range(11, 31)] + ['token = "unusual-12345"', "weight 123456789 kg"]
    found = {r["doc_id"]: r["s"] for r in personal_data.find_personal_data(docs(spark, texts)).select("doc_id", personal_data.spans_text(F.col("spans")).alias("s")).collect()}
    assert [found[i] for i in range(6)] == ["email:5:12,ip:23:30", "", "", "card:7:26", "", "phone:5:22"]
    assert found[len(texts) - 2] == "id:9:22"
    assert found[len(texts) - 1] == ""


def test_conversations_are_restored(spark):
    said = ["</s>[INST] ok [/INST]", "<|turn|><\\|end|>", "a\\", None, "[\\INST][INST]", "<|body|>\n"]
    turns = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(zip(["user", "assistant", None, "<|x|>", "assistant", "a\nb"], said))], "conv_id long, turn long, role string, text string")
    done = chat.format_conversations(turns.withColumn("parts", chat.text_parts(F.col("text"))))
    row = done.select(chat.parse_turns(chat.formatted_text(F.col("segments"))).alias("t"), chat.loss_text(F.col("segments")).alias("l")).first()
    assert [(t["role"], t["text"]) for t in row["t"]] == list(zip(["user", "assistant", "", "<|x|>", "assistant", "a\nb"], [s or "" for s in said]))
    assert row["l"] == said[1] + said[4]


def test_attachments_become_placeholders(spark):
    parts = [("text", "see ", None, None), ("image", None, "s3://x/1.png", 2), ("audio", None, "2.wav", None), ("text", "<|image|>", None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {chat.PARTS_TYPE}")
    row = chat.format_conversations(turns).first()
    assert row["segments"][1]["text"] == "see <|image|><|audio|><\\|image|>"
    assert [(a["ref"], a["tokens"]) for a in row["attachments"]] == [("s3://x/1.png", 512), ("2.wav", 25)]
    assert row["attachment_tokens"] == 537


def test_shards_are_even_and_stable(spark):
    rows = spark.range(3001).withColumnRenamed("id", "doc_id").withColumn("shard_key", F.lit("k"))
    few, more = ({r["doc_id"]: r for r in sharding.assign_shards(rows, "doc_id", n).collect()} for n in (8, 9))
    sizes = collections.Counter(r["shard"] for r in few.values())
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(few) == 3001
    assert {(r["shard"], r["slot"]) for r in few.values()} == {(s, k) for s, n in sizes.items() for k in range(n)}
    assert sum(few[i]["shard"] != more[i]["shard"] for i in few) < 0.45 * len(few)
    assert sharding.assign_shards(rows.limit(0), "doc_id", 8).count() == 0


def test_leaks_with_edits(spark):
    item = sentences(9, 30)
    other = sentences(10, 30, "north south east west up down left right".split())
    edited = item[:40].upper() + "x" + item[41:90] + item[92:]
    texts = [None, "", f"intro words {item} end", f"é {edited}", item[: len(item) // 2], "alpha beta " * 5000]
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "short")], "item_id long, text string")
    found = decontamination.find_leaks(docs(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["item_id"], r["edits"]) for r in found] == [(2, 1, 0), (3, 1, 3)]
    assert texts[2][found[0]["start"] : found[0]["stop"]] == item


def test_short_benchmark_items_are_found(spark):
    items = ["abcdefghijklmno"[:size] for size in (15, 14, 13)] + ["Z9", "4 + 3 =", "12345678", "", "é"]
    texts = [f"xx {item[:6]}?{item[7:]} xx" for item in items[:3]] + ["a z9 z9", "is 4 +\n3 = 7", "0123456789", "z", "9", "4 + 3"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(docs(spark, texts), benchmark).collect()
    exact = {(3, 3, 2, 4, 0), (4, 4, 3, 10, 0), (5, 5, 1, 9, 0)}
    assert {tuple(r) for r in found if r["item_id"] > 2} == exact
    assert {(r["doc_id"], r["edits"]) for r in found if r["item_id"] == r["doc_id"] < 3} == {(0, 1), (1, 1), (2, 1)}
