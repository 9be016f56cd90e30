"""The manifest against a plain Merkle tree. All rows are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from tidemark.llm import manifest


def joined(*digests):
    return sha256("".join(digests).encode()).hexdigest()


def leaf(values):
    return joined(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """Each node's siblings on its way up, and the top."""
    places, siblings = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for way, at in zip(siblings, places):
            way += [nodes[i] for i in range(at // 2 * 2, min(at // 2 * 2 + 2, len(nodes))) if i != at]
        nodes, places = [joined(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)], [at // 2 for at in places]
    return siblings, nodes[0]


def brute_force(rows):
    """{id: (leaf, subroot, root, proof)} of rows (id, lang, text, size)."""
    groups = {}
    for row in sorted(rows):
        groups.setdefault(b"" if row[1] is None else b" " + row[1].encode(), []).append(row)
    ways = {name: climb([leaf(r) for r in group]) for name, group in groups.items()}
    over, root = climb([ways[name][1] for name in sorted(groups)])
    found = {}
    for above, name in zip(over, sorted(groups)):
        for row, way in zip(groups[name], ways[name][0]):
            found[row[0]] = (leaf(row), ways[name][1], root, joined(*way, *above))
    return found


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_proofs_and_roots_match_a_plain_tree(spark, levels):
    pick = np.random.default_rng(levels)
    langs = [None, "", "a", "É", "en", *["de"] * 9]
    rows = [(i * 3, langs[pick.integers(len(langs))], [None, "", "é\n", "text"][i % 4], None if i % 5 == 0 else i) for i in range(83)]
    table = spark.createDataFrame(
        [(*row, row[3] and row[3] + (row[0] % 7 == 0), "x", 0) for row in rows],
        "doc_id long, lang string, text string, size long, arrived long, digest string, place int",
    )
    found = manifest.verify_rows(
        table, ["doc_id", "lang", "text", "size"], series="lang", order="doc_id", received={"size": "arrived"}, levels=levels
    ).collect()
    expected = brute_force(rows)
    assert len(found) == len(rows)
    for r in found:
        assert (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) == expected[r["doc_id"]]
    # A changed row leads to the root of the table that has this row changed.
    for r in found[:20]:
        received = [(a, b, c, d and d + (a % 7 == 0)) if a == r["doc_id"] else (a, b, c, d) for a, b, c, d in rows]
        assert r["folded_root"] == brute_force(received)[r["doc_id"]][2]
    assert {r["doc_id"] for r in found if not r["verified"]} == {a for a, _, _, d in rows if d and a % 7 == 0}


def test_repeated_rows_and_no_rows(spark):
    table = spark.createDataFrame([(None, "a"), (None, "a"), (1, None), (1, "b")], "id int, lang string")
    found = manifest.verify_rows(table, ["id", "lang"], series="lang", order="id").collect()
    assert len(found) == 4 and all(r["verified"] for r in found) and len({r["root"] for r in found}) == 1
    assert manifest.verify_rows(table.limit(0), ["id", "lang"], series="lang", order="id").collect() == []
    alone = manifest.verify_rows(table.limit(1), ["id", "lang"], series="lang", order="id").first()
    assert alone["leaf"] == alone["subroot"] == alone["root"] == alone["folded_root"]
