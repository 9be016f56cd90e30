"""Merge, delete+insert and append on small hand-made tables with NULL and repeated keys."""

# All tables in this module are made up for the test.

from __future__ import annotations

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from plans_text import plan_text

from tidemark.operators.incremental import incremental
from tidemark.operators.strategies import (
    DuplicateBatchKey,
    align_to_target,
    check_merge_batch,
    delete_insert_rows,
    merge_rows,
    normalize_keys,
)

SCHEMA = "k int, k2 string, v string"
TARGET = [(1, "a", "old1"), (2, "a", "old2a"), (2, "b", "old2b"), (3, "a", "old3"), (None, "a", "oldN")]
BATCH = [(1, "b", "new1"), (2, "a", "new2"), (4, "a", "new4x"), (4, "a", "new4y"), (None, "a", "newN")]


def values(df):
    return sorted(r["v"] for r in df.collect())


def test_merge_single_key_updates_every_matching_row(spark):
    t, s = spark.createDataFrame(TARGET, SCHEMA), spark.createDataFrame(BATCH, SCHEMA)
    check_merge_batch(t, s, ["k"])
    assert values(merge_rows(t, s, ["k"])) == sorted(
        ["new1", "new2", "new2", "new4x", "new4y", "newN", "old3", "oldN"]
    )


def test_delete_insert_single_key_keeps_only_batch_rows(spark):
    t, s = spark.createDataFrame(TARGET, SCHEMA), spark.createDataFrame(BATCH, SCHEMA)
    assert values(delete_insert_rows(t, s, ["k"])) == sorted(
        ["new1", "new2", "new4x", "new4y", "newN", "old3", "oldN"]
    )


@pytest.mark.parametrize("rows", [merge_rows, delete_insert_rows])
def test_composite_key(spark, rows):
    t, s = spark.createDataFrame(TARGET, SCHEMA), spark.createDataFrame(BATCH, SCHEMA)
    assert values(rows(t, s, ["k", "k2"])) == sorted(
        ["new1", "new2", "new4x", "new4y", "newN", "old1", "old2b", "old3", "oldN"]
    )


def test_merge_refuses_repeated_matching_key(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    s = spark.createDataFrame(BATCH + [(2, "c", "again")], SCHEMA)
    with pytest.raises(DuplicateBatchKey):
        check_merge_batch(t, s, ["k"])


@pytest.mark.parametrize("keys", [["k"], ["k", "k2"]])
@pytest.mark.parametrize("rows", [merge_rows, delete_insert_rows])
def test_large_batch_is_looked_up_without_sorting_the_target(spark, rows, keys):
    t, s = spark.createDataFrame(TARGET, SCHEMA), spark.createDataFrame(BATCH, SCHEMA)
    check_merge_batch(t, s, keys, large=True)
    found = rows(t, s, keys, large=True)
    assert values(found) == values(rows(t, s, keys))
    assert "ShuffledHashJoin" in plan_text(found) and "Sort" not in plan_text(found, "simple")
    with pytest.raises(DuplicateBatchKey):
        check_merge_batch(t, s.unionByName(s), keys[:1], large=True)


def test_a_load_of_many_rows_is_joined_as_a_large_batch(spark, ws, monkeypatch):
    seen = []
    monkeypatch.setattr("tidemark.operators.incremental.LARGE_BATCH", len(BATCH) - 1)
    monkeypatch.setattr("tidemark.operators.partitions.merge_rows", lambda *a: seen.append(a[-1]) or merge_rows(*a))
    name = ws.table("large_batch")
    incremental(spark, name, spark.createDataFrame(TARGET, SCHEMA), partition_by=["k2"])
    loaded = incremental(spark, name, spark.createDataFrame(BATCH, SCHEMA), unique_key="k").table(spark)
    assert values(loaded) == ["new1", "new2", "new2", "new4x", "new4y", "newN", "old3", "oldN"] and seen == [True]


def test_merge_null_value_overwrites(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    s = spark.createDataFrame([(3, "a", None)], SCHEMA)
    out = {(r["k"], r["v"]) for r in merge_rows(t, s, ["k"]).collect()}
    assert (3, None) in out and (3, "old3") not in out


def test_empty_batch_changes_nothing(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    s = spark.createDataFrame([], SCHEMA)
    assert values(merge_rows(t, s, ["k"])) == values(t)
    assert values(delete_insert_rows(t, s, ["k"])) == values(t)


def test_align_by_name_ignoring_case_and_dropping_extras(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    s = spark.createDataFrame([("x", "new", 9, 1.5)], "V string, k2 string, K int, extra double")
    aligned = align_to_target(s, t.schema)
    assert aligned.columns == ["k", "k2", "v"]
    assert aligned.collect()[0].asDict() == {"k": 9, "k2": "new", "v": "x"}


def test_align_rejects_missing_column(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    with pytest.raises(ValueError):
        align_to_target(spark.createDataFrame([(1, "a")], "k int, k2 string"), t.schema)


def test_key_validation():
    assert normalize_keys(None) is None
    assert normalize_keys("k") == ["k"]
    with pytest.raises(ValueError):
        normalize_keys([])


def _store(spark, ws, rows, name="t"):
    name = ws.table(name)
    incremental(spark, name, spark.createDataFrame(rows, SCHEMA))
    return name


@pytest.mark.parametrize("strategy", ["merge", "delete+insert", "append"])
def test_keyless_loads_append(spark, ws, strategy):
    name = _store(spark, ws, TARGET)
    incremental(spark, name, spark.createDataFrame(BATCH, SCHEMA), strategy=strategy)
    assert spark.table(name).count() == 10


def test_failed_merge_leaves_target_unchanged(spark, ws):
    name = _store(spark, ws, TARGET)
    bad = spark.createDataFrame(BATCH + [(2, "z", "again")], SCHEMA)
    with pytest.raises(DuplicateBatchKey):
        incremental(spark, name, bad, unique_key="k")
    assert values(spark.table(name)) == values(spark.createDataFrame(TARGET, SCHEMA))
    assert [t.name for t in spark.catalog.listTables(ws.schema) if "__tm_" in t.name] == []


@pytest.mark.parametrize("bad", [dict(strategy="upsert"), dict(unique_key=[])])
def test_invalid_configuration_fails_before_writing(spark, ws, bad):
    name = _store(spark, ws, TARGET)
    with pytest.raises(ValueError):
        incremental(spark, name, spark.createDataFrame(BATCH, SCHEMA), **bad)
    assert spark.table(name).count() == len(TARGET)


def test_view_target_or_full_refresh_rebuilds(spark, ws):
    name = ws.table("t")
    spark.sql(f"CREATE VIEW {name} AS SELECT 1 AS k, 'a' AS k2, 'view' AS v")
    incremental(spark, name, spark.createDataFrame(BATCH, SCHEMA), unique_key="k")
    assert values(spark.table(name)) == sorted(r[2] for r in BATCH)
    incremental(spark, name, spark.createDataFrame(TARGET, SCHEMA), unique_key="k", full_refresh=True)
    assert values(spark.table(name)) == sorted(r[2] for r in TARGET)


# Random small tables with NULL and repeated keys, against DuckDB's own DML.
key = st.one_of(st.none(), st.integers(0, 4))
row = st.tuples(key, st.sampled_from(["a", "b"]), st.text("xyz", max_size=3))


def _duck(target, batch, sql):
    con = duckdb.connect()
    con.sql("CREATE TABLE t (k INTEGER, k2 VARCHAR, v VARCHAR)")
    con.sql("CREATE TABLE s (k INTEGER, k2 VARCHAR, v VARCHAR)")
    if target:
        con.executemany("INSERT INTO t VALUES (?, ?, ?)", target)
    if batch:
        con.executemany("INSERT INTO s VALUES (?, ?, ?)", batch)
    con.sql(sql)
    return sorted(con.sql("SELECT * FROM t").fetchall(), key=repr)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=st.lists(row, max_size=6), batch=st.lists(row, max_size=6))
def test_delete_insert_matches_duckdb(spark, target, batch):
    t, s = spark.createDataFrame(target, SCHEMA), spark.createDataFrame(batch, SCHEMA)
    ours = sorted((tuple(r) for r in delete_insert_rows(t, s, ["k"]).collect()), key=repr)
    theirs = _duck(target, batch, "DELETE FROM t WHERE k IN (SELECT k FROM s WHERE k IS NOT NULL); "
                                  "INSERT INTO t SELECT * FROM s")
    assert ours == theirs


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=st.lists(row, max_size=6), batch=st.lists(row, max_size=6))
def test_merge_matches_duckdb(spark, target, batch):
    t, s = spark.createDataFrame(target, SCHEMA), spark.createDataFrame(batch, SCHEMA)
    t_keys = {r[0] for r in target if r[0] is not None}
    counts = {}
    for r in batch:
        counts[r[0]] = counts.get(r[0], 0) + 1
    ambiguous = any(k in t_keys and n > 1 for k, n in counts.items() if k is not None)
    if ambiguous:
        with pytest.raises(DuplicateBatchKey):
            check_merge_batch(t, s, ["k"])
        return
    check_merge_batch(t, s, ["k"])
    ours = sorted((tuple(r) for r in merge_rows(t, s, ["k"]).collect()), key=repr)
    theirs = _duck(target, batch, "MERGE INTO t USING s ON t.k = s.k "
                                  "WHEN MATCHED THEN UPDATE SET k = s.k, k2 = s.k2, v = s.v "
                                  "WHEN NOT MATCHED THEN INSERT VALUES (s.k, s.k2, s.v)")
    assert ours == theirs


def test_merge_with_awkward_column_names(spark):
    t = spark.createDataFrame([(1, "a", None)], "k int, `we{ird}` string, `b``q` string")
    s = spark.createDataFrame([(1, "b", "x"), (2, "c", None)], "k int, `we{ird}` string, `b``q` string")
    out = merge_rows(t, s, ["k"])
    assert out.columns == ["k", "we{ird}", "b`q"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "b", "x"), (2, "c", None)]
    assert [v.name for v in spark.catalog.listTables() if v.isTemporary] == []


row2 = st.tuples(key, st.one_of(st.none(), st.sampled_from(["a", "b"])), st.text("xyz", max_size=3))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=st.lists(row2, max_size=6), batch=st.lists(row2, max_size=6))
def test_composite_keys_match_duckdb(spark, target, batch):
    t, s = spark.createDataFrame(target, SCHEMA), spark.createDataFrame(batch, SCHEMA)
    keys = ["k", "k2"]
    ours = sorted((tuple(r) for r in delete_insert_rows(t, s, keys).collect()), key=repr)
    theirs = _duck(target, batch, "DELETE FROM t WHERE (k, k2) IN (SELECT k, k2 FROM s "
                                  "WHERE k IS NOT NULL AND k2 IS NOT NULL); INSERT INTO t SELECT * FROM s")
    assert ours == theirs
    t_keys = {(a, b) for a, b, _ in target if a is not None and b is not None}
    counts = {}
    for a, b, _ in batch:
        counts[(a, b)] = counts.get((a, b), 0) + 1
    if any(k in t_keys and n > 1 for k, n in counts.items()):
        with pytest.raises(DuplicateBatchKey):
            check_merge_batch(t, s, keys)
        return
    check_merge_batch(t, s, keys)
    ours = sorted((tuple(r) for r in merge_rows(t, s, keys).collect()), key=repr)
    theirs = _duck(target, batch, "MERGE INTO t USING s ON t.k = s.k AND t.k2 = s.k2 "
                                  "WHEN MATCHED THEN UPDATE SET k = s.k, k2 = s.k2, v = s.v "
                                  "WHEN NOT MATCHED THEN INSERT VALUES (s.k, s.k2, s.v)")
    assert ours == theirs
