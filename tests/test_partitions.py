"""Keyed writes to partitioned tables: the same rows as a whole rewrite, and no other file touched."""

# Rows in this module are made up for the test.

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.operators import partitions, relations
from tidemark.operators.incremental import incremental
from tidemark.operators.relations import partition_columns, recover, relation_kind, rewrite_name
from tidemark.operators.strategies import DuplicateBatchKey, delete_insert_rows, merge_rows

SCHEMA = "id bigint, v string, day date, kind string"
STORED = [(1, "a", "2024-01-01", "x"), (2, "b", "2024-01-01", "x"), (3, "c", "2024-01-02", "y"), (4, "d", "2024-01-03", "x"),
          (5, "e", None, "x"), (6, "f", "2024-01-04", None), (4, "d again", "2024-01-03", "x"), (None, "g", "2024-01-01", "it's")]
BATCH = [(3, "moved", "2024-01-01", "y"), (4, "late", None, "x"), (9, "new", "2024-02-01", "x"), (None, "h", "2024-01-01", "x")]


def rows(spark, data):
    texts = spark.createDataFrame(data, SCHEMA.replace("date", "string"))
    return texts.withColumn("day", F.col("day").cast("date"))


def held(df):
    return sorted(map(str, df.select("id", "v", "day", "kind").collect()))


def files(spark, name):
    return set(spark.table(name).inputFiles())


@pytest.mark.parametrize("by", [["day"], ["kind", "day"]])
@pytest.mark.parametrize("strategy", ["merge", "delete+insert"])
def test_only_touched_partitions_are_rewritten(spark, ws, strategy, by):
    name = ws.table("t")
    incremental(spark, name, rows(spark, STORED), partition_by=by)
    before = files(spark, name)
    incremental(spark, name, rows(spark, BATCH), unique_key="id", strategy=strategy)
    change = merge_rows if strategy == "merge" else delete_insert_rows
    assert held(spark.table(name)) == held(change(rows(spark, STORED), rows(spark, BATCH), ["id"]))
    assert partition_columns(spark, name) == by
    # The row of January 4 has a partition of its own either way, and the one of kind "it's" only by kind.
    kept = before & files(spark, name)
    assert len(kept) == len(by) and any("day=2024-01-04" in f for f in kept)
    listed = " ".join(r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect())
    assert "2024-01-02" not in listed and "2024-01-03" not in listed and "2024-02-01" in listed
    assert relation_kind(spark, rewrite_name(name)) is None


def test_failed_merge_changes_nothing(spark, ws):
    name = ws.table("t")
    incremental(spark, name, rows(spark, STORED), partition_by=["day"])
    before = files(spark, name)
    with pytest.raises(DuplicateBatchKey):
        incremental(spark, name, rows(spark, BATCH + [(3, "twice", None, None)]), unique_key="id")
    assert files(spark, name) == before and held(spark.table(name)) == held(rows(spark, STORED))


def test_interrupted_rewrite_is_finished_by_the_next_run(spark, ws, monkeypatch):
    name = ws.table("t")
    incremental(spark, name, rows(spark, STORED), partition_by=["day"])
    stop = pytest.MonkeyPatch()
    stop.setattr(relations, "set_table_properties", lambda *_: 1 / 0)
    stop.setattr(relations, "_drop", lambda *_: 1 / 0)
    batch = rows(spark, BATCH)
    with pytest.raises(ZeroDivisionError):
        partitions.write_keyed(spark, name, spark.table(name), batch, ["id"], "merge")
    stop.undo()
    assert relation_kind(spark, rewrite_name(name)) == "table"
    for _ in range(2):
        recover(spark, name)
        assert held(spark.table(name)) == held(merge_rows(rows(spark, STORED), batch, ["id"]))
    assert relation_kind(spark, rewrite_name(name)) is None


@pytest.mark.parametrize("by", [[], ["day"]])
@pytest.mark.parametrize("strategy", ["merge", "append"])
def test_table_gains_columns(spark, ws, strategy, by):
    name = ws.table("t")
    incremental(spark, name, rows(spark, STORED), partition_by=by)
    batch = rows(spark, BATCH).withColumns({"Extra": F.col("id") * 10, "KIND2": F.lit("k")})
    ignored = incremental(spark, name, batch, unique_key="id", strategy=strategy).table(spark)
    assert "Extra" not in ignored.columns
    found = incremental(spark, name, batch, unique_key="id", strategy=strategy, on_schema_change="append_new_columns").table(spark)
    assert set(found.columns) == {"id", "v", "day", "kind", "Extra", "KIND2"} and dict(found.dtypes)["Extra"] == "bigint"
    assert {r["Extra"] for r in found.where("id = 9").collect()} >= {90}
    assert {r["Extra"] for r in found.where("id = 1").collect()} == {None}
    with pytest.raises(ValueError):
        incremental(spark, name, batch, unique_key="id", on_schema_change="drop")


def test_failing_header_stops_a_load_before_it_writes(spark, ws):
    name = ws.table("t")
    incremental(spark, name, "SELECT one() AS x", sql_header="CREATE TEMPORARY FUNCTION one() RETURNS INT RETURN 1",
                post=["DROP TEMPORARY FUNCTION one"])
    with pytest.raises(Exception, match="no_such"):
        incremental(spark, name, "SELECT 2 AS x", strategy="append", sql_header="SELECT no_such")
    with pytest.raises(Exception, match="one"):
        incremental(spark, name, "SELECT one() AS x", strategy="append")
    assert [r.x for r in spark.table(name).collect()] == [1]
