"""Incremental loads: marks, staging, and equivalence of two runs with one full load."""

# Rows in this module are made up for the test.

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from plans_text import plan_text
from tidemark.operators.incremental import incremental, stage_batch
from tidemark.operators.marks import high_water_mark
from tidemark.operators.relations import relation_kind, staging_name, truncate_table

SCHEMA = "id bigint, ts timestamp_ntz, v string"


def rows(spark, data):
    return spark.createDataFrame(
        [(i, dt.datetime.fromisoformat(t) if t else None, v) for i, t, v in data], SCHEMA
    )


def test_mark_skips_ties_older_and_null_rows(spark):
    target = rows(spark, [(1, "2024-01-02 00:00:00", "a")])
    source = rows(spark, [(2, "2024-01-02 00:00:00", "tie"), (3, "2024-01-01 00:00:00", "old"),
                          (4, None, "null"), (5, "2024-01-02 00:00:00.000001", "new")])
    assert [r.v for r in high_water_mark(target, source, "ts").collect()] == ["new"]


def test_empty_target_means_no_mark(spark):
    target = rows(spark, [(1, None, "a")])
    source = rows(spark, [(2, "2023-01-01 00:00:00", "x"), (3, None, "y")])
    assert high_water_mark(target, source, "ts").count() == 2


def test_mark_pushed_into_scan(spark, ws, tmp_path):
    path = str(tmp_path / "src")
    rows(spark, [(1, "2024-01-01 00:00:00", "a")]).write.parquet(path)
    target = rows(spark, [(1, "2024-01-02 00:00:00", "a")])
    plan = plan_text(high_water_mark(target, spark.read.parquet(path), "ts"))
    assert "PushedFilters: [IsNotNull(ts), GreaterThan(ts," in plan


def test_two_runs_equal_one_full_load(spark, ws):
    first = [(1, "2024-01-01 00:00:00", "a"), (2, "2024-01-02 00:00:00", "b")]
    second = [(2, "2024-01-03 00:00:00", "b2"), (3, "2024-01-04 00:00:00", "c"), (4, "2024-01-01 00:00:00", "late")]
    name = ws.table("events")
    incremental(spark, name, rows(spark, first), unique_key="id", mark_column="ts")
    incremental(spark, name, rows(spark, first + second), unique_key="id", mark_column="ts")
    got = sorted((r.id, r.v) for r in spark.table(name).collect())
    assert got == [(1, "a"), (2, "b2"), (3, "c")]
    assert relation_kind(spark, staging_name(name)) is None


def test_mark_follows_the_table_whoever_wrote_it(spark, ws):
    name = ws.table("events")
    both = rows(spark, [(1, "2024-01-01 00:00:00", "a"), (2, "2024-01-05 00:00:00", "b")])

    def load():
        return incremental(spark, name, both, strategy="append", mark_column="ts").batch_rows

    load()
    truncate_table(spark, name)
    assert load() == 2
    assert load() == 0
    truncate_table(spark, name)
    rows(spark, [(3, "2024-01-03 00:00:00", "c")]).write.insertInto(name)
    assert load() == 1


def test_staged_batch_is_evaluated_once(spark, ws):
    name = ws.table("events")
    # rand() would differ between evaluations; the staged copy does not.
    batch = spark.range(50).withColumn("r", F.rand())
    staged = stage_batch(spark, name, batch)
    first = sorted(tuple(r) for r in staged.frame.collect())
    assert first == sorted(tuple(r) for r in staged.frame.collect()) and staged.rows == 50
