"""Storing, replacing, truncating, renaming and dropping relations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.operators.relations import (
    building_name,
    drop_relation,
    materialize_table,
    materialize_view,
    partition_columns,
    quote_name,
    recover,
    relation_kind,
    rename_relation,
    replace_table,
    set_aside_name,
    truncate_table,
    write_new_table,
)
from tidemark.workspace import new_schema


def test_table_replaces_itself_while_reading_itself(spark, ws):
    name = ws.table("t")
    replace_table(spark, name, spark.range(5))
    out = replace_table(spark, name, spark.table(name).withColumn("id", F.col("id") * 10))
    assert sorted(r.id for r in out.collect()) == [0, 10, 20, 30, 40]


def test_failing_query_keeps_old_table_readable(spark, ws):
    name = ws.table("t")
    replace_table(spark, name, spark.range(3))
    # Division by zero raises under ANSI mode while the new table is written.
    failing = spark.range(3).select((F.col("id") / F.lit(0)).cast("int").alias("id"))
    with pytest.raises(Exception):
        replace_table(spark, name, failing)
    assert spark.table(name).count() == 3
    assert relation_kind(spark, building_name(name)) is None


def test_table_and_view_replace_each_other(spark, ws):
    name = ws.table("r")
    spark.sql(f"CREATE VIEW {quote_name(name)} AS SELECT 1 AS x")
    materialize_table(spark, name, "SELECT 2 AS x")
    assert relation_kind(spark, name) == "table"
    materialize_view(spark, name, "SELECT 3 AS x")
    assert relation_kind(spark, name) == "view" and spark.table(name).first().x == 3


def test_bad_view_definition_keeps_table(spark, ws):
    name = ws.table("r")
    materialize_table(spark, name, "SELECT 2 AS x")
    with pytest.raises(Exception):
        materialize_view(spark, name, "SELECT no_such_column FROM range(1)")
    assert relation_kind(spark, name) == "table"


def test_truncate(spark, ws):
    name = ws.table("t")
    replace_table(spark, name, spark.range(4))
    assert truncate_table(spark, name).count() == 0
    assert spark.table(name).columns == ["id"]
    view = ws.table("v")
    spark.sql(f"CREATE VIEW {quote_name(view)} AS SELECT 1 AS x")
    with pytest.raises(ValueError):
        truncate_table(spark, view)
    with pytest.raises(ValueError):
        truncate_table(spark, ws.table("missing"))


def test_rename_within_and_across_schemas(spark, ws):
    name = ws.table("t")
    replace_table(spark, name, spark.range(4))
    moved = rename_relation(spark, name, ws.table("t2"))
    assert moved.count() == 4 and relation_kind(spark, name) is None
    other = new_schema(ws, "other")
    moved = rename_relation(spark, ws.table("t2"), f"{other}.t3")
    assert moved.count() == 4 and relation_kind(spark, ws.table("t2")) is None


def test_partitioned_table_keeps_rows_and_partitions_when_replaced_or_renamed(spark, ws):
    name = ws.table("t")

    def rows(shift):
        day = F.when(F.col("id") == 0, None).otherwise(F.expr("date_add(date'2024-01-01', cast(id % 3 as int))"))
        return spark.range(9).select((F.col("id") + shift).alias("id"), day.alias("day"))

    def same(table, shift):
        held = sorted((r["id"], str(r["day"])) for r in spark.table(table).collect())
        assert held == sorted((r["id"], str(r["day"])) for r in rows(shift).collect())
        assert partition_columns(spark, table) == ["day"]
        assert spark.table(table).where("day = date'2024-01-02'").count() == 3

    materialize_table(spark, name, rows(0), partition_by=["day"])
    same(name, 0)
    materialize_table(spark, name, rows(5), partition_by=["day"])
    same(name, 5)
    rename_relation(spark, name, ws.table("moved"))
    same(ws.table("moved"), 5)
    # A new table at the old place must survive the end of the one that left it.
    materialize_table(spark, name, rows(7), partition_by=["day"])
    other = new_schema(ws, "other")
    rename_relation(spark, ws.table("moved"), f"{other}.t")
    same(f"{other}.t", 5)
    same(name, 7)


def test_rename_onto_existing_name_changes_nothing(spark, ws):
    a, b = ws.table("a"), ws.table("b")
    replace_table(spark, a, spark.range(1))
    replace_table(spark, b, spark.range(2))
    with pytest.raises(ValueError):
        rename_relation(spark, a, b)
    assert spark.table(a).count() == 1 and spark.table(b).count() == 2


def test_rename_view_across_schemas(spark, ws):
    view = ws.table("v")
    spark.sql(f"CREATE VIEW {quote_name(view)} AS SELECT 7 AS x")
    other = new_schema(ws, "views")
    assert rename_relation(spark, view, f"{other}.v").first().x == 7


def test_drop_by_kind(spark, ws):
    t, v = ws.table("t"), ws.table("v")
    replace_table(spark, t, spark.range(1))
    spark.sql(f"CREATE VIEW {quote_name(v)} AS SELECT 1 AS x")
    assert drop_relation(spark, t) == "table"
    assert drop_relation(spark, v) == "view"
    assert drop_relation(spark, ws.table("missing")) is None


@pytest.mark.parametrize("stop", ["built", "set_aside", "swapped"])
def test_recover_after_interrupted_replacement(spark, ws, stop):
    name = ws.table("t")
    replace_table(spark, name, spark.range(3))
    write_new_table(spark.range(5), building_name(name))
    if stop in ("set_aside", "swapped"):
        spark.sql(f"ALTER TABLE {quote_name(name)} RENAME TO {quote_name(set_aside_name(name))}")
    if stop == "swapped":
        spark.sql(f"ALTER TABLE {quote_name(building_name(name))} RENAME TO {quote_name(name)}")
    recover(spark, name)
    expected = 5 if stop == "swapped" else 3
    assert spark.table(name).count() == expected
    assert relation_kind(spark, building_name(name)) is None
    assert relation_kind(spark, set_aside_name(name)) is None


def test_post_hooks_skipped_when_the_write_fails(spark, ws):
    name, ran = ws.table("t"), []
    failing = spark.range(3).select((F.col("id") / F.lit(0)).cast("int").alias("id"))
    with pytest.raises(Exception):
        materialize_table(
            spark, name, failing,
            pre_outside=[lambda s, n: ran.append("pre_outside")],
            pre_inside=[lambda s, n: ran.append("pre_inside")],
            post_inside=[lambda s, n: ran.append("post_inside")],
            post_outside=[lambda s, n: ran.append("post_outside")],
        )
    assert ran == ["pre_outside", "pre_inside"]
    assert relation_kind(spark, name) is None


def test_sql_hooks_see_the_target_name(spark, ws):
    name, audit = ws.table("t"), ws.table("audit")
    spark.sql(f"CREATE TABLE {quote_name(audit)} (n BIGINT) USING parquet")
    materialize_table(spark, name, "SELECT 1 AS x UNION ALL SELECT 2",
                      post_outside=[f"INSERT INTO {quote_name(audit)} SELECT count(*) FROM {{this}}"])
    assert spark.table(audit).first().n == 2


def test_sql_header_runs_before_the_model_is_planned(spark, ws):
    name = ws.table("t")
    header = "CREATE OR REPLACE TEMPORARY VIEW tm_header_rows AS SELECT 5 AS x"
    out = materialize_table(spark, name, "SELECT x * 2 AS y FROM tm_header_rows", sql_header=header)
    assert [r.y for r in out.collect()] == [10]
    view = ws.table("v")
    got = materialize_view(spark, view, "SELECT 1 AS one", sql_header="SET spark.sql.ansi.enabled = true")
    assert got.first().one == 1
    spark.catalog.dropTempView("tm_header_rows")
