"""Catalog reports on small listings that exercise case, orphans and type spellings."""

# Catalog names, schemas and tables in this module are made up for the test.

from __future__ import annotations

from tidemark.plans.catalog import (
    case_collisions,
    docs_catalog,
    label_columns,
    orphans,
    relations_in_schema,
    type_profile,
)
from tidemark.sources import COLUMNS_META_SCHEMA, TABLES_META_SCHEMA

TABLES = [
    ("WH", "Analytics", "orders", "BASE TABLE"),
    ("WH", "ANALYTICS", "Orders", "VIEW"),
    ("WH", "analytics", "orders", "EXTERNAL TABLE"),
    ("WH", "stage", "raw.events-v2", "MATERIALIZED VIEW"),
    ("WH", "sandbox_ü", "t", "BASE TABLE"),
    ("WH2", "analytics", "lonely", "TEMPORARY TABLE"),
]
COLUMNS = [
    ("WH", "Analytics", "orders", "id", 1, "bigint", None, 19, 0),
    ("WH", "Analytics", "orders", "amount", 2, "numeric(12,2)", None, 12, 2),
    ("WH", "ANALYTICS", "Orders", "note", 1, "varchar(256)", 256, None, None),
    ("WH", "stage", "raw.events-v2", "payload", 1, "VARIANT", None, None, None),
    ("WH", "gone", "dropped", "x", 1, "int", None, 10, 0),
    ("WH", "gone", "dropped", "y", 2, None, None, None, None),
]


def frames(spark):
    return spark.createDataFrame(TABLES, TABLES_META_SCHEMA), spark.createDataFrame(COLUMNS, COLUMNS_META_SCHEMA)


def test_relations_in_schema_ignore_case_and_keep_spellings(spark):
    tables, _ = frames(spark)
    got = sorted(tuple(r) for r in relations_in_schema(tables, "AnAlYtIcS").collect())
    assert got == sorted([
        ("WH", "Analytics", "orders", "table"), ("WH", "ANALYTICS", "Orders", "view"),
        ("WH", "analytics", "orders", "external table"), ("WH2", "analytics", "lonely", "temporary table"),
    ])


def test_case_collisions(spark):
    tables, _ = frames(spark)
    assert [tuple(r) for r in case_collisions(tables).collect()] == [("WH", "ANALYTICS", "ORDERS", 3)]


def test_orphans_on_both_sides(spark):
    tables, columns = frames(spark)
    got = sorted(tuple(r) for r in orphans(tables, columns).collect())
    assert ("WH", "gone", "dropped", "columns_only", 2) in got
    assert ("WH2", "analytics", "lonely", "table_only", 0) in got
    assert ("WH", "analytics", "orders", "table_only", 0) in got
    assert len(got) == 4


def test_labels_profile_and_docs(spark):
    tables, columns = frames(spark)
    labels = {r.column_name: (r.label, r.is_integer, r.is_number) for r in label_columns(columns).collect()}
    assert labels["id"] == ("NUMBER", True, True)
    assert labels["amount"] == ("NUMERIC(12,2)", False, False)
    assert labels["y"] == ("VARCHAR", False, False)
    profile = {(r.table_schema, r.label): (r.n_columns, r.n_relations) for r in type_profile(tables, columns).collect()}
    assert ("gone", "NUMBER") not in profile and profile[("Analytics", "NUMBER")] == (1, 1)
    docs = sorted((r.table_schema, r.table_name, r.column_index) for r in docs_catalog(tables, columns, ["analytics", "Stage"]).collect())
    assert docs == [("ANALYTICS", "Orders", 1), ("Analytics", "orders", 1), ("Analytics", "orders", 2), ("stage", "raw.events-v2", 1)]
