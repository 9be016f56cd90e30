"""Row history, audits against a source, and listings of the session's catalog."""

# Rows in this module are made up for the test.

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators.checks import compare_with_source
from tidemark.operators.history import record_history
from tidemark.plans.catalog import catalog_from_session, spark_types
from tidemark.sources.session_catalog import session_listings

RUNS = [dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc) for day in (1, 2, 3)]


def test_history_closes_changed_rows_and_repeats_without_effect(spark, ws):
    name = ws.table("profiles")
    first = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (None, "x")], "id int, v string")
    second = spark.createDataFrame([(1, "b"), (2, None), (4, "d")], "id int, v string")
    record_history(spark, name, first, "id", RUNS[0])
    for run in (RUNS[1], RUNS[1], RUNS[2]):
        found = record_history(spark, name, second, "id", run)
        days = F.day("valid_from").alias("start"), F.day("valid_to").alias("stop")
        assert sorted(map(str, (tuple(r) for r in found.select("id", "v", *days).collect()))) == sorted(
            map(str, [(1, "a", 1, 2), (1, "b", 2, None), (2, None, 1, None), (3, "c", 1, None), (4, "d", 2, None)])
        )


def test_audit_finds_lost_outdated_and_repeated_rows(spark):
    source = spark.createDataFrame([(i, "new") for i in range(1, 6)] + [(None, "x")], "id int, v string")
    table = spark.createDataFrame([(1, "new"), (2, "old"), (3, "new"), (3, "new"), (4, "old"), (4, "new"), (9, "?")], "id int, v string")
    found = {r["id"]: (r["status"], r["target_rows"]) for r in compare_with_source(table, source, "id", ["v"]).collect()}
    assert found == {2: ("outdated", 1), 3: ("repeated", 2), 4: ("repeated", 2), 5: ("missing", 0)}


def test_session_catalog_reports_the_actual_types(spark, sf001):
    found = catalog_from_session(spark, sf001).collect()
    relations = {(r["table_name"], r["table_type"]) for r in found}
    assert relations == {("event_summary", "BASE TABLE"), ("platform_event_top", "BASE TABLE"),
                         ("events_incremental", "BASE TABLE"), ("staging_event_view", "VIEW")}
    schema = found[0]["table_schema"]
    _, columns = session_listings(spark, [schema])
    for row in spark_types(columns).collect():
        assert row["spark_type"] == dict(spark.table(f"{schema}.{row['table_name']}").dtypes)[row["column_name"]]
