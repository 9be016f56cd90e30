"""Compaction, erasure, tested publishing, refreshed metrics and the latest earlier fact."""

# Rows in this module are made up for the test.

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from tidemark.operators import relations
from tidemark.operators.asof import latest_before
from tidemark.operators.relations import partition_columns, recover, relation_kind, replace_table
from tidemark.operators.upkeep import compact_partitions, erase_rows, partition_files, publish_tested
from tidemark.plans.event_metrics import event_date
from tidemark.plans.upkeep_jobs import daily_metrics, refresh_daily_metrics

SCHEMA = "id bigint, v string, day string"
ROWS = [(1, "a", "x"), (1, "a", "x"), (2, "b", "x"), (3, None, "y"), (None, "d", None), (5, "e", None), (6, "f", "it's")]


def held(df):
    return sorted(map(str, df.select("id", "v", "day").collect()))


def files(spark, name):
    return set(spark.table(name).inputFiles())


def scattered(spark, name):
    """A table whose partitions ``x`` and NULL have two files each."""
    rows = spark.createDataFrame(ROWS, SCHEMA)
    rows.repartitionById(2, F.pmod(F.coalesce("id", F.lit(0)), F.lit(2)).cast("int")).write.partitionBy("day").saveAsTable(name)


def test_compaction_joins_only_scattered_partitions(spark, ws):
    name = ws.table("t")
    scattered(spark, name)
    before = files(spark, name)
    found = {r["day"]: (r["row_count"], r["files_before"], r["files_after"]) for r in compact_partitions(spark, name).collect()}
    assert found == {"x": (3, 2, 1), "y": (1, 1, 1), None: (2, 2, 1), "it's": (1, 1, 1)}
    after = files(spark, name)
    assert held(spark.table(name)) == held(spark.createDataFrame(ROWS, SCHEMA))
    assert len(after) == 4 and len(before & after) == 2
    compact_partitions(spark, name)
    assert files(spark, name) == after


def test_interrupted_compaction_is_finished_by_the_next_run(spark, ws):
    name = ws.table("t")
    scattered(spark, name)
    stop = pytest.MonkeyPatch()
    stop.setattr(relations, "finish_rewrite", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        compact_partitions(spark, name)
    stop.undo()
    assert held(spark.table(name)) == held(spark.createDataFrame(ROWS, SCHEMA))
    recover(spark, name)
    assert held(spark.table(name)) == held(spark.createDataFrame(ROWS, SCHEMA))
    assert {r["files"] for r in partition_files(spark, name).collect()} == {1}


@pytest.mark.parametrize("by", [[], ["day"]])
def test_erasure_leaves_other_rows_and_no_old_file(spark, ws, by):
    name = ws.table("t")
    replace_table(spark, name, spark.createDataFrame(ROWS, SCHEMA), partition_by=by)
    before = files(spark, name)
    requests = spark.createDataFrame([(2,), (5,), (None,), (99,), (2,)], "id bigint")
    assert erase_rows(spark, name, requests, "id")
    assert held(spark.table(name)) == held(spark.createDataFrame([r for r in ROWS if r[0] not in (2, 5)], SCHEMA))
    assert partition_columns(spark, name) == by
    after = files(spark, name)
    assert len(before & after) == (2 if by else 0)
    assert not erase_rows(spark, name, requests, "id") and not erase_rows(spark, name, requests.limit(0), "id")
    assert files(spark, name) == after


def test_only_a_version_that_passes_is_published(spark, ws):
    name, staging = ws.table("t"), ws.table("next_t")
    options = {"unique": ["id"], "not_null": ["id"], "partition_by": ["day"]}
    first = spark.createDataFrame([(1, "a", "x"), (2, "b", None)], SCHEMA)
    assert {r["status"] for r in publish_tested(spark, name, staging, first, **options).collect()} == {"pass"}
    assert relation_kind(spark, staging) is None and partition_columns(spark, name) == ["day"]
    before = files(spark, name)
    report = publish_tested(spark, name, staging, spark.createDataFrame(ROWS, SCHEMA), **options).collect()
    assert {r["test_name"]: r["failures"] for r in report} == {"unique_id": 1, "not_null_id": 1}
    assert files(spark, name) == before and held(spark.table(name)) == held(first)
    second = spark.createDataFrame([(1, "new", "y")], SCHEMA)
    publish_tested(spark, name, staging, second, **options)
    assert held(spark.table(name)) == held(second) and relation_kind(spark, staging) is None


def test_refresh_writes_only_touched_dates(spark, ws):
    name, schema = ws.table("metrics"), "event_id bigint, event_time string, country string, user_id bigint, revenue double, server_upload_time int, event_properties string"

    def events(*data):
        return spark.createDataFrame([(*row, None) for row in data], schema).withColumn("event_time", F.col("event_time").cast("timestamp_ntz"))

    feed = events((1, "2024-01-01", "DE", 7, 2.0, 1), (2, "2024-01-01", None, 7, float("nan"), 1), (3, "2024-01-02", "DE", 8, -1.0, 1),
                  (4, "2024-01-03", "FR", None, None, 1), (None, "2024-01-03", "FR", 9, 5.0, 1), (5, None, "FR", 9, 5.0, 1))
    replace_table(spark, name, daily_metrics(feed.withColumn("event_date", event_date()).where("event_date IS NOT NULL")), partition_by=["event_date"])
    before = files(spark, name)
    # Event 3 leaves its date, which is then empty; event 1 has an outdated resend.
    delivery = events((3, "2024-01-04", "DE", 8, -1.0, 2), (1, "2024-01-05", "DE", 7, 9.0, 0), (None, "2024-01-04", "DE", 8, 3.0, 2))
    for _ in range(2):
        found = refresh_daily_metrics(spark, name, feed, delivery)
        assert {(str(r.event_date), r.country, r.events, r.users, r.sales, r.refunds) for r in found.collect()} == {
            ("2024-01-01", "DE", 1, 1, 2.0, 0.0), ("2024-01-01", None, 1, 1, 0.0, 0.0),
            ("2024-01-03", "FR", 2, 1, 5.0, 0.0), ("2024-01-04", "DE", 2, 1, 3.0, -1.0)}
    kept = before & files(spark, name)
    assert kept and all("2024-01-03" in file for file in kept)


def test_latest_earlier_fact_equals_brute_force(spark):
    draw = random.Random(5)
    start = dt.datetime(2024, 3, 10)

    def some(count):
        times = [None if draw.random() < 0.05 else start + dt.timedelta(minutes=10 * draw.randrange(200)) for _ in range(count)]
        return [(i, draw.choice([1, 1, 1, 2, 3, None]), at) for i, at in enumerate(times)]

    rows, facts = some(300), [(user, f"r{draw.randrange(9)}", at) for _, user, at in some(60)]
    found = latest_before(
        spark.createDataFrame(rows + rows[:5], "id int, user int, at timestamp_ntz"),
        spark.createDataFrame(facts, "user int, name string, since timestamp_ntz"), "user", "at", "since",
    )
    assert found.columns == ["id", "user", "at", "name", "since"]

    def expected(user, at):
        earlier = [(since, name) for u, name, since in facts if None not in (user, at, since) and u == user and since <= at]
        return max(earlier)[::-1] if earlier else (None, None)

    assert sorted(map(str, map(tuple, found.collect()))) == sorted(str((i, u, at, *expected(u, at))) for i, u, at in rows + rows[:5])
