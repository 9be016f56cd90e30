"""Behaviour of jobs beyond their result rows: folders, declared schemas, refreshes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from expected_sql import assert_same_rows
from tidemark.plans import event_metrics, export_load, incremental_jobs, model_jobs
from tidemark.operators.relations import quote_name, relation_kind
from tidemark.plans.project import SECOND_LOAD_AT, EventProject, load_events
from tidemark.sources import SchemaMismatch, event_project_sources, read_source


def test_by_day_folder_rewrites_only_dates_present(spark, ws, sf001):
    events = EventProject(spark, sf001, workspace=ws).source("event_log")
    folder = ws.folder("by_day")
    event_metrics.write_by_day(events, folder)
    before = event_metrics.read_by_day(spark, folder)
    counts = {r.event_date: r["count"] for r in before.groupBy("event_date").count().collect()}
    some_day = sorted(d for d in counts if d is not None)[len(counts) // 2]
    # Rewrite one date with a single row: that date shrinks, every other date stays.
    one = events.where(F.to_date("event_time") == F.lit(some_day)).limit(1)
    event_metrics.write_by_day(one, folder)
    after = {r.event_date: r["count"] for r in event_metrics.read_by_day(spark, folder).groupBy("event_date").count().collect()}
    assert after[some_day] == 1
    assert {d: n for d, n in after.items() if d != some_day} == {d: n for d, n in counts.items() if d != some_day}
    assert None in after


def test_source_with_other_types_fails(spark, tmp_path):
    folder = str(tmp_path)
    spark.range(3).selectExpr("CAST(id AS INT) AS event_id").write.parquet(os.path.join(folder, "event_log.parquet"))
    with pytest.raises(SchemaMismatch):
        read_source(spark, event_project_sources(folder), "event_log")


def test_load_replaces_a_view_under_its_name(spark, ws, sf001):
    project = EventProject(spark, sf001, workspace=ws)
    name = project.relation("events_incremental")
    spark.sql(f"CREATE VIEW {quote_name(name)} AS SELECT 1 AS x")
    everything = project.source("event_log").unionByName(project.source("event_increment"))
    got = load_events(project, everything, SECOND_LOAD_AT).table(spark)
    assert relation_kind(spark, name) == "table"
    assert got.count() == incremental_jobs.events_full_refresh(spark, sf001).count()


def test_model_not_built_is_an_error(spark, ws, sf001):
    project = EventProject(spark, sf001, workspace=ws)
    with pytest.raises(Exception):
        project.ref("event_summary").count()


def test_hooks_run_in_order(spark, ws, sf001):
    audit = model_jobs.write_with_hooks(spark, sf001)
    assert [r.phase for r in audit.orderBy("seq").collect()] == ["pre_outside", "pre_inside", "post_inside", "post_outside"]


def test_stage_batch_has_one_load_time_and_the_rows_past_the_mark(spark, sf001):
    staged = incremental_jobs.stage_batch(spark, sf001)
    assert staged.select("loaded_at").distinct().count() == 1
    past = incremental_jobs.high_water_mark(spark, sf001)
    assert staged.count() == past.count()


def test_a_failing_model_skips_only_its_readers(spark):
    def fail():
        raise RuntimeError("made-up failure for the test")

    models = [
        ("a", (), lambda: spark.range(1)),
        ("b", (), fail),
        ("c", ("b",), lambda: spark.range(2)),
        ("d", ("c",), lambda: spark.range(3)),
        ("e", ("a",), lambda: spark.range(4)),
    ]
    assert [name for name, _ in model_jobs.build_in_order(models)] == ["a", "e"]


QUARANTINE_SQL = f"""
SELECT DISTINCT source_file, line_no, raw_event_id, reason FROM (
  SELECT c.source_file, c.line_no, x.event_id AS raw_event_id,
    CASE WHEN c.event_id IS NULL THEN 'event_id'
         WHEN coalesce(c.u, '') <> '' AND c.user_id IS NULL THEN 'user_id'
         WHEN coalesce(c.t, '') <> '' AND c.event_time IS NULL THEN 'event_time'
         WHEN coalesce(c.r, '') <> '' AND c.revenue IS NULL THEN 'revenue' END AS reason
  FROM ({export_load._CONFORMED}) c
  JOIN event_export_text x USING (source_file, line_no))
WHERE reason IS NOT NULL
"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quarantine_holds_each_bad_line_once_with_its_reason(spark, request, folder):
    path = request.getfixturevalue(folder)
    project = EventProject(spark, path, "quarantine")
    result = export_load.load_export(spark, project.source("event_export_text"),
                                     project.relation("good"), project.relation("bad"))
    bad = spark.table(result.quarantine_table).select("source_file", "line_no", "raw_event_id", "reason")
    assert_same_rows(bad, path, QUARANTINE_SQL)
    assert result.bad_lines == bad.count() and result.good_lines == spark.table(result.good_table).count()
