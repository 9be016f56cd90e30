"""Physical plans: pruning, pushdown, top-k, broadcast merges, partial aggregation, no Python UDFs."""

from __future__ import annotations

import re

import pytest

from plans_text import plan_text
from tidemark.operators.sessions import sessionize
from tidemark.operators.strategies import merge_rows
from tidemark.plans import catalog, event_metrics, export_load, model_jobs
from tidemark.plans.project import EventProject, count_platform_events, largest_groups

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

READ_ONLY_JOBS = [
    model_jobs.project_columns, model_jobs.timestamp_add, model_jobs.string_add, model_jobs.platform_event_counts,
    event_metrics.dedupe_event_resends, event_metrics.user_sessions, event_metrics.daily_active_users,
    event_metrics.weekly_retention, event_metrics.user_first_last_seen, event_metrics.purchase_properties_extract,
    event_metrics.daily_revenue, event_metrics.approx_upload_lag_quantiles, export_load.conform_types,
    catalog.column_inventory, catalog.catalog_spark_types, catalog.catalog_docs_generate,
]


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(model_jobs.platform_event_counts(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(set(s.split(",")) == {"event_id:bigint", "event_type:string", "platform:string"}
                           for s in [x.replace(" ", "") for x in schemas])


def test_top_k_is_a_bounded_sort(spark, sf001):
    events = EventProject(spark, sf001, "plan").source("event_log")
    plan = plan_text(largest_groups(count_platform_events(events)))
    assert "TakeOrderedAndProject" in plan and "partial_count" in plan


def test_small_batch_merge_never_shuffles_target(spark, ws):
    target = spark.range(0, 200000).selectExpr("id AS k", "CAST(id AS STRING) AS v")
    batch = spark.range(0, 10).selectExpr("id * 3 AS k", "'new' AS v")
    plan = plan_text(merge_rows(target, batch, ["k"]))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_version_pick_combines_map_side(spark, sf001):
    plan = plan_text(event_metrics.dedupe_event_resends(spark, sf001))
    assert "partial_max" in plan


def test_sessions_read_the_feed_once_and_combine_before_the_shuffle(spark, sf001):
    events = EventProject(spark, sf001, "plan").source("event_log")
    plan = plan_text(sessionize(events, "user_id", "event_time"))
    assert len(re.findall(r"\(\d+\) Scan parquet", plan)) == 1
    # Rows are combined per user and slot of time first; only then does a window run over a user's slots.
    assert re.search(r"hashpartitioning\(k#\d+L, [^,]*slot[^,]*#\d+L|hashpartitioning\(k#\d+L, _groupingexpression#\d+L", plan)
    assert "windowspecdefinition(k#" in plan


def test_funnel_spreads_a_users_events(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(event_metrics.conversion_funnel(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(re.findall(r"Left keys \[2\]: \[user_id#\d+L?, part#\d+L?\]", plan)) >= 2
