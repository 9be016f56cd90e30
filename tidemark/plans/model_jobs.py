"""Jobs that build, read and manage the event project's models.

Each job takes a session and the folder holding the project's sources,
builds what it needs in a fresh schema, and returns the resulting relation
read back from the catalog.
"""

from __future__ import annotations

import logging

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.scalars import string_add as add_text
from tidemark.functions.scalars import timestamp_add as shift_time
from tidemark.functions.scalars import with_load_timestamp
from tidemark.operators.relations import (
    drop_relation as drop_named,
    materialize_table as store_table,
    materialize_view as store_view,
    quote_name,
    relation_kind,
    rename_relation as rename_named,
    truncate_table as truncate_named,
)
from tidemark.plans.project import (
    FIRST_LOAD_AT,
    EventProject,
    build_event_summary,
    build_platform_event_top,
    build_staged_event_summary,
    build_staging_view,
    count_platform_events,
    event_columns,
    load_events,
)
from tidemark.workspace import new_schema

log = logging.getLogger(__name__)

# Expected rows stated as DuckDB SQL over the source tables (registered under their names); tests compare each job with its statement.
PLATFORM_EVENT_COUNTS_SQL = """
SELECT platform, event_type, count(event_id) AS events
FROM event_log GROUP BY platform, event_type
"""

PLATFORM_EVENT_TOP_SQL = """
SELECT platform, event_type, count(event_id) AS events
FROM event_log GROUP BY platform, event_type
ORDER BY events DESC, platform ASC NULLS FIRST, event_type ASC NULLS FIRST
LIMIT 100
"""

EVENT_SUMMARY_SQL = """
SELECT user_id, event_type, count(*) AS event_count,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM event_log GROUP BY user_id, event_type
"""

STAGING_EVENT_VIEW_SQL = """
SELECT event_id, event_type, user_id, event_time, event_properties FROM event_log
ORDER BY event_id ASC NULLS LAST, event_time ASC NULLS LAST, event_type ASC NULLS LAST,
         user_id ASC NULLS LAST, event_properties ASC NULLS LAST
LIMIT 1000
"""

STAGED_EVENT_SUMMARY_SQL = f"""
SELECT user_id, event_type, count(*) AS event_count,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM ({STAGING_EVENT_VIEW_SQL}) GROUP BY user_id, event_type
"""

PROJECT_COLUMNS_SQL = """
SELECT event_id, event_type, user_id, event_time, event_properties FROM event_log
"""

SOURCE_SCAN_SQL = "SELECT * FROM event_log"

LOAD_TIMESTAMP_SQL = """
SELECT event_id, event_type, user_id, event_time, event_properties,
       TIMESTAMPTZ '2024-04-01 06:00:00+00' AS loaded_at
FROM event_log
"""

TIMESTAMP_ADD_SQL = """
SELECT event_id, event_time, event_time + INTERVAL 1 MONTH AS plus_one_month,
       event_time - INTERVAL 36 HOUR AS minus_36_hours
FROM event_log
"""

STRING_ADD_SQL = """
SELECT event_id, platform, platform || '_v2' AS appended, 'app:' || platform AS prepended
FROM event_log
"""

MATERIALIZE_TABLE_SQL = """
SELECT event_id, user_id, event_time, revenue FROM event_log WHERE event_type = 'purchase'
"""

MATERIALIZE_VIEW_SQL = """
SELECT event_id, event_type, user_id, event_time, event_properties FROM event_log
WHERE user_id IS NOT NULL
"""

SQL_QUERY_SQL = """
SELECT event_type, count(*) AS n FROM event_log WHERE platform = 'iOS' GROUP BY event_type
"""

RUN_ALL_MODELS_SQL = f"""
SELECT * FROM (VALUES
  ('staging_event_view', 'view', (SELECT count(*) FROM ({STAGING_EVENT_VIEW_SQL}))),
  ('staged_event_summary', 'table', (SELECT count(*) FROM ({STAGED_EVENT_SUMMARY_SQL}))),
  ('platform_event_top', 'table', (SELECT count(*) FROM ({PLATFORM_EVENT_TOP_SQL}))),
  ('events_incremental', 'table', (SELECT count(*) FROM event_log))
) AS t(name, type, row_count)
"""

WRITE_WITH_HOOKS_SQL = f"""
SELECT * FROM (VALUES
  (1, 'pre_outside', NULL::BIGINT), (2, 'pre_inside', NULL::BIGINT),
  (3, 'post_inside', (SELECT count(*) FROM ({PLATFORM_EVENT_TOP_SQL}))),
  (4, 'post_outside', (SELECT count(*) FROM ({PLATFORM_EVENT_TOP_SQL})))
) AS t(seq, phase, target_rows)
"""

DROP_RELATION_SQL = """
SELECT * FROM (VALUES ('event_summary', 'table', false), ('staging_event_view', 'view', false),
                      ('missing_relation', NULL, false)) AS t(name, kind_before, exists_after)
"""


def source_scan(spark: SparkSession, source_folder: str) -> DataFrame:
    """The raw event feed by its logical name, checked against its declared schema."""
    return EventProject(spark, source_folder, "source_scan").source("event_log")


def project_columns(spark: SparkSession, source_folder: str) -> DataFrame:
    """The five staging columns of every event, JSON text passed through untouched."""
    return event_columns(EventProject(spark, source_folder, "project").source("event_log"))


def load_timestamp(spark: SparkSession, source_folder: str) -> DataFrame:
    """Every event's five columns stamped with one load time."""
    events = event_columns(EventProject(spark, source_folder, "stamp").source("event_log"))
    return with_load_timestamp(events, FIRST_LOAD_AT)


def timestamp_add(spark: SparkSession, source_folder: str) -> DataFrame:
    """Event times one calendar month later and 36 hours earlier."""
    events = EventProject(spark, source_folder, "shift").source("event_log")
    return events.select(
        "event_id",
        "event_time",
        shift_time("event_time", 1, "month").alias("plus_one_month"),
        shift_time("event_time", -36, "hour").alias("minus_36_hours"),
    )


def string_add(spark: SparkSession, source_folder: str) -> DataFrame:
    """Platform with a suffix appended and a prefix prepended."""
    events = EventProject(spark, source_folder, "affix").source("event_log")
    return events.select(
        "event_id",
        "platform",
        add_text("platform", "_v2", "append").alias("appended"),
        add_text("platform", "app:", "prepend").alias("prepended"),
    )


def platform_event_counts(spark: SparkSession, source_folder: str) -> DataFrame:
    """Events per platform and event type over the whole feed."""
    return count_platform_events(EventProject(spark, source_folder, "counts").source("event_log"))


def platform_event_top(spark: SparkSession, source_folder: str) -> DataFrame:
    """The smoke-test model: the 100 largest platform and event type groups, stored as a table."""
    return build_platform_event_top(EventProject(spark, source_folder, "top"))


def event_summary(spark: SparkSession, source_folder: str) -> DataFrame:
    """Per-user, per-type event counts and first and last times, stored as a table."""
    return build_event_summary(EventProject(spark, source_folder, "summary"))


def staging_event_view(spark: SparkSession, source_folder: str) -> DataFrame:
    """A view of the first 1,000 events in a fixed order, replacing a table of that name."""
    return build_staging_view(EventProject(spark, source_folder, "staging"))


def staged_event_summary(spark: SparkSession, source_folder: str) -> DataFrame:
    """The staging sample summarised per user and event type, stored as a table."""
    project = EventProject(spark, source_folder, "staged")
    build_staging_view(project)
    return build_staged_event_summary(project)


def model_scan(spark: SparkSession, source_folder: str) -> DataFrame:
    """A downstream read of the event summary model by name, ignoring case."""
    project = EventProject(spark, source_folder, "ref")
    build_event_summary(project)
    return project.ref("Event_Summary")


def materialize_table(spark: SparkSession, source_folder: str) -> DataFrame:
    """Purchases stored as a table, built twice in a row; the second build replaces the first."""
    project = EventProject(spark, source_folder, "ctas")
    name = project.relation("purchases")
    events = project.source("event_log")
    query = events.where(F.col("event_type") == "purchase").select(
        "event_id", "user_id", "event_time", "revenue"
    )
    store_table(spark, name, query)
    return store_table(spark, name, query)


def materialize_view(spark: SparkSession, source_folder: str) -> DataFrame:
    """A view of identified users' events, replacing a table of the same name."""
    project = EventProject(spark, source_folder, "view")
    name = project.relation("identified_events")
    src = project.source_files("event_log")
    return store_view(
        spark, name,
        f"SELECT event_id, event_type, user_id, event_time, event_properties FROM {src} "
        "WHERE user_id IS NOT NULL",
    )


def sql_query(spark: SparkSession, source_folder: str, platform: str = "iOS") -> DataFrame:
    """Events per type for one platform, with the platform bound as a parameter."""
    project = EventProject(spark, source_folder, "sql")
    return spark.sql(
        "SELECT event_type, count(*) AS n FROM IDENTIFIER(:source) "
        "WHERE platform = :p GROUP BY event_type",
        args={"source": project.source_table("event_log"), "p": platform},
    )


SQL_QUERY_ROW_CAP_SQL = """
SELECT event_id, event_type, user_id, event_time, server_upload_time FROM event_log
ORDER BY server_upload_time DESC, event_id NULLS FIRST, event_type NULLS FIRST, user_id NULLS FIRST, event_time NULLS FIRST
LIMIT 500
"""


def sql_query_row_cap(spark: SparkSession, source_folder: str, most: Optional[int] = 500) -> DataFrame:
    """The latest uploads: an ordered statement of which only the first ``most`` rows are returned.

    Spark keeps ``most`` rows per task and merges those. Without a cap every row is returned.
    """
    project = EventProject(spark, source_folder, "sql_cap")
    rows = spark.sql(
        "SELECT event_id, event_type, user_id, event_time, server_upload_time FROM IDENTIFIER(:source) "
        "ORDER BY server_upload_time DESC, event_id, event_type, user_id, event_time",
        args={"source": project.source_table("event_log")},
    )
    return rows if most is None else rows.limit(most)


def truncate_table(spark: SparkSession, source_folder: str) -> DataFrame:
    """The event summary table emptied, schema kept."""
    project = EventProject(spark, source_folder, "truncate")
    build_event_summary(project)
    return truncate_named(spark, project.relation("event_summary"))


def rename_relation(spark: SparkSession, source_folder: str) -> DataFrame:
    """The event summary table moved to event_summary_v2 in another schema."""
    project = EventProject(spark, source_folder, "rename")
    build_event_summary(project)
    other = new_schema(project.ws, "archive")
    return rename_named(spark, project.relation("event_summary"), f"{other}.event_summary_v2")


DROP_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("kind_before", T.StringType()),
        T.StructField("exists_after", T.BooleanType()),
    ]
)


def drop_relation(spark: SparkSession, source_folder: str) -> DataFrame:
    """Drop a table, a view and a missing name in turn; report each one's kind before."""
    project = EventProject(spark, source_folder, "drop")
    build_event_summary(project)
    build_staging_view(project)
    report = []
    for model in ("event_summary", "staging_event_view", "missing_relation"):
        name = project.relation(model)
        kind = drop_named(spark, name)
        report.append((model, kind, relation_kind(spark, name) is not None))
    return spark.createDataFrame(report, DROP_REPORT_SCHEMA)


AUDIT_SCHEMA = "seq INT, phase STRING, target_rows BIGINT"


def audit_hook(audit_table: str, seq: int, phase: str):
    """A hook that records its phase and the target's row count (NULL if absent)."""

    def hook(spark: SparkSession, this: str) -> None:
        rows = None
        if relation_kind(spark, this) is not None:
            rows = spark.table(this).count()
        spark.sql(
            f"INSERT INTO {quote_name(audit_table)} VALUES (:seq, :phase, CAST(:rows AS BIGINT))",
            args={"seq": seq, "phase": phase, "rows": rows},
        )

    return hook


def write_with_hooks(spark: SparkSession, source_folder: str) -> DataFrame:
    """Build the smoke-test model with audit hooks around the write; return the audit rows."""
    project = EventProject(spark, source_folder, "hooks")
    audit = project.relation("model_audit")
    spark.sql(f"CREATE TABLE {quote_name(audit)} ({AUDIT_SCHEMA}) USING parquet")
    build_platform_event_top(
        project,
        pre_outside=[audit_hook(audit, 1, "pre_outside")],
        pre_inside=[audit_hook(audit, 2, "pre_inside")],
        post_inside=[audit_hook(audit, 3, "post_inside")],
        post_outside=[audit_hook(audit, 4, "post_outside")],
    )
    return spark.table(audit)


BUILD_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def build_in_order(models) -> list[tuple[str, DataFrame]]:
    """Build ``(name, needs, build)`` models in the given dependency order.

    A model whose build raises is logged and skipped, and so is every model
    that needs it, directly or through another; the others still build.
    Returns the built models with the relation each build returned.
    """
    built, failed, out = set(), set(), []
    for name, needs, build in models:
        if any(n in failed or n not in built for n in needs):
            failed.add(name)
            continue
        try:
            relation = build()
        except Exception:
            log.exception("model %s failed; models that read it are skipped", name)
            failed.add(name)
            continue
        built.add(name)
        out.append((name, relation))
    return out


def run_all_models(spark: SparkSession, source_folder: str) -> DataFrame:
    """Build every model in dependency order; a failure skips only the models that read it.

    Returns one row per built relation with its kind and row count.
    """
    project = EventProject(spark, source_folder, "project")
    models = [
        ("staging_event_view", (), lambda: build_staging_view(project)),
        ("staged_event_summary", ("staging_event_view",), lambda: build_staged_event_summary(project)),
        ("platform_event_top", (), lambda: build_platform_event_top(project)),
        (
            "events_incremental",
            (),
            lambda: load_events(project, project.source("event_log"), FIRST_LOAD_AT).table(spark),
        ),
    ]
    report = [
        (name, relation_kind(spark, project.relation(name)), relation.count())
        for name, relation in build_in_order(models)
    ]
    return spark.createDataFrame(report, BUILD_REPORT_SCHEMA)
