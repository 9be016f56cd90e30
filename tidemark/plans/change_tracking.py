"""Jobs that follow how stored data changes: profile history, and a table audited against its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.checks import compare_with_source
from tidemark.operators.dedupe import latest_per_key
from tidemark.operators.history import record_history
from tidemark.plans.event_metrics import DEDUPE_EVENT_RESENDS_SQL
from tidemark.plans.incremental_jobs import EVENTS_INCREMENTAL_MERGE_SQL, events_incremental_merge
from tidemark.plans.project import FIRST_LOAD_AT, SECOND_LOAD_AT, EventProject

_BOTH = "(SELECT * FROM event_log UNION ALL SELECT * FROM event_increment)"

_PROFILE = """SELECT user_id, app_version, country, platform FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY server_upload_time DESC NULLS LAST, app_version DESC NULLS LAST,
            country DESC NULLS LAST, platform DESC NULLS LAST) AS rn
  FROM {src} WHERE user_id IS NOT NULL) WHERE rn = 1"""

USER_PROFILE_SNAPSHOT_SQL = f"""
WITH a AS ({_PROFILE.format(src='event_log')}), b AS ({_PROFILE.format(src=_BOTH)}),
changed AS (SELECT * FROM b EXCEPT SELECT * FROM a)
SELECT a.*, TIMESTAMPTZ '2024-04-01 06:00:00+00' AS valid_from,
       CASE WHEN user_id IN (SELECT user_id FROM changed) THEN TIMESTAMPTZ '2024-04-08 06:00:00+00' END AS valid_to
FROM a
UNION ALL SELECT *, TIMESTAMPTZ '2024-04-08 06:00:00+00', NULL FROM changed
"""

EVENTS_DRIFT_AUDIT_SQL = f"""
WITH s AS (SELECT * FROM ({DEDUPE_EVENT_RESENDS_SQL.replace("FROM event_log", "FROM " + _BOTH)}) WHERE event_id IS NOT NULL),
t AS ({EVENTS_INCREMENTAL_MERGE_SQL}),
j AS (
  SELECT s.event_id, s.event_time, count(t.event_id) AS target_rows,
         count(CASE WHEN t.event_id IS NOT NULL AND t.event_type IS NOT DISTINCT FROM s.event_type
                     AND t.user_id IS NOT DISTINCT FROM s.user_id AND t.event_time IS NOT DISTINCT FROM s.event_time
                     AND t.event_properties IS NOT DISTINCT FROM s.event_properties THEN 1 END) AS equal_rows
  FROM s LEFT JOIN t ON t.event_id = s.event_id GROUP BY 1, 2)
SELECT event_id, CASE WHEN target_rows = 0 THEN 'missing' WHEN equal_rows = 0 THEN 'outdated' ELSE 'repeated' END AS status,
       event_time, target_rows
FROM j WHERE target_rows <> 1 OR equal_rows = 0
"""


def user_profiles(events: DataFrame) -> DataFrame:
    """Each user's app version, country and platform at their latest upload; ties take the greatest values."""
    latest = F.max(F.struct("server_upload_time", "app_version", "country", "platform")).alias("latest")
    found = events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(latest)
    return found.select("user_id", "latest.app_version", "latest.country", "latest.platform")


def user_profile_snapshot(spark: SparkSession, source_folder: str) -> DataFrame:
    """The history of user profiles after a run over the feed and one that adds the later delivery."""
    project = EventProject(spark, source_folder, "profiles")
    name, events = project.relation("user_profiles"), project.source("event_log")
    record_history(spark, name, user_profiles(events), "user_id", FIRST_LOAD_AT)
    events = events.unionByName(project.source("event_increment"))
    return record_history(spark, name, user_profiles(events), "user_id", SECOND_LOAD_AT)


def events_drift_audit(spark: SparkSession, source_folder: str) -> DataFrame:
    """Events that the incrementally kept table lost, holds outdated or holds more than once."""
    project = EventProject(spark, source_folder, "drift")
    compared = ["event_type", "user_id", "event_time", "event_properties"]
    events = project.source("event_log").unionByName(project.source("event_increment"))
    versions = latest_per_key(
        events.select("event_id", *compared, "server_upload_time"), "event_id", ["server_upload_time", "event_properties"]
    )
    target = events_incremental_merge(spark, source_folder)
    return compare_with_source(target, versions, "event_id", compared).select("event_id", "status", "event_time", "target_rows")
