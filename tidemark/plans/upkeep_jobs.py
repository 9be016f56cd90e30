"""Jobs that look after the event project's stored tables: metrics, erasure and tested publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.dedupe import latest_per_key
from tidemark.operators.relations import materialize_table, recover, relation_kind, replace_table, rewrite_partitions
from tidemark.operators.upkeep import erase_rows, publish_tested
from tidemark.plans.event_metrics import DEDUPE_EVENT_RESENDS_SQL, event_date, user_first_last_seen
from tidemark.plans.project import FIRST_LOAD_AT, EventProject, build_event_summary, load_events
from tidemark.workspace import new_schema

# Expected rows stated as DuckDB SQL over the source tables (registered under their names); tests compare each job with its statement.
_BOTH = DEDUPE_EVENT_RESENDS_SQL.replace("FROM event_log", "FROM (SELECT * FROM event_log UNION ALL SELECT * FROM event_increment)")

PUBLISH_TESTED_EVENTS_SQL = f"""
SELECT *, CAST(event_time AS DATE) AS event_date FROM ({_BOTH}) WHERE event_id IS NOT NULL
"""

DAILY_METRICS_REFRESH_SQL = f"""
SELECT CAST(event_time AS DATE) AS event_date, country, count(*) AS events, count(DISTINCT user_id) AS users,
       coalesce(sum(revenue) FILTER (WHERE revenue > 0 AND NOT isnan(revenue)), 0) AS sales,
       coalesce(sum(revenue) FILTER (WHERE revenue < 0), 0) AS refunds
FROM ({_BOTH}) WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

ERASE_USER_DATA_SQL = """
SELECT event_id, event_type, user_id, event_time, event_properties, TIMESTAMPTZ '2024-04-01 06:00:00+00' AS loaded_at
FROM event_log
WHERE user_id IS NULL OR user_id NOT IN (
  SELECT user_id FROM event_increment WHERE user_id IS NOT NULL AND event_type = 'subscription_cancel')
"""

_VERSION_ORDER = ["server_upload_time", "event_properties"]


def publish_tested_events(spark: SparkSession, source_folder: str) -> DataFrame:
    """The published events table after its next version, with the later delivery, passed its tests.

    A version holds the latest upload of every event, by event date. Rows without an event id are
    stored as rejected.
    """
    project = EventProject(spark, source_folder, "publish")
    published, feed = project.relation("events"), project.source("event_log")

    def version(events: DataFrame) -> DataFrame:
        identified = latest_per_key(events.where(F.col("event_id").isNotNull()), "event_id", _VERSION_ORDER)
        return identified.withColumn("event_date", event_date())

    replace_table(spark, published, version(feed), partition_by=["event_date"])
    everything = feed.unionByName(project.source("event_increment"))
    replace_table(spark, project.relation("rejected_events"), everything.where(F.col("event_id").isNull()))
    staging = f"{new_schema(project.ws, 'staging')}.events"
    publish_tested(spark, published, staging, version(everything), unique=["event_id"], not_null=["event_id"],
                   partition_by=["event_date"])
    return spark.table(published)


def daily_metrics(events: DataFrame) -> DataFrame:
    """Events, users, sales and refunds per event date and country; one row per event is expected."""
    revenue = F.when(~F.isnan("revenue"), F.col("revenue"))
    return events.groupBy("event_date", "country").agg(
        F.count("*").alias("events"),
        F.countDistinct("user_id").alias("users"),
        F.coalesce(F.sum(F.when(revenue > 0, revenue)), F.lit(0.0)).alias("sales"),
        F.coalesce(F.sum(F.when(revenue < 0, revenue)), F.lit(0.0)).alias("refunds"),
    )


def refresh_daily_metrics(spark: SparkSession, name: str, stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Bring the metrics table up to the ``stored`` events and a ``delivery`` that follows them.

    Only the dates that the delivery's events have now or had before are computed and written anew.
    A date's events are the ones whose latest upload lies on it. So the uploads of every event that
    has one on these dates are compared, and no others.
    """
    recover(spark, name)
    stored, delivery = (events.withColumn("event_date", event_date()) for events in (stored, delivery))
    everything = stored.unionByName(delivery)

    def latest(events: DataFrame, of: DataFrame) -> DataFrame:
        """The latest upload of each event that ``of`` holds, and the rows of ``of`` without an id."""
        uploads = events.join(of.select("event_id").distinct(), "event_id", "left_semi").select(*events.columns)
        return latest_per_key(uploads, "event_id", _VERSION_ORDER).unionByName(of.where(F.col("event_id").isNull()))

    moved = latest(stored, delivery).unionByName(latest(everything, delivery))
    dates = [row[0] for row in moved.select("event_date").where("event_date IS NOT NULL").distinct().collect()]
    if dates:
        events = latest(everything, everything.where(F.col("event_date").isin(dates)))
        touched = spark.createDataFrame([(date,) for date in dates], "event_date date")
        rewrite_partitions(spark, name, daily_metrics(events.where(F.col("event_date").isin(dates))), touched)
    return spark.table(name)


def daily_metrics_refresh(spark: SparkSession, source_folder: str) -> DataFrame:
    """Daily metrics per country, stored for the feed and then refreshed with the later delivery."""
    project = EventProject(spark, source_folder, "metrics")
    name, feed = project.relation("daily_metrics"), project.source("event_log")
    events = latest_per_key(feed, "event_id", _VERSION_ORDER).withColumn("event_date", event_date())
    replace_table(spark, name, daily_metrics(events.where("event_date IS NOT NULL")), partition_by=["event_date"])
    found = refresh_daily_metrics(spark, name, feed, project.source("event_increment"))
    return found.select("event_date", "country", "events", "users", "sales", "refunds")


def erase_users(project: EventProject, requests: DataFrame) -> list[str]:
    """Erase the requested users from every stored table of the project that has a ``user_id``.

    Returns the tables that held any of them. Each table is replaced on its own; after an
    interruption, a second run finishes the rest.
    """
    spark, schema = project.spark, project.ws.schema
    erased = []
    for listed in spark.catalog.listTables(schema):
        name = f"{schema}.{listed.name}"
        if relation_kind(spark, name) == "table" and "user_id" in spark.table(name).columns:
            if erase_rows(spark, name, requests, "user_id"):
                erased.append(name)
    return erased


def erase_user_data(spark: SparkSession, source_folder: str) -> DataFrame:
    """The events table after users who cancelled in the later delivery were erased from all tables."""
    project = EventProject(spark, source_folder, "erase")
    load_events(project, project.source("event_log"), FIRST_LOAD_AT)
    build_event_summary(project)
    materialize_table(spark, project.relation("users"), user_first_last_seen(spark, source_folder))
    cancelled = project.source("event_increment").where(F.col("event_type") == "subscription_cancel")
    erase_users(project, cancelled.select("user_id"))
    return project.ref("events_incremental")
