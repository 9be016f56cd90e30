"""Jobs that keep the events tables current, and the keyed writes beneath them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.scalars import load_time_literal, with_load_timestamp
from tidemark.operators.checks import check_not_null as null_rows
from tidemark.operators.checks import check_unique as repeated_values
from tidemark.operators.checks import run_column_tests
from tidemark.operators.incremental import drop_staged, incremental
from tidemark.operators.incremental import stage_batch as stage
from tidemark.operators.marks import current_mark, high_water_mark as newer_rows
from tidemark.operators.marks import past_mark, typed_literal
from tidemark.operators.relations import replace_table
from tidemark.operators.strategies import LARGE_BATCH, check_merge_batch, merge_rows
from tidemark.operators.strategies import align_to_target as align
from tidemark.plans.project import (
    FIRST_LOAD_AT,
    SECOND_LOAD_AT,
    EventProject,
    event_columns,
    events_model,
    load_events,
    summarize_events,
)

# Expected rows stated as DuckDB SQL over the source tables (registered under their names); tests compare each job with its statement.
_FIRST = "TIMESTAMPTZ '2024-04-01 06:00:00+00'"
_SECOND = "TIMESTAMPTZ '2024-04-08 06:00:00+00'"
_COLS = "event_id, event_type, user_id, event_time, event_properties"

INCREMENTAL_FIRST_LOAD_SQL = f"SELECT {_COLS}, {_FIRST} AS loaded_at FROM event_log"

HIGH_WATER_MARK_SQL = """
SELECT * FROM event_increment
WHERE event_time > (SELECT max(event_time) FROM event_log)
   OR (SELECT max(event_time) FROM event_log) IS NULL
"""

ALIGN_TO_TARGET_SQL = """
SELECT event_id, user_id, event_type, event_time, event_properties FROM event_increment
"""

MERGE_UPSERT_SQL = f"""
SELECT {_COLS} FROM event_log t
WHERE event_id IS NULL OR event_id NOT IN (SELECT event_id FROM event_increment WHERE event_id IS NOT NULL)
UNION ALL
SELECT s.event_id, s.event_type, s.user_id, s.event_time, s.event_properties
FROM event_log t JOIN event_increment s ON t.event_id = s.event_id
UNION ALL
SELECT {_COLS} FROM event_increment s
WHERE event_id IS NULL OR event_id NOT IN (SELECT event_id FROM event_log WHERE event_id IS NOT NULL)
"""

DELETE_INSERT_SQL = f"""
SELECT {_COLS} FROM event_log
WHERE event_id IS NULL OR event_id NOT IN (SELECT event_id FROM event_increment WHERE event_id IS NOT NULL)
UNION ALL
SELECT {_COLS} FROM event_increment
"""

APPEND_BATCH_SQL = f"SELECT {_COLS} FROM event_log UNION ALL SELECT {_COLS} FROM event_increment"

_SUMMARY = """SELECT user_id, event_type, count(*) AS event_count, min(event_time) AS first_event_time,
       max(event_time) AS last_event_time FROM {src} GROUP BY user_id, event_type"""

MERGE_UPSERT_COMPOSITE_SQL = f"""
WITH t AS ({_SUMMARY.format(src='event_log')}), s AS ({_SUMMARY.format(src='event_increment')})
SELECT t.* FROM t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.user_id = t.user_id AND s.event_type = t.event_type)
UNION ALL SELECT s.* FROM s
"""

DELETE_INSERT_COMPOSITE_SQL = MERGE_UPSERT_COMPOSITE_SQL

_BATCH = f"""SELECT {_COLS} FROM event_increment
  WHERE event_time > (SELECT max(event_time) FROM event_log)"""

EVENTS_INCREMENTAL_MERGE_SQL = f"""
WITH b AS ({_BATCH})
SELECT {_COLS}, {_FIRST} AS loaded_at FROM event_log
WHERE event_id IS NULL OR event_id NOT IN (SELECT event_id FROM b WHERE event_id IS NOT NULL)
UNION ALL
SELECT b.event_id, b.event_type, b.user_id, b.event_time, b.event_properties, {_SECOND}
FROM event_log t JOIN b ON t.event_id = b.event_id
UNION ALL
SELECT {_COLS}, {_SECOND} FROM b
WHERE event_id IS NULL OR event_id NOT IN (SELECT event_id FROM event_log WHERE event_id IS NOT NULL)
"""

EVENTS_INCREMENTAL_DELETE_INSERT_SQL = f"""
WITH b AS ({_BATCH})
SELECT {_COLS}, {_FIRST} AS loaded_at FROM event_log
WHERE event_id IS NULL OR event_id NOT IN (SELECT event_id FROM b WHERE event_id IS NOT NULL)
UNION ALL SELECT {_COLS}, {_SECOND} FROM b
"""

EVENTS_INCREMENTAL_APPEND_SQL = f"""
SELECT {_COLS}, {_FIRST} AS loaded_at FROM event_log
UNION ALL SELECT {_COLS}, {_SECOND} FROM ({_BATCH})
"""

PARTITIONED_INCREMENTAL_MERGE_SQL = f"""
WITH t AS (SELECT {_COLS}, {_FIRST} AS loaded_at FROM event_log),
b AS (SELECT {_COLS}, {_SECOND} AS loaded_at FROM event_increment)
SELECT *, CAST(event_time AS DATE) AS event_date FROM (
  SELECT * FROM t WHERE event_id IS NULL OR event_id NOT IN (SELECT event_id FROM b WHERE event_id IS NOT NULL)
  UNION ALL SELECT b.* FROM t JOIN b ON t.event_id = b.event_id
  UNION ALL
  SELECT * FROM b WHERE event_id IS NULL OR event_id NOT IN (SELECT event_id FROM t WHERE event_id IS NOT NULL))
"""

INCREMENTAL_SCHEMA_CHANGE_SQL = f"""
WITH b AS ({_BATCH.replace(_COLS, _COLS + ", platform, revenue")})
SELECT {_COLS}, {_FIRST} AS loaded_at, NULL::VARCHAR AS platform, NULL::DOUBLE AS revenue FROM event_log
WHERE event_id IS NULL OR event_id NOT IN (SELECT event_id FROM b WHERE event_id IS NOT NULL)
UNION ALL
SELECT b.event_id, b.event_type, b.user_id, b.event_time, b.event_properties, {_SECOND}, b.platform, b.revenue
FROM event_log t JOIN b ON t.event_id = b.event_id
UNION ALL
SELECT {_COLS}, {_SECOND}, platform, revenue FROM b
WHERE event_id IS NULL OR event_id NOT IN (SELECT event_id FROM event_log WHERE event_id IS NOT NULL)
"""

INCREMENTAL_SQL_HEADER_SQL = f"""
SELECT event_id, lower(trim(event_type, ' ' || chr(9) || chr(10) || chr(13))) AS event_type, user_id, event_time,
       event_properties, loaded_at
FROM ({EVENTS_INCREMENTAL_MERGE_SQL})
"""

EVENTS_FULL_REFRESH_SQL = f"""
SELECT {_COLS}, {_SECOND} AS loaded_at FROM event_log
UNION ALL SELECT {_COLS}, {_SECOND} FROM event_increment
"""

CHECK_UNIQUE_SQL = """
SELECT event_id, count(*) AS n FROM event_log WHERE event_id IS NOT NULL
GROUP BY event_id HAVING count(*) > 1
"""

CHECK_NOT_NULL_SQL = "SELECT * FROM event_increment WHERE event_id IS NULL"

RUN_DATA_TESTS_SQL = """
SELECT 'unique_event_id' AS test_name, count(*) AS failures,
       CASE WHEN count(*) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (SELECT event_id FROM event_log WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1)
UNION ALL
SELECT 'not_null_event_id', count(*), CASE WHEN count(*) = 0 THEN 'pass' ELSE 'fail' END
FROM event_log WHERE event_id IS NULL
"""

LATE_EVENT_SKIP_REPORT_SQL = """
WITH m AS (SELECT max(event_time) AS mark FROM event_log),
s AS (
  SELECT CASE WHEN event_time IS NULL THEN 'null_time' ELSE 'not_after_mark' END AS reason, event_id
  FROM event_increment, m WHERE event_time IS NULL OR event_time <= m.mark
)
SELECT reason, count(*) AS n_rows, count(DISTINCT event_id) AS event_ids,
       count(DISTINCT CASE WHEN event_id IN (SELECT event_id FROM event_log) THEN event_id END) AS known_ids
FROM s GROUP BY reason
"""


def _five(project: EventProject, name: str) -> DataFrame:
    return event_columns(project.source(name))


def incremental_first_load(spark: SparkSession, source_folder: str) -> DataFrame:
    """First run of the events model: no target, so every row is written as is."""
    project = EventProject(spark, source_folder, "first_load")
    return load_events(project, project.source("event_log"), FIRST_LOAD_AT).table(spark)


def high_water_mark(spark: SparkSession, source_folder: str) -> DataFrame:
    """Rows of the later delivery strictly newer than the feed's latest event time."""
    project = EventProject(spark, source_folder, "mark")
    return newer_rows(project.source("event_log"), project.source("event_increment"), "event_time")


TARGET_LAYOUT = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("event_properties", T.StringType()),
    ]
)


def align_to_target(spark: SparkSession, source_folder: str) -> DataFrame:
    """The later delivery projected onto a five-column target layout by name."""
    project = EventProject(spark, source_folder, "align")
    return align(project.source("event_increment"), TARGET_LAYOUT)


def _keyed_write(spark, source_folder, label, target, batch, strategy, key) -> DataFrame:
    """Store ``target`` as a table, then apply ``batch`` with one keyed write (no mark)."""
    project = EventProject(spark, source_folder, label)
    name = project.relation("target")
    incremental(spark, name, target(project))
    return incremental(spark, name, batch(project), strategy=strategy, unique_key=key).table(spark)


def merge_upsert(spark: SparkSession, source_folder: str) -> DataFrame:
    """The later delivery merged into the feed on event_id."""
    return _keyed_write(spark, source_folder, "merge", lambda p: _five(p, "event_log"),
                        lambda p: _five(p, "event_increment"), "merge", "event_id")


def delete_insert(spark: SparkSession, source_folder: str) -> DataFrame:
    """Feed rows whose event_id the later delivery holds, replaced by that delivery."""
    return _keyed_write(spark, source_folder, "delins", lambda p: _five(p, "event_log"),
                        lambda p: _five(p, "event_increment"), "delete+insert", "event_id")


def append_batch(spark: SparkSession, source_folder: str) -> DataFrame:
    """Every feed row and every later-delivery row."""
    return _keyed_write(spark, source_folder, "append", lambda p: _five(p, "event_log"),
                        lambda p: _five(p, "event_increment"), "append", None)


def keyless_fallback(spark: SparkSession, source_folder: str) -> DataFrame:
    """A merge configured without a key: every feed row and every later-delivery row, as append."""
    return _keyed_write(spark, source_folder, "keyless", lambda p: _five(p, "event_log"),
                        lambda p: _five(p, "event_increment"), "merge", None)


def merge_upsert_composite(spark: SparkSession, source_folder: str) -> DataFrame:
    """Per-user event summaries of the later delivery merged on (user_id, event_type)."""
    return _keyed_write(spark, source_folder, "merge2", lambda p: summarize_events(p.source("event_log")),
                        lambda p: summarize_events(p.source("event_increment")), "merge",
                        ["user_id", "event_type"])


def delete_insert_composite(spark: SparkSession, source_folder: str) -> DataFrame:
    """Per-user event summaries replaced by (user_id, event_type) from the later delivery."""
    return _keyed_write(spark, source_folder, "delins2", lambda p: summarize_events(p.source("event_log")),
                        lambda p: summarize_events(p.source("event_increment")), "delete+insert",
                        ["user_id", "event_type"])


def stage_batch(spark: SparkSession, source_folder: str) -> DataFrame:
    """Stage the later delivery's rows past the mark once, then merge them.

    The batch carries one load time read from the clock when it is staged.
    The duplicate check, the merge and a load log all read the staged table,
    so they see the same rows and the same time; the staging table is then
    dropped. Returns the load log: the rows as staged.
    """
    project = EventProject(spark, source_folder, "stage")
    target = project.relation("events_incremental")
    load_events(project, project.source("event_log"), FIRST_LOAD_AT)
    current = spark.table(target)
    mark = current_mark(current, "event_time")
    batch = past_mark(_five(project, "event_increment"), "event_time", mark).withColumn(
        "loaded_at", load_time_literal()
    )
    staged = stage(spark, target, batch)
    try:
        aligned = align(staged.frame, current.schema)
        large = staged.rows > LARGE_BATCH
        check_merge_batch(current, aligned, ["event_id"], large)
        replace_table(spark, target, merge_rows(current, aligned, ["event_id"], large))
        staged.frame.write.format("parquet").saveAsTable(project.relation("load_log"))
    finally:
        drop_staged(spark, target)
    return project.ref("load_log")


def events_incremental_merge(spark: SparkSession, source_folder: str) -> DataFrame:
    """Run 1 loads the feed; run 2 merges the later delivery past the mark on event_id.

    After each run, event_id is tested for uniqueness and NULLs and the
    offending rows are kept in tables next to the target.
    """
    project = EventProject(spark, source_folder, "incr_merge")
    name = project.relation("events_incremental")
    load_events(project, project.source("event_log"), FIRST_LOAD_AT)
    run_column_tests(spark, name, unique=["event_id"], not_null=["event_id"])
    load_events(project, project.source("event_increment"), SECOND_LOAD_AT)
    run_column_tests(spark, name, unique=["event_id"], not_null=["event_id"])
    return spark.table(name)


def partitioned_incremental_merge(spark: SparkSession, source_folder: str) -> DataFrame:
    """The events table by event date, with every row of the later delivery merged in.

    Only the dates that updated and inserted rows leave or enter are written anew.
    """
    project = EventProject(spark, source_folder, "by_date")

    def load(source: str, loaded_at: dt.datetime) -> DataFrame:
        events = events_model(project, project.source(source), loaded_at).withColumn("event_date", F.to_date("event_time"))
        return incremental(spark, project.relation("events_by_date"), events, unique_key="event_id",
                           partition_by=["event_date"]).table(spark)

    load("event_log", FIRST_LOAD_AT)
    return load("event_increment", SECOND_LOAD_AT)


def incremental_schema_change(spark: SparkSession, source_folder: str) -> DataFrame:
    """The incremental merge, whose model gains platform and revenue before run 2.

    The stored table takes both columns on; rows that run 2 does not write hold NULL there.
    """
    project = EventProject(spark, source_folder, "new_columns")
    load_events(project, project.source("event_log"), FIRST_LOAD_AT)
    source = project.source("event_increment")
    widened = with_load_timestamp(event_columns(source, "platform", "revenue"), SECOND_LOAD_AT)
    return incremental(spark, project.relation("events_incremental"), widened, unique_key="event_id",
                       mark_column="event_time", on_schema_change="append_new_columns").table(spark)


CLEAN_NAME_HEADER = r"""
CREATE OR REPLACE TEMPORARY FUNCTION clean_name(name STRING) RETURNS STRING RETURN lower(btrim(name, ' \t\r\n'))
"""


def incremental_sql_header(spark: SparkSession, source_folder: str) -> DataFrame:
    """The incremental merge with event names cleaned by a function that the model's header defines.

    The function exists only while a run builds its query.
    """
    project = EventProject(spark, source_folder, "header")

    def load(name: str, loaded_at: dt.datetime) -> DataFrame:
        source = project.source(name)
        return incremental(
            spark, project.relation("events_incremental"),
            lambda: events_model(project, source.withColumn("event_type", F.expr("clean_name(event_type)")), loaded_at),
            unique_key="event_id", mark_column="event_time", sql_header=CLEAN_NAME_HEADER,
            post=["DROP TEMPORARY FUNCTION clean_name"],
        ).table(spark)

    load("event_log", FIRST_LOAD_AT)
    return load("event_increment", SECOND_LOAD_AT)


def events_incremental_delete_insert(spark: SparkSession, source_folder: str) -> DataFrame:
    """As the merge job, with delete+insert on event_id for run 2."""
    project = EventProject(spark, source_folder, "incr_delins")
    load_events(project, project.source("event_log"), FIRST_LOAD_AT, strategy="delete+insert")
    return load_events(project, project.source("event_increment"), SECOND_LOAD_AT,
                       strategy="delete+insert").table(spark)


def events_incremental_append(spark: SparkSession, source_folder: str) -> DataFrame:
    """As the merge job, appending run 2's rows past the mark without a key."""
    project = EventProject(spark, source_folder, "incr_append")
    load_events(project, project.source("event_log"), FIRST_LOAD_AT, strategy="append", unique_key=None)
    return load_events(project, project.source("event_increment"), SECOND_LOAD_AT,
                       strategy="append", unique_key=None).table(spark)


def events_full_refresh(spark: SparkSession, source_folder: str) -> DataFrame:
    """The events table rebuilt from both deliveries, ignoring mark and key."""
    project = EventProject(spark, source_folder, "refresh")
    load_events(project, project.source("event_log"), FIRST_LOAD_AT)
    everything = project.source("event_log").unionByName(project.source("event_increment"))
    return load_events(project, everything, SECOND_LOAD_AT, full_refresh=True).table(spark)


def upload_dates(events: DataFrame) -> list[dt.date]:
    """The distinct upload dates of a feed, in order: one small value per day."""
    rows = events.select(F.to_date("server_upload_time").alias("d")).distinct().orderBy("d").collect()
    return [r["d"] for r in rows if r["d"] is not None]


def replay_by_upload_day(project: EventProject, feed: DataFrame) -> DataFrame:
    """Load a feed through the incremental merge one upload day at a time, in date order.

    Each run reads that day's rows, is cut at the target's mark, merged on
    event_id and stamped with midnight UTC at the end of its upload date.
    """
    for day in upload_dates(feed):
        next_day = day + dt.timedelta(days=1)
        loaded_at = dt.datetime.combine(next_day, dt.time(0), tzinfo=dt.timezone.utc)
        # A range on the raw column reaches the Parquet scan as a pushed filter.
        rows = feed.where(
            (F.col("server_upload_time") >= typed_literal(dt.datetime.combine(day, dt.time(0)), T.TimestampNTZType()))
            & (F.col("server_upload_time") < typed_literal(dt.datetime.combine(next_day, dt.time(0)), T.TimestampNTZType()))
        )
        load_events(project, rows, loaded_at)
    return project.ref("events_incremental")


def daily_incremental_replay(spark: SparkSession, source_folder: str) -> DataFrame:
    """Replay the event feed one upload day at a time through the incremental merge."""
    project = EventProject(spark, source_folder, "replay")
    return replay_by_upload_day(project, project.source("event_log"))


def check_unique(spark: SparkSession, source_folder: str) -> DataFrame:
    """event_id values loaded more than once, with their counts."""
    project = EventProject(spark, source_folder, "unique")
    loaded = load_events(project, project.source("event_log"), FIRST_LOAD_AT).table(spark)
    return repeated_values(loaded, "event_id")


def check_not_null(spark: SparkSession, source_folder: str) -> DataFrame:
    """Rows of the later delivery with a NULL event_id."""
    return null_rows(EventProject(spark, source_folder, "not_null").source("event_increment"), "event_id")


def run_data_tests(spark: SparkSession, source_folder: str) -> DataFrame:
    """The declared event_id tests on the first-loaded events table, one row per test."""
    project = EventProject(spark, source_folder, "tests")
    name = load_events(project, project.source("event_log"), FIRST_LOAD_AT).name
    return run_column_tests(spark, name, unique=["event_id"], not_null=["event_id"])


def late_event_skip_report(spark: SparkSession, source_folder: str) -> DataFrame:
    """Rows of the later delivery that the mark skips, by reason, and how many ids are known.

    The skipped ids are few per delivery; they are matched against the feed's
    ids with a join that Spark broadcasts only when its size allows.
    """
    project = EventProject(spark, source_folder, "late")
    feed = project.source("event_log")
    mark = current_mark(feed, "event_time")
    inc = project.source("event_increment")
    skipped_cond = F.col("event_time").isNull()
    if mark is not None:
        skipped_cond = skipped_cond | (F.col("event_time") <= typed_literal(mark, T.TimestampNTZType()))
    skipped = inc.where(skipped_cond).select(
        F.when(F.col("event_time").isNull(), "null_time").otherwise("not_after_mark").alias("reason"),
        "event_id",
    )
    # Stream the feed past the (small) set of skipped ids, rather than the reverse.
    skipped_ids = skipped.where(F.col("event_id").isNotNull()).select("event_id").distinct()
    seen = feed.select("event_id").join(skipped_ids, "event_id", "left_semi").distinct()
    flagged = skipped.join(seen.withColumn("known", F.lit(True)), "event_id", "left")
    return flagged.groupBy("reason").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("event_id").alias("event_ids"),
        F.countDistinct(F.when(F.col("known"), F.col("event_id"))).alias("known_ids"),
    )
