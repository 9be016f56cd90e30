"""Load the text export of events: conform types, validate, quarantine, merge.

A line is identified by its file and line number; a file delivered twice
counts once. Good lines go to a table with typed values; bad lines go, with
their raw text and the first failing column, to a quarantine table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.conform import conform_types as conform_types_to
from tidemark.functions.parsing import blank_as_null, parse_bigint, parse_double, parse_timestamp_ntz
from tidemark.operators.incremental import incremental
from tidemark.operators.relations import drop_relation, replace_table, write_new_table
from tidemark.plans.project import FIRST_LOAD_AT, SECOND_LOAD_AT, EventProject, events_model, load_events

# Columns checked for parse failures, in the order a failure is reported.
CHECKED_COLUMNS = ("event_id", "user_id", "event_time", "revenue")
TEXT_COLUMNS = (
    "source_file", "line_no", "event_id", "event_type", "user_id",
    "event_time", "event_properties", "platform", "revenue",
)

# Expected rows stated as DuckDB SQL over the source tables (registered under their names); tests compare each job with its statement.
_INT = r"^[+-]?[0-9]+$"
_DEC = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?$"
_CONFORMED = f"""
SELECT source_file, line_no,
  CASE WHEN regexp_matches(e, '{_INT}') THEN TRY_CAST(e AS BIGINT) END AS event_id,
  event_type,
  CASE WHEN regexp_matches(u, '{_INT}') THEN TRY_CAST(u AS BIGINT) END AS user_id,
  CASE WHEN regexp_matches(t, '{_TS}')
       THEN TRY_CAST(replace(regexp_replace(t, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS event_time,
  event_properties, platform,
  CASE WHEN regexp_matches(r, '{_DEC}') THEN TRY_CAST(r AS DOUBLE) END AS revenue,
  e, u, t, r
FROM (SELECT *, regexp_replace(event_id, '^\\s+|\\s+$', '', 'g') AS e,
             regexp_replace(user_id, '^\\s+|\\s+$', '', 'g') AS u,
             regexp_replace(event_time, '^\\s+|\\s+$', '', 'g') AS t,
             regexp_replace(revenue, '^\\s+|\\s+$', '', 'g') AS r
      FROM event_export_text)
"""

CONFORM_TYPES_SQL = f"""
SELECT source_file, line_no, event_id, event_type, user_id, event_time, event_properties, platform, revenue
FROM ({_CONFORMED})
"""

EXPORT_VALIDATE_QUARANTINE_SQL = f"""
SELECT DISTINCT source_file, line_no, event_id, event_type, user_id, event_time, event_properties,
       platform, revenue
FROM ({_CONFORMED})
WHERE event_id IS NOT NULL
  AND NOT (coalesce(u, '') <> '' AND user_id IS NULL)
  AND NOT (coalesce(t, '') <> '' AND event_time IS NULL)
  AND NOT (coalesce(r, '') <> '' AND revenue IS NULL)
"""


_GOOD = EXPORT_VALIDATE_QUARANTINE_SQL
EXPORT_MERGE_INTO_EVENTS_SQL = f"""
WITH b AS (SELECT event_id, event_type, user_id, event_time, event_properties FROM ({_GOOD}))
SELECT event_id, event_type, user_id, event_time, event_properties,
       TIMESTAMPTZ '2024-04-01 06:00:00+00' AS loaded_at FROM event_log
WHERE event_id IS NULL OR event_id NOT IN (SELECT event_id FROM b)
UNION ALL
SELECT b.event_id, b.event_type, b.user_id, b.event_time, b.event_properties,
       TIMESTAMPTZ '2024-04-08 06:00:00+00'
FROM event_log t JOIN b ON t.event_id = b.event_id
UNION ALL
SELECT event_id, event_type, user_id, event_time, event_properties, TIMESTAMPTZ '2024-04-08 06:00:00+00'
FROM b WHERE event_id NOT IN (SELECT event_id FROM event_log WHERE event_id IS NOT NULL)
"""


# Warehouse types the export's fields are declared with.
EXPORT_DECLARED_TYPES = {
    "source_file": "VARCHAR",
    "line_no": "BIGINT",
    "event_id": "BIGINT",
    "event_type": "VARCHAR",
    "user_id": "BIGINT",
    "event_time": "TIMESTAMP_NTZ",
    "event_properties": "VARCHAR",
    "platform": "VARCHAR",
    "revenue": "FLOAT",
}


def conform_export(lines: DataFrame) -> DataFrame:
    """The export with event_id and user_id as bigint, event_time as timestamp, revenue as double.

    line_no is already a whole number, and text fields stay exactly as delivered.
    """
    typed = {c: t for c, t in EXPORT_DECLARED_TYPES.items() if c in ("event_id", "user_id", "event_time", "revenue")}
    return conform_types_to(lines.select(*TEXT_COLUMNS), typed)


def conform_types(spark: SparkSession, source_folder: str) -> DataFrame:
    """Every export line cast to its declared types; unparsable text becomes NULL."""
    return conform_export(EventProject(spark, source_folder, "conform").source("event_export_text"))


def _unparsable(raw: str, parsed: Column) -> Column:
    """Text that is present (not blank) but did not parse."""
    return blank_as_null(raw).isNotNull() & parsed.isNull()


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each distinct line: raw text (``raw_*``), conformed values, and a failure reason.

    The reason is the first failing column in the order event_id, user_id,
    event_time, revenue, or NULL for a good line. A blank field counts as
    NULL, not as a failure, except that a line needs an event_id.
    """
    once = lines.dropDuplicates(["source_file", "line_no"])
    typed = once.select(
        *[F.col(c).alias(f"raw_{c}") for c in TEXT_COLUMNS],
        F.col("source_file"),
        F.col("line_no"),
        parse_bigint("event_id").alias("event_id"),
        F.col("event_type"),
        parse_bigint("user_id").alias("user_id"),
        parse_timestamp_ntz("event_time").alias("event_time"),
        F.col("event_properties"),
        F.col("platform"),
        parse_double("revenue").alias("revenue"),
    )
    failures = [
        ("event_id", F.col("event_id").isNull()),
        ("user_id", _unparsable("raw_user_id", F.col("user_id"))),
        ("event_time", _unparsable("raw_event_time", F.col("event_time"))),
        ("revenue", _unparsable("raw_revenue", F.col("revenue"))),
    ]
    reason = None
    for name, failed in failures:
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    return typed.withColumn("reason", reason)


@dataclass
class ExportLoad:
    good_table: str
    quarantine_table: str
    good_lines: int
    bad_lines: int


def load_export(spark: SparkSession, lines: DataFrame, good_table: str, quarantine_table: str) -> ExportLoad:
    """Store good lines and quarantined lines in two tables and count both.

    Lines are deduplicated, parsed and judged once, into a staging table
    partitioned by outcome; each output table then reads only its partition.
    """
    staging = good_table + "__tm_lines"
    classified = classify_lines(lines).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "good").otherwise("bad")
    )
    drop_relation(spark, staging)
    write_new_table(classified, staging, partition_by=["outcome"])
    judged = spark.table(staging)
    good = replace_table(spark, good_table, judged.where(F.col("outcome") == "good").select(*TEXT_COLUMNS))
    bad = replace_table(
        spark,
        quarantine_table,
        judged.where(F.col("outcome") == "bad").select(
            "source_file", "line_no", *[f"raw_{c}" for c in TEXT_COLUMNS[2:]], "reason"
        ),
    )
    drop_relation(spark, staging)
    return ExportLoad(good_table, quarantine_table, good.count(), bad.count())


def export_validate_quarantine(spark: SparkSession, source_folder: str) -> DataFrame:
    """Good export lines with typed values; bad ones are kept in a quarantine table."""
    project = EventProject(spark, source_folder, "export")
    result = load_export(
        spark, project.source("event_export_text"), project.relation("export_events"),
        project.relation("export_quarantine"),
    )
    return spark.table(result.good_table)


def export_merge_into_events(spark: SparkSession, source_folder: str) -> DataFrame:
    """The validated export merged into the first-loaded events table on event_id, no mark."""
    project = EventProject(spark, source_folder, "export_merge")
    load_events(project, project.source("event_log"), FIRST_LOAD_AT)
    result = load_export(
        spark, project.source("event_export_text"), project.relation("export_events"),
        project.relation("export_quarantine"),
    )
    batch = events_model(project, spark.table(result.good_table), SECOND_LOAD_AT)
    return incremental(
        spark, project.relation("events_incremental"), batch, strategy="merge", unique_key="event_id"
    ).table(spark)
