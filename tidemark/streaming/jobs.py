"""Streaming jobs over deliveries of the event feed that land as files.

Every job reads files with a declared schema, records progress in a
checkpoint folder, and writes through a replay-safe writer, so a job stopped
at any point and restarted from its checkpoint ends as an uninterrupted run.
"""

from __future__ import annotations

from functools import reduce
from typing import Optional, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.scalars import instant_to_wall_clock, wall_clock_to_instant
from tidemark.operators.dedupe import earliest_per_key, latest_per_key
from tidemark.operators.key_filter import likely_with_keys, without_keys
from tidemark.operators.relations import quote_name
from tidemark.operators.sessions import sessionize
from tidemark.operators.strategies import delete_insert_rows
from tidemark.plans.export_load import TEXT_COLUMNS, classify_lines
from tidemark.plans.event_metrics import USER_SESSIONS_SQL
from tidemark.plans.project import EventProject
from tidemark.sources import EVENT_LOG_SCHEMA, EXPORT_TEXT_SCHEMA
from tidemark.streaming.writers import (
    BUCKET,
    BucketWriter,
    SwapWriter,
    append_with_batch_id,
    create_bucketed,
    with_bucket,
    without_replays,
)

# Expected rows stated as DuckDB SQL over the source tables (registered under their names); tests compare each job with its statement.
_UPSERT_COLS = "event_id, event_type, user_id, event_time, event_properties, server_upload_time"
STREAM_EVENTS_UPSERT_SQL = f"""
WITH a AS (SELECT {_UPSERT_COLS} FROM event_log UNION ALL SELECT {_UPSERT_COLS} FROM event_increment)
SELECT {_UPSERT_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id
    ORDER BY server_upload_time DESC, event_properties DESC NULLS LAST, event_type DESC NULLS LAST,
             user_id DESC NULLS LAST, event_time DESC NULLS LAST) AS rn
  FROM a WHERE event_id IS NOT NULL) WHERE rn = 1
UNION ALL SELECT {_UPSERT_COLS} FROM a WHERE event_id IS NULL
"""

STREAM_DEDUPE_EVENT_ID_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id
    ORDER BY server_upload_time ASC, event_properties ASC NULLS FIRST, event_type ASC NULLS FIRST,
             user_id ASC NULLS FIRST, event_time ASC NULLS FIRST, platform ASC NULLS FIRST,
             device_id ASC NULLS FIRST, session_id ASC NULLS FIRST, country ASC NULLS FIRST,
             app_version ASC NULLS FIRST, revenue ASC NULLS FIRST) AS rn
  FROM event_increment WHERE event_id IS NOT NULL) WHERE rn = 1
UNION ALL SELECT * FROM event_increment WHERE event_id IS NULL
"""

STREAM_HOURLY_COUNTS_SQL = """
SELECT date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end, event_type, count(*) AS events
FROM event_increment WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
"""

UPSERT_COLUMNS = ["event_id", "event_type", "user_id", "event_time", "event_properties", "server_upload_time"]
VERSION_ORDER = ["server_upload_time", "event_properties"]


def read_files(spark: SparkSession, folder: str, schema: T.StructType, *, source: Optional[str] = None,
               files_per_batch: Optional[int] = None) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream, read with a declared schema.

    ``source`` names one entry of the folder to read: a file, or a folder of part files.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    # The braces make the path a pattern, which may name a file as well as a folder.
    return reader.parquet(f"{folder}/{{{source}}}" if source else folder)


def run_to_end(stream: DataFrame, writer, checkpoint: str, *, output_mode: str = "append",
               tables: tuple[str, ...] = ()) -> None:
    """Process everything available now through ``writer``, then stop.

    Micro-batches run in a copy of the session, so the caller's session then
    refreshes what it knew of the ``tables`` the writer replaced or extended.
    """
    spark = stream.sparkSession
    query = (
        stream.writeStream.foreachBatch(writer)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    for table in tables:
        if spark.catalog.tableExists(table):
            spark.catalog.refreshTable(table)


def upsert_versions(current: Optional[DataFrame], batch: DataFrame, key: str, order: list[str],
                    keep: str = "latest") -> DataFrame:
    """Rows after applying a batch: one version per non-NULL key, NULL-key rows all added.

    Only keys present in the batch are re-decided; other rows pass through, most without being moved.
    """
    pick = latest_per_key if keep == "latest" else earliest_per_key
    if current is None:
        return pick(batch, key, order)
    batch_keys = batch.where(F.col(key).isNotNull()).select(key).distinct()
    untouched = without_keys(current, batch_keys, key)
    held = likely_with_keys(current, batch_keys, key).join(batch_keys, key, "left_semi")
    contested = held.unionByName(batch.where(F.col(key).isNotNull()))
    return untouched.unionByName(pick(contested, key, order)).unionByName(batch.where(F.col(key).isNull()))


#: Parts of the upsert target, each rewritten on its own. A large table needs so many that a micro-batch misses most.
UPSERT_BUCKETS = 16


def start_upsert_target(project: EventProject, name: str, buckets: int = UPSERT_BUCKETS) -> str:
    """The upsert target at the start: the feed with resends collapsed to their latest version."""
    table = project.relation(name)
    start = latest_per_key(project.source("event_log"), "event_id", VERSION_ORDER).select(*UPSERT_COLUMNS)
    create_bucketed(project.spark, table, start, "event_id", buckets)
    return table


def upsert_stream(project: EventProject, table: str, folder: str, checkpoint: str, *,
                  source: Optional[str] = None, files_per_batch: Optional[int] = None) -> DataFrame:
    """Keep ``table`` current from event files landing in ``folder``, one version per event id.

    The table holds every applied micro-batch at any time. Returns its rows.
    """
    spark = project.spark
    stream = read_files(spark, folder, EVENT_LOG_SCHEMA, source=source,
                        files_per_batch=files_per_batch).select(*UPSERT_COLUMNS)
    writer = BucketWriter(table, lambda current, batch: upsert_versions(current, batch, "event_id", VERSION_ORDER),
                          "upsert", "event_id", UPSERT_BUCKETS)
    run_to_end(stream, writer, checkpoint, tables=(table,))
    return spark.table(table).drop(BUCKET)


def stream_events_upsert(spark: SparkSession, source_folder: str) -> DataFrame:
    """The later delivery streamed into the deduplicated events table, latest version per id."""
    project = EventProject(spark, source_folder, "stream_upsert")
    table = start_upsert_target(project, "events_current")
    return upsert_stream(project, table, source_folder, project.ws.checkpoint("upsert"),
                         source="event_increment.parquet")


def stream_dedupe_event_id(spark: SparkSession, source_folder: str) -> DataFrame:
    """The later delivery streamed with resends dropped: first arrival per event id."""
    project = EventProject(spark, source_folder, "stream_dedupe")
    table = project.relation("first_arrivals")
    stream = read_files(spark, source_folder, EVENT_LOG_SCHEMA, source="event_increment.parquet")

    def apply(current: Optional[DataFrame], batch: DataFrame) -> DataFrame:
        return upsert_versions(current, batch, "event_id", VERSION_ORDER, keep="earliest")

    run_to_end(stream, SwapWriter(table, apply, "dedupe"), project.ws.checkpoint("dedupe"), tables=(table,))
    return spark.table(table)


HOURLY_KEYS = ["window_start", "event_type"]

STREAM_USER_SESSIONS_SQL = USER_SESSIONS_SQL.replace("FROM event_log", "FROM event_increment")


def hourly_counts(events: DataFrame) -> DataFrame:
    """Events per one-hour window of event time and event type; NULL times left out."""
    return (
        events.where(F.col("event_time").isNotNull())
        .groupBy(F.window("event_time", "1 hour").alias("w"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "event_type", "events")
    )


def stream_hourly_counts(spark: SparkSession, source_folder: str) -> DataFrame:
    """Hourly counts of the streamed delivery, kept current in a table; nothing dropped as late.

    The aggregation runs in update mode: each micro-batch emits the new
    totals of the windows it touched, which replace those rows in the table.
    """
    project = EventProject(spark, source_folder, "stream_hourly")
    table = project.relation("hourly_counts")
    stream = read_files(spark, source_folder, EVENT_LOG_SCHEMA, source="event_increment.parquet")

    def apply(cur, batch):
        return batch if cur is None else delete_insert_rows(cur, batch, HOURLY_KEYS)

    run_to_end(hourly_counts(stream), SwapWriter(table, apply, "hourly"), project.ws.checkpoint("hourly"),
               output_mode="update", tables=(table,))
    return spark.table(table)


def finalized_hourly_counts(stream: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Hourly counts per event type, emitted once per window after the watermark passes it.

    Watermarks need an instant, so wall-clock event times are mapped onto
    UTC instants and back (see :func:`wall_clock_to_instant`).
    """
    timed = stream.where(F.col("event_time").isNotNull()).withColumn(
        "event_instant", wall_clock_to_instant(F.col("event_time"))
    )
    return (
        timed.withWatermark("event_instant", lateness)
        .groupBy(F.window("event_instant", "1 hour").alias("w"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(instant_to_wall_clock(F.col("w.start")).alias("window_start"),
                instant_to_wall_clock(F.col("w.end")).alias("window_end"), "event_type", "events")
    )


def stream_hourly_counts_watermarked(spark: SparkSession, source_folder: str,
                                     lateness: str = "1 hour") -> DataFrame:
    """Hourly counts finalised once the watermark passes each window; later rows are dropped.

    State is bounded: a window's counts leave the state store when it is
    emitted. Each finalised window is appended once to the output table.
    """
    project = EventProject(spark, source_folder, "stream_hourly_wm")
    table = project.relation("hourly_counts_final")
    stream = read_files(spark, source_folder, EVENT_LOG_SCHEMA, source="event_increment.parquet")
    run_to_end(finalized_hourly_counts(stream, lateness), lambda b, i: append_with_batch_id(table, b, i),
               project.ws.checkpoint("hourly_wm"), tables=(table,))
    project.spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_name(table)} (window_start TIMESTAMP_NTZ, "
                      "window_end TIMESTAMP_NTZ, event_type STRING, events BIGINT, batch_id BIGINT) USING parquet")
    return without_replays(spark.table(table)).drop("batch_id")


def stream_user_sessions(spark: SparkSession, source_folder: str) -> DataFrame:
    """Sessions (30-minute gap) of the streamed delivery, with no row dropped as late.

    Each micro-batch appends its per-(user, time) event counts; sessions are
    then cut over everything received, with the same skew-safe plan as the
    batch job, so late rows merge or split sessions exactly.
    """
    project = EventProject(spark, source_folder, "stream_sessions")
    table = project.relation("session_events")
    stream = read_files(spark, source_folder, EVENT_LOG_SCHEMA, source="event_increment.parquet")

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = (
            batch.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
            .groupBy("user_id", "event_time")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        append_with_batch_id(table, counts, batch_id)

    run_to_end(stream, write, project.ws.checkpoint("sessions"), tables=(table,))
    received = without_replays(spark.table(table))
    return sessionize(received, "user_id", "event_time", gap_seconds=1800, weight="n").select(
        "user_id", "session_no", "session_start", "session_end", "events"
    )


#: Parts of the export tables by file name.
FILE_BUCKETS = 64


def stored_lines(spark: SparkSession, tables: Sequence[str], batch: DataFrame) -> DataFrame:
    """File and number of the stored lines that a line of the batch might repeat: those of the same files."""
    files = with_bucket(batch.select("source_file").distinct(), "source_file", FILE_BUCKETS)
    buckets = [row[BUCKET] for row in files.select(BUCKET).distinct().collect()]
    parts = [spark.table(table).where(F.col(BUCKET).isin(buckets)).select("source_file", "line_no") for table in tables]
    return reduce(DataFrame.unionByName, parts).join(files, "source_file", "left_semi")


def ingest_export_stream(project: EventProject, folder: str, good_table: str, quarantine_table: str,
                         checkpoint: str, *, source: Optional[str] = None,
                         files_per_batch: Optional[int] = None) -> None:
    """Validate export files as they land; append new good lines and quarantine new bad ones.

    A line already stored (a file delivered again, or a replayed batch) is
    skipped, so each line lands once. Both tables are split by a hash of the
    file name, so that looking a line up reads only the arriving files' part.
    """
    spark = project.spark
    for table, cols in ((good_table, GOOD_DDL), (quarantine_table, QUARANTINE_DDL)):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_name(table)} ({cols}, {BUCKET} INT) USING parquet PARTITIONED BY ({BUCKET})")
    stream = read_files(spark, folder, EXPORT_TEXT_SCHEMA, source=source, files_per_batch=files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        for table in (good_table, quarantine_table):
            session.catalog.refreshTable(table)
        judged = with_bucket(classify_lines(batch), "source_file", FILE_BUCKETS)
        stored = stored_lines(session, (good_table, quarantine_table), batch)
        # Judged once, read by both writes; a lost cached block is recomputed from the batch.
        fresh = judged.join(stored, ["source_file", "line_no"], "left_anti").persist()
        try:
            fresh.where(F.col("reason").isNull()).select(*TEXT_COLUMNS, BUCKET).write.insertInto(good_table)
            fresh.where(F.col("reason").isNotNull()).select(
                "source_file", "line_no", *[f"raw_{c}" for c in TEXT_COLUMNS[2:]], "reason", BUCKET
            ).write.insertInto(quarantine_table)
        finally:
            fresh.unpersist()

    run_to_end(stream, write, checkpoint, tables=(good_table, quarantine_table))


GOOD_DDL = ("source_file STRING, line_no BIGINT, event_id BIGINT, event_type STRING, user_id BIGINT, "
            "event_time TIMESTAMP_NTZ, event_properties STRING, platform STRING, revenue DOUBLE")
QUARANTINE_DDL = ("source_file STRING, line_no BIGINT, raw_event_id STRING, raw_event_type STRING, "
                  "raw_user_id STRING, raw_event_time STRING, raw_event_properties STRING, raw_platform STRING, "
                  "raw_revenue STRING, reason STRING")


def export_folder_stream_ingest(spark: SparkSession, source_folder: str) -> DataFrame:
    """Export files in a folder ingested as a stream: good lines once each, bad ones quarantined."""
    project = EventProject(spark, source_folder, "stream_export")
    good, bad = project.relation("export_events"), project.relation("export_quarantine")
    ingest_export_stream(project, source_folder, good, bad, project.ws.checkpoint("export"),
                         source="event_export_text.parquet")
    return spark.table(good).drop(BUCKET)
