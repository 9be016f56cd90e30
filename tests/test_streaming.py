"""Streaming jobs over files landed by the test in several waves, with a replayed micro-batch."""

# Events and export lines in this module are made up for the test.

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from plans_text import plan_text
from tidemark.operators.dedupe import latest_per_key
from tidemark.operators.sessions import sessionize
from tidemark.plans.project import EventProject
from tidemark.sources import EVENT_LOG_SCHEMA, EXPORT_TEXT_SCHEMA
from tidemark.streaming.jobs import (
    FILE_BUCKETS,
    UPSERT_COLUMNS,
    VERSION_ORDER,
    finalized_hourly_counts,
    hourly_counts,
    ingest_export_stream,
    read_files,
    run_to_end,
    stored_lines,
    stream_dedupe_event_id,
    upsert_stream,
    upsert_versions,
)
from tidemark.operators.relations import building_name, set_aside_name
from tidemark.streaming.writers import (
    BUCKET,
    BucketWriter,
    SwapWriter,
    append_with_batch_id,
    create_bucketed,
    with_bucket,
    without_replays,
)
from tidemark.operators.strategies import delete_insert_rows

BASE = dt.datetime(2024, 4, 1, 8)


def event(i, minutes, upload_minutes, props="{}", user=1, etype="view"):
    t = None if minutes is None else BASE + dt.timedelta(minutes=minutes)
    return (i, etype, user, t, props, "iOS", "d", 1, "DE", "1.0.0", None, BASE + dt.timedelta(minutes=upload_minutes))


_arrivals = iter(range(1_700_000_000, 1_800_000_000, 60))


def land(spark, rows, folder):
    """Write rows as one new file; files land one minute apart, in call order."""
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    spark.createDataFrame(rows, EVENT_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    stamp = next(_arrivals)
    for name in set(os.listdir(folder)) - before:
        os.utime(os.path.join(folder, name), (stamp, stamp))


def forget_last_commit(checkpoint):
    commits = os.path.join(checkpoint.removeprefix("file:"), "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for entry in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, entry)):
            os.remove(os.path.join(commits, entry))


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_survives_a_replayed_batch(spark, ws):
    project = EventProject(spark, "/unused", workspace=ws)
    table, landing, checkpoint = ws.table("current"), ws.folder("landing"), ws.checkpoint("upsert")
    wave1 = [[event(1, 0, 1), event(2, 5, 6), event(None, 7, 7)], [event(1, 0, 9, '{"v": 2}'), event(None, 8, 9)]]
    wave2 = [[event(2, 5, 6, "{}"), event(1, 0, 9, '{"v": 1}'), event(3, 30, 31)]]
    for rows in wave1:
        land(spark, rows, landing)
    upsert_stream(project, table, landing, checkpoint, files_per_batch=1)
    forget_last_commit(checkpoint)
    for rows in wave2:
        land(spark, rows, landing)
    got = upsert_stream(project, table, landing, checkpoint, files_per_batch=1)
    everything = spark.createDataFrame([r for wave in wave1 + wave2 for r in wave], EVENT_LOG_SCHEMA)
    expected = latest_per_key(everything.select(*UPSERT_COLUMNS), "event_id", VERSION_ORDER)
    assert as_set(got) == as_set(expected)
    assert got.where(F.col("event_id").isNull()).count() == 2
    assert as_set(spark.table(table).drop(BUCKET)) == as_set(expected)


def test_upsert_rewrites_only_the_buckets_of_its_keys(spark, ws):
    table = ws.table("current")
    create_bucketed(spark, table, spark.range(40).withColumn("v", F.lit(1)), "id", 8)
    before = set(spark.table(table).inputFiles())
    batch = spark.createDataFrame([(3, 2), (99, 2)], "id long, v int")
    writer = BucketWriter(table, lambda current, rows: upsert_versions(current, rows, "id", ["v"]), "upsert", "id", 8)
    for _ in range(2):
        writer(batch, 0)
        assert as_set(spark.table(table).select("id", "v")) == as_set(spark.sql("SELECT id, if(id = 3, 2, 1) FROM range(40) UNION ALL SELECT 99, 2"))
        touched = {r[BUCKET] for r in with_bucket(batch, "id", 8).collect()}
        kept = {f for f in before if int(f.split(f"{BUCKET}=")[1].split("/")[0]) not in touched}
        assert len(kept) >= 6 and kept == before & set(spark.table(table).inputFiles())


def test_export_lookup_reads_only_the_arriving_files_part(spark, ws):
    table = ws.table("lines")
    rows = spark.range(40).select(F.concat(F.lit("f"), "id").alias("source_file"), F.col("id").alias("line_no"))
    with_bucket(rows, "source_file", FILE_BUCKETS).write.partitionBy(BUCKET).saveAsTable(table)
    found = stored_lines(spark, [table], rows.where("line_no = 7"))
    assert [tuple(r) for r in found.collect()] == [("f7", 7)]
    assert "PartitionFilters: [isnotnull(key_bucket" in plan_text(found) or "PartitionFilters: [(key_bucket" in plan_text(found)


def test_hourly_counts_in_update_mode_equal_batch_counts(spark, ws):
    landing, table = ws.folder("landing"), ws.table("hourly")
    waves = [[event(1, 0, 1), event(2, 70, 71)], [event(3, 10, 200), event(4, None, 201)], [event(5, 65, 300)]]
    for rows in waves:
        land(spark, rows, landing)
    stream = read_files(spark, landing, EVENT_LOG_SCHEMA, files_per_batch=1)

    def apply(cur, batch):
        return batch if cur is None else delete_insert_rows(cur, batch, ["window_start", "event_type"])

    run_to_end(hourly_counts(stream), SwapWriter(table, apply, "hourly"), ws.checkpoint("h"),
               output_mode="update", tables=(table,))
    batch = spark.createDataFrame([r for w in waves for r in w], EVENT_LOG_SCHEMA)
    assert as_set(spark.table(table)) == as_set(hourly_counts(batch))


def test_sessions_from_stream_merge_across_batches(spark, ws):
    landing, table = ws.folder("landing"), ws.table("session_events")
    # The late row at minute 25 arrives last and joins the two sessions around it.
    waves = [[event(1, 0, 1), event(2, 50, 51)], [event(3, 25, 90)]]
    for rows in waves:
        land(spark, rows, landing)
    stream = read_files(spark, landing, EVENT_LOG_SCHEMA, files_per_batch=1)

    def write(batch, batch_id):
        counts = batch.groupBy("user_id", "event_time").agg(F.count(F.lit(1)).alias("n"))
        append_with_batch_id(table, counts, batch_id)

    run_to_end(stream, write, ws.checkpoint("s"), tables=(table,))
    got = sessionize(without_replays(spark.table(table)), "user_id", "event_time", weight="n").collect()
    assert [(r.session_no, r.events) for r in got] == [(1, 3)]


def test_export_ingest_takes_each_line_once(spark, ws):
    project = EventProject(spark, "/unused", workspace=ws)
    landing = ws.folder("landing")
    lines = [
        ("f1.csv", 2, "10", "view", "7", "2024-01-01 10:00:00", "{}", "Web", None),
        ("f1.csv", 3, "N/A", "view", "7", "2024-01-01 10:00:00", "{}", "Web", None),
        ("f1.csv", 4, "11", "buy", "", "01/01/2024 10:00", "{}", "Web", "1,5"),
        ("f1.csv", 5, "12", "buy", " ", "2024-01-01T10:00:00Z", "{}", "iOS", " 2.50 "),
    ]
    for _ in range(2):  # the same file delivered twice
        spark.createDataFrame(lines, EXPORT_TEXT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    good, bad = ws.table("good"), ws.table("bad")
    ingest_export_stream(project, landing, good, bad, ws.checkpoint("x"), files_per_batch=1)
    assert sorted((r.line_no, r.event_id, r.revenue) for r in spark.table(good).collect()) == [(2, 10, None), (5, 12, 2.5)]
    assert sorted((r.line_no, r.reason) for r in spark.table(bad).collect()) == [(3, "event_id"), (4, "event_time")]


def test_export_ingest_restart_neither_loses_nor_repeats(spark, ws):
    project = EventProject(spark, "/unused", workspace=ws)
    landing, checkpoint = ws.folder("landing"), ws.checkpoint("x")
    good, bad = ws.table("good"), ws.table("bad")

    def lines(f, n):
        return [(f, i, str(100 * n + i), "view", "7", "2024-01-01 10:00:00", "{}", "Web", None) for i in range(2, 6)]

    spark.createDataFrame(lines("a.csv", 1), EXPORT_TEXT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    ingest_export_stream(project, landing, good, bad, checkpoint, files_per_batch=1)
    forget_last_commit(checkpoint)
    spark.createDataFrame(lines("b.csv", 2), EXPORT_TEXT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    ingest_export_stream(project, landing, good, bad, checkpoint, files_per_batch=1)
    keys = sorted((r.source_file, r.line_no) for r in spark.table(good).collect())
    assert keys == sorted([("a.csv", i) for i in range(2, 6)] + [("b.csv", i) for i in range(2, 6)])


def test_watermarked_counts_finalise_once_and_drop_late_rows(spark, ws):
    landing, table = ws.folder("landing"), ws.table("final")
    # Spark drops a row as late against the watermark of the batch before, and
    # emits a window once the watermark passes its end.
    waves = [
        [event(1, 0, 1), event(2, 10, 11)],          # 08:00 window
        [event(3, 125, 126), event(4, 130, 131)],    # 10:00 window; watermark 09:10
        [event(5, 250, 251)],                        # 12:00 window; 08:00 is emitted
        [event(6, 20, 300), event(7, 400, 401)],     # a row for 08:00, now late; 14:00 window
    ]
    for rows in waves:
        land(spark, rows, landing)
    stream = read_files(spark, landing, EVENT_LOG_SCHEMA, files_per_batch=1)
    run_to_end(finalized_hourly_counts(stream, "1 hour"), lambda b, i: append_with_batch_id(table, b, i),
               ws.checkpoint("wm"), tables=(table,))
    got = sorted((r.window_start.hour, r.events) for r in without_replays(spark.table(table)).collect())
    assert got == [(8, 2), (10, 2), (12, 1)]


def add_rows(current, batch):
    return batch if current is None else current.unionByName(batch)


@pytest.mark.parametrize("stopped", ["built", "between renames", "before clean-up"])
def test_writer_goes_on_after_a_stop(spark, ws, stopped):
    table = ws.table("kept")
    batches = [spark.createDataFrame([(i,), (None,)], "id bigint") for i in range(3)]
    writer = SwapWriter(table, add_rows, "rows")
    for i in range(2):
        writer(batches[i], i)
    # What a writer stopped at this point of its next replacement leaves behind.
    if stopped == "built":
        spark.table(table).limit(1).write.saveAsTable(building_name(table))
    elif stopped == "between renames":
        spark.table(table).limit(1).write.saveAsTable(building_name(table))
        spark.sql(f"ALTER TABLE {table} RENAME TO {set_aside_name(table)}")
    else:
        spark.table(table).limit(1).write.saveAsTable(set_aside_name(table))
    writer(batches[1], 1)
    writer(batches[2], 2)
    assert sorted((r.id is None, r.id) for r in spark.table(table).where("id IS NOT NULL").collect()) == [(False, i) for i in range(3)]
    assert spark.table(table).where("id IS NULL").count() == 3


def test_two_streams_of_one_table_keep_their_progress(spark, ws):
    table = ws.table("shared")
    one, two = SwapWriter(table, add_rows, "one"), SwapWriter(table, add_rows, "two")
    rows = spark.range(2)
    for writer in (one, two, one, two):
        writer(rows, 0)
    assert spark.table(table).count() == 4


@pytest.mark.parametrize("files", [0, 1, 3])
def test_delivery_may_be_a_folder_of_files(spark, ws, files):
    folder = ws.folder("sources")
    events = spark.createDataFrame([event(i, i, i) for i in range(6)] if files else [], EVENT_LOG_SCHEMA)
    events.repartition(max(files, 1)).write.parquet(f"{folder}/event_increment.parquet")
    assert stream_dedupe_event_id(spark, folder).count() == (6 if files else 0)
