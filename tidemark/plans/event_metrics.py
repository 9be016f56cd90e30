"""Analytics over the event feed: resends, sessions, activity, retention, revenue.

All of them are grouped aggregations or joins that Spark partitions by key.
Where a single key can be very large (one load-test account holds a tenth of
all events), the plans combine rows on the map side before any shuffle or
split the key's work across tasks; none collects a group into one task.
"""

from __future__ import annotations

import random
from typing import Optional

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.scalars import wall_clock_micros
from tidemark.functions.json_fields import integer_field, last_members, number_field, parse_object, string_field
from tidemark.operators.asof import latest_before
from tidemark.operators.dedupe import latest_per_key
from tidemark.operators.sessions import sessionize
from tidemark.plans.project import EventProject
from tidemark.sources import EVENT_LOG_SCHEMA

# Expected rows stated as DuckDB SQL over the source tables (registered under their names); tests compare each job with its statement.
DEDUPE_EVENT_RESENDS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id
     ORDER BY server_upload_time DESC, event_properties DESC NULLS LAST, event_type DESC NULLS LAST,
              user_id DESC NULLS LAST, event_time DESC NULLS LAST, platform DESC NULLS LAST,
              device_id DESC NULLS LAST, session_id DESC NULLS LAST, country DESC NULLS LAST,
              app_version DESC NULLS LAST, revenue DESC NULLS LAST) AS rn
  FROM event_log WHERE event_id IS NOT NULL) WHERE rn = 1
UNION ALL SELECT * FROM event_log WHERE event_id IS NULL
"""

USER_SESSIONS_SQL = """
WITH d AS (
  SELECT user_id, event_time, count(*) AS c FROM event_log
  WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY user_id, event_time),
e AS (
  SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS prev FROM d),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
           OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session_no
  FROM e)
SELECT user_id, session_no::BIGINT AS session_no, min(event_time) AS session_start,
       max(event_time) AS session_end, sum(c)::BIGINT AS events
FROM s GROUP BY user_id, session_no
"""

DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, count(DISTINCT user_id) AS users, count(*) AS events
FROM event_log WHERE event_time IS NOT NULL GROUP BY 1
"""

WEEKLY_RETENTION_SQL = """
WITH e AS (
  SELECT user_id, CAST(date_trunc('week', event_time) AS DATE) AS wk FROM event_log
  WHERE user_id IS NOT NULL AND event_time >= TIMESTAMP '2024-01-01' AND event_time < TIMESTAMP '2024-04-01'),
c AS (SELECT user_id, min(wk) AS cohort_week FROM e GROUP BY user_id)
SELECT c.cohort_week, CAST((e.wk - c.cohort_week) / 7 AS INTEGER) AS week_offset,
       count(DISTINCT e.user_id) AS users
FROM e JOIN c USING (user_id) GROUP BY 1, 2
"""

USER_FIRST_LAST_SEEN_SQL = """
SELECT user_id, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS events,
       count(DISTINCT event_type) AS event_types,
       coalesce(list_sort(list_distinct(list(platform) FILTER (WHERE platform IS NOT NULL))), []) AS platforms
FROM event_log WHERE user_id IS NOT NULL GROUP BY user_id
"""

DAILY_REVENUE_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, platform, sum(revenue) AS revenue,
       count(*) FILTER (WHERE revenue > 0) AS purchases, count(*) FILTER (WHERE revenue < 0) AS refunds
FROM event_log
WHERE event_type = 'purchase' AND revenue IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2
"""

EVENTS_BY_DAY_FOLDER_SQL = "SELECT *, CAST(event_time AS DATE) AS event_date FROM event_log"


def dedupe_event_resends(spark: SparkSession, source_folder: str) -> DataFrame:
    """One row per event id: the latest upload, then the greatest properties text."""
    events = EventProject(spark, source_folder, "dedupe").source("event_log")
    return latest_per_key(events, "event_id", ["server_upload_time", "event_properties"])


def user_sessions(spark: SparkSession, source_folder: str) -> DataFrame:
    """Per-user sessions split at gaps of more than 30 minutes."""
    events = EventProject(spark, source_folder, "sessions").source("event_log")
    return sessionize(events, "user_id", "event_time", gap_seconds=1800).select(
        "user_id", "session_no", "session_start", "session_end", "events"
    )


def event_date(col: str = "event_time") -> Column:
    """The calendar date of a timestamp without zone."""
    return F.to_date(F.col(col))


def daily_active_users(spark: SparkSession, source_folder: str) -> DataFrame:
    """Distinct users and events per calendar day of event time."""
    events = EventProject(spark, source_folder, "dau").source("event_log")
    return (
        events.where(F.col("event_time").isNotNull())
        .groupBy(event_date().alias("event_date"))
        .agg(F.countDistinct("user_id").alias("users"), F.count(F.lit(1)).alias("events"))
    )


def approx_daily_active_users(
    spark: SparkSession, source_folder: str, relative_error: float = 0.01
) -> DataFrame:
    """Distinct users per day estimated with HyperLogLog++; events exact.

    Each task keeps fixed-size sketches per day, so the cost does not grow
    with the number of users.
    """
    events = EventProject(spark, source_folder, "approx_dau").source("event_log")
    return (
        events.where(F.col("event_time").isNotNull())
        .groupBy(event_date().alias("event_date"))
        .agg(
            F.approx_count_distinct("user_id", relative_error).alias("users_estimate"),
            F.count(F.lit(1)).alias("events"),
        )
    )


def monday_of(date: Column) -> Column:
    """The Monday starting the week of a date."""
    return F.date_sub(date, (F.dayofweek(date) + F.lit(5)) % F.lit(7))


def weekly_retention(
    spark: SparkSession, source_folder: str, start: str = "2024-01-01", end: str = "2024-04-01"
) -> DataFrame:
    """Users active per cohort week (week of first event) and weeks since.

    Events are first reduced to distinct (user, week) pairs with a map-side
    combined aggregation; the cohort week is then the least week of each
    user's pairs, taken with a window over at most one row per user and
    week, so the feed is scanned once however active a user is.
    """
    events = EventProject(spark, source_folder, "retention").source("event_log")
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    weeks = (
        events.where(F.col("user_id").isNotNull() & (F.col("event_time") >= lo) & (F.col("event_time") < hi))
        .select("user_id", monday_of(event_date()).alias("week"))
        .distinct()
    )
    cohort = F.min("week").over(Window.partitionBy("user_id"))
    return (
        weeks.withColumn("cohort_week", cohort)
        .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .agg(F.count(F.lit(1)).alias("users"))
    )


def user_first_last_seen(spark: SparkSession, source_folder: str) -> DataFrame:
    """One row per identified user: first and last time, events, event types, platforms."""
    events = EventProject(spark, source_folder, "users").source("event_log")
    return (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.count(F.lit(1)).alias("events"),
            F.countDistinct("event_type").alias("event_types"),
            F.sort_array(F.collect_set("platform")).alias("platforms"),
        )
    )


def purchase_properties_extract(spark: SparkSession, source_folder: str) -> DataFrame:
    """Purchase events with item, price, quantity and currency read from their JSON."""
    events = EventProject(spark, source_folder, "purchases").source("event_log")
    parsed = events.where(F.col("event_type") == "purchase").select(
        "event_id", "event_time", parse_object("event_properties").alias("p")
    )
    return parsed.select(
        "event_id",
        "event_time",
        string_field(F.col("p"), "item_id").alias("item_id"),
        number_field(F.col("p"), "price").alias("price"),
        integer_field(F.col("p"), "quantity").alias("quantity"),
        string_field(F.col("p"), "currency").alias("currency"),
    )


def daily_revenue(spark: SparkSession, source_folder: str) -> DataFrame:
    """Revenue, purchases and refunds per day and platform."""
    events = EventProject(spark, source_folder, "revenue").source("event_log")
    return (
        events.where(
            (F.col("event_type") == "purchase") & F.col("revenue").isNotNull() & F.col("event_time").isNotNull()
        )
        .groupBy(event_date().alias("event_date"), "platform")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.count_if(F.col("revenue") > 0).alias("purchases"),
            F.count_if(F.col("revenue") < 0).alias("refunds"),
        )
    )


def upload_lag_seconds() -> Column:
    """Seconds from event time to server upload time, from wall-clock values."""
    return (wall_clock_micros("server_upload_time") - wall_clock_micros("event_time")).cast("double") / 1e6


def approx_upload_lag_quantiles(
    spark: SparkSession, source_folder: str, accuracy: int = 10000
) -> DataFrame:
    """Median, 90th and 99th percentile of upload lag per platform, from mergeable sketches."""
    events = EventProject(spark, source_folder, "lag").source("event_log")
    q = F.percentile_approx(upload_lag_seconds(), [0.5, 0.9, 0.99], accuracy)
    return (
        events.where(F.col("event_time").isNotNull())
        .groupBy("platform")
        .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
        .select("platform", "n_rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def sample_events_fraction(
    spark: SparkSession, source_folder: str, fraction: float = 0.01, seed: Optional[int] = 42
) -> DataFrame:
    """Each event kept independently with probability ``fraction``; same seed, same sample.

    A row's draw is a hash of the seed and its place in the stored files, so the sample does
    not depend on how a run splits the scan. Without a seed every call draws anew.
    """
    events = EventProject(spark, source_folder, "sample").source("event_log")
    place = F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(random.getrandbits(62) if seed is None else seed))
    return events.where(F.shiftrightunsigned(place, 11) / float(1 << 53) < fraction)


BY_DAY_SCHEMA = T.StructType(EVENT_LOG_SCHEMA.fields + [T.StructField("event_date", T.DateType())])


def write_by_day(events: DataFrame, folder: str) -> None:
    """Write events under ``folder/event_date=...``, replacing only the dates present.

    A rebalance on the date lets adaptive execution split a busy day over
    several files and merge quiet days, instead of one task per date.
    """
    (
        events.withColumn("event_date", event_date())
        .hint("rebalance", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(folder)
    )


def read_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(BY_DAY_SCHEMA).parquet(folder)


def events_by_day_folder(spark: SparkSession, source_folder: str) -> DataFrame:
    """The event feed written to a folder partitioned by event date, read back."""
    project = EventProject(spark, source_folder, "by_day")
    folder = project.ws.folder("events_by_day")
    write_by_day(project.source("event_log"), folder)
    return read_by_day(spark, folder)


CONVERSION_FUNNEL_SQL = """
WITH e AS (SELECT user_id, event_type, event_time FROM event_log WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
s AS (SELECT user_id, min(event_time) AS t FROM e WHERE event_type = 'search' GROUP BY 1),
c AS (SELECT s.user_id, min(e.event_time) AS t FROM s JOIN e ON e.user_id = s.user_id AND e.event_time > s.t
      WHERE event_type = 'add_to_cart' GROUP BY 1),
p AS (SELECT c.user_id, min(e.event_time) AS t FROM c JOIN e ON e.user_id = c.user_id AND e.event_time > c.t
      WHERE event_type = 'purchase' GROUP BY 1)
SELECT CAST(s.t AS DATE) AS search_date, count(*) AS searched, count(c.t) AS added, count(p.t) AS purchased
FROM s LEFT JOIN c USING (user_id) LEFT JOIN p USING (user_id) GROUP BY 1
"""


#: Parts into which each user's events are spread when they meet the user's earlier step.
FUNNEL_PARTS = 32


def conversion_funnel(spark: SparkSession, source_folder: str) -> DataFrame:
    """Users per day of their first search, and how many went on to a cart and then a purchase.

    Each step is the earliest event strictly after the step before it. Events meet that step
    in parts, by user and time, and every step is a minimum per user, combined before the
    shuffle. So a user with very many events is no burden on one task.
    """
    events = EventProject(spark, source_folder, "funnel").source("event_log")
    events = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())

    def earliest(kind: str, after: Optional[DataFrame] = None) -> DataFrame:
        found = events.where(F.col("event_type") == kind).select("user_id", "event_time")
        if after is not None:
            parts = F.explode(F.sequence(F.lit(0), F.lit(FUNNEL_PARTS - 1))).alias("part")
            reached = after.toDF("user_id", "reached").select("*", parts)
            found = found.withColumn("part", F.pmod(F.xxhash64("event_time"), F.lit(FUNNEL_PARTS)).cast("int"))
            found = found.join(reached, ["user_id", "part"]).where("event_time > reached")
        return found.groupBy("user_id").agg(F.min("event_time").alias(kind))

    searched = earliest("search")
    added = earliest("add_to_cart", searched)
    purchased = earliest("purchase", added)
    return (
        searched.join(added, "user_id", "left")
        .join(purchased, "user_id", "left")
        .groupBy(F.to_date("search").alias("search_date"))
        .agg(F.count("*").alias("searched"), F.count("add_to_cart").alias("added"), F.count("purchase").alias("purchased"))
    )


PURCHASE_ATTRIBUTION_SQL = f"""
WITH e AS ({DEDUPE_EVENT_RESENDS_SQL}),
j AS (
  SELECT user_id, event_time, event_properties AS p FROM e
  WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND json_valid(event_properties)),
r AS (
  SELECT user_id, event_time AS referred_at, max(p ->> '$.referrer') AS referrer FROM j
  WHERE json_type(p) = 'OBJECT' AND json_type(p, '$.referrer') = 'VARCHAR' AND p ->> '$.referrer' <> '' GROUP BY 1, 2)
SELECT e.event_id, e.user_id, e.event_time, e.revenue, r.referrer, r.referred_at
FROM e ASOF LEFT JOIN r ON e.user_id = r.user_id AND e.event_time >= r.referred_at
WHERE e.event_type = 'purchase'
"""


def purchase_attribution(spark: SparkSession, source_folder: str) -> DataFrame:
    """Every purchase with the referrer that its user last came from, and when.

    A referral is any event whose properties name a referrer. It counts from its own time on,
    however long ago; of several at the same time, the greatest referrer counts.
    """
    events = dedupe_event_resends(spark, source_folder)
    purchases = events.where(F.col("event_type") == "purchase").select("event_id", "user_id", "event_time", "revenue")
    # JSON may spell a name with escapes; other texts without the word need no parsing.
    named = events.where(F.contains("event_properties", F.lit("referrer")) | F.contains("event_properties", F.lit("\\")))
    referrer = string_field(parse_object("event_properties"), "referrer").alias("referrer")
    referrals = named.select("user_id", referrer, F.col("event_time").alias("referred_at"))
    return latest_before(purchases, referrals.where("referrer != ''"), "user_id", "event_time", "referred_at")


def event_property_inventory(spark: SparkSession, source_folder: str) -> DataFrame:
    """Which JSON properties each event type carries, with their value types and row counts."""
    events = EventProject(spark, source_folder, "properties").source("event_log")
    members = events.select("event_type", F.inline(last_members(parse_object("event_properties"))).alias("property", "value"))
    kind = F.schema_of_variant("value")
    named = (
        F.when(F.col("value").isNull() | (kind == "VOID"), "null")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .otherwise("number")
    )
    return members.groupBy("event_type", "property", named.alias("value_type")).agg(F.count("*").alias("events"))
