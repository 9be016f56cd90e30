"""Inactivity-gap sessions per key, without putting a hot key in one task.

The textbook plan is a window over each user ordered by time. Its exchange
sends all of one user's rows to one task, so an account holding a third of
all events would be sorted by a single task. Here time is first cut into
slots as wide as the gap:

1. Rows of one (user, slot) are never more than the gap apart, so they belong
   to one session whatever lies between them. A grouped aggregation, combined
   map-side, makes them one row with first time, last time and count.
2. A window per user runs over these rows. A session starts wherever the time
   since the last row of the slot before is more than the gap. However busy a
   user is, there is at most one row per slot: 48 a day for half an hour.
3. A second aggregation adds up the slots of each session. The rows already
   lie together by user, so it needs no shuffle.

The feed is read once, and the result is exact.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.scalars import wall_clock_micros


def sessionize(
    events: DataFrame,
    key: str,
    time: str,
    gap_seconds: int = 1800,
    weight: Optional[str] = None,
) -> DataFrame:
    """One row per session: key, session_no (from 1 in time order), start, end, events.

    A session starts at a key's first row and wherever the time since the
    previous row is strictly more than ``gap_seconds``. Rows with a NULL key
    or time are ignored; repeated rows count. With ``weight``, each row
    stands for that many events (as rows pre-counted per key and time).
    """
    gap_us = int(gap_seconds) * 1_000_000
    # Without a gap only rows of the same microsecond share a session.
    slot_us = F.lit(max(gap_us, 1)).cast("bigint")
    slots = (
        events.where(F.col(key).isNotNull() & F.col(time).isNotNull())
        .select(
            F.col(key).alias("k"),
            F.col(time).alias("t"),
            (F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")).alias("w"),
        )
        .withColumn("us", wall_clock_micros(F.col("t")))
        .groupBy("k", (F.col("us") - F.pmod("us", slot_us)).alias("slot"))
        .agg(
            F.min("t").alias("first"),
            F.max("t").alias("last"),
            F.min("us").alias("first_us"),
            F.max("us").alias("last_us"),
            F.sum("w").alias("w"),
        )
    )
    by_time = Window.partitionBy("k").orderBy("slot")
    idle = F.col("first_us") - F.lag("last_us").over(by_time)
    starts = slots.withColumn("starts", F.when(idle <= F.lit(gap_us), 0).otherwise(1))
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        starts.withColumn("session_no", F.sum("starts").over(so_far).cast("bigint"))
        .groupBy("k", "session_no")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("w").alias("events"),
        )
        .withColumnRenamed("k", key)
    )
