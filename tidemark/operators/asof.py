"""Give each row the latest earlier row of the same key, as of the row's own time.

A window over a key's whole timeline would put a very active key into one task. Time is
therefore cut into slots. Within a slot, each row looks back as far as the slot's start; what
was latest before the slot is found among one summary row per slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.scalars import wall_clock_micros


def latest_before(rows: DataFrame, facts: DataFrame, key: str, time: str, fact_time: str, *, slot_seconds: int = 3600) -> DataFrame:
    """``rows`` with the columns of the latest fact of their key at or before their ``time``.

    ``facts`` holds ``key``, ``fact_time`` and further columns, none of which ``rows`` has. Of
    several facts at the same time, the one with the greatest further columns, in order, counts.
    Rows without an earlier fact hold NULL there, as do rows without a key or time; each row comes
    back exactly once. Both times are timestamps without zone.
    """
    added = [column for column in facts.columns if column != key]
    fact = F.struct(fact_time, *(column for column in added if column != fact_time))

    def slot(column: str) -> Column:
        return F.floor(wall_clock_micros(column) / F.lit(slot_seconds * 1_000_000))

    known = facts.where(F.col(key).isNotNull() & F.col(fact_time).isNotNull())
    known = known.groupBy(F.col(key).alias("_key"), F.col(fact_time).alias("_time")).agg(F.max(fact).alias("_fact"))
    known = known.withColumn("_slot", slot("_time"))
    placeable = F.col(key).isNotNull() & F.col(time).isNotNull()
    own = rows.where(placeable).select(
        F.col(key).alias("_key"), F.col(time).alias("_time"), slot(time).alias("_slot"), F.struct(*rows.columns).alias("_row")
    )
    timeline = own.unionByName(known, allowMissingColumns=True)

    # Rows of the same time belong to the frame, so a fact counts from its own time on.
    so_far = Window.partitionBy("_key", "_slot").orderBy("_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = timeline.withColumn("_within", F.max("_fact").over(so_far)).where(F.col("_row").isNotNull())
    earlier = Window.partitionBy("_key").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = timeline.groupBy("_key", "_slot").agg(F.max("_fact").alias("_fact"))
    carried = slots.select("_key", "_slot", F.max("_fact").over(earlier).alias("_carried"))
    found = within.join(carried, ["_key", "_slot"]).withColumn("_found", F.coalesce("_within", "_carried"))
    placed = found.select("_row.*", *(F.col("_found")[column].alias(column) for column in added))
    return placed.unionByName(rows.where(~placeable), allowMissingColumns=True)
