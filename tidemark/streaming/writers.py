"""Micro-batch writers that are safe to replay.

Structured Streaming records a micro-batch's input in its offset log before
running it and marks it done in its commit log afterwards. A driver lost in
between replays the batch on restart, with the same input. Each writer here
makes that replay harmless:

* :class:`SwapWriter` rebuilds its table from (table, batch) and swaps it in
  together with the batch id, stored as a table property of the new table.
  A batch whose id is not newer than the recorded one is skipped.
* :class:`BucketWriter` does the same for a table split by a hash of its key, of which
  it rewrites only the buckets that the batch's keys fall into.
* :func:`append_with_batch_id` appends rows tagged with their batch id; readers
  drop exact repeats, which only a replay can produce.
"""

from __future__ import annotations

from typing import Callable, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.relations import (
    property_key,
    quote_name,
    recover,
    relation_kind,
    replace_table,
    rewrite_partitions,
    table_property,
    write_new_table,
)


class SwapWriter:
    """Apply each micro-batch by rebuilding a table, exactly once per batch id.

    ``apply(current, batch)`` returns the table's new rows; ``current`` is
    None before the first batch. ``stream_name`` distinguishes streams that
    write the same table.
    """

    def __init__(self, table: str, apply: Callable[[Optional[DataFrame], DataFrame], DataFrame],
                 stream_name: str):
        self.table = table
        self.apply = apply
        self.key = property_key("stream", stream_name)

    def applied_through(self, spark: SparkSession) -> int:
        value = table_property(spark, self.table, self.key)
        return int(value) if value is not None else -1

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A run stopped while tables changed places may have left the good one set aside.
        recover(spark, self.table)
        if batch_id <= self.applied_through(spark):
            return
        if not relation_kind(spark, self.table):
            replace_table(spark, self.table, self.apply(None, batch), properties={self.key: str(batch_id)})
            return
        rows = self.apply(spark.table(self.table), batch)
        progress = {**stream_progress(spark, self.table), self.key: str(batch_id)}
        replace_table(spark, self.table, rows, properties=progress)


#: The partition column of a table split by key.
BUCKET = "key_bucket"


def with_bucket(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Add the bucket of each row's key; rows with a NULL key share one."""
    return rows.withColumn(BUCKET, F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))


class BucketWriter(SwapWriter):
    """Apply each micro-batch to the buckets of its keys, exactly once per batch id.

    ``apply(current, batch)`` is given the rows of these buckets and must decide each key by
    itself. A table made by :func:`create_bucketed` remembers how many buckets it has; a
    missing table is created with ``buckets`` of them.
    """

    def __init__(self, table: str, apply: Callable[[Optional[DataFrame], DataFrame], DataFrame],
                 stream_name: str, key: str, buckets: int):
        super().__init__(table, apply, stream_name)
        self.key_column, self.buckets = key, buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        recover(spark, self.table)
        if batch_id <= self.applied_through(spark):
            return
        progress = {self.key: str(batch_id)}
        if not relation_kind(spark, self.table):
            create_bucketed(spark, self.table, self.apply(None, batch), self.key_column, self.buckets, progress)
            return
        buckets = int(table_property(spark, self.table, BUCKETS_PROPERTY))
        touched = with_bucket(batch, self.key_column, buckets).select(BUCKET).distinct()
        numbers = [row[BUCKET] for row in touched.collect()]
        current = spark.table(self.table).where(F.col(BUCKET).isin(numbers)).drop(BUCKET)
        rows = with_bucket(self.apply(current, batch), self.key_column, buckets)
        listed = spark.createDataFrame([(n,) for n in numbers], f"{BUCKET} int")
        rewrite_partitions(spark, self.table, rows, listed, properties=progress)


BUCKETS_PROPERTY = "tidemark.buckets"


def create_bucketed(
    spark: SparkSession, table: str, rows: DataFrame, key: str, buckets: int, progress: Optional[dict[str, str]] = None
) -> None:
    """Store rows as a table split into ``buckets`` partitions by a hash of their key."""
    properties = {BUCKETS_PROPERTY: str(buckets), **(progress or {})}
    replace_table(spark, table, with_bucket(rows, key, buckets), partition_by=[BUCKET], properties=properties)


def stream_progress(spark: SparkSession, table: str) -> dict[str, str]:
    """The last applied batch of every stream that writes ``table``, as table properties."""
    listed = spark.sql(f"SHOW TBLPROPERTIES {quote_name(table)}").collect()
    return {row["key"]: row["value"] for row in listed if row["key"].startswith("tidemark.stream.")}


def append_with_batch_id(table: str, batch: DataFrame, batch_id: int) -> None:
    """Append a micro-batch's rows with a ``batch_id`` column, creating the table if needed.

    The rows of one batch must be distinct (as aggregated rows are), so that
    :func:`without_replays` removes only copies written by a replay.
    """
    spark = batch.sparkSession
    recover(spark, table)
    tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    if relation_kind(spark, table) is None:
        write_new_table(tagged, table)
    else:
        tagged.write.insertInto(table)


def without_replays(appended: DataFrame) -> DataFrame:
    """Rows of an :func:`append_with_batch_id` table with replayed copies removed."""
    return appended.distinct()
