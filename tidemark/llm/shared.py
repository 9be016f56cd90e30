"""Steps that several text operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.workspace import shared_root

#: Bytes of rows that are sent to a Python task at once; a longer row makes a batch of its own.
BATCH_BYTES = 2 << 20

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only, whatever the locale."""
    return F.translate(text, _UPPER, _UPPER.lower())


def map_batches(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` in batches of about ``BATCH_BYTES``, unless the session sets another size.

    Spark's own limits let a batch of texts grow to 64 MB, which the executor and its Python task
    each hold several times over, and their allocators keep much of that after the task. The size is
    a setting of the session, read when the rows are computed, so it stays set.
    """
    size = "spark.sql.execution.arrow.maxBytesPerBatch"
    if rows.sparkSession.conf.get(size, None) is None:
        rows.sparkSession.conf.set(size, str(BATCH_BYTES))
    return rows.mapInArrow(function, schema)


def checkpointed(df: DataFrame) -> DataFrame:
    """Write the rows to the cluster's shared checkpoint folder and read them from there.

    Later steps then neither repeat the work nor depend on an executor that may be lost.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """The same as a compressed Parquet table, for rows too bulky for a checkpoint."""
    spark = df.sparkSession
    path = f"{shared_root(spark)}/tidemark/{label}-{uuid.uuid4().hex[:12]}"
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
