"""Keep the history of changing rows: each version with the times between which it held."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.scalars import load_time_literal
from tidemark.operators.incremental import drop_staged, stage_batch
from tidemark.operators.relations import recover, relation_kind, replace_table


def record_history(spark: SparkSession, name: str, current: DataFrame, key: str, at: dt.datetime) -> DataFrame:
    """Bring the history table ``name`` up to the ``current`` rows, one per non-NULL ``key``.

    Rows carry ``valid_from`` and ``valid_to``, which is NULL for the version that holds now. A
    key whose other columns differ from its open version (NULL equals NULL) has that version
    closed at ``at`` and a new one opened; new keys get an open version. Keys that ``current``
    lacks and unchanged keys stay as they are, so repeating a run changes nothing. The table
    changes as a whole or, if the run fails, not at all.
    """
    recover(spark, name)
    opened = current.where(F.col(key).isNotNull()).withColumns(
        {"valid_from": load_time_literal(at), "valid_to": F.lit(None).cast("timestamp")}
    )
    if relation_kind(spark, name) is None:
        return replace_table(spark, name, opened)
    history = spark.table(name)
    standing = history.where(F.col("valid_to").isNull()).select(*current.columns).alias("old")
    same = F.col(f"new.{key}") == F.col(f"old.{key}")
    for column in current.columns:
        if column != key:
            same = same & F.col(f"new.{column}").eqNullSafe(F.col(f"old.{column}"))
    staged = stage_batch(spark, name, opened.alias("new").join(standing, same, "left_anti"))
    try:
        if staged.rows:
            changed = staged.frame.select(key, F.lit(True).alias("_changed"))
            ends = F.col("_changed") & F.col("valid_to").isNull()
            closed = history.join(changed, key, "left").withColumn("valid_to", F.when(ends, load_time_literal(at)).otherwise(F.col("valid_to")))
            replace_table(spark, name, closed.select(*history.columns).unionByName(staged.frame))
    finally:
        drop_staged(spark, name)
    return spark.table(name)
