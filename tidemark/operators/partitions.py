"""Keyed writes to stored tables, limited to the partitions that they touch.

A keyed write changes the rows whose key the batch holds. In a table partitioned by a date, those
rows lie in a few dates, and the batch's own rows belong to a few more. Only these partitions are
read in full and written anew; the other ones are read for their keys alone, and their files stay.
A table without partitions is rewritten as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.marks import typed_literal
from tidemark.operators.relations import Properties, partition_columns, replace_table, rewrite_partitions
from tidemark.operators.strategies import batch_keys, delete_insert_rows, merge_rows


def touched_partitions(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], columns: Sequence[str], large: bool = False
) -> list[Row]:
    """The partitions that hold a row with one of the batch's keys, or that the batch adds a row to."""
    changed = target.select(*{*keys, *columns}).join(batch_keys(batch, keys, large), list(keys), "left_semi")
    return changed.select(*columns).unionByName(batch.select(*columns)).distinct().collect()


def in_partitions(target: DataFrame, partitions: Sequence[Row], columns: Sequence[str]) -> Column:
    """Whether a row lies in one of the partitions; literals only, so that Spark prunes the others."""
    types = {column: target.schema[column].dataType for column in columns}

    def equals(column: str, value: object) -> Column:
        return F.col(column).isNull() if value is None else F.col(column) == typed_literal(value, types[column])

    found = [reduce(and_, map(equals, columns, row)) for row in partitions]
    while len(found) > 1:  # in pairs, as a chain of thousands would be too deep for Spark
        found = [reduce(or_, found[at : at + 2]) for at in range(0, len(found), 2)]
    return found[0] if found else F.lit(False)


def write_keyed(
    spark: SparkSession, name: str, target: DataFrame, batch: DataFrame, keys: Sequence[str], strategy: str, *,
    properties: Properties = None, large: bool = False,
) -> None:
    """Apply a batch to table ``name`` by merge or delete+insert, as one change.

    ``target`` is a read of the table, possibly with columns that it is about to gain. ``batch`` is
    aligned to it and, for a merge, checked for repeated keys. ``large`` tells that it has more
    than ``LARGE_BATCH`` rows.
    """
    change = merge_rows if strategy == "merge" else delete_insert_rows
    columns = partition_columns(spark, name)
    if not columns:
        replace_table(spark, name, change(target, batch, keys, large), properties=properties)
        return
    partitions = touched_partitions(target, batch, keys, columns, large)
    if partitions:
        rows = change(target.where(in_partitions(target, partitions, columns)), batch, keys, large)
        touched = spark.createDataFrame(partitions, target.select(*columns).schema)
        rewrite_partitions(spark, name, rows, touched, properties=properties)
