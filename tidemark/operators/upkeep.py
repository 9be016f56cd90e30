"""Look after stored tables: join small files, erase rows on request, publish only tested versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.checks import run_column_tests
from tidemark.operators.partitions import in_partitions
from tidemark.operators.relations import (
    ONE_FILE,
    drop_relation,
    partition_columns,
    recover,
    replace_table,
    rewrite_partitions,
)


def partition_files(spark: SparkSession, name: str) -> DataFrame:
    """One row per partition of a table: its columns, ``row_count`` and ``files``, the data files with rows."""
    columns = partition_columns(spark, name)
    per_file = spark.table(name).groupBy(*columns, F.col("_metadata.file_path").alias("file")).count()
    return per_file.groupBy(*columns).agg(F.sum("count").alias("row_count"), F.count("*").alias("files"))


def compact_partitions(spark: SparkSession, name: str) -> DataFrame:
    """Turn every partition that has several files into one file; leave all others as they are.

    Returns (partition columns, row_count, files_before, files_after). The joined rows are first
    written next to the table. Until that is complete, the table is unchanged; from then on,
    :func:`~tidemark.operators.relations.recover` finishes what an interrupted run left undone, and
    every run starts with it.
    """
    recover(spark, name)
    columns = partition_columns(spark, name)
    if not columns:
        raise ValueError(f"{name} has no partitions")
    found = partition_files(spark, name)
    before = found.collect()  # one small row per partition
    scattered = [row for row in before if row["files"] > 1]
    if scattered:
        keys = spark.createDataFrame([tuple(row[c] for c in columns) for row in scattered], found.select(*columns).schema)
        table = spark.table(name)
        rows = table.where(in_partitions(table, [tuple(row[c] for c in columns) for row in scattered], columns))
        rewrite_partitions(spark, name, rows, keys, properties=ONE_FILE)
    before = spark.createDataFrame(before, found.schema).withColumnRenamed("files", "files_before").drop("row_count")
    after = partition_files(spark, name).withColumnRenamed("files", "files_after")
    same = [after[column].eqNullSafe(before[column]) for column in columns]
    return after.join(before, same).select(*(after[column] for column in columns), "row_count", "files_before", "files_after")


def erase_rows(spark: SparkSession, name: str, requests: DataFrame, key: str) -> bool:
    """Remove all rows of a table whose ``key`` is among the requests; says whether there were any.

    Rows with a NULL key stay. A table without such rows is not written. An unpartitioned table is
    replaced as a whole and a partitioned one in the partitions concerned, so that no file
    with erased rows remains. After an interruption, repeating the call finishes the work.
    """
    recover(spark, name)
    table, columns = spark.table(name), partition_columns(spark, name)
    wanted = requests.select(key).where(F.col(key).isNotNull()).distinct()
    concerned = table.join(wanted, key, "left_semi").select(*columns)
    partitions = concerned.distinct().collect() if columns else concerned.limit(1).collect()
    if not partitions:
        return False
    if columns:
        kept = table.where(in_partitions(table, partitions, columns)).join(wanted, key, "left_anti")
        touched = spark.createDataFrame(partitions, table.select(*columns).schema)
        rewrite_partitions(spark, name, kept.select(*table.columns), touched)
    else:
        replace_table(spark, name, table.join(wanted, key, "left_anti").select(*table.columns))
    return True


def publish_tested(
    spark: SparkSession,
    published: str,
    staging: str,
    version: DataFrame,
    *,
    unique: Sequence[str] = (),
    not_null: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Store a table's next version under a staging name, test it there, and publish it if it passes.

    Returns the test report. The published table is replaced in one step and keeps the version's
    partitioning; nothing is then left under the staging name. If a test fails, the published table
    stays as it was, and the failed version can be read under the staging name until the next try.
    """
    recover(spark, published)
    replace_table(spark, staging, version, partition_by=partition_by)
    report = run_column_tests(spark, staging, unique=unique, not_null=not_null, store_failures=False)
    if report.where("status <> 'pass'").isEmpty():
        replace_table(spark, published, spark.table(staging), partition_by=partition_by)
        drop_relation(spark, staging)
    return report
