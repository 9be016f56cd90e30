"""Column data tests. Each returns the offending rows, so an empty result passes."""

from __future__ import annotations

from typing import Sequence, Union

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.relations import replace_table


def check_unique(df: DataFrame, columns: Union[str, Sequence[str]]) -> DataFrame:
    """Non-NULL values (or tuples) that occur in more than one row, with their count ``n``.

    A grouped count with map-side partial aggregation, so one very frequent
    value costs no more than any other.
    """
    cols = [columns] if isinstance(columns, str) else list(columns)
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return (
        df.where(present)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` is NULL, repeats kept."""
    return df.where(F.col(column).isNull())


def compare_with_source(table: DataFrame, source: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Keys of ``source`` that the table does not hold exactly once and up to date.

    ``source`` has one row per key; NULL keys are left out. Returns its columns with a ``status``
    and the number of rows with that key in the table (``target_rows``): 'missing' without any,
    'outdated' when none equals the source in ``columns`` (NULL equals NULL), else 'repeated'.

    Equal rows of the table are counted before they meet the source, so a key that is repeated
    very often is no burden on one task.
    """
    held = table.groupBy(key, *columns).agg(F.count("*").alias("_rows"))
    held = held.select(F.col(key), F.struct(*columns).alias("_held"), "_rows")
    expected = source.where(F.col(key).isNotNull()).withColumn("_expected", F.struct(*columns))
    compared = (
        expected.join(held, key, "left")
        .groupBy(key)
        .agg(
            F.first(F.struct(*source.columns)).alias("_source"),
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("target_rows"),
            F.coalesce(F.bool_or(F.col("_held").eqNullSafe(F.col("_expected"))), F.lit(False)).alias("_equal"),
        )
    )
    status = F.when(F.col("target_rows") == 0, "missing").when(~F.col("_equal"), "outdated").when(F.col("target_rows") > 1, "repeated")
    return compared.withColumn("status", status).where(F.col("status").isNotNull()).select("_source.*", "status", "target_rows")


TEST_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("test_name", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def run_column_tests(
    spark: SparkSession,
    table: str,
    *,
    unique: Sequence[str] = (),
    not_null: Sequence[str] = (),
    store_failures: bool = True,
) -> DataFrame:
    """Run ``unique`` and ``not_null`` tests on a table's columns.

    With ``store_failures`` each test's offending rows are kept readable in a
    table named ``<table>__<test_name>``. Returns one row per test with its
    number of failures and 'pass' or 'fail'.
    """
    df = spark.table(table)
    results = []
    tests = [(f"unique_{c}", check_unique(df, c)) for c in unique] + [
        (f"not_null_{c}", check_not_null(df, c)) for c in not_null
    ]
    for test_name, failing in tests:
        if store_failures:
            failing = replace_table(spark, f"{table}__{test_name}", failing)
        n = failing.count()
        results.append((test_name, n, "pass" if n == 0 else "fail"))
    return spark.createDataFrame(results, TEST_REPORT_SCHEMA)
