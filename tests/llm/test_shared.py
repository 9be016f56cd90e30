"""Filters by key that leave most rows where they are read, and batches of bounded size."""

import pyarrow as pa
from pyspark.sql import functions as F

from tidemark.llm.decontamination import find_leaks
from tidemark.llm.shared import BATCH_BYTES, map_batches
from tidemark.operators.key_filter import likely_with_keys, without_keys


def _rows(spark):
    keys = F.when(F.col("id") < 1000, F.col("id") - 500)
    return spark.range(1002).select(keys.alias("key"), F.concat(F.lit("text "), "id").alias("text"))


def test_only_rows_that_may_match_reach_the_join(spark):
    keys = spark.createDataFrame([(-500,), (7,), (7,), (90_000,), (None,)], "key long")
    found = [row["key"] for row in likely_with_keys(_rows(spark), keys, "key").collect()]
    assert {-500, 7} <= set(found) and len(found) < 10 and None not in found


def test_rows_without_given_keys_keep_null_and_repeated_keys(spark):
    rows = _rows(spark).unionByName(_rows(spark))
    keys = spark.range(-400, 2000, 2).select(F.col("id").alias("key")).unionByName(spark.createDataFrame([(None,)], "key long"))
    kept = without_keys(rows, keys, "key")
    expected = rows.where("key IS NULL OR key < -400 OR key % 2 != 0")
    assert kept.columns == rows.columns
    assert kept.exceptAll(expected).isEmpty() and expected.exceptAll(kept).isEmpty()


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "size": [batch.nbytes]})

    texts = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("long text "), 10_000).alias("text"))
    found = map_batches(texts, sizes, "rows long, size long").collect()
    assert sum(row["rows"] for row in found) == 300
    assert max(row["size"] for row in found) < 2 * BATCH_BYTES


def test_a_benchmark_without_texts_needs_no_python_task(spark):
    documents = spark.createDataFrame([("a", "some text")], "doc_id string, text string")
    benchmark = spark.createDataFrame([(1, ""), (2, None)], "item_id long, text string")
    found = find_leaks(documents, benchmark)
    assert found.dtypes == [("doc_id", "string"), *((name, "bigint") for name in ("item_id", "start", "stop", "edits"))]
    assert "Scan" not in found._jdf.queryExecution().executedPlan().toString().replace("LocalTableScan", "")
    assert found.isEmpty()
