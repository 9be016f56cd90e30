"""What a streamed upsert moves of its table."""

from tidemark.streaming.jobs import upsert_versions


def test_rows_without_a_new_version_are_told_before_the_join(spark):
    current = spark.range(1000).selectExpr("id AS event_id", "id AS version")
    batch = spark.createDataFrame([(5, 2000), (5, 3000), (7, 1), (None, 4), (5000, 6)], "event_id long, version long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = upsert_versions(current, batch, "event_id", ["version"])
        assert found._jdf.queryExecution().sparkPlan().toString().count("BroadcastHashJoin") == 3
        rows = {(row["event_id"], row["version"]) for row in found.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert rows == {(n, n) for n in range(1000) if n != 5} | {(5, 3000), (None, 4), (5000, 6)}
