"""Schemas of the event project's inputs, as a data team declares them."""

from __future__ import annotations

from pyspark.sql import types as T

from tidemark.sources.registry import Source, SourceRegistry

# The raw product-analytics event feed (and any later delivery of it).
EVENT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("event_properties", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("server_upload_time", T.TimestampNTZType()),
    ]
)

# The five columns that the staging and incremental models carry.
EVENT_COLUMNS = ["event_id", "event_type", "user_id", "event_time", "event_properties"]

# A text export of events: every field a string, plus where the line came from.
EXPORT_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("event_properties", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("revenue", T.StringType()),
    ]
)

# An exported listing of a warehouse's relations.
TABLES_META_SCHEMA = T.StructType(
    [
        T.StructField("table_catalog", T.StringType()),
        T.StructField("table_schema", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("table_type", T.StringType()),
    ]
)

# An exported listing of a warehouse's columns.
COLUMNS_META_SCHEMA = T.StructType(
    [
        T.StructField("table_catalog", T.StringType()),
        T.StructField("table_schema", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("ordinal_position", T.IntegerType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("character_maximum_length", T.IntegerType()),
        T.StructField("numeric_precision", T.IntegerType()),
        T.StructField("numeric_scale", T.IntegerType()),
    ]
)


def event_project_sources(folder: str) -> SourceRegistry:
    """The event project's sources, each stored as ``<folder>/<name>.parquet``."""
    folder = folder.rstrip("/")
    declared = {
        "event_log": EVENT_LOG_SCHEMA,
        "event_increment": EVENT_LOG_SCHEMA,
        "event_export_text": EXPORT_TEXT_SCHEMA,
        "tables_meta": TABLES_META_SCHEMA,
        "columns_meta": COLUMNS_META_SCHEMA,
    }
    return SourceRegistry(
        {name: Source(name, f"{folder}/{name}.parquet", schema) for name, schema in declared.items()}
    )
