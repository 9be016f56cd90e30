"""Declared sources: logical names that resolve to a stored location and a schema."""

from tidemark.sources.registry import (
    SchemaMismatch,
    Source,
    SourceRegistry,
    check_schema,
    read_source,
    register_source_table,
    source_files,
)
from tidemark.sources.schemas import (
    COLUMNS_META_SCHEMA,
    EVENT_COLUMNS,
    EVENT_LOG_SCHEMA,
    EXPORT_TEXT_SCHEMA,
    TABLES_META_SCHEMA,
    event_project_sources,
)

__all__ = [
    "COLUMNS_META_SCHEMA",
    "EVENT_COLUMNS",
    "EVENT_LOG_SCHEMA",
    "EXPORT_TEXT_SCHEMA",
    "SchemaMismatch",
    "Source",
    "SourceRegistry",
    "TABLES_META_SCHEMA",
    "check_schema",
    "event_project_sources",
    "read_source",
    "register_source_table",
    "source_files",
]
