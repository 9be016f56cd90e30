"""Resolve logical source names to stored Parquet and check the stored schema.

A source is read with the schema stored in its files, which is then compared
with the declared one. A mismatch fails the read: coercing a column silently
would hide a broken upstream export.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.operators.relations import quote_name


class SchemaMismatch(ValueError):
    """The stored schema of a source differs from its declaration."""


@dataclass(frozen=True)
class Source:
    name: str
    location: str
    schema: T.StructType


class SourceRegistry:
    """A mapping from logical source names to their locations and declared schemas."""

    def __init__(self, sources: Mapping[str, Source]):
        self._sources = {name.lower(): src for name, src in sources.items()}

    def __contains__(self, name: str) -> bool:
        return name.lower() in self._sources

    def get(self, name: str) -> Source:
        try:
            return self._sources[name.lower()]
        except KeyError:
            raise KeyError(f"unknown source {name!r}") from None

    def names(self) -> list[str]:
        return sorted(self._sources)


def check_schema(stored: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise SchemaMismatch unless every declared column is stored with its declared type."""
    by_name = {f.name.lower(): f for f in stored.fields}
    problems = []
    for field in declared.fields:
        found = by_name.get(field.name.lower())
        if found is None:
            problems.append(f"{field.name} is missing")
        elif found.dataType != field.dataType:
            problems.append(
                f"{field.name} is {found.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_source(spark: SparkSession, registry: SourceRegistry, name: str) -> DataFrame:
    """Read a source by logical name, validated and in declared column order."""
    src = registry.get(name)
    df = spark.read.parquet(src.location)
    check_schema(df.schema, src.schema, f"source {src.name} at {src.location}")
    return df.select([f.name for f in src.schema.fields])


def source_files(spark: SparkSession, registry: SourceRegistry, name: str) -> str:
    """A source as SQL text that reads its files anew each time, for the queries of views.

    A catalog table would remember the files it listed first. The schema is checked as for
    :func:`read_source`.
    """
    src = registry.get(name)
    check_schema(spark.read.parquet(src.location).schema, src.schema, f"source {src.name}")
    return "parquet.`" + src.location.replace("`", "``") + "`"


def register_source_table(
    spark: SparkSession, registry: SourceRegistry, name: str, qualified: str
) -> str:
    """Expose a source as an external catalog table so that SQL views can read it.

    The table only points at the stored files; nothing is copied. Its schema is
    checked first, as for :func:`read_source`.
    """
    src = registry.get(name)
    check_schema(spark.read.parquet(src.location).schema, src.schema, f"source {src.name}")
    columns = ", ".join(f"{quote_name(f.name)} {f.dataType.simpleString()}" for f in src.schema)
    location = src.location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_name(qualified)} ({columns}) "
        f"USING parquet LOCATION '{location}'"
    )
    return qualified
