"""Listings of the session's own relations and columns, laid out like exported warehouse listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.operators.relations import quote_name, relation_kind
from tidemark.sources.schemas import COLUMNS_META_SCHEMA, TABLES_META_SCHEMA


def listed_type(data_type: T.DataType) -> str:
    """A Spark type as the listings spell it. They take a bare TIMESTAMP for one without a zone."""
    return "TIMESTAMP_LTZ" if isinstance(data_type, T.TimestampType) else data_type.simpleString().upper()


def session_listings(spark: SparkSession, schemas: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The relations and the columns of some schemas; temporary views belong to none.

    The catalog is asked for one relation after the other, which reads no data. A schema that
    does not exist, or a relation that cannot be read, is an error.
    """
    catalog, tables, columns = spark.catalog.currentCatalog(), [], []
    for schema in schemas:
        for row in spark.sql(f"SHOW TABLES IN {quote_name(schema)}").collect():
            if row["isTemporary"]:
                continue
            name = row["tableName"]
            relation = f"{schema}.{name}"
            tables.append((catalog, row["namespace"], name, "VIEW" if relation_kind(spark, relation) == "view" else "BASE TABLE"))
            for position, field in enumerate(spark.table(quote_name(relation)).schema, 1):
                kind = field.dataType
                size = kind.length if isinstance(kind, (T.CharType, T.VarcharType)) else None
                digits = (kind.precision, kind.scale) if isinstance(kind, T.DecimalType) else (None, None)
                columns.append((catalog, row["namespace"], name, field.name, position, listed_type(kind), size, *digits))
    return spark.createDataFrame(tables, TABLES_META_SCHEMA), spark.createDataFrame(columns, COLUMNS_META_SCHEMA)
