"""Warehouse type labels and their Spark types, as column expressions.

A catalog export spells types freely: ``int``, ``varchar(256)``,
``double precision``. These expressions fold the spellings into the labels a
warehouse uses, flag type families, and pick the Spark type a rebuilt table
should get. They run as plain Catalyst expressions over any number of rows.
"""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings that fold into another label; any other spelling is its own label, upper-cased.
TYPE_LABELS = {
    "STRING": "VARCHAR",
    "TEXT": "VARCHAR",
    "BINARY": "BINARY",
    "VARBINARY": "VARBINARY",
    "INTEGER": "NUMBER",
    "INT": "NUMBER",
    "BIGINT": "NUMBER",
    "SMALLINT": "NUMBER",
    "TINYINT": "NUMBER",
    "BYTEINT": "NUMBER",
    "NUMERIC": "NUMBER",
    "DECIMAL": "NUMBER",
    "NUMBER": "NUMBER",
    "FLOAT": "FLOAT",
    "FLOAT4": "FLOAT",
    "FLOAT8": "FLOAT",
    "DOUBLE": "FLOAT",
    "DOUBLE PRECISION": "FLOAT",
    "REAL": "FLOAT",
    "BOOLEAN": "BOOLEAN",
    "DATE": "DATE",
    "DATETIME": "TIMESTAMP_NTZ",
    "TIME": "TIME",
    "TIMESTAMP": "TIMESTAMP_NTZ",
    "TIMESTAMP_NTZ": "TIMESTAMP_NTZ",
    "TIMESTAMP_LTZ": "TIMESTAMP_LTZ",
    "TIMESTAMP_TZ": "TIMESTAMP_TZ",
    "VARIANT": "VARIANT",
    "OBJECT": "OBJECT",
    "ARRAY": "ARRAY",
    "GEOGRAPHY": "GEOGRAPHY",
    "GEOMETRY": "GEOMETRY",
}

# Labels counted as text.
STRING_LABELS = ("VARCHAR", "CHAR", "CHARACTER", "STRING", "TEXT")
# Spellings of whole-number types.
INTEGER_SPELLINGS = ("INTEGER", "INT", "BIGINT", "SMALLINT", "TINYINT", "BYTEINT")

# Spark types for labels that map one to one.
SPARK_TYPE_BY_LABEL = {
    "VARCHAR": "string",
    "CHAR": "string",
    "CHARACTER": "string",
    "TIME": "string",
    "BINARY": "binary",
    "VARBINARY": "binary",
    "FLOAT": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP_NTZ": "timestamp_ntz",
    "TIMESTAMP_LTZ": "timestamp",
    "TIMESTAMP_TZ": "timestamp",
    "VARIANT": "variant",
    "OBJECT": "map<string,variant>",
    "ARRAY": "array<variant>",
}

# A parameterised fixed-point spelling such as NUMERIC(12,2).
_FIXED_POINT = r"^(NUMERIC|DECIMAL|NUMBER)\s*\(\s*([0-9]+)\s*(?:,\s*([0-9]+)\s*)?\)$"


def _col(c: Union[str, Column]) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    """A CASE over a small constant mapping; NULL when the key is not listed."""
    expr = None
    for k, v in mapping.items():
        expr = F.when(key == F.lit(k), F.lit(v)) if expr is None else expr.when(key == F.lit(k), F.lit(v))
    return expr


def spelling(data_type: Union[str, Column]) -> Column:
    """The declared type, trimmed and upper-cased."""
    return F.upper(F.trim(_col(data_type)))


def type_label(data_type: Union[str, Column]) -> Column:
    """The warehouse label of a declared type; VARCHAR when none is declared."""
    s = spelling(data_type)
    return F.when(s.isNull(), F.lit("VARCHAR")).otherwise(F.coalesce(_lookup(TYPE_LABELS, s), s))


def is_string(label: Column) -> Column:
    return label.isin(*STRING_LABELS)


def is_numeric(label: Column) -> Column:
    return label == F.lit("NUMBER")


def is_integer(data_type: Union[str, Column], label: Column, numeric_scale: Union[str, Column]) -> Column:
    """Whole-number spellings, and fixed-point columns declared with scale 0."""
    s = spelling(data_type)
    return F.coalesce(
        s.isin(*INTEGER_SPELLINGS) | ((label == F.lit("NUMBER")) & (_col(numeric_scale) == F.lit(0))),
        F.lit(False),
    )


def is_float(label: Column) -> Column:
    return label == F.lit("FLOAT")


def spark_type(
    data_type: Union[str, Column],
    label: Column,
    numeric_precision: Union[str, Column],
    numeric_scale: Union[str, Column],
) -> Column:
    """The Spark type, as SQL text, that a column of this declared type should get.

    NULL for geography, geometry and unknown labels: those need a decision.
    """
    s = spelling(data_type)
    p, sc = _col(numeric_precision), _col(numeric_scale)
    spelled_p = F.regexp_extract(label, _FIXED_POINT, 2)
    spelled_s = F.regexp_extract(label, _FIXED_POINT, 3)
    from_columns = F.format_string(
        "decimal(%d,%d)", F.coalesce(p, F.lit(38)), F.coalesce(sc, F.lit(0))
    )
    spelled = F.format_string(
        "decimal(%s,%s)", spelled_p, F.when(spelled_s == "", F.lit("0")).otherwise(spelled_s)
    )
    return (
        F.when(label.startswith("VARCHAR(") | label.startswith("CHAR("), F.lit("string"))
        .when(s.isin(*INTEGER_SPELLINGS), F.lit("bigint"))
        .when(label == F.lit("NUMBER"), from_columns)
        .when(label.rlike(_FIXED_POINT), spelled)
        .otherwise(_lookup(SPARK_TYPE_BY_LABEL, label))
    )
