"""Cast columns to declared warehouse types, as Catalyst expressions.

A declared type is spelled as a warehouse spells it (``number(12,2)``,
``varchar(256)``, ``timestamp``, ``variant``). Each spelling is folded into its
label (see :mod:`tidemark.functions.types`) and the column is cast to the Spark
type chosen for that label. Text that does not hold a value of the type
becomes NULL instead of failing the job; text columns going to whole numbers,
doubles and timestamps are parsed strictly (see :mod:`tidemark.functions.parsing`).
"""

from __future__ import annotations

import re
from typing import Mapping, Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.parsing import DECIMAL_PATTERN, parse_bigint, parse_double, parse_timestamp_ntz, stripped
from tidemark.functions.types import INTEGER_SPELLINGS, TYPE_LABELS

_FIXED = re.compile(r"^(NUMERIC|DECIMAL|NUMBER)\s*\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\)$")
_TEXT = re.compile(r"^(VARCHAR|CHAR|CHARACTER|STRING|TEXT)(\s*\(\s*\d+\s*\))?$")


def label_of(declared: Optional[str]) -> str:
    """The warehouse label of a declared type; VARCHAR when none is declared."""
    if declared is None:
        return "VARCHAR"
    spelling = declared.strip().upper()
    return TYPE_LABELS.get(spelling, spelling)


def spark_type_of(declared: Optional[str]) -> Optional[T.DataType]:
    """The Spark type for a declared type; None for opaque geography and geometry."""
    spelling = (declared or "VARCHAR").strip().upper()
    label = label_of(declared)
    fixed = _FIXED.match(spelling)
    if spelling in INTEGER_SPELLINGS:
        return T.LongType()
    if fixed:
        return T.DecimalType(int(fixed.group(2)), int(fixed.group(3) or 0))
    if label == "NUMBER":
        return T.DecimalType(38, 0)
    if _TEXT.match(spelling) or label in ("VARCHAR", "TIME"):
        return T.StringType()
    simple = {
        "FLOAT": T.DoubleType(),
        "BOOLEAN": T.BooleanType(),
        "DATE": T.DateType(),
        "TIMESTAMP_NTZ": T.TimestampNTZType(),
        "TIMESTAMP_LTZ": T.TimestampType(),
        "TIMESTAMP_TZ": T.TimestampType(),
        "BINARY": T.BinaryType(),
        "VARBINARY": T.BinaryType(),
        "VARIANT": T.VariantType(),
        "OBJECT": T.MapType(T.StringType(), T.VariantType()),
        "ARRAY": T.ArrayType(T.VariantType()),
    }
    if label in simple:
        return simple[label]
    if label in ("GEOGRAPHY", "GEOMETRY"):
        return None
    raise ValueError(f"no Spark type is chosen for declared type {declared!r}")


def conform_column(col: Column, source: T.DataType, declared: Optional[str]) -> Column:
    """``col`` (of Spark type ``source``) as the declared warehouse type."""
    target = spark_type_of(declared)
    label = label_of(declared)
    text = isinstance(source, T.StringType)
    if target is None:
        return col  # opaque: geography and geometry values pass through unchanged
    if label == "TIME":
        if isinstance(source, (T.TimestampType, T.TimestampNTZType)):
            return F.date_format(col, "HH:mm:ss.SSSSSS")
        return col.cast("string")
    if text and isinstance(target, T.LongType):
        return parse_bigint(col)
    if text and isinstance(target, T.DoubleType):
        return parse_double(col)
    if text and isinstance(target, T.TimestampNTZType):
        return parse_timestamp_ntz(col)
    if text and isinstance(target, T.DecimalType):
        plain = stripped(col)
        return F.when(plain.rlike(DECIMAL_PATTERN), plain.try_cast(target))
    if text and isinstance(target, T.VariantType):
        return F.try_parse_json(col)
    if text and isinstance(target, (T.MapType, T.ArrayType)):
        return F.try_parse_json(col).try_cast(target)
    if text:
        return stripped(col).try_cast(target)
    return col.try_cast(target)


def conform_types(df: DataFrame, declared: Mapping[str, Optional[str]]) -> DataFrame:
    """Every column cast to its declared type (names matched ignoring case); others unchanged."""
    wanted = {name.lower(): spelling for name, spelling in declared.items()}
    out = []
    for field in df.schema.fields:
        if field.name.lower() in wanted:
            out.append(conform_column(F.col(f"`{field.name}`"), field.dataType, wanted[field.name.lower()]).alias(field.name))
        else:
            out.append(F.col(f"`{field.name}`"))
    return df.select(out)
