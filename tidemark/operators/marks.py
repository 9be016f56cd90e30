"""High-water marks: load only rows newer than what a target already holds."""

from __future__ import annotations

from typing import Any, Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def typed_literal(value: Any, data_type: T.DataType) -> Column:
    """A literal of exactly ``data_type``, independent of the session time zone."""
    if isinstance(data_type, T.TimestampNTZType):
        return F.lit(value.isoformat(sep=" ")).cast(data_type)
    return F.lit(value).cast(data_type)


def current_mark(target: DataFrame, column: str) -> Optional[Any]:
    """The greatest non-NULL value of ``column`` in the target, or None."""
    return target.agg(F.max(column).alias("mark")).first()["mark"]


def past_mark(source: DataFrame, column: str, mark: Optional[Any]) -> DataFrame:
    """Rows strictly newer than the mark; every row when there is no mark.

    Rows tied with the mark, older rows and rows with a NULL value are left
    out. The mark is a literal, so Spark pushes the filter into the scan.
    """
    if mark is None:
        return source
    return source.where(F.col(column) > typed_literal(mark, source.schema[column].dataType))


def high_water_mark(target: DataFrame, source: DataFrame, column: str) -> DataFrame:
    """Source rows strictly newer than the target's greatest ``column`` value."""
    return past_mark(source, column, current_mark(target, column))
