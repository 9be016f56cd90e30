"""Filters by key that leave most rows where they are read, ahead of a join that would move them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the table that tells which keys may be among others, and so many per row of it.
KEY_BITS, _WORD = 1 << 23, 64


def _in_marks(keys: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """A small table of the hashes of ``keys`` and the condition that a row's key may be among them."""
    place = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(KEY_BITS))
    word, bit = F.floor(place / _WORD), (place % _WORD).cast("int")
    marks = (
        keys.where(F.col(key).isNotNull())
        .select(word.alias("_word"), bit.alias("_bit"))
        .groupBy("_word")
        .agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_marks"))
    )
    return F.broadcast(marks), (word == F.col("_word")) & (F.getbit("_marks", bit) == 1)


def likely_with_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """All rows whose ``key`` is among ``keys``, and some others: a filter ahead of a join.

    A join by key moves every row, with its text. This drops most of them where they are read, by
    a table of fixed size. The more keys there are, the more other rows pass.
    """
    marks, marked = _in_marks(keys, key)
    return rows.join(marks, marked, "left_semi")


def without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is not among ``keys``, rows without a key included.

    Only rows that may be among them are moved for an exact comparison. ``keys`` is read three
    times, so it should be stored.
    """
    marks, marked = _in_marks(keys, key)
    doubtful = rows.join(marks, marked, "left_semi").join(keys.select(key), key, "left_anti")
    return rows.join(marks, marked, "left_anti").unionByName(doubtful.select(*rows.columns))
