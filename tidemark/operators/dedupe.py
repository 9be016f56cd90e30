"""Keep one version per key, chosen by an ordering, as a grouped aggregation.

``max(struct(order..., rest...))`` per key picks the greatest row by the
ordering columns (NULL lowest), and the remaining columns break ties, which
only matters between identical rows. Unlike a ``row_number`` window, the
aggregation combines rows on the map side before the shuffle, so a key
repeated millions of times reaches the reducer as one row per map task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, key: str, order: Sequence[str], greatest: bool) -> DataFrame:
    cols = df.columns
    rest = [c for c in cols if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest]).alias("v")
    agg = F.max(packed) if greatest else F.min(packed)
    keyed = df.where(F.col(key).isNotNull()).groupBy(key).agg(agg.alias("v"))
    picked = keyed.select(key, *[F.col("v")[c].alias(c) for c in list(order) + rest]).select(cols)
    return picked.unionByName(df.where(F.col(key).isNull()))


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per non-NULL key with the greatest ``order`` values; NULL-key rows all kept."""
    return _pick(df, key, order, greatest=True)


def earliest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per non-NULL key with the least ``order`` values; NULL-key rows all kept."""
    return _pick(df, key, order, greatest=False)
