"""Keyed writes as joins: merge, delete+insert and append.

These functions only compute the rows a target should hold afterwards; the
caller stores them (see :mod:`tidemark.operators.incremental`). Keys compare
with ``=``, so a NULL key part never matches, on either side.

Merge and delete+insert differ on repeated keys. A key held by m target rows
and one batch row leaves m updated rows after a merge but exactly one row after
delete+insert. A merge whose matching key is repeated in the batch is
ambiguous and is refused before anything is written.

The plans avoid a full outer join, which cannot be broadcast and so would
shuffle the whole target. Every join instead streams the target past the
batch: when the staged batch is small Spark broadcasts it and the target is
never shuffled. A large batch is met by shuffled hash joins (left outer, anti,
semi), whose skewed target keys adaptive execution can split. Each task then
holds its part of the batch, with one row per key, and never sorts the target.
"""

from __future__ import annotations

from typing import Optional, Sequence, Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRATEGIES = ("merge", "delete+insert", "append")

#: A batch of more rows is joined by shuffled hash joins; whether to broadcast a smaller one is left to Spark.
LARGE_BATCH = 200_000


class DuplicateBatchKey(ValueError):
    """A merge key present in the target occurs more than once in the batch."""


def normalize_keys(unique_key: Union[None, str, Sequence[str]]) -> Optional[list[str]]:
    """None for no key; a list of column names otherwise. An empty list is an error."""
    if unique_key is None:
        return None
    if isinstance(unique_key, str):
        if not unique_key.strip():
            raise ValueError("unique_key must not be empty")
        return [unique_key]
    keys = list(unique_key)
    if not keys:
        raise ValueError("unique_key must not be an empty list; use None for no key")
    for k in keys:
        if not isinstance(k, str) or not k.strip():
            raise ValueError(f"invalid key column {k!r}")
    return keys


def validate_strategy(strategy: str) -> str:
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown incremental strategy {strategy!r}; use one of {STRATEGIES}")
    return strategy


def align_to_target(batch: DataFrame, target_schema: T.StructType) -> DataFrame:
    """Project a batch onto the target's columns, by name ignoring case, in target order.

    Extra batch columns are dropped. A target column missing from the batch is
    an error, never a NULL column. Each column is cast to the target's type.
    """
    by_lower: dict[str, list[str]] = {}
    for name in batch.columns:
        by_lower.setdefault(name.lower(), []).append(name)
    cols = []
    missing = []
    for field in target_schema.fields:
        found = by_lower.get(field.name.lower(), [])
        if not found:
            missing.append(field.name)
            continue
        if len(found) > 1:
            raise ValueError(f"batch has several columns matching {field.name!r}: {found}")
        col = F.col(f"`{found[0]}`")
        if batch.schema[found[0]].dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    if missing:
        raise ValueError(f"batch lacks target columns {missing}")
    return batch.select(cols)


def _all_keys_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _looked_up(rows: DataFrame, large: bool) -> DataFrame:
    """Rows that a join holds in memory to look keys up; each key must occur once."""
    return rows.hint("shuffle_hash") if large else rows


def batch_keys(batch: DataFrame, keys: Sequence[str], large: bool = False) -> DataFrame:
    """Distinct non-NULL key tuples of a batch, to be looked up by a join."""
    return _looked_up(batch.where(_all_keys_present(keys)).select(*keys).distinct(), large)


def repeated_batch_keys(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Non-NULL key tuples that occur in two or more batch rows."""
    return (
        batch.where(_all_keys_present(keys))
        .groupBy(*keys)
        .count()
        .where(F.col("count") > 1)
        .select(*keys)
    )


def repeated_matching_keys(target: DataFrame, batch: DataFrame, keys: Sequence[str], large: bool = False) -> DataFrame:
    """Target keys that occur in two or more batch rows: the rows a merge cannot settle."""
    repeated = _looked_up(repeated_batch_keys(batch, keys), large)
    return target.select(*keys).join(repeated, list(keys), "left_semi").distinct()


def check_merge_batch(target: DataFrame, batch: DataFrame, keys: Sequence[str], large: bool = False) -> None:
    """Raise DuplicateBatchKey if the merge would be ambiguous.

    The batch alone is checked first; the target is read only when the batch
    repeats a key at all.
    """
    if not repeated_batch_keys(batch, keys).limit(1).collect():
        return
    sample = repeated_matching_keys(target, batch, keys, large).limit(5).collect()
    if sample:
        shown = ", ".join(str(tuple(r)) for r in sample)
        raise DuplicateBatchKey(
            f"merge on {list(keys)}: keys present in the target repeat in the batch: {shown}"
        )


def _q(name: str) -> str:
    """A quoted identifier, with braces doubled for the statement's DataFrame placeholders."""
    return "`" + name.replace("`", "``").replace("{", "{{").replace("}", "}}") + "`"


def merge_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str], large: bool = False) -> DataFrame:
    """Rows of the target after merging ``batch`` on ``keys``.

    Matched target rows take every batch value (NULLs included); unmatched
    batch rows are inserted; other target rows stay. The batch must already
    be aligned to the target and checked with :func:`check_merge_batch`.

    The target is read once in full: a left outer join against the batch
    (unique on every key the target holds) gives each target row either its
    own values or the batch's. Only its key column is read a second time, to
    find the batch rows that match nothing. The plan is one SQL statement
    over the two DataFrames, so Spark analyses it once.

    Of a ``large`` batch, only rows whose key the target holds meet the
    target. A key that the batch repeats is none of these, so no task has to
    hold all rows of a frequent key.
    """
    keys = list(keys)
    cols = target.columns
    values = [c for c in cols if c not in keys]

    def on(a: str, b: str) -> str:
        return " AND ".join(f"{a}.{_q(k)} = {b}.{_q(k)}" for k in keys)

    present = " AND ".join(f"{_q(k)} IS NOT NULL" for k in keys)
    key_list = ", ".join(_q(k) for k in keys)
    incoming = ", ".join(
        [_q(k) for k in keys] + [f"{_q(v)} AS {_q('__tm_new_' + v)}" for v in values] + ["true AS __tm_hit"]
    )
    kept_or_updated = ", ".join(
        f"t.{_q(c)}" if c in keys
        else f"CASE WHEN s.__tm_hit THEN s.{_q('__tm_new_' + c)} ELSE t.{_q(c)} END AS {_q(c)}"
        for c in cols
    )

    def look_up(name: str) -> str:
        return f"/*+ SHUFFLE_HASH({name}) */" if large else ""

    matching = f"""(
        SELECT {look_up("k")} DISTINCT {key_list} FROM {{target}} t2
        LEFT SEMI JOIN (SELECT DISTINCT {key_list} FROM {{batch}} WHERE {present}) k ON {on("t2", "k")}
    )"""
    updates = f"(SELECT {look_up('u')} * FROM {{batch}} c LEFT SEMI JOIN {matching} u ON {on('c', 'u')})" if large else "{batch}"
    statement = f"""
        SELECT {look_up("s")} {kept_or_updated}
        FROM {{target}} t LEFT JOIN (SELECT {incoming} FROM {updates} WHERE {present}) s ON {on("t", "s")}
        UNION ALL
        SELECT {look_up("m")} {", ".join("b." + _q(c) for c in cols)}
        FROM {{batch}} b LEFT ANTI JOIN {matching} m ON {on("b", "m")}
    """
    return target.sparkSession.sql(statement, target=target, batch=batch)


def delete_insert_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str], large: bool = False) -> DataFrame:
    """Rows of the target after deleting every batch key and inserting the whole batch."""
    keys = list(keys)
    cols = target.columns
    kept = target.join(batch_keys(batch, keys, large), keys, "left_anti")
    return kept.select(cols).unionByName(batch.select(cols))
