"""Keep a table current: first load, then merge, delete+insert or append.

One call runs one load of an incremental model:

1. The strategy and key are validated before anything is read or written.
2. What an interrupted earlier run left behind is repaired (see
   :func:`tidemark.operators.relations.recover`), and the model's header statement is run.
3. With no target, a view under the name, or a full refresh asked for, the
   whole model output becomes the table; key and strategy play no part.
4. Otherwise the model output is cut at the high-water mark, staged once as a
   table (so that the duplicate check and the write read the same rows even
   if the source or the clock moves), aligned to the target's columns, and
   applied. Merge and delete+insert take effect together or not at all. They
   rewrite only the partitions they touch, or the whole table if it has none
   (see :mod:`tidemark.operators.partitions`). Append adds files to the table
   and never rewrites it.
5. The staging table is dropped, and post hooks run.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Iterable, Optional, Sequence, Union

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.marks import current_mark, past_mark
from tidemark.operators.partitions import write_keyed
from tidemark.operators.relations import (
    Hook,
    _drop,
    quote_name,
    quote_part,
    recover,
    relation_kind,
    replace_table,
    run_hooks,
    staging_name,
    write_new_table,
)
from tidemark.operators.strategies import (
    LARGE_BATCH,
    align_to_target,
    check_merge_batch,
    normalize_keys,
    validate_strategy,
)


@dataclass
class LoadReport:
    """What one incremental load did."""

    name: str
    mode: str
    mark: Optional[object]
    batch_rows: Optional[int]

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)


@dataclass
class StagedBatch:
    """A batch evaluated once into a staging table, with what its write observed."""

    frame: DataFrame
    rows: int


def stage_batch(spark: SparkSession, name: str, batch: DataFrame) -> StagedBatch:
    """Evaluate a batch once into the staging table of ``name`` and read it back.

    Every later read returns the same rows, whatever happens to the source.
    The row count is observed while the batch is written, without a second
    pass. It only decides whether the batch is empty, so it stays right if a
    stage is re-run after an executor loss.
    """
    staged = staging_name(name)
    _drop(spark, staged, "table")
    obs = Observation(f"stage_{uuid.uuid4().hex[:8]}")
    write_new_table(batch.observe(obs, F.count(F.lit(1)).alias("rows")), staged)
    return StagedBatch(spark.table(staged), int(obs.get["rows"]))


def drop_staged(spark: SparkSession, name: str) -> None:
    """Drop the staging table of ``name`` if present; it is always a table this module wrote."""
    _drop(spark, staging_name(name), "table")


#: A model's output, one Spark SQL query, or a function that builds the output.
Model = Union[DataFrame, str, Callable[[], DataFrame]]

SCHEMA_CHANGES = ("ignore", "append_new_columns")


def build_model(spark: SparkSession, model: Model, sql_header: Optional[str] = None) -> DataFrame:
    """A model's output; its header is run first, so that a query can use what the header defines."""
    if sql_header:
        spark.sql(sql_header)
    if isinstance(model, str):
        return spark.sql(model)
    return model() if callable(model) else model


def new_columns(target: T.StructType, batch: T.StructType) -> list[T.StructField]:
    """Columns of the batch whose name no target column has, ignoring case."""
    known = {field.name.lower() for field in target}
    return [T.StructField(f.name, f.dataType) for f in batch if f.name.lower() not in known]


def _append(spark: SparkSession, name: str, batch: DataFrame, added: Sequence[T.StructField]) -> None:
    if added:
        listed = ", ".join(f"{quote_part(f.name)} {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {quote_name(name)} ADD COLUMNS ({listed})")
    batch.select(*spark.table(name).columns).write.insertInto(name)


def incremental(
    spark: SparkSession,
    name: str,
    model: Model,
    *,
    strategy: str = "merge",
    unique_key: Union[None, str, Sequence[str]] = None,
    mark_column: Optional[str] = None,
    full_refresh: bool = False,
    partition_by: Sequence[str] = (),
    on_schema_change: str = "ignore",
    sql_header: Optional[str] = None,
    pre: Iterable[Hook] = (),
    post: Iterable[Hook] = (),
) -> LoadReport:
    """Run one load of an incremental model into table ``name``.

    ``model`` gives the model's full output; ``mark_column`` names the column
    whose target maximum bounds later loads. Without a key, merge and
    delete+insert behave as append; an empty key list is an error.

    ``partition_by`` holds for the loads that create the table. With
    ``on_schema_change="append_new_columns"`` the table gains the columns that
    only the model has, behind its own, as part of the same change; older rows
    hold NULL there. ``sql_header`` is a statement run before each load's query
    is built. If it fails, nothing has been written.
    """
    validate_strategy(strategy)
    if on_schema_change not in SCHEMA_CHANGES:
        raise ValueError(f"unknown schema change {on_schema_change!r}; use one of {SCHEMA_CHANGES}")
    keys = normalize_keys(unique_key)
    run_hooks(spark, pre, name)
    recover(spark, name)
    output = build_model(spark, model, sql_header)
    kind = relation_kind(spark, name)
    if kind is None or kind == "view" or full_refresh:
        mode = "first_load" if kind is None else "full_refresh"
        replace_table(spark, name, output, partition_by=partition_by)
        run_hooks(spark, post, name)
        return LoadReport(name, mode, None, None)

    target = spark.table(name)
    mark = current_mark(target, mark_column) if mark_column else None
    batch = past_mark(output, mark_column, mark) if mark_column else output
    mode = "append" if keys is None or strategy == "append" else strategy
    staged = stage_batch(spark, name, batch)
    try:
        if staged.rows:
            added = new_columns(target.schema, staged.frame.schema) if on_schema_change != "ignore" else []
            aligned = align_to_target(staged.frame, T.StructType([*target.schema, *added]))
            if mode == "append":
                _append(spark, name, aligned, added)
            else:
                large = staged.rows > LARGE_BATCH
                if mode == "merge":
                    check_merge_batch(target, aligned, keys, large)
                widened = target.withColumns({f.name: F.lit(None).cast(f.dataType) for f in added}) if added else target
                write_keyed(spark, name, widened, aligned, keys, mode, large=large)
    finally:
        drop_staged(spark, name)
    run_hooks(spark, post, name)
    return LoadReport(name, mode, mark, staged.rows)
