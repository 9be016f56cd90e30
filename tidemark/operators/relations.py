"""Store DataFrames and SQL as catalog relations, and move, empty or drop them.

Spark's Parquet tables have no ``MERGE``, ``UPDATE`` or ``CREATE OR REPLACE
TABLE``, and overwriting a table that the query itself reads is refused. A
table is therefore replaced in four steps: build ``<name>__tm_new`` in full,
rename the old table to ``<name>__tm_old``, rename the new one in, and drop the
old one. If a run dies between those steps, :func:`recover` restores the
complete old table or finishes the clean-up, so the name always resolves to a
whole table once a job starts again.
"""

from __future__ import annotations

import hashlib
from typing import Callable, Iterable, Optional, Sequence, Union

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

NEW_SUFFIX = "__tm_new"
OLD_SUFFIX = "__tm_old"
BATCH_SUFFIX = "__tm_batch"
PARTITIONS_SUFFIX = "__tm_part"

Hook = Union[str, Callable[[SparkSession, str], object]]


def quote_part(name: str) -> str:
    """Quote one name, such as a column's, with backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_name(name: str) -> str:
    """Quote each dot-separated part of a relation name with backticks."""
    return ".".join(quote_part(part) for part in name.split("."))


def relation_kind(spark: SparkSession, name: str) -> Optional[str]:
    """'table', 'view' or None when nothing of that name exists."""
    try:
        info = spark.catalog.getTable(name)
    except AnalysisException as exc:
        if exc.getCondition() in ("TABLE_OR_VIEW_NOT_FOUND", "SCHEMA_NOT_FOUND"):
            return None
        raise
    return "view" if (info.tableType or "").upper() in ("VIEW", "TEMPORARY") else "table"


def _namespace(spark: SparkSession, name: str) -> tuple[str, str]:
    parts = name.split(".")
    if len(parts) == 1:
        return spark.catalog.currentDatabase(), parts[0]
    return ".".join(parts[:-1]), parts[-1]


def set_aside_name(name: str) -> str:
    return name + OLD_SUFFIX


def building_name(name: str) -> str:
    return name + NEW_SUFFIX


def staging_name(name: str) -> str:
    return name + BATCH_SUFFIX


def rewrite_name(name: str) -> str:
    return name + PARTITIONS_SUFFIX


def _drop(spark: SparkSession, name: str, kind: Optional[str]) -> None:
    if kind == "view":
        spark.sql(f"DROP VIEW IF EXISTS {quote_name(name)}")
    elif kind == "table":
        spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")


def _rename(spark: SparkSession, src: str, dst: str, kind: str, partitioned: Optional[bool] = None) -> None:
    keyword = "VIEW" if kind == "view" else "TABLE"
    spark.sql(f"ALTER {keyword} {quote_name(src)} RENAME TO {quote_name(dst)}")
    if kind != "view":
        if partitioned is None:
            partitioned = bool(partition_columns(spark, dst))
        if partitioned:
            # The folder has moved, but a catalog may go on looking for each partition at its old
            # place. The table would then read as empty, and dropping it would delete whatever
            # table has taken that place since.
            spark.sql(f"MSCK REPAIR TABLE {quote_name(dst)} SYNC PARTITIONS")
        # A managed table's folder moves with its name; forget listings of the old files.
        spark.catalog.refreshTable(dst)


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    """The columns that a stored table is partitioned by, in order; none for a view."""
    listed = [row["col_name"] for row in spark.sql(f"DESCRIBE TABLE {quote_name(name)}").collect()]
    heading = "# Partition Information"
    return listed[listed.index(heading) + 2 :] if heading in listed else []


def _existing_names(spark: SparkSession, names: list[str]) -> Optional[set[str]]:
    """Which of several same-schema names exist, from one ``SHOW TABLES ... LIKE``; None if unsure."""
    schema, _ = _namespace(spark, names[0])
    bases = [_namespace(spark, n)[1] for n in names]
    prefix = min(bases, key=len)
    if not all(ch.isalnum() or ch == "_" for ch in prefix) or not spark.catalog.databaseExists(schema):
        return None
    rows = spark.sql(f"SHOW TABLES IN {quote_name(schema)} LIKE '{prefix}*'").collect()
    found = {r["tableName"].lower() for r in rows if not r["isTemporary"]}
    return {n for n, b in zip(names, bases) if b.lower() in found}


def recover(spark: SparkSession, name: str, *, staging: bool = True) -> list[str]:
    """Repair what an interrupted replacement of ``name`` left behind.

    A target set aside but never replaced is renamed back; a set-aside copy
    next to a complete target is dropped; a half-built replacement is
    dropped, and so is a leftover staging table unless ``staging`` is False
    (as while a load is reading its own staged batch). Partitions that were
    rewritten in full but not all put in place are put there now. Returns what
    was done.
    """
    actions = []
    old, new, batch = set_aside_name(name), building_name(name), staging_name(name)
    pending = rewrite_name(name)
    names = [name, old, new, batch, pending]
    existing = _existing_names(spark, names) if "." in name else None
    if existing is not None and not existing - {name}:
        return actions  # nothing left behind: the usual case, settled by one listing
    kinds = {n: relation_kind(spark, n) for n in names}
    if kinds[old] is not None:
        if kinds[name] is None:
            _rename(spark, old, name, kinds[old])
            actions.append(f"restored {name} from {old}")
        else:
            _drop(spark, old, kinds[old])
            actions.append(f"dropped set-aside {old}")
    if kinds[pending] is not None:
        if relation_kind(spark, name) == "table":
            finish_rewrite(spark, name)
            actions.append(f"finished the rewrite of partitions of {name}")
        else:
            _drop(spark, pending, kinds[pending])
            actions.append(f"dropped leftover {pending}")
    for leftover in (new, batch) if staging else (new,):
        if kinds[leftover] is not None:
            _drop(spark, leftover, kinds[leftover])
            actions.append(f"dropped leftover {leftover}")
    return actions


def run_hooks(spark: SparkSession, hooks: Iterable[Hook], this: str) -> None:
    """Run each hook as its own statement, in order.

    A hook is SQL text, in which ``{this}`` stands for the quoted target name,
    or a callable taking the session and the target name.
    """
    for hook in hooks:
        if callable(hook):
            hook(spark, this)
        else:
            spark.sql(hook.replace("{this}", quote_name(this)))


def property_key(kind: str, name: str) -> str:
    """A table property key for ``name``.

    Spark hides property values whose key matches its redaction pattern
    (words such as 'url' or 'token', even inside 'hourly'), so the name enters
    the key only as a hex digest.
    """
    return f"tidemark.{kind}.{hashlib.sha1(name.encode('utf-8')).hexdigest()[:16]}"


def table_property(spark: SparkSession, table: str, key: str) -> Optional[str]:
    """A table property's value, or None when the table or the property is absent."""
    if relation_kind(spark, table) != "table":
        return None
    for row in spark.sql(f"SHOW TBLPROPERTIES {quote_name(table)}").collect():
        if row[0] == key:
            return row[1]
    return None


def set_table_properties(spark: SparkSession, table: str, properties: dict[str, str]) -> None:
    props = ", ".join(
        "'{}' = '{}'".format(k.replace("'", "\\'"), str(v).replace("'", "\\'"))
        for k, v in properties.items()
    )
    spark.sql(f"ALTER TABLE {quote_name(table)} SET TBLPROPERTIES ({props})")


def unset_table_property(spark: SparkSession, table: str, key: str) -> None:
    escaped = key.replace("'", "\\'")
    spark.sql(f"ALTER TABLE {quote_name(table)} UNSET TBLPROPERTIES IF EXISTS ('{escaped}')")


Properties = Union[None, dict[str, str], Callable[[], dict[str, str]]]


def write_new_table(
    df: DataFrame,
    name: str,
    *,
    partition_by: Sequence[str] = (),
    properties: Properties = None,
) -> None:
    """Write a DataFrame as a new managed Parquet table; fails if the name is taken.

    With ``partition_by``, the rows of a partition are gathered first, so that it gets few files;
    adaptive execution splits a large partition over several tasks. ``properties`` may be a function, called after the write, for values that
    the write itself observes.
    """
    writer = df.write.format("parquet").mode("errorifexists")
    if partition_by:
        gathered = df.hint("rebalance", *partition_by)
        writer = gathered.write.format("parquet").mode("errorifexists").partitionBy(*partition_by)
    writer.saveAsTable(name)
    df.sparkSession.catalog.refreshTable(name)
    if callable(properties):
        properties = properties()
    if properties:
        set_table_properties(df.sparkSession, name, properties)


def swap_in(spark: SparkSession, name: str, new: str, partitioned: Optional[bool] = None) -> None:
    """Put the complete table ``new`` under ``name``, replacing a table or view there."""
    kind = relation_kind(spark, name)
    if kind == "view":
        _drop(spark, name, "view")
        _rename(spark, new, name, "table", partitioned)
    elif kind == "table":
        old = set_aside_name(name)
        _rename(spark, name, old, "table")
        _rename(spark, new, name, "table", partitioned)
        _drop(spark, old, "table")
    else:
        _rename(spark, new, name, "table", partitioned)


def replace_table(
    spark: SparkSession,
    name: str,
    df: DataFrame,
    *,
    partition_by: Sequence[str] = (),
    properties: Properties = None,
) -> DataFrame:
    """Store ``df`` as table ``name``, replacing any table or view of that name.

    The new table is complete before the old relation is touched, so a failing
    query leaves the old one readable. ``df`` may read the table it replaces.
    Returns a fresh read of the stored table.
    """
    recover(spark, name, staging=False)
    new = building_name(name)
    write_new_table(df, new, partition_by=partition_by, properties=properties)
    swap_in(spark, name, new, bool(partition_by))
    return spark.table(name)


#: In a table of rewritten partitions: true for a row, false for the record that a partition is rewritten.
ROW_FLAG = "__tm_row"

#: Property of such a table: each partition shall become one file, however large.
ONE_FILE = {"one_file_per_partition": "true"}


def rewrite_partitions(
    spark: SparkSession, name: str, rows: DataFrame, touched: DataFrame, *, properties: Properties = None
) -> None:
    """Replace the content of some partitions of table ``name``; the files of all others stay as they are.

    ``touched`` lists the partitions by the table's partition columns and ``rows`` holds all that they
    should contain. It may read the table. A partition left without rows is dropped, and columns that
    only ``rows`` has are added to the table, where older rows hold NULL.

    Everything is first written next to the table, in one piece. Until that is complete, the table is
    unchanged; from then on, :func:`recover` finishes what an interrupted run left undone.
    """
    listed = touched.withColumn(ROW_FLAG, F.lit(False))
    staged = rows.withColumn(ROW_FLAG, F.lit(True)).unionByName(listed, allowMissingColumns=True)
    write_new_table(staged, rewrite_name(name), properties=properties)
    finish_rewrite(spark, name)


def finish_rewrite(spark: SparkSession, name: str) -> None:
    """Put completely written partitions in place; may be repeated after any interruption."""
    pending = rewrite_name(name)
    staged, columns = spark.table(pending), partition_columns(spark, name)
    known = {column.lower() for column in spark.table(name).columns}
    added = [f for f in staged.schema if f.name.lower() not in known and f.name != ROW_FLAG]
    if added:
        listed = ", ".join(f"{quote_part(f.name)} {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {quote_name(name)} ADD COLUMNS ({listed})")
    touched = staged.groupBy(*columns).agg(F.max(ROW_FLAG).alias("filled")).collect()
    location = next(
        row["data_type"] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").collect() if row["col_name"] == "Location"
    )
    properties = {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {quote_name(pending)}").collect()}
    content = staged.where(ROW_FLAG).drop(ROW_FLAG)
    gathered = content.repartition(*columns) if ONE_FILE.items() <= properties.items() else content.hint("rebalance", *columns)
    (
        gathered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns)
        .parquet(location)
    )
    filled = [partition_spec(row, columns) for row in touched if row["filled"]]
    emptied = [partition_spec(row, columns) for row in touched if not row["filled"]]
    if filled:
        spark.sql(f"ALTER TABLE {quote_name(name)} ADD IF NOT EXISTS {' '.join(filled)}")
    if emptied:
        spark.sql(f"ALTER TABLE {quote_name(name)} DROP IF EXISTS {', '.join(emptied)}")
    kept = {key: value for key, value in properties.items() if key.startswith("tidemark.")}
    if kept:
        set_table_properties(spark, name, kept)
    spark.catalog.refreshTable(name)
    _drop(spark, pending, "table")


def partition_spec(row: Row, columns: Sequence[str]) -> str:
    """One partition as SQL, such as ``PARTITION (`day` = '2024-01-31')``."""
    def text(value: object) -> str:
        return "null" if value is None else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"

    return "PARTITION (" + ", ".join(f"{quote_part(column)} = {text(row[column])}" for column in columns) + ")"


def materialize_table(
    spark: SparkSession,
    name: str,
    model: Union[DataFrame, str],
    *,
    pre_outside: Iterable[Hook] = (),
    pre_inside: Iterable[Hook] = (),
    post_inside: Iterable[Hook] = (),
    post_outside: Iterable[Hook] = (),
    sql_header: Optional[str] = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Build a model as a table: hooks, then a safe replace, then hooks.

    ``model`` is a DataFrame or one Spark SQL query. ``sql_header`` is run as a
    statement before the query is planned, such as a ``SET`` or a temporary
    function. Post hooks run only when the write succeeded.
    """
    run_hooks(spark, pre_outside, name)
    run_hooks(spark, pre_inside, name)
    if sql_header:
        spark.sql(sql_header)
    df = spark.sql(model) if isinstance(model, str) else model
    out = replace_table(spark, name, df, partition_by=partition_by)
    run_hooks(spark, post_inside, name)
    run_hooks(spark, post_outside, name)
    return out


def materialize_view(
    spark: SparkSession,
    name: str,
    sql: str,
    *,
    pre: Iterable[Hook] = (),
    post: Iterable[Hook] = (),
    sql_header: Optional[str] = None,
) -> DataFrame:
    """Create or replace a permanent view from one SQL query.

    The query is analysed before anything is dropped, so a broken view
    definition leaves an existing table in place. A table of the same name is
    then dropped, since a view cannot replace a table.
    """
    run_hooks(spark, pre, name)
    if sql_header:
        spark.sql(sql_header)
    spark.sql(sql).schema  # analysis only: fails early on a bad query
    recover(spark, name)
    if relation_kind(spark, name) == "table":
        _drop(spark, name, "table")
    spark.sql(f"CREATE OR REPLACE VIEW {quote_name(name)} AS {sql}")
    run_hooks(spark, post, name)
    return spark.table(name)


def truncate_table(spark: SparkSession, name: str) -> DataFrame:
    """Remove every row of a table, keeping the table and its schema."""
    kind = relation_kind(spark, name)
    if kind is None:
        raise ValueError(f"cannot truncate {name}: no such relation")
    if kind == "view":
        raise ValueError(f"cannot truncate {name}: it is a view")
    spark.sql(f"TRUNCATE TABLE {quote_name(name)}")
    return spark.table(name)


def view_text(spark: SparkSession, name: str) -> str:
    """The SQL text a permanent view was created with."""
    rows = (
        spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}")
        .where("col_name = 'View Text'")
        .select("data_type")
        .collect()
    )
    if not rows:
        raise ValueError(f"{name} is not a permanent view")
    return rows[0][0]


def rename_relation(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Move a table or view to a new name, within or across schemas.

    Renaming onto an existing name is an error and changes nothing. Spark
    renames only within one schema; across schemas a table is copied in full
    before the old one is dropped, and a view is recreated from its text. A partitioned table
    stays partitioned.
    """
    kind = relation_kind(spark, src)
    if kind is None:
        raise ValueError(f"cannot rename {src}: no such relation")
    if relation_kind(spark, dst) is not None:
        raise ValueError(f"cannot rename {src} to {dst}: {dst} already exists")
    src_ns, _ = _namespace(spark, src)
    dst_ns, _ = _namespace(spark, dst)
    if src_ns.lower() == dst_ns.lower():
        _rename(spark, src, dst, kind)
    elif kind == "view":
        spark.sql(f"CREATE VIEW {quote_name(dst)} AS {view_text(spark, src)}")
        _drop(spark, src, "view")
    else:
        write_new_table(spark.table(src), dst, partition_by=partition_columns(spark, src))
        _drop(spark, src, "table")
    return spark.table(dst)


def drop_relation(spark: SparkSession, name: str) -> Optional[str]:
    """Drop a table or view if present, after looking up its kind.

    Returns the kind that was dropped, or None when the name did not exist.
    """
    kind = relation_kind(spark, name)
    _drop(spark, name, kind)
    return kind
