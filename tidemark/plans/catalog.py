"""Reports over an exported warehouse catalog.

The inputs are two listings, of relations (``tables_meta``) and of columns
(``columns_meta``), as an information schema exports them. They can describe
any number of relations, so every report is a DataFrame plan over them:
filters, joins on (catalog, schema, name) and grouped counts.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import types as wt
from tidemark.plans.project import (
    FIRST_LOAD_AT,
    EventProject,
    build_event_summary,
    build_platform_event_top,
    build_staging_view,
    load_events,
)
from tidemark.sources.session_catalog import session_listings

RELATION_KEY = ["table_catalog", "table_schema", "table_name"]

# Expected rows stated as DuckDB SQL over the source tables (registered under their names); tests compare each job with its statement.
RELATION_INVENTORY_SQL = """
SELECT table_catalog AS database, table_schema AS schema, table_name AS name,
       CASE table_type WHEN 'BASE TABLE' THEN 'table' WHEN 'VIEW' THEN 'view' ELSE lower(table_type) END AS type
FROM tables_meta WHERE upper(table_schema) = upper('analytics')
"""

_LABEL = """CASE
  WHEN data_type IS NULL THEN 'VARCHAR'
  WHEN upper(trim(data_type)) IN ('STRING', 'TEXT') THEN 'VARCHAR'
  WHEN upper(trim(data_type)) IN ('INTEGER', 'INT', 'BIGINT', 'SMALLINT', 'TINYINT', 'BYTEINT',
                                  'NUMERIC', 'DECIMAL', 'NUMBER') THEN 'NUMBER'
  WHEN upper(trim(data_type)) IN ('FLOAT', 'FLOAT4', 'FLOAT8', 'DOUBLE', 'DOUBLE PRECISION', 'REAL') THEN 'FLOAT'
  WHEN upper(trim(data_type)) IN ('DATETIME', 'TIMESTAMP') THEN 'TIMESTAMP_NTZ'
  ELSE upper(trim(data_type)) END"""

COLUMN_INVENTORY_SQL = f"""
SELECT table_catalog, table_schema, table_name, column_name, ordinal_position, label,
       character_maximum_length, numeric_precision, numeric_scale,
       label IN ('VARCHAR', 'CHAR', 'CHARACTER', 'STRING', 'TEXT') AS is_string,
       label = 'NUMBER' AS is_numeric,
       coalesce(upper(trim(data_type)) IN ('INTEGER', 'INT', 'BIGINT', 'SMALLINT', 'TINYINT', 'BYTEINT')
                OR (label = 'NUMBER' AND numeric_scale = 0), false) AS is_integer,
       label = 'FLOAT' AS is_float,
       label = 'NUMBER' OR label = 'FLOAT' AS is_number
FROM (SELECT *, {_LABEL} AS label FROM columns_meta)
"""

CATALOG_TYPE_PROFILE_SQL = f"""
SELECT c.table_catalog, c.table_schema, c.label, count(*) AS n_columns,
       count(DISTINCT c.table_name) AS n_relations
FROM (SELECT *, {_LABEL} AS label FROM columns_meta) c
WHERE EXISTS (SELECT 1 FROM tables_meta t WHERE t.table_catalog = c.table_catalog
              AND t.table_schema = c.table_schema AND t.table_name = c.table_name)
GROUP BY 1, 2, 3
"""

CATALOG_ORPHAN_COLUMNS_SQL = """
SELECT table_catalog, table_schema, table_name, 'columns_only' AS side, count(*) AS n_columns
FROM columns_meta c
WHERE NOT EXISTS (SELECT 1 FROM tables_meta t WHERE t.table_catalog = c.table_catalog
                  AND t.table_schema = c.table_schema AND t.table_name = c.table_name)
GROUP BY 1, 2, 3
UNION ALL
SELECT DISTINCT table_catalog, table_schema, table_name, 'table_only', 0
FROM tables_meta t
WHERE NOT EXISTS (SELECT 1 FROM columns_meta c WHERE t.table_catalog = c.table_catalog
                  AND t.table_schema = c.table_schema AND t.table_name = c.table_name)
"""

CATALOG_CASE_COLLISIONS_SQL = """
SELECT table_catalog, upper(table_schema) AS schema_key, upper(table_name) AS name_key,
       count(DISTINCT (table_schema, table_name)) AS spellings
FROM tables_meta GROUP BY 1, 2, 3 HAVING count(DISTINCT (table_schema, table_name)) > 1
"""

CATALOG_SPARK_TYPES_SQL = rf"""
SELECT table_catalog, table_schema, table_name, column_name, ordinal_position, label,
  CASE
    WHEN label IN ('VARCHAR', 'CHAR', 'CHARACTER', 'TIME') OR label LIKE 'VARCHAR(%' OR label LIKE 'CHAR(%' THEN 'string'
    WHEN label IN ('BINARY', 'VARBINARY') THEN 'binary'
    WHEN upper(trim(data_type)) IN ('INTEGER', 'INT', 'BIGINT', 'SMALLINT', 'TINYINT', 'BYTEINT') THEN 'bigint'
    WHEN label = 'NUMBER' THEN format('decimal({{}},{{}})', coalesce(numeric_precision, 38), coalesce(numeric_scale, 0))
    WHEN regexp_matches(label, '^(NUMERIC|DECIMAL|NUMBER)\s*\(\s*[0-9]+\s*(,\s*[0-9]+\s*)?\)$') THEN
      format('decimal({{}},{{}})', regexp_extract(label, '\(\s*([0-9]+)', 1),
             coalesce(nullif(regexp_extract(label, ',\s*([0-9]+)', 1), ''), '0'))
    WHEN label = 'FLOAT' THEN 'double'
    WHEN label = 'BOOLEAN' THEN 'boolean'
    WHEN label = 'DATE' THEN 'date'
    WHEN label = 'TIMESTAMP_NTZ' THEN 'timestamp_ntz'
    WHEN label IN ('TIMESTAMP_LTZ', 'TIMESTAMP_TZ') THEN 'timestamp'
    WHEN label = 'VARIANT' THEN 'variant'
    WHEN label = 'OBJECT' THEN 'map<string,variant>'
    WHEN label = 'ARRAY' THEN 'array<variant>'
  END AS spark_type
FROM (SELECT *, {_LABEL} AS label FROM columns_meta)
"""

CATALOG_DOCS_GENERATE_SQL = """
SELECT t.table_catalog AS table_database, t.table_schema, t.table_name, t.table_type,
       c.column_name, c.ordinal_position AS column_index, c.data_type AS column_type
FROM tables_meta t JOIN columns_meta c
  ON t.table_catalog = c.table_catalog AND t.table_schema = c.table_schema AND t.table_name = c.table_name
WHERE upper(t.table_schema) IN ('ANALYTICS', 'STAGE') AND upper(c.table_schema) IN ('ANALYTICS', 'STAGE')
"""


def relations_in_schema(tables: DataFrame, schema: str) -> DataFrame:
    """One schema's relations, matched ignoring case, with a lower-case kind."""
    kind = (
        F.when(F.col("table_type") == "BASE TABLE", F.lit("table"))
        .when(F.col("table_type") == "VIEW", F.lit("view"))
        .otherwise(F.lower("table_type"))
    )
    return tables.where(F.upper("table_schema") == F.upper(F.lit(schema))).select(
        F.col("table_catalog").alias("database"),
        F.col("table_schema").alias("schema"),
        F.col("table_name").alias("name"),
        kind.alias("type"),
    )


def label_columns(columns: DataFrame) -> DataFrame:
    """Every catalogued column with its type label, size, precision, scale and family flags."""
    label = wt.type_label("data_type")
    labelled = columns.withColumn("label", label)
    lab = F.col("label")
    return labelled.select(
        *RELATION_KEY,
        "column_name",
        "ordinal_position",
        "label",
        "character_maximum_length",
        "numeric_precision",
        "numeric_scale",
        wt.is_string(lab).alias("is_string"),
        wt.is_numeric(lab).alias("is_numeric"),
        wt.is_integer("data_type", lab, "numeric_scale").alias("is_integer"),
        wt.is_float(lab).alias("is_float"),
        (wt.is_numeric(lab) | wt.is_float(lab)).alias("is_number"),
    )


def type_profile(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Columns and relations per catalog, schema and type label, for listed relations only."""
    listed = label_columns(columns).join(tables.select(*RELATION_KEY), RELATION_KEY, "left_semi")
    return listed.groupBy("table_catalog", "table_schema", "label").agg(
        F.count(F.lit(1)).alias("n_columns"), F.countDistinct("table_name").alias("n_relations")
    )


def orphans(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Relations present in only one listing, with their number of column rows."""
    per_relation = columns.groupBy(*RELATION_KEY).agg(F.count(F.lit(1)).alias("n_columns"))
    listed = tables.select(*RELATION_KEY).distinct()
    columns_only = per_relation.join(listed, RELATION_KEY, "left_anti").withColumn("side", F.lit("columns_only"))
    table_only = (
        listed.join(per_relation, RELATION_KEY, "left_anti")
        .withColumn("side", F.lit("table_only"))
        .withColumn("n_columns", F.lit(0).cast("bigint"))
    )
    cols = [*RELATION_KEY, "side", "n_columns"]
    return columns_only.select(cols).unionByName(table_only.select(cols))


def case_collisions(tables: DataFrame) -> DataFrame:
    """Relations whose schema and name coincide once upper-cased, per catalog."""
    return (
        tables.groupBy(
            "table_catalog",
            F.upper("table_schema").alias("schema_key"),
            F.upper("table_name").alias("name_key"),
        )
        .agg(F.countDistinct("table_schema", "table_name").alias("spellings"))
        .where(F.col("spellings") > 1)
    )


def spark_types(columns: DataFrame) -> DataFrame:
    """Every catalogued column with its label and the Spark type it should get (NULL: undecided)."""
    labelled = columns.withColumn("label", wt.type_label("data_type"))
    return labelled.select(
        *RELATION_KEY,
        "column_name",
        "ordinal_position",
        "label",
        wt.spark_type("data_type", F.col("label"), "numeric_precision", "numeric_scale").alias("spark_type"),
    )


def docs_catalog(tables: DataFrame, columns: DataFrame, schemas: Sequence[str]) -> DataFrame:
    """Every column of the relations in the chosen schemas (case ignored), with the relation's type."""
    wanted = [F.upper(F.lit(s)) for s in schemas]

    def in_schemas(df: DataFrame) -> DataFrame:
        cond = F.lit(False)
        for w in wanted:
            cond = cond | (F.upper("table_schema") == w)
        return df.where(cond)

    joined = in_schemas(tables).join(in_schemas(columns), RELATION_KEY, "inner")
    return joined.select(
        F.col("table_catalog").alias("table_database"),
        "table_schema",
        "table_name",
        "table_type",
        "column_name",
        F.col("ordinal_position").alias("column_index"),
        F.col("data_type").alias("column_type"),
    )


def _listings(spark: SparkSession, source_folder: str, label: str) -> tuple[DataFrame, DataFrame]:
    project = EventProject(spark, source_folder, label)
    return project.source("tables_meta"), project.source("columns_meta")


def relation_inventory(spark: SparkSession, source_folder: str, schema: str = "analytics") -> DataFrame:
    """The relations of one schema (case ignored) as database, schema, name and kind."""
    tables, _ = _listings(spark, source_folder, "relations")
    return relations_in_schema(tables, schema)


def column_inventory(spark: SparkSession, source_folder: str) -> DataFrame:
    """Every catalogued column with its type label and family flags."""
    _, columns = _listings(spark, source_folder, "columns")
    return label_columns(columns)


def catalog_type_profile(spark: SparkSession, source_folder: str) -> DataFrame:
    """Column and relation counts per catalog, schema and type label."""
    return type_profile(*_listings(spark, source_folder, "profile"))


def catalog_orphan_columns(spark: SparkSession, source_folder: str) -> DataFrame:
    """Columns without a listed relation, and listed relations without columns."""
    return orphans(*_listings(spark, source_folder, "orphans"))


def catalog_case_collisions(spark: SparkSession, source_folder: str) -> DataFrame:
    """Relations a case-insensitive engine could not tell apart."""
    tables, _ = _listings(spark, source_folder, "collisions")
    return case_collisions(tables)


def catalog_spark_types(spark: SparkSession, source_folder: str) -> DataFrame:
    """The Spark type each catalogued column should get when rebuilt in Spark."""
    _, columns = _listings(spark, source_folder, "spark_types")
    return spark_types(columns)


def labelled_docs(tables: DataFrame, columns: DataFrame, schemas: Sequence[str]) -> DataFrame:
    """The documentation catalog with each column's type label."""
    docs = docs_catalog(tables, columns, schemas)
    labels = label_columns(columns).select(
        F.col("table_catalog").alias("table_database"), "table_schema", "table_name",
        F.col("ordinal_position").alias("column_index"), "label",
    )
    return docs.join(labels, ["table_database", "table_schema", "table_name", "column_index"]).select(*docs.columns, "label")


def catalog_from_session(spark: SparkSession, source_folder: str) -> DataFrame:
    """The documentation catalog of the event project's own schema, read from the session's catalog."""
    project = EventProject(spark, source_folder, "session_docs")
    build_event_summary(project)
    build_platform_event_top(project)
    load_events(project, project.source("event_log"), FIRST_LOAD_AT)
    build_staging_view(project)
    return labelled_docs(*session_listings(spark, [project.ws.schema]), [project.ws.schema])


def catalog_docs_generate(
    spark: SparkSession, source_folder: str, schemas: Sequence[str] = ("analytics", "stage")
) -> DataFrame:
    """The documentation catalog for the chosen schemas."""
    return docs_catalog(*_listings(spark, source_folder, "docs"), schemas)
