"""The event project: its sources, its models, and the schema they are built in.

A project reads the raw event feed and its companions by logical name and
builds models into one schema of the session catalog, as a data team's model
folder does. Models are plain functions from DataFrames to DataFrames; the
``build_*`` functions store them with the writers of
:mod:`tidemark.operators.relations`.
"""

from __future__ import annotations

import datetime as dt
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.scalars import with_load_timestamp
from tidemark.operators.incremental import LoadReport, incremental
from tidemark.operators.relations import materialize_table, materialize_view, quote_name
from tidemark.sources import EVENT_COLUMNS, event_project_sources, read_source, register_source_table, source_files
from tidemark.workspace import Workspace, new_workspace

# Load times of the two deliveries of the event feed.
FIRST_LOAD_AT = dt.datetime(2024, 4, 1, 6, 0, 0, tzinfo=dt.timezone.utc)
SECOND_LOAD_AT = dt.datetime(2024, 4, 8, 6, 0, 0, tzinfo=dt.timezone.utc)

# Size of the smoke-test model and of the staging sample.
TOP_GROUPS = 100
STAGING_ROWS = 1000


class EventProject:
    """Sources resolved from one folder, models built into a fresh schema."""

    def __init__(self, spark: SparkSession, source_folder: str, label: str = "events",
                 workspace: Optional[Workspace] = None):
        self.spark = spark
        self.sources = event_project_sources(source_folder)
        self.label = label
        self._ws = workspace

    @property
    def ws(self) -> Workspace:
        """The project's schema, created when a model is first stored."""
        if self._ws is None:
            self._ws = new_workspace(self.spark, self.label)
        return self._ws

    def source(self, name: str) -> DataFrame:
        """A source read by logical name with its declared schema."""
        return read_source(self.spark, self.sources, name)

    def source_table(self, name: str) -> str:
        """The source as a catalog table, for SQL views; registered on first use."""
        return register_source_table(self.spark, self.sources, name, self.ws.table(f"src_{name}"))

    def source_files(self, name: str) -> str:
        """The source's files as SQL text, for views that must follow them."""
        return source_files(self.spark, self.sources, name)

    def relation(self, model: str) -> str:
        """Qualified name of a model's relation in the project schema."""
        return self.ws.table(model.lower())

    def ref(self, model: str) -> DataFrame:
        """A built model, read by name (case ignored). A model not built is an error."""
        return self.spark.table(self.relation(model))


def event_columns(df: DataFrame, *more: str) -> DataFrame:
    """The five columns the staging and incremental models carry, and ``more``."""
    return df.select(*EVENT_COLUMNS, *more)


def staging_sql(source: str, rows: int = STAGING_ROWS) -> str:
    """A repeatable sample of the event feed: the first rows in a total order."""
    return (
        "SELECT event_id, event_type, user_id, event_time, event_properties "
        f"FROM {source} "
        "ORDER BY event_id ASC NULLS LAST, event_time ASC NULLS LAST, event_type ASC NULLS LAST, "
        "user_id ASC NULLS LAST, event_properties ASC NULLS LAST "
        f"LIMIT {int(rows)}"
    )


def summarize_events(df: DataFrame) -> DataFrame:
    """Event count and first and last event time per user and event type."""
    return df.groupBy("user_id", "event_type").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


def count_platform_events(df: DataFrame) -> DataFrame:
    """Non-NULL event ids per platform and event type, as stored."""
    return df.groupBy("platform", "event_type").agg(F.count("event_id").alias("events"))


def largest_groups(counts: DataFrame, k: int = TOP_GROUPS) -> DataFrame:
    """The k largest groups; ties go to the smaller platform, then event type, NULL first.

    Planned as a per-partition top-k followed by a merge of k rows per task.
    """
    return counts.orderBy(
        F.col("events").desc(), F.col("platform").asc_nulls_first(), F.col("event_type").asc_nulls_first()
    ).limit(k)


def events_model(project: EventProject, source: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """The incremental events model: five event columns stamped with the load time."""
    return with_load_timestamp(event_columns(source), loaded_at)


def build_staging_view(project: EventProject) -> DataFrame:
    return materialize_view(
        project.spark, project.relation("staging_event_view"), staging_sql(project.source_files("event_log"))
    )


def build_staged_event_summary(project: EventProject) -> DataFrame:
    return materialize_table(
        project.spark, project.relation("staged_event_summary"),
        summarize_events(project.ref("staging_event_view")),
    )


def build_event_summary(project: EventProject) -> DataFrame:
    return materialize_table(
        project.spark, project.relation("event_summary"), summarize_events(project.source("event_log"))
    )


def build_platform_event_top(project: EventProject, **hooks) -> DataFrame:
    return materialize_table(
        project.spark, project.relation("platform_event_top"),
        largest_groups(count_platform_events(project.source("event_log"))), **hooks,
    )


def load_events(project: EventProject, source: DataFrame, loaded_at: dt.datetime, *,
                strategy: str = "merge", unique_key="event_id", full_refresh: bool = False, **options) -> LoadReport:
    """One run of the incremental events model, marked on event_time; ``options`` go to :func:`incremental`."""
    return incremental(
        project.spark, project.relation("events_incremental"),
        events_model(project, source, loaded_at),
        strategy=strategy, unique_key=unique_key, mark_column="event_time", full_refresh=full_refresh,
        **options,
    )
