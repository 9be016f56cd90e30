"""Where jobs keep the tables, folders and checkpoints they write.

Everything a job writes lives below the shared folder that the cluster names in
``spark.checkpoint.dir``, so that a lost executor or a restarted driver finds the
same files. Only a local session with no such setting gets a fresh temporary
folder, and that folder is then recorded as the session's checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tidemark.operators.relations import quote_name


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required. A local session without it (as in a
    test) gets a new temporary folder, which is set as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


@dataclass(frozen=True)
class Workspace:
    """One schema in the session catalog plus a folder for files and checkpoints."""

    spark: SparkSession
    schema: str
    path: str

    def table(self, name: str) -> str:
        """Qualified name of a relation in this workspace's schema."""
        return f"{self.schema}.{name}"

    def folder(self, name: str) -> str:
        """A folder below this workspace's path, for files that are not tables."""
        return f"{self.path}/files/{name}"

    def checkpoint(self, name: str) -> str:
        """A streaming checkpoint folder below this workspace's path."""
        return f"{self.path}/checkpoints/{name}"


def new_workspace(spark: SparkSession, label: str = "run") -> Workspace:
    """Create a uniquely named schema whose tables are stored under the shared root.

    The schema outlives the call, so DataFrames read from it stay valid.
    """
    token = uuid.uuid4().hex[:12]
    schema = f"tm_{label}_{token}".lower()
    path = f"{shared_root(spark)}/tidemark/{schema}"
    spark.sql(
        f"CREATE DATABASE {quote_name(schema)} LOCATION '{_sql_text(path + '/tables')}'"
    )
    return Workspace(spark, schema, path)


def new_schema(ws: Workspace, label: str) -> str:
    """A second, empty schema next to a workspace, such as the target of a move."""
    schema = f"{ws.schema}_{label}".lower()
    spark = ws.spark
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_name(schema)} "
        f"LOCATION '{_sql_text(ws.path + '/' + label + '_tables')}'"
    )
    return schema


def _sql_text(value: str) -> str:
    return value.replace("\\", "\\\\").replace("'", "\\'")
