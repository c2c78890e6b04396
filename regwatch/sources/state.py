"""Small persisted tables and versioned outputs.

Nothing here deletes: a table that is "replaced" on every run is written to a new version
folder and a commit row naming that version is appended to the table's ``_commits`` log;
readers take the latest committed version. A crash before the commit leaves an ignored
folder, never a half-replaced table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMITS = "_commits"


def read_table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def new_version_id(prefix: str = "v") -> str:
    """A fresh, sortable, never-numeric version name."""
    return f"{prefix}{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%d%H%M%S%f')}{uuid.uuid4().hex[:8]}"


def append_commit(spark: SparkSession, table_path: str, **fields) -> None:
    """Append one commit row (with the commit time) to ``<table_path>/_commits``."""
    names = list(fields) + ["committed_at"]
    values = list(fields.values()) + [dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)]
    types = {str: "string", int: "bigint"}
    schema = ", ".join(f"{n} {types[type(v)]}" for n, v in zip(names[:-1], values[:-1])) + ", committed_at timestamp"
    spark.createDataFrame([tuple(values)], schema).coalesce(1).write.mode("append").parquet(
        f"{table_path.rstrip('/')}/{COMMITS}")


def write_version(df: DataFrame, table_path: str,
                  writer: Callable[[DataFrame, str], None] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``table_path`` and commit it; returns the
    version's folder. ``writer`` writes a DataFrame to a path (Parquet by default)."""
    version = new_version_id()
    path = f"{table_path.rstrip('/')}/version={version}"
    (writer or (lambda d, p: d.write.mode("errorifexists").parquet(p)))(df, path)
    append_commit(df.sparkSession, table_path, version=version)
    return path


def current_version_path(spark: SparkSession, table_path: str) -> str | None:
    """Folder of the latest committed version, or None before the first commit."""
    commits = read_table_or_none(spark, f"{table_path.rstrip('/')}/{COMMITS}")
    if commits is None:
        return None
    row = commits.orderBy(F.desc("committed_at"), F.desc("version")).first()
    return None if row is None else f"{table_path.rstrip('/')}/version={row['version']}"


def read_current(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The latest committed version of a versioned table, or None."""
    path = current_version_path(spark, table_path)
    return None if path is None else spark.read.parquet(path)


def read_bookmark(spark: SparkSession, path: str) -> int | None:
    """The stored bookmark (largest activity_nr processed), or None on a first run."""
    table = read_table_or_none(spark, path)
    if table is None:
        return None
    row = table.agg(F.max("top").alias("top")).first()
    return None if row is None else row["top"]


def write_bookmark(spark: SparkSession, path: str, top: int | None) -> None:
    """Advance the bookmark by appending it (the bookmark is the largest value stored, so it
    never moves backwards). Called only after the outputs it describes are written."""
    if top is None:
        return
    spark.createDataFrame([(int(top), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
                          "top bigint, written_at timestamp").coalesce(1).write.mode("append").parquet(path)
