"""Building blocks for exactly-once micro-batch sinks.

Every streaming job here writes each micro-batch to a fresh ``batch_id=<n>/attempt=<a>``
folder and then appends a commit row (batch id, attempt) to the sink's ``_commits`` log.
Spark replays a batch after a failure with the same id and the same input (the offsets are in
the checkpoint); the replay writes a new attempt and commits it, and readers take the latest
committed attempt of each batch, so nothing is lost, repeated or deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regwatch.sources.state import COMMITS, append_commit, new_version_id, read_table_or_none

#: Width of the activity_nr ranges that rows are stored by. Ids rise over time, so a day's load touches few.
ID_RANGE_WIDTH = 100_000


def id_range() -> Column:
    return F.floor(F.col("activity_nr") / F.lit(ID_RANGE_WIDTH)).alias("id_range")


def by_id_range(df: DataFrame) -> DataFrame:
    """The rows with their ``id_range``, dealt by it: written by range, they make about one file for
    each range, not one for each range and task."""
    return df.select("*", id_range()).hint("rebalance", F.col("id_range"))


def write_batch(df: DataFrame, base: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows as a new attempt of that batch and commit it."""
    attempt = new_version_id("a")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{base.rstrip('/')}/batch_id={batch_id}/attempt={attempt}")
    append_commit(df.sparkSession, base, batch_id=int(batch_id), attempt=attempt)


def read_batches(spark: SparkSession, base: str, before: int | None = None, schema: str | None = None) -> DataFrame | None:
    """Rows of every committed batch (latest attempt each), with a ``batch_id`` column;
    optionally only batches below ``before``. A ``schema`` is needed where all batches may be empty."""
    commits = read_table_or_none(spark, f"{base.rstrip('/')}/{COMMITS}")
    if commits is None:
        return None
    if before is not None:
        commits = commits.where(F.col("batch_id") < before)
    latest = commits.groupBy("batch_id").agg(F.max(F.struct("committed_at", "attempt"))["attempt"].alias("attempt"))
    data = (spark.read.schema(f"{schema}, batch_id bigint, attempt string") if schema else spark.read).parquet(base)
    if before is not None:
        data = data.where(F.col("batch_id") < before)
    return data.join(latest, ["batch_id", "attempt"], "left_semi").drop("attempt")


def run_available(stream_writer, checkpoint: str) -> None:
    """Run a streaming query over all input available now, then stop (resumable)."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
