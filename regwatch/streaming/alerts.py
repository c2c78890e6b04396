"""One alert per inspection once the penalties of its arriving citations reach a sum."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regwatch.streaming.batches import by_id_range, read_batches, run_available, write_batch

CITATIONS = "activity_nr bigint, citation_id string, load_dt timestamp, initial_penalty double"


def first_rows(citations: DataFrame) -> DataFrame:
    """One row per citation: its first, of several at that instant the one with the greatest penalty."""
    first = F.min(F.struct("load_dt", (-F.col("initial_penalty")).alias("owed"))).alias("first")
    return citations.groupBy("activity_nr", "citation_id").agg(first).select(
        "activity_nr", "citation_id", "first.load_dt", (-F.col("first.owed")).alias("initial_penalty"))


def penalty_alerts(citations: DataFrame, threshold: float) -> DataFrame:
    """(activity_nr, alert_at, total, citations): when the running sum of an inspection first reaches ``threshold``."""
    instants = first_rows(citations).groupBy("activity_nr", "load_dt").agg(
        F.sum("initial_penalty").alias("total"), F.count(F.lit(1)).alias("citations"))
    until = Window.partitionBy("activity_nr").orderBy("load_dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = instants.select("activity_nr", F.col("load_dt").alias("alert_at"), F.sum("total").over(until).alias("total"),
                              F.sum("citations").over(until).alias("citations")).where(F.col("total") >= threshold)
    return reached.groupBy("activity_nr").agg(F.min(F.struct("alert_at", "total", "citations")).alias("first")).select(
        "activity_nr", "first.*")


def start_penalty_alerts(violations: DataFrame, out_dir: str, checkpoint: str, threshold: float = 100_000.0) -> None:
    """Read all violations available now, in the order of ``load_dt``, and store the alerts they raise.

    A citation counts once, by its first row (of several at that instant, the one with the greatest
    initial penalty). Rows without a citation id or an initial penalty are left out. Running it again
    after more rows arrive, or after a crash, goes on from the checkpoint.

    Each batch stores its citations by ranges of activity_nr and sums up the inspections it touches from
    all that is stored in those ranges. An inspection is left alone once rows later than its alert arrive. A batch may
    end between rows of the same instant, so an alert can be reported again, with a larger total, as
    long as rows of its own instant arrive.
    """
    base = out_dir.rstrip("/")
    usable = violations.where("activity_nr is not null and citation_id is not null and initial_penalty is not null and load_dt is not null")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(by_id_range(first_rows(batch)), f"{base}/citations", batch_id, partition_by=["id_range"])
        stored = read_batches(spark, f"{base}/citations", before=batch_id + 1, schema=f"{CITATIONS}, id_range bigint")
        touched = stored.where(F.col("batch_id") == batch_id).groupBy("id_range", "activity_nr").agg(F.min("load_dt").alias("since"))
        known = read_penalty_alerts(spark, out_dir, before=batch_id)
        if known is not None:
            touched = touched.join(known.select("activity_nr", "alert_at"), "activity_nr", "left").where(
                "alert_at is null or since <= alert_at")
        citations = stored.join(touched.select("id_range").distinct(), "id_range", "left_semi").join(
            touched.select("activity_nr"), "activity_nr", "left_semi")
        write_batch(penalty_alerts(citations, threshold), f"{base}/alerts", batch_id)

    run_available(usable.select("activity_nr", "citation_id", "load_dt", "initial_penalty").writeStream.foreachBatch(per_batch), checkpoint)


def read_penalty_alerts(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame | None:
    """(activity_nr, alert_at, total, citations): one row per alert, as last reported; optionally only
    by batches below ``before``."""
    alerts = read_batches(spark, f"{out_dir.rstrip('/')}/alerts", before)
    return None if alerts is None else alerts.groupBy("activity_nr").agg(
        F.max(F.struct("batch_id", "alert_at", "total", "citations")).alias("last")).select("activity_nr", "last.alert_at", "last.total", "last.citations")
