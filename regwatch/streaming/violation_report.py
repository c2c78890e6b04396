"""Streaming state violation report: inspections, violations and narrative lines arrive as
three streams in any relative order (a violation may precede its inspection, a narrative line
may come late), and the written report converges to the batch report over all input.

One streaming query reads the union of the three streams in a common envelope. Each
micro-batch (1) stores its raw rows per source under its own batch folder, one file for each
range of activity_nr, then (2) rebuilds
the report only for the activity_nr values the batch touched, from all rows stored so far,
and stores those rows with the touched ids. The current report takes, for each id, the rows
of the latest batch that touched it. A replayed batch writes and commits new attempts that supersede the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regwatch.operators.scope import DEFAULT_OPENED_AFTER, DEFAULT_STATE
from regwatch.plans.reports import state_violation_report
from regwatch.sources.csv_io import union_by_name
from regwatch.streaming.batches import by_id_range, id_range, read_batches, run_available, write_batch

REPORT_COLUMNS = ["activity_nr", "citation_id", "standard_paragraph", "line_text", "paragraph_text"]


def _envelope(name: str, stream: DataFrame) -> DataFrame:
    return stream.select(F.lit(name).alias("source"), "activity_nr", F.struct(*stream.columns).alias(name))


def start_violation_report(streams: dict[str, DataFrame], lookup: DataFrame, out_dir: str, checkpoint: str,
                           state: str = DEFAULT_STATE, opened_after=DEFAULT_OPENED_AFTER) -> None:
    """``streams`` maps 'inspection', 'violation', 'violation_gen_duty_std' to streaming frames."""
    union = union_by_name([_envelope(n, s) for n, s in streams.items()])
    base = out_dir.rstrip("/")

    def stored(spark: SparkSession, name: str, upto: int, touched: DataFrame) -> DataFrame:
        # raw rows are stored by id range, so the join on the touched ranges prunes the
        # partitions read (dynamic partition pruning) before the exact semi join on ids
        df = read_batches(spark, f"{base}/raw/{name}").where(F.col("batch_id") <= upto)
        df = df.join(touched.select("id_range").distinct(), "id_range", "left_semi")
        return df.join(touched.select("activity_nr"), "activity_nr", "left_semi").drop("batch_id", "id_range")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        for name in streams:
            rows = batch.where(F.col("source") == name).select(f"{name}.*")
            write_batch(by_id_range(rows), f"{base}/raw/{name}", batch_id, partition_by=["id_range"])
        touched = batch.where(F.col("activity_nr").isNotNull()).select("activity_nr").distinct()
        write_batch(touched, f"{base}/touched", batch_id)
        touched = read_batches(spark, f"{base}/touched").where(F.col("batch_id") == batch_id).select(
            "activity_nr", id_range())
        tables = {n: stored(spark, n, batch_id, touched) for n in streams}
        report = state_violation_report(tables["inspection"], tables["violation"], tables["violation_gen_duty_std"],
                                        lookup, state, opened_after)
        write_batch(report, f"{base}/report", batch_id)

    run_available(union.writeStream.foreachBatch(per_batch), checkpoint)


def read_violation_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current report: for each id, the rows of the latest batch that touched it."""
    base = out_dir.rstrip("/")
    latest = read_batches(spark, f"{base}/touched").groupBy("activity_nr").agg(F.max("batch_id").alias("batch_id"))
    report = read_batches(spark, f"{base}/report")
    return report.join(latest, ["activity_nr", "batch_id"], "inner").select(*REPORT_COLUMNS)
