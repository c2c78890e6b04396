"""Structured Streaming forms of the incremental jobs.

Each ``start_*`` function takes streaming DataFrames (any file, Kafka or table source read in
load order) plus an output folder and a checkpoint folder, and runs the query over all
available input with ``availableNow``; calling it again after new input arrives, or after a
crash, resumes from the checkpoint. Each ``read_*`` function returns the current result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regwatch.functions.dates import utc_day
from regwatch.operators.geocode import first_site_rows, match_addresses
from regwatch.operators.scope import DEFAULT_OPENED_AFTER, DEFAULT_STATE, scope_state_inspections
from regwatch.operators.versions import latest_inspection_versions
from regwatch.streaming.batches import by_id_range, id_range, read_batches, run_available, write_batch
from regwatch.sources.state import new_version_id


def _out(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}"


# ---------------------------------------------------------------- running violation counts

def start_violation_counts(violations: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Per micro-batch, partial counts per inspection are appended; no state store is needed
    because counts and sums merge by addition when the result is read."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        partial = batch.where(F.col("activity_nr").isNotNull()).groupBy("activity_nr").agg(
            F.count("citation_id").alias("violations"), F.sum("current_penalty").alias("penalty"),
        )
        write_batch(partial, _out(out_dir, "partials"), batch_id)

    run_available(violations.writeStream.foreachBatch(per_batch), checkpoint)


def read_violation_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """(activity_nr, violations, penalty) over everything processed so far."""
    partials = read_batches(spark, _out(out_dir, "partials"))
    return partials.groupBy("activity_nr").agg(
        F.sum("violations").cast("long").alias("violations"), F.sum("penalty").alias("penalty")
    )


# ---------------------------------------------------------------- daily load volumes

def start_daily_load_volumes(streams: dict[str, DataFrame], out_dir: str, checkpoint: str) -> None:
    """Rows and ids per dataset and UTC load day. Each batch appends (dataset, day, id, rows)
    partials, so rows that arrive after later days still land in their own day."""
    tagged = [s.select(F.lit(name).alias("dataset"), "activity_nr", "load_dt") for name, s in streams.items()]
    union = reduce(DataFrame.unionByName, tagged)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("dataset", utc_day("load_dt").alias("day"), "activity_nr").agg(
            F.count(F.lit(1)).alias("rows")
        )
        write_batch(partial, _out(out_dir, "partials"), batch_id)

    run_available(union.writeStream.foreachBatch(per_batch), checkpoint)


def read_daily_load_volumes(spark: SparkSession, out_dir: str) -> DataFrame:
    """(dataset, day, rows, ids)."""
    partials = read_batches(spark, _out(out_dir, "partials"))
    return partials.groupBy("dataset", "day").agg(
        F.sum("rows").cast("long").alias("rows"), F.count_distinct("activity_nr").alias("ids")
    )


# ---------------------------------------------------------------- geocoding new inspections

def start_inspection_geocodes(inspections: DataFrame, gazetteer: DataFrame, out_dir: str, checkpoint: str,
                              state: str = DEFAULT_STATE, opened_after=DEFAULT_OPENED_AFTER) -> None:
    """Geocode each in-scope activity_nr once, when it first arrives (late low ids included).

    A batch keeps, per id, its earliest row (ties: smallest address), drops ids already in the
    history written by earlier batches, geocodes the rest and appends them as its own batch.
    """
    history_dir = _out(out_dir, "history")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        scoped = scope_state_inspections(batch, state, opened_after)
        first = first_site_rows(scoped).select("activity_nr", "address", "load_dt")
        seen = read_batches(spark, history_dir, before=batch_id)
        if seen is not None:
            first = first.join(seen.select("activity_nr"), "activity_nr", "left_anti")
        located = match_addresses(first, gazetteer).select("activity_nr", "address", "latitude", "longitude")
        write_batch(located, history_dir, batch_id)

    run_available(inspections.writeStream.foreachBatch(per_batch), checkpoint)


def read_inspection_geocodes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The location history: one row per in-scope activity_nr."""
    return read_batches(spark, _out(out_dir, "history")).drop("batch_id")


# ---------------------------------------------------------------- keyed inspection table

def _latest_manifest(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame | None:
    manifests = read_batches(spark, _out(out_dir, "manifest"), before=before)
    if manifests is None:
        return None
    last = manifests.agg(F.max("batch_id")).first()[0]
    return None if last is None else manifests.where(F.col("batch_id") == last).drop("batch_id")


def start_inspection_upserts(inspections: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Merge each batch of loaded rows into the keyed inspection table.

    The merge keeps, per activity_nr, the version ``latest_inspection_versions`` would choose
    among the stored row and the new rows; because that choice is associative, merging days
    one at a time, several at once, or replaying a day gives the same table.

    The table is stored by ranges of activity_nr. A batch writes only the ranges it touches,
    into a new version folder, and then commits a manifest (range -> version, last applied
    load day); a replayed batch writes another version from the same previous manifest and
    its commit supersedes the first. Old versions are never deleted.
    """
    table_dir = _out(out_dir, "table")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = batch.select(id_range()).distinct()
        previous = _latest_manifest(spark, out_dir, before=batch_id)
        merged_input = batch
        if previous is not None:
            stored = spark.read.parquet(table_dir).join(
                previous.select("id_range", "version"), ["id_range", "version"], "left_semi"
            ).join(touched, "id_range", "left_semi").drop("id_range", "version")
            merged_input = stored.unionByName(batch)
        merged = latest_inspection_versions(merged_input).drop("versions")
        version = new_version_id(f"b{batch_id}_")
        by_id_range(merged).write.mode("errorifexists").partitionBy("id_range").parquet(f"{table_dir}/version={version}")
        last_day = batch.agg(F.max(utc_day("load_dt"))).first()[0]
        if previous is not None:
            earlier = previous.agg(F.max("last_day")).first()[0]
            last_day = max(d for d in (last_day, earlier) if d is not None) if (last_day or earlier) else None
        fresh = touched.select("id_range", F.lit(version).alias("version"))
        manifest = fresh if previous is None else previous.select("id_range", "version").join(
            touched, "id_range", "left_anti").unionByName(fresh)
        write_batch(manifest.withColumn("last_day", F.lit(last_day).cast("date")).coalesce(1),
                    _out(out_dir, "manifest"), batch_id)

    run_available(inspections.writeStream.foreachBatch(per_batch), checkpoint)


def read_inspection_upserts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The keyed inspection table as of the last applied batch."""
    manifest = _latest_manifest(spark, out_dir)
    table = spark.read.parquet(_out(out_dir, "table"))
    return table.join(manifest.select("id_range", "version"), ["id_range", "version"], "left_semi").drop(
        "id_range", "version")
