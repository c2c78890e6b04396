"""Daily consolidation: one table per record dataset from its latest landed snapshot."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regwatch.sources.state import write_version
from regwatch.sources.snapshots import SHORT_HISTORY_FIRST_SHARD, select_latest_snapshots


def consolidated_dataset(name: str, records: DataFrame, short_history: bool = False) -> DataFrame:
    """All rows of one dataset's snapshot members, repeats kept; in short-history mode the
    oldest shards of the large datasets are skipped."""
    first = SHORT_HISTORY_FIRST_SHARD.get(name) if short_history else None
    if first is not None and name != "violation_event":
        return records.where(F.col("source_shard") >= first)
    return records


def run_consolidation(spark: SparkSession, manifest: DataFrame, datasets: dict[str, DataFrame], run_date,
                      out_dir: str, short_history: bool = False) -> dict:
    """Write a new version of ``<out_dir>/<dataset>`` for each dataset with a snapshot (readers
    take the latest committed version); report the skipped ones and the written folders.

    Only the list of chosen dataset names reaches the driver.
    """
    chosen = {r["dataset"] for r in select_latest_snapshots(manifest, run_date).select("dataset").distinct().collect()}
    written, skipped = {}, []
    for name, df in datasets.items():
        if name not in chosen:
            skipped.append(name)
            continue
        written[name] = write_version(consolidated_dataset(name, df, short_history), f"{out_dir.rstrip('/')}/{name}")
    return {"written": written, "skipped": skipped}


def stored_counts(spark: SparkSession, consolidated: dict) -> DataFrame:
    """(dataset, rows) of the tables that ``run_consolidation`` wrote; skipped datasets are absent."""
    counts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows")
              for name, path in consolidated["written"].items()]
    return reduce(DataFrame.unionByName, counts, spark.createDataFrame([], "dataset string, rows long"))
