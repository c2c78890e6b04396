"""Reading the stored record tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECORD_DATASETS = (
    "accident",
    "accident_abstract",
    "accident_injury",
    "inspection",
    "violation",
    "violation_event",
    "violation_gen_duty_std",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``<base_dir>/<name>.parquet`` as a DataFrame (column pruning and filters reach the scan)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor: ``Tables(spark, d).violation`` reads ``d/violation.parquet``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)
