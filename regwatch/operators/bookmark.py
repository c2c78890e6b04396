"""Bookmark logic of the incremental inspection job, and finding ids a bookmark would miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regwatch.functions.dates import utc_day


def after_bookmark(rows: DataFrame, bookmark: int | None, key: str = "activity_nr") -> DataFrame:
    """Rows whose key is above the bookmark; every row when there is no bookmark (0 is real)."""
    return rows if bookmark is None else rows.where(F.col(key) > F.lit(bookmark))


def high_water_mark(rows: DataFrame, bookmark: int | None, key: str = "activity_nr") -> DataFrame:
    """One row (top, processed): the next bookmark never moves backwards; no rows keeps it."""
    b = F.lit(bookmark).cast("long")
    return rows.agg(
        F.greatest(b, F.max(key).cast("long")).alias("top"),
        F.count(F.lit(1)).alias("processed"),
    )


def strict_prefix_max(rows: DataFrame, order: str, value: str, minute_micros: int = 60_000_000,
                      hour_micros: int = 3_600_000_000) -> DataFrame:
    """For each distinct ``order`` instant t: the largest ``value`` among rows with order < t.

    Distributed in three levels: rows are first reduced to one row per distinct instant
    (partial aggregate, so a hot instant costs nothing), then to one row per minute and per
    hour. A running maximum over the small per-hour table gives each hour's carry-in, a window
    partitioned by hour over its minutes gives each minute's, and a window partitioned by
    minute finishes the scan over that minute's instants. No window holds more than one hour
    of minutes or one minute of distinct instants, except the per-hour table itself.
    """
    micros = F.unix_micros(order)
    per_instant = rows.groupBy(order).agg(F.max(value).alias("_v")).withColumn(
        "_minute", F.floor(micros / F.lit(minute_micros)))
    per_minute = per_instant.groupBy("_minute").agg(F.max("_v").alias("_mv")).withColumn(
        "_hour", F.floor(F.col("_minute") * F.lit(minute_micros) / F.lit(hour_micros)))
    per_hour = per_minute.groupBy("_hour").agg(F.max("_mv").alias("_hv"))
    # one row per hour with data: small, so a single ordered window over it is cheap
    hour_carry = per_hour.select(
        "_hour", F.max("_hv").over(Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)).alias("_hc"))
    minute_carry = per_minute.select(
        "_minute", "_hour",
        F.max("_mv").over(Window.partitionBy("_hour").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_mc"),
    ).join(hour_carry, "_hour").select("_minute", F.greatest("_mc", "_hc").alias("_carry"))
    within = Window.partitionBy("_minute").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return per_instant.withColumn("_in", F.max("_v").over(within)).join(minute_carry, "_minute").select(
        order, F.greatest("_in", "_carry").alias("prefix_max")
    )


def late_inspection_ids(scoped: DataFrame) -> DataFrame:
    """In-scope ids that a bookmark run never picks up: some row of the id was loaded after a
    row with a larger id. ``first_load`` is the id's earliest load, ``ahead_top`` the largest id
    loaded strictly before it."""
    rows = scoped.where(F.col("load_dt").isNotNull()).select("activity_nr", "load_dt")
    prefix = strict_prefix_max(rows, "load_dt", "activity_nr")
    late = (
        rows.join(prefix, "load_dt").where(F.col("prefix_max") > F.col("activity_nr"))
        .select("activity_nr").distinct()
    )
    first = rows.join(late, "activity_nr", "left_semi").groupBy("activity_nr").agg(F.min("load_dt").alias("first_load"))
    return first.join(prefix.withColumnRenamed("load_dt", "first_load"), "first_load", "left").select(
        "activity_nr", "first_load", F.col("prefix_max").alias("ahead_top")
    )
