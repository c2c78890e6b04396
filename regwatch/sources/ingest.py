"""Typed ingest of raw text records with a quarantine for rows that cannot be cast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"


def typed_ingest(raw: DataFrame, required_long: list[str], optional_dates: list[str]):
    """Split raw all-text rows into (good, quarantine).

    A row is good when every ``required_long`` column casts to bigint and every
    ``optional_dates`` column is empty/null or parses as ``yyyy-MM-dd``. Good rows get those
    columns typed and keep all others as text; quarantined rows keep their raw text plus a
    ``reason`` naming the first failing column. Nothing raises on a bad value.
    """
    checks = []
    for c in required_long:
        checks.append((F.col(c).try_cast("bigint").isNull(), c))
    for c in optional_dates:
        raw_v = F.col(c)
        empty = raw_v.isNull() | (F.trim(raw_v) == "")
        bad = ~empty & F.try_to_date(raw_v, DATE_FORMAT).isNull()
        checks.append((bad, c))
    reason = F.lit(None).cast("string")
    for bad, name in reversed(checks):
        reason = F.when(bad, F.lit(f"bad {name}")).otherwise(reason)
    tagged = raw.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    for c in required_long:
        good = good.withColumn(c, F.col(c).try_cast("bigint"))
    for c in optional_dates:
        good = good.withColumn(c, F.try_to_date(F.col(c), DATE_FORMAT))
    quarantine = tagged.where(F.col("reason").isNotNull())
    return good, quarantine


def typed_inspection_columns() -> tuple[list[str], list[str]]:
    """The inspection columns typed at ingest: the id (required) and the opening date."""
    return ["activity_nr"], ["open_date"]
