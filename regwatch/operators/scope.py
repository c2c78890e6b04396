"""Scoping inspections to one state and period, and the violations that belong to them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_STATE = "OR"
DEFAULT_OPENED_AFTER = "2019-01-01"


def _as_date(value) -> F.Column:
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat()[:10]
    return F.to_date(F.lit(value))


def scope_state_inspections(inspection: DataFrame, state: str = DEFAULT_STATE,
                            opened_after=DEFAULT_OPENED_AFTER) -> DataFrame:
    """Inspection rows of ``state`` (exact text) opened strictly after ``opened_after``.

    Both predicates are simple comparisons, so they reach the Parquet scan as pushed filters.
    Repeated rows stay repeated.
    """
    return inspection.where((F.col("site_state") == F.lit(state)) & (F.col("open_date") > _as_date(opened_after)))


def in_scope_ids(inspection: DataFrame, state: str = DEFAULT_STATE, opened_after=DEFAULT_OPENED_AFTER) -> DataFrame:
    """Key-only table of in-scope inspection ids (may repeat; use it for semi joins)."""
    return scope_state_inspections(inspection, state, opened_after).select("activity_nr")


def restrict_to_ids(rows: DataFrame, ids: DataFrame, key: str = "activity_nr") -> DataFrame:
    """Rows whose key is among ``ids``; a repeated id never multiplies rows, null never matches."""
    return rows.join(ids.select(key), on=key, how="left_semi")


def violations_in_scope(violation: DataFrame, inspection: DataFrame, state: str = DEFAULT_STATE,
                        opened_after=DEFAULT_OPENED_AFTER) -> DataFrame:
    """Violations of in-scope inspections, each violation row kept as often as it occurs."""
    return restrict_to_ids(violation, in_scope_ids(inspection, state, opened_after))


def count_violations(violation: DataFrame) -> DataFrame:
    """Per inspection, the number of violation rows with a citation id (repeats each count)."""
    return violation.groupBy("activity_nr").agg(F.count("citation_id").alias("violations"))


def attach_violation_counts(inspections: DataFrame, violation: DataFrame) -> DataFrame:
    """Inspections with their violation count, 0 when they have none.

    Violations are first reduced to the inspections at hand (semi join), then counted with a
    partial aggregate before the left join, so only one row per inspection is shuffled back.
    """
    relevant = restrict_to_ids(violation.select("activity_nr", "citation_id"), inspections)
    counts = count_violations(relevant)
    return (
        inspections.join(counts, on="activity_nr", how="left")
        .withColumn("violations", F.coalesce(F.col("violations"), F.lit(0)).cast("long"))
    )


def violation_counts_per_inspection(inspection: DataFrame, violation: DataFrame, state: str = DEFAULT_STATE,
                                    opened_after=DEFAULT_OPENED_AFTER) -> DataFrame:
    """One row per in-scope inspection row with its violation count."""
    scoped = scope_state_inspections(inspection, state, opened_after).select("activity_nr", "open_date")
    return attach_violation_counts(scoped, violation).select("activity_nr", "open_date", "violations")
