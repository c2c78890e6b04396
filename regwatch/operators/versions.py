"""Choosing one version per key from raw loads that repeat and supersede rows.

Winners are chosen with ``min``/``max`` over a struct whose leading fields encode the ordering.
That is an aggregate with a map-side partial step, so a key holding a large share of the rows
is reduced on every partition before the shuffle instead of being gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regwatch.sources.state import read_current, write_version

_LONG_MAX = 9223372036854775807


def _desc_nulls_lowest(c: Column, kind: str) -> Column:
    """An ascending sort key that orders ``c`` descending with nulls last (nulls lowest)."""
    if kind == "timestamp":
        v = -F.unix_micros(c)
    elif kind == "date":
        v = -F.unix_date(c).cast("long")
    else:
        v = -c.cast("double")
        return F.coalesce(v, F.lit(float("inf")))
    return F.coalesce(v, F.lit(_LONG_MAX))


#: What decides between versions of an inspection after its dates, smallest first, nulls lowest.
INSPECTION_TIES = ["site_state", "estab_name", "site_address", "site_zip", "reporting_id", "site_city", "owner_type", "insp_type",
                   "insp_scope", "safety_hlth", "naics_code", "nr_in_estab", "open_date", "source_shard"]
#: What decides between versions of a violation, greatest first, nulls lowest.
VIOLATION_ORDER = ["load_dt", "current_penalty", "standard", "delete_flag", "viol_type", "issuance_date", "abate_date",
                   "initial_penalty", "nr_instances", "nr_exposed", "gravity", "source_shard"]


def pick_one_per_key(df: DataFrame, keys: list[str], order: dict[str, Column], columns: Sequence[str] | None = None,
                     use_max: bool = False, count_as: str | None = None) -> DataFrame:
    """``keys`` and ``columns`` (default: all) of one row per key: the row whose values in ``order``
    are smallest (or largest with ``use_max``), compared one after the other.

    ``order`` gives a sort key for each column that decides. Those after the last one asked for
    cannot change the result and are not read. Columns outside ``order`` decide last.
    """
    wanted = [c for c in df.columns if c not in keys and (columns is None or c in columns)]
    order = {c: key for c, key in order.items() if c in df.columns}
    last = len(order) if set(wanted) - set(order) else 1 + max((i for i, c in enumerate(order) if c in wanted), default=-1)
    packed = F.struct(*[key.alias(f"_o{i}") for i, key in enumerate(list(order.values())[:last])], *[F.col(c) for c in wanted])
    aggs = [(F.max if use_max else F.min)(packed).alias("_w")] + ([F.count(F.lit(1)).alias(count_as)] if count_as else [])
    return df.groupBy(*keys).agg(*aggs).select(
        *keys, *[F.col("_w")[c].alias(c) for c in wanted], *([count_as] if count_as else []))


def inspection_version_order() -> dict[str, Column]:
    """The sort keys, smallest first, that decide between versions of an inspection."""
    return {
        "load_dt": _desc_nulls_lowest(F.col("load_dt"), "timestamp"),
        "case_mod_date": _desc_nulls_lowest(F.col("case_mod_date"), "date"),
        "close_case_date": _desc_nulls_lowest(F.col("close_case_date"), "date"),
        **{c: F.col(c) for c in INSPECTION_TIES},
    }


def latest_inspection_versions(inspection: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per activity_nr: greatest load_dt, then case_mod_date, then close_case_date
    (nulls lowest), then the smallest of ``INSPECTION_TIES``, one after the other.
    ``columns`` names those to return besides the id (default: all).
    ``versions`` counts the input rows of the id, exact copies included."""
    return pick_one_per_key(inspection.where(F.col("activity_nr").isNotNull()), ["activity_nr"], inspection_version_order(), columns,
                            count_as="versions")


def winning_violations(violation: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per (activity_nr, citation_id), keys non-null, withdrawn ones included: the greatest by
    ``VIOLATION_ORDER``."""
    keyed = violation.where(F.col("activity_nr").isNotNull() & F.col("citation_id").isNotNull())
    return pick_one_per_key(keyed, ["activity_nr", "citation_id"], {c: F.col(c) for c in VIOLATION_ORDER}, columns, use_max=True)


def latest_violation_versions(violation: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The winning version of each violation, without those withdrawn in it (delete_flag 'X').
    ``columns`` names those to return besides the keys (default: all)."""
    winners = winning_violations(violation, None if columns is None else [*columns, "delete_flag"])
    left = winners.where(F.coalesce(F.col("delete_flag"), F.lit("")) != "X")
    return left if columns is None or "delete_flag" in columns else left.drop("delete_flag")


def violations_with_null_keys(violation: DataFrame) -> DataFrame:
    """Violation rows set aside by the keyed table because a key part is missing."""
    return violation.where(F.col("activity_nr").isNull() | F.col("citation_id").isNull())


def merge_violations(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Merge a batch into the keyed table stored below ``path`` and return the citations in force.

    ``keyed`` holds the winning version of every key, withdrawn ones too, so that an older version
    that arrives later does not bring a citation back. ``null_keys`` collects the distinct rows
    whose key is incomplete. Merging a batch again changes nothing.
    """
    keyed = batch.where(F.col("activity_nr").isNotNull() & F.col("citation_id").isNotNull())
    for name, rows, choose in (("keyed", keyed, winning_violations),
                               ("null_keys", violations_with_null_keys(batch), DataFrame.distinct)):
        stored = read_current(spark, f"{path}/{name}")
        write_version(choose(rows if stored is None else stored.unionByName(rows)), f"{path}/{name}")
    return read_current(spark, f"{path}/keyed").where(F.coalesce(F.col("delete_flag"), F.lit("")) != "X")


def latest_penalty_per_citation(events: DataFrame) -> DataFrame:
    """Per citation: distinct events, first and last penalty, last event type and date.

    First is the smallest hist_date, last the greatest; ties by greater load_dt, then greater
    hist_penalty (nulls lowest).
    """
    distinct = (
        events.where(F.col("activity_nr").isNotNull() & F.col("citation_id").isNotNull())
        .dropDuplicates()
    )
    first_key = F.struct(
        F.col("hist_date"),
        _desc_nulls_lowest(F.col("load_dt"), "timestamp").alias("l"),
        _desc_nulls_lowest(F.col("hist_penalty"), "double").alias("p"),
        F.col("hist_penalty").alias("v"),
    )
    last_key = F.struct(F.col("hist_date"), F.col("load_dt"), F.col("hist_penalty").alias("p"),
                        F.col("pen_type").alias("t"))
    return distinct.groupBy("activity_nr", "citation_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min(first_key)["v"].alias("first_penalty"),
        F.max(last_key).alias("_last"),
    ).select(
        "activity_nr", "citation_id", "events", "first_penalty",
        F.col("_last")["p"].alias("last_penalty"),
        F.col("_last")["t"].alias("last_type"),
        F.col("_last")["hist_date"].alias("last_date"),
    )
