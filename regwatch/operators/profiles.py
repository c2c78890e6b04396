"""Inspection profiles: monthly volumes, case durations, open cases, top rules, repeat offenders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regwatch.functions.addresses import clean_state, establishment_name_key
from regwatch.functions.dates import before_utc_day_end
from regwatch.operators.rules import with_rule_key
from regwatch.operators.versions import latest_inspection_versions


def inspections_by_state_month(inspections: DataFrame) -> DataFrame:
    """Per cleaned state and month of opening: inspections, health inspections, mean staff."""
    rows = inspections.select(
        clean_state("site_state").alias("state"), F.trunc("open_date", "month").alias("month"),
        "safety_hlth", "nr_in_estab",
    ).where(F.col("state").isNotNull() & F.col("month").isNotNull())
    return rows.groupBy("state", "month").agg(
        F.count(F.lit(1)).alias("inspections"),
        F.count(F.when(F.col("safety_hlth") == "H", 1)).alias("health"),
        F.avg("nr_in_estab").alias("avg_employees"),
    )


def inspection_case_durations(inspections: DataFrame) -> DataFrame:
    """Per inspection type and year of opening: inspections, closed, mean and max days open."""
    days = F.datediff("close_case_date", "open_date")
    return inspections.where(F.col("open_date").isNotNull()).groupBy(
        "insp_type", F.year("open_date").alias("year")
    ).agg(
        F.count(F.lit(1)).alias("inspections"),
        F.count("close_case_date").alias("closed"),
        F.avg(days).alias("avg_days"),
        F.max(days).alias("max_days"),
    )


def open_cases_as_of(inspection: DataFrame, as_of) -> DataFrame:
    """Inspections open on ``as_of`` according to the rows loaded by the end of that day (UTC)."""
    if isinstance(as_of, (dt.date, dt.datetime)):
        as_of = as_of.isoformat()[:10]
    day = F.to_date(F.lit(as_of))
    known = inspection.where(before_utc_day_end("load_dt", day))
    chosen = latest_inspection_versions(known, ["site_state", "open_date", "close_case_date"])
    open_ = chosen.where((F.col("open_date") <= day) & (F.col("close_case_date").isNull() | (F.col("close_case_date") > day)))
    return open_.select("activity_nr", "open_date", "site_state", F.datediff(day, "open_date").alias("days_open"))


def top_cited_standards_by_state_year(inspections: DataFrame, violation: DataFrame, k: int = 10) -> DataFrame:
    """Per cleaned state and year of opening, the k most cited rule paragraphs (dense ranks,
    ties by paragraph). Violations are counted per (inspection, paragraph) before the join."""
    per_insp = with_rule_key(violation.select("activity_nr", "standard").where(F.col("standard").isNotNull())).groupBy("activity_nr", "standard_paragraph").agg(F.count(F.lit(1)).alias("n"))
    insp = inspections.select(
        "activity_nr", clean_state("site_state").alias("state"), F.year("open_date").alias("year")
    ).where(F.col("state").isNotNull() & F.col("year").isNotNull())
    counts = per_insp.join(insp, "activity_nr").groupBy("state", "year", "standard_paragraph").agg(
        F.sum("n").alias("violations")
    )
    w = Window.partitionBy("state", "year").orderBy(F.desc("violations"), F.asc("standard_paragraph"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "state", "year", F.col("rank").cast("int").alias("rank"), "standard_paragraph", "violations"
    )


def establishment_key(inspections: DataFrame) -> DataFrame:
    """Adds ``estab_key`` (normalised name) and ``state``; rows without either are dropped."""
    return inspections.withColumn("estab_key", establishment_name_key("estab_name")).withColumn(
        "state", clean_state("site_state")
    ).where(F.col("estab_key").isNotNull() & F.col("state").isNotNull())


def repeat_offender_establishments(inspection: DataFrame, violation: DataFrame) -> DataFrame:
    """Establishments cited for the same rule paragraph in two or more inspections."""
    insp = establishment_key(latest_inspection_versions(inspection, ["estab_name", "site_state", "open_date"])).select("activity_nr", "estab_key", "state", "open_date")
    cited = with_rule_key(violation.select("activity_nr", "standard").where(F.col("standard").isNotNull())).select("activity_nr", "standard_paragraph").distinct()
    joined = cited.join(insp, "activity_nr")
    return joined.groupBy("estab_key", "state", "standard_paragraph").agg(
        F.count_distinct("activity_nr").alias("inspections"),
        F.min("open_date").alias("first_open"),
        F.max("open_date").alias("last_open"),
    ).where(F.col("inspections") >= 2)


def employer_profiles(inspections: DataFrame, violations: DataFrame, injury: DataFrame) -> DataFrame:
    """One row per employer, that is, normalised name and state: inspections, citations by severity,
    current penalties, injured and killed people, and the rule cited most (ties by the smallest key).

    ``inspections`` and ``violations`` hold the versions in force. Violations are summed per employer and rule
    before anything is joined to them, so that injuries and citations do not multiply each other.
    """
    employers = establishment_key(inspections).select("activity_nr", "estab_key", "state", "open_date")
    hurt = injury.where("rel_insp_nr is not null").groupBy(F.col("rel_insp_nr").alias("activity_nr")).agg(
        F.count(F.lit(1)).alias("injured"), F.count_if(F.col("degree_of_inj") == 1).alias("fatal"))
    cases = employers.join(hurt, "activity_nr", "left").groupBy("estab_key", "state").agg(
        F.count(F.lit(1)).alias("inspections"), F.min("open_date").alias("first_open"), F.max("open_date").alias("last_open"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("injured", "fatal")])

    sums = ["citations", "serious", "willful", "repeat", "current_total"]
    per_code = violations.groupBy("activity_nr", "standard").agg(F.count(F.lit(1)).alias("citations"), *[
        F.count_if(F.col("viol_type") == kind).alias(c) for c, kind in (("serious", "S"), ("willful", "W"), ("repeat", "R"))], F.sum(
        "current_penalty").alias("current_total"))
    per_rule = with_rule_key(per_code).join(employers, "activity_nr").groupBy("estab_key", "state", "standard_paragraph").agg(
        *[F.sum(c).alias(c) for c in sums])
    most = F.min(F.when(F.col("standard_paragraph").isNotNull(), F.struct((-F.col("citations")).alias("n"), "standard_paragraph")))
    cited = per_rule.groupBy("estab_key", "state").agg(*[F.sum(c).alias(c) for c in sums], most["standard_paragraph"].alias("top_rule"))
    return cases.join(cited, ["estab_key", "state"], "left").select(
        "estab_key", "state", "inspections", "first_open", "last_open", *[F.coalesce(c, F.lit(0)).alias(c) for c in sums],
        "injured", "fatal", "top_rule")


def violations_by_industry_sector(inspections: DataFrame, violations: DataFrame) -> DataFrame:
    """Per two-digit industry sector (first two characters of the trimmed NAICS code) and year
    of opening: inspections, violations, serious violations and current penalty total.

    Violations are reduced to one row per inspection before the join.
    """
    per_insp = violations.groupBy("activity_nr").agg(
        F.count(F.lit(1)).alias("v"), F.count(F.when(F.col("viol_type") == "S", 1)).alias("s"),
        F.sum("current_penalty").alias("p"),
    )
    insp = inspections.select(
        "activity_nr", F.substring(F.trim("naics_code"), 1, 2).alias("sector"), F.year("open_date").alias("year")
    ).where(F.col("sector").rlike("^[0-9]{2}$") & F.col("year").isNotNull())
    joined = insp.join(per_insp, "activity_nr", "left")
    return joined.groupBy("sector", "year").agg(
        F.count(F.lit(1)).alias("inspections"),
        F.coalesce(F.sum("v"), F.lit(0)).cast("long").alias("violations"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("serious"),
        F.coalesce(F.sum("p"), F.lit(0.0)).alias("current_penalty"),
    )
