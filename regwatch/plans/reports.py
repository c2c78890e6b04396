"""The two state reports and the bookmark (incremental) run of the inspection report.

``state_violation_report``: in-scope violations with narrative, citation key and rule text.
``state_inspection_report``: in-scope inspections with violation counts and locations.
``run_inspection_report``: the batch job that writes the report (as a new committed version
of the table), the location history and the bookmark, in that order, so a crash before the
bookmark replays the same batch and the keyed append leaves the history unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regwatch.functions.dates import before_utc_day_end
from regwatch.operators.bookmark import after_bookmark, high_water_mark
from regwatch.operators.geocode import append_new_locations, geocode_inspections
from regwatch.operators.narratives import attach_narratives
from regwatch.operators.rules import RULE_COLUMNS, describe_violations
from regwatch.operators.scope import (
    DEFAULT_OPENED_AFTER, DEFAULT_STATE, attach_violation_counts, in_scope_ids, restrict_to_ids,
    scope_state_inspections,
)
from regwatch.session import scratch_path
from regwatch.sources.state import read_bookmark, write_bookmark, write_version

VIOLATION_REPORT_COLUMNS = ["activity_nr", "citation_id", "standard", "viol_type", "line_text", *RULE_COLUMNS]
INSPECTION_REPORT_COLUMNS = [
    "activity_nr", "estab_name", "site_address", "site_city", "site_state", "site_zip", "open_date",
    "violations", "address", "latitude", "longitude", "geometry",
]


def state_violation_report(inspection: DataFrame, violation: DataFrame, gen_duty: DataFrame, lookup: DataFrame,
                           state: str = DEFAULT_STATE, opened_after=DEFAULT_OPENED_AFTER) -> DataFrame:
    """One row per in-scope violation row: narrative, normalised key and the matching rule.

    Violations and narrative lines are both restricted to in-scope inspections by a semi join
    (a repeated inspection never multiplies violations) before lines are put together and the
    rule lookup is joined by exact key.
    """
    ids = in_scope_ids(inspection, state, opened_after)
    scoped = restrict_to_ids(violation.select("activity_nr", "citation_id", "standard", "viol_type"), ids)
    with_text = attach_narratives(scoped, restrict_to_ids(gen_duty, ids))
    return describe_violations(with_text, lookup).select(*VIOLATION_REPORT_COLUMNS)


def state_inspection_report(inspection: DataFrame, violation: DataFrame, gazetteer: DataFrame,
                            state: str = DEFAULT_STATE, opened_after=DEFAULT_OPENED_AFTER,
                            bookmark: int | None = None) -> DataFrame:
    """In-scope inspection rows (above the bookmark, if any) with counts and locations."""
    scoped = after_bookmark(scope_state_inspections(inspection, state, opened_after), bookmark)
    counted = attach_violation_counts(
        scoped.select("activity_nr", "estab_name", "site_address", "site_city", "site_state", "site_zip", "open_date"),
        violation,
    )
    # geocode only the inspections of this report: the gazetteer join sees their ids alone
    located = geocode_inspections(inspection.join(scoped.select("activity_nr"), "activity_nr", "left_semi"), gazetteer)
    # an address that found no point is no location: all four columns stay null
    points = located.where(F.col("latitude").isNotNull()).select("activity_nr", "address", "latitude", "longitude", "geometry")
    return counted.join(points, "activity_nr", "left").select(*INSPECTION_REPORT_COLUMNS)


def run_inspection_report(spark: SparkSession, inspection: DataFrame, violation: DataFrame, gazetteer: DataFrame,
                          out_dir: str, state: str = DEFAULT_STATE, opened_after=DEFAULT_OPENED_AFTER,
                          use_bookmark: bool = True) -> dict:
    """Write ``latest_inspections``, append to ``addresses`` and advance ``bookmark``.

    With ``use_bookmark`` and a stored bookmark only inspections above it are processed (late
    lower ids are not retried). An empty batch writes nothing and keeps the bookmark.
    Returns the paths and the bookmark before and after.
    """
    paths = {n: f"{out_dir.rstrip('/')}/{n}" for n in ("latest_inspections", "addresses", "bookmark")}
    before = read_bookmark(spark, paths["bookmark"]) if use_bookmark else None
    report = state_inspection_report(inspection, violation, gazetteer, state, opened_after, before)
    staging = f"{scratch_path(spark, 'inspection-report')}/rows"
    report.write.mode("errorifexists").parquet(staging)
    written = spark.read.parquet(staging)
    top_row = high_water_mark(written, before).first()
    if top_row["processed"] == 0:
        return {**paths, "bookmark_before": before, "bookmark_after": before, "processed": 0}
    # the new report replaces the old one as a newer committed version of the table
    paths["latest_inspections"] = write_version(written, paths["latest_inspections"])
    locations = written.where(F.col("latitude").isNotNull()).select(
        "activity_nr", "address", "latitude", "longitude", "geometry"
    )
    append_new_locations(spark, locations, paths["addresses"])
    write_bookmark(spark, paths["bookmark"], top_row["top"])
    return {**paths, "bookmark_before": before, "bookmark_after": top_row["top"], "processed": top_row["processed"]}


def replay_bookmark_runs(spark: SparkSession, inspection: DataFrame, violation: DataFrame, gazetteer: DataFrame,
                         run_dates: list, out_dir: str, state: str = DEFAULT_STATE,
                         opened_after=DEFAULT_OPENED_AFTER) -> DataFrame:
    """Run the inspection report once for each date, on the rows loaded by the end of that day.

    Returns one row per inspection processed, with its run and the bookmark before it. An
    inspection that first arrives below the bookmark is never processed.
    """
    rows = spark.createDataFrame([], "activity_nr long, run_date date, bookmark long, violations long, latitude double, longitude double")
    for day in run_dates:
        run_date = F.lit(day).cast("date")
        seen = before_utc_day_end("load_dt", run_date)
        result = run_inspection_report(spark, inspection.where(seen), violation.where(seen), gazetteer, out_dir, state, opened_after)
        if result["processed"]:
            report = spark.read.parquet(result["latest_inspections"]).dropDuplicates(["activity_nr"])
            rows = rows.unionByName(report.select("activity_nr", run_date.alias("run_date"), F.lit(result["bookmark_before"]).cast("long").alias("bookmark"),
                                                  "violations", "latitude", "longitude"))
    return rows


def run_violation_report(inspection: DataFrame, violation: DataFrame, gen_duty: DataFrame, lookup: DataFrame,
                         out_path: str, state: str = DEFAULT_STATE, opened_after=DEFAULT_OPENED_AFTER) -> str:
    """Rebuild the violation report in full as the newest version of the table at ``out_path``;
    returns the version's folder."""
    return write_version(state_violation_report(inspection, violation, gen_duty, lookup, state, opened_after), out_path)
