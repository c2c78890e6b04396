"""The nightly run: consolidate snapshots, refresh rule tables when pages changed, write both
state reports and advance the bookmark.

Order matters for restarts: the bookmark is the last thing written, so a crash anywhere
before it replays the whole run; every write before it is a new committed version of a table
or a keyed append, so the replay produces the same outputs and deletes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regwatch.operators.rules import RULE_COLUMNS, combine_rules, federal_rules_ordered, state_rules_ordered
from regwatch.plans.consolidate import run_consolidation
from regwatch.plans.reports import run_inspection_report, run_violation_report
from regwatch.sources.csv_io import write_rules
from regwatch.sources.state import current_version_path, read_current, read_table_or_none, write_version
from regwatch.sources.tables import RECORD_DATASETS, Tables


def pages_fingerprint(pages: DataFrame) -> DataFrame:
    """One row: an order-independent fingerprint of the stored pages and their count."""
    h = F.xxhash64("url", "fetched_at", "html")
    return pages.agg(F.sum(h.cast("decimal(38,0)")).cast("string").alias("fingerprint"),
                     F.count(F.lit(1)).alias("pages"))


def refresh_rule_tables(spark: SparkSession, pages: DataFrame, out_dir: str) -> bool:
    """Rebuild ``standards``, ``state_standards`` (eight columns, fixed order, CSV and Parquet),
    the rejected-page report and the rule lookup when the pages changed since the last build.
    Each is written as a new committed version; the fingerprint log is appended last."""
    base = out_dir.rstrip("/")
    current = pages_fingerprint(pages).first()
    stored = read_table_or_none(spark, f"{base}/rules_fingerprint")
    if stored is not None:
        last = stored.orderBy(F.desc("built_at")).first()
        if last is not None and last["fingerprint"] == current["fingerprint"]:
            return False
    federal, rejects = federal_rules_ordered(pages)
    federal = spark.read.parquet(write_version(federal, f"{base}/standards"))
    state = spark.read.parquet(write_version(state_rules_ordered(pages), f"{base}/state_standards"))
    write_version(federal.orderBy("url", "pos"), f"{base}/standards_csv",
                  lambda d, p: write_rules(d, p, RULE_COLUMNS))
    write_version(state.orderBy("url", "pos"), f"{base}/state_standards_csv",
                  lambda d, p: write_rules(d, p, RULE_COLUMNS))
    write_version(rejects, f"{base}/rejected_rule_pages")
    write_version(combine_rules(state, federal), f"{base}/rule_lookup")
    spark.createDataFrame(
        [(current["fingerprint"], current["pages"], dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
        "fingerprint string, pages long, built_at timestamp",
    ).write.mode("append").parquet(f"{base}/rules_fingerprint")
    return True


def run_nightly(spark: SparkSession, data_dir: str, out_dir: str, run_date, state: str = "OR",
                opened_after="2019-01-01") -> DataFrame:
    """Run every step and return a summary: (step, output, rows)."""
    t = Tables(spark, data_dir)
    base = out_dir.rstrip("/")
    consolidated = run_consolidation(spark, t.landed_files, {n: t.get(n) for n in RECORD_DATASETS}, run_date,
                                     f"{base}/consolidated")
    tables = {n: spark.read.parquet(p) for n, p in consolidated["written"].items()}
    rebuilt = refresh_rule_tables(spark, t.rule_pages, base)
    lookup = read_current(spark, f"{base}/rule_lookup")
    summary, nothing_new = [], []
    if {"inspection", "violation", "violation_gen_duty_std"} <= tables.keys():
        path = run_violation_report(tables["inspection"], tables["violation"], tables["violation_gen_duty_std"],
                                    lookup, f"{base}/latest_violations", state, opened_after)
        summary.append(("violation_report", path))
        result = run_inspection_report(spark, tables["inspection"], tables["violation"], t.gazetteer,
                                       base, state, opened_after)
        if result["processed"]:
            summary.append(("inspection_report", result["latest_inspections"]))
            summary.append(("location_history", result["addresses"]))
        else:  # the last run's tables stay as they are
            nothing_new.append(("inspection_report", "", 0))
    for name, path in consolidated["written"].items():
        summary.append((f"consolidated:{name}", path))
    summary.append(("rule_lookup" if rebuilt else "rule_lookup (unchanged)", current_version_path(spark, f"{base}/rule_lookup")))
    counts = [
        spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(step).alias("step"),
                                                                         F.lit(p).alias("output"), "rows")
        for step, p in summary
    ]
    skipped = nothing_new + [(f"skipped:{n}", "", 0) for n in consolidated["skipped"]]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    if skipped:
        out = out.unionByName(spark.createDataFrame(skipped, "step string, output string, rows long"))
    return out
