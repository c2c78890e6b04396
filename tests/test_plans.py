"""Physical plans: filters reach the scan, columns are pruned, no Python runs per row."""

import re

from regwatch import jobs
from regwatch.operators.rules import combined_rule_lookup
from regwatch.operators.versions import INSPECTION_TIES
from regwatch.plans import reports
from regwatch.sources.tables import Tables


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def _report(spark, name, data_dir):
    """A job's result; of the two state reports, which the jobs store, the query that makes them."""
    t = Tables(spark, data_dir)
    if name == "state_violation_report":
        return reports.state_violation_report(t.inspection, t.violation, t.violation_gen_duty_std, combined_rule_lookup(t.rule_pages))
    if name == "state_inspection_report":
        return reports.state_inspection_report(t.inspection, t.violation, t.gazetteer)
    return getattr(jobs, name)(spark, data_dir)


def test_scope_filters_are_pushed_to_the_scan(spark, sf001):
    plan = _plan(jobs.scope_state_inspections(spark, sf001))
    assert "PushedFilters: [IsNotNull(site_state), IsNotNull(open_date), EqualTo(site_state,OR)" in plan
    assert "GreaterThan(open_date,2019-01-01)" in plan


def test_violation_report_reads_only_needed_columns(spark, sf001):
    plan = _plan(_report(spark, "state_violation_report", sf001))
    assert "ReadSchema: struct<activity_nr:bigint,citation_id:string,standard:string,viol_type:string>" in plan
    assert "delete_flag" not in plan


def test_no_python_evaluation_in_batch_jobs(spark, sf001):
    for name in ["state_violation_report", "state_inspection_report", "describe_violations",
                 "latest_inspection_versions", "top_cited_standards_by_state_year", "page_plain_text"]:
        plan = _plan(_report(spark, name, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_reports_read_violations_once(spark, sf001):
    for name in ["state_violation_report", "describe_violations", "attach_narratives"]:
        plan = _plan(_report(spark, name, sf001))
        assert len(re.findall(r"FileScan parquet [^\n]*/violation\.parquet", plan)) == 1, name


def test_choosing_versions_reads_only_columns_that_can_decide(spark, sf001):
    def read(df):
        return set(re.findall(r"(\w+):", re.search(r"ReadSchema: struct<([^>]*)>", _plan(df))[1]))

    dates = {"activity_nr", "load_dt", "case_mod_date", "close_case_date"}
    assert read(jobs.latest_inspection_versions(spark, sf001)) == dates
    # the opening date comes late in the order, so all columns before it can decide
    assert read(jobs.inspections_by_state_month(spark, sf001)) == dates | set(INSPECTION_TIES) - {"source_shard"}
