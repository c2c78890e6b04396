"""The nightly run: a first run, one with nothing new, and one with nothing in scope."""

from regwatch.plans.nightly import run_nightly


def rows_of(summary):
    return {r.step: r.rows for r in summary.collect()}


def test_runs_without_new_inspections_report_none(spark, sf0001, tmp_path):
    date = "2022-01-20"
    first = rows_of(run_nightly(spark, sf0001, str(tmp_path / "a"), run_date=date))
    assert first["inspection_report"] > 0
    assert rows_of(run_nightly(spark, sf0001, str(tmp_path / "a"), run_date=date))["inspection_report"] == 0
    assert rows_of(run_nightly(spark, sf0001, str(tmp_path / "b"), run_date=date, state="ZZ"))["inspection_report"] == 0
