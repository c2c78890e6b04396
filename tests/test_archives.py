"""Consolidation from landed archives, and repeated bookmark runs as data arrives."""

import datetime as dt
import zipfile

from regwatch.operators.versions import merge_violations
from regwatch.plans.reports import replay_bookmark_runs
from regwatch.sources.state import read_current

D = dt.date


def test_bookmark_runs_leave_out_late_ids_and_repeat_without_change(spark, tmp_path):
    def day(n):
        return dt.datetime(2020, 1, n, 12)

    site = ("Yard", "1 Main St", "Salem", "OR", "97301", D(2019, 5, 1))
    inspection = spark.createDataFrame(
        [(5, *site, day(1)), (8, *site, day(1)), (8, *site, day(2)), (7, *site, day(3)), (9, *site, day(3))],
        "activity_nr bigint, estab_name string, site_address string, site_city string, site_state string, site_zip string, "
        "open_date date, load_dt timestamp")
    violation = spark.createDataFrame([(8, "01001", day(1)), (9, "01001", day(3)), (9, None, day(3)), (8, "01002", day(3))],
                                      "activity_nr bigint, citation_id string, load_dt timestamp")
    gazetteer = spark.createDataFrame([(1, "1 Main St,Salem,OR,97301", 44.9, -123.0, "POINT (-123 44.9)", "High")],
                                      "gaz_id bigint, address string, latitude double, longitude double, geometry string, confidence string")
    days = [D(2020, 1, 1), D(2020, 1, 2), D(2020, 1, 3), D(2020, 1, 3)]
    runs = replay_bookmark_runs(spark, inspection, violation, gazetteer, days, str(tmp_path))
    assert sorted((r.activity_nr, r.run_date, r.bookmark, r.violations, r.latitude) for r in runs.collect()) == [
        (5, D(2020, 1, 1), None, 0, 44.9), (8, D(2020, 1, 1), None, 1, 44.9), (9, D(2020, 1, 3), 8, 1, 44.9)]
    assert sorted(r.activity_nr for r in spark.read.parquet(f"{tmp_path}/addresses").collect()) == [5, 8, 9]


def test_keyed_violations_merge_batches_in_any_order(spark, tmp_path):
    schema = "activity_nr bigint, citation_id string, standard string, current_penalty double, load_dt timestamp, delete_flag string"
    old, new = dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1)
    first = spark.createDataFrame([(1, "01", "A", 5.0, new, "X"), (2, "01", "B", 5.0, old, None), (None, "01", "C", 1.0, old, None)], schema)
    second = spark.createDataFrame([(1, "01", "A", 5.0, old, None), (2, "01", "B", 3.0, new, None)], schema)
    for batch in (first, second, second, first):
        keyed = merge_violations(spark, batch, str(tmp_path))
    assert [(r.activity_nr, r.current_penalty) for r in keyed.collect()] == [(2, 3.0)]
    assert [r.standard for r in read_current(spark, f"{tmp_path}/null_keys").collect()] == ["C"]
