"""State reports and the bookmark run on small hand-made records."""

import datetime as dt
import tempfile

import pytest

from regwatch.operators.bookmark import after_bookmark, high_water_mark
from regwatch.operators.rules import combine_rules
from regwatch.plans.reports import run_inspection_report, state_inspection_report, state_violation_report

D = dt.date
T = dt.datetime(2021, 1, 1)
INSPECTION_SCHEMA = ("activity_nr bigint, open_date date, site_address string, site_city string, site_state string, "
                     "site_zip string, estab_name string, load_dt timestamp")


@pytest.fixture(scope="module")
def records(spark):
    # made-up inspections, citations, narrative lines, rules and gazetteer rows for the test
    inspection = spark.createDataFrame([
        (1, D(2019, 1, 1), "1 Elm St", "Salem", "OR", "97301", "A", T),
        (2, D(2019, 1, 2), "2 Oak St", "Salem", "OR", "97301", "B", T),
        (2, D(2019, 1, 2), "2 Oak St", "Salem", "OR", "97301", "B", T),
        (3, D(2019, 3, 5), None, "Bend", "OR", "97701.0", "C", T),
        (4, D(2019, 3, 5), "4 Ash St", "Boston", "MA", "02134", "D", T),
        (5, D(2019, 4, 1), "5 Fir St", "Salem", " OR", "97301", "E", T),
    ], INSPECTION_SCHEMA)
    violation = spark.createDataFrame([
        (1, "01001", "19100132 A", "S"),
        (2, "01001", "19100147 C04 I", "S"),
        (2, "01002", "OAR 437-001-0765(1)(a)", "O"),
        (2, None, "5A0001", "O"),
        (4, "01001", "19040039", "S"),
    ], "activity_nr bigint, citation_id string, standard string, viol_type string")
    lines = spark.createDataFrame([
        (2, "01001", 10, "missing."), (2, "01001", 1, "Guard "), (2, "01001", 2, "was "),
    ], "activity_nr bigint, citation_id string, line_nr bigint, line_text string")
    cols = "url string, pos long, part_title string, standard_paragraph string, standard_number string, " \
           "subpart string, paragraph_text string, subpart_title string, part_number string, standard_title string"
    federal = spark.createDataFrame([("f", 0, "General", "1910.147(c)(4)(i)", "1910.147", "J", "Write procedures.",
                                      "Controls", "1910", "Energy")], cols)
    state = spark.createDataFrame([("s", 0, "Division 1", "437-001-0765", "437-001-0765", None, "Safety committees",
                                    None, None, "General rules")], cols)
    gazetteer = spark.createDataFrame([
        (10, "bend, or,97701", 44.05, -121.31, "POINT (-121.31 44.05)", "High"),
        (11, "2 OAK ST,SALEM,OR,97301", 44.94, -123.03, "POINT (-123.03 44.94)", "Low"),
    ], "gaz_id bigint, address string, latitude double, longitude double, geometry string, confidence string")
    return inspection, violation, lines, combine_rules(state, federal), gazetteer


def test_violation_report(records):
    inspection, violation, lines, lookup, _ = records
    rows = state_violation_report(inspection, violation, lines, lookup, "OR", "2019-01-01").collect()
    assert len(rows) == 3 and {r.activity_nr for r in rows} == {2}
    by_code = {r.standard: r for r in rows}
    assert by_code["19100147 C04 I"].line_text == "Guard was missing."
    assert by_code["19100147 C04 I"].standard_title == "Energy"
    assert by_code["OAR 437-001-0765(1)(a)"].paragraph_text == "Safety committees"
    assert by_code["5A0001"].standard_title is None and by_code["5A0001"].line_text is None


def test_inspection_report(records):
    inspection, violation, _, _, gazetteer = records
    rows = state_inspection_report(inspection, violation, gazetteer, "OR", "2019-01-01").collect()
    counts = sorted((r.activity_nr, r.violations) for r in rows)
    assert counts == [(2, 2), (2, 2), (3, 0)]
    three = [r for r in rows if r.activity_nr == 3][0]
    assert three.address == "Bend,OR,97701" and three.latitude == 44.05
    two = [r for r in rows if r.activity_nr == 2][0]
    assert two.latitude == 44.94


def test_bookmark_selection(records):
    inspection = records[0]
    scoped = inspection.where("site_state = 'OR' AND open_date > DATE'2019-01-01'")
    assert sorted(r.activity_nr for r in after_bookmark(scoped, 2).collect()) == [3]
    assert high_water_mark(after_bookmark(scoped, 2), 2).first().top == 3
    empty = high_water_mark(after_bookmark(scoped, 3), 3).first()
    assert (empty.top, empty.processed) == (3, 0)
    assert len(after_bookmark(scoped, 0).collect()) == 3
    assert high_water_mark(after_bookmark(scoped, None).where("false"), None).first().top is None


def test_bookmark_run_is_restartable(spark, records):
    inspection, violation, _, _, gazetteer = records
    out = tempfile.mkdtemp(prefix="report-")
    first = run_inspection_report(spark, inspection, violation, gazetteer, out)
    assert (first["bookmark_before"], first["bookmark_after"]) == (None, 3)
    history = spark.read.parquet(first["addresses"])
    assert sorted(r.activity_nr for r in history.collect()) == [2, 3]
    second = run_inspection_report(spark, inspection, violation, gazetteer, out)
    assert (second["bookmark_after"], second["processed"]) == (3, 0)
    assert spark.read.parquet(first["addresses"]).count() == 2
    # a crash after the history append but before the bookmark: replay appends nothing twice
    from regwatch.operators.geocode import append_new_locations
    append_new_locations(spark, history, first["addresses"])
    assert spark.read.parquet(first["addresses"]).count() == 2
