"""Choosing versions: latest inspection, keyed violations, penalty history (brute force)."""

import datetime as dt
import random

from regwatch.operators.versions import latest_inspection_versions, latest_penalty_per_citation, latest_violation_versions

T = dt.datetime(2021, 1, 1)
D = dt.date(2020, 1, 1)


def test_latest_inspection_versions_order(spark):
    # made-up versions of two inspections for the test
    rows = [
        (1, T, D, None, "OR", "b", 1),
        (1, T, D, None, "OR", "a", 2),           # same load, smaller name wins
        (1, T - dt.timedelta(1), D, None, "OR", "0", 3),
        (2, T, D, D, "CA", "x", 4),
        (2, T, dt.date(2020, 2, 1), None, "CA", "y", 5),  # greater case_mod_date wins
        (2, T, dt.date(2020, 2, 1), None, "CA", "y", 5),  # exact copy
    ]
    df = spark.createDataFrame(rows, "activity_nr bigint, load_dt timestamp, case_mod_date date, close_case_date date, "
                                     "site_state string, estab_name string, tag int")
    df = df.withColumn("site_address", df.tag.cast("string")).withColumn("site_zip", df.tag.cast("string"))
    got = {r.activity_nr: (r.tag, r.versions) for r in latest_inspection_versions(df).collect()}
    assert got == {1: (2, 3), 2: (5, 3)}


def test_keyed_violations_drop_withdrawn_and_null_keys(spark):
    rows = [
        (1, "01001", None, "A", 10.0, T),
        (1, "01001", "X", "A", 10.0, T + dt.timedelta(1)),   # latest is withdrawn: key gone
        (1, "01002", None, "A", 5.0, T),
        (1, "01002", None, "B", 7.0, T),                     # greater penalty wins
        (None, "01003", None, "C", 1.0, T),
        (2, None, None, "C", 1.0, T),
    ]
    df = spark.createDataFrame(rows, "activity_nr bigint, citation_id string, delete_flag string, standard string, "
                                     "current_penalty double, load_dt timestamp")
    got = [(r.activity_nr, r.citation_id, r.standard) for r in latest_violation_versions(df).collect()]
    assert got == [(1, "01002", "B")]


def test_penalty_history_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for _ in range(400):
        rows.append((rnd.randint(1, 5), rnd.choice(["01001", "01002"]), rnd.choice(["A", "B", "C"]),
                     dt.date(2020, 1, rnd.randint(1, 5)), rnd.choice([None, 100.0, 200.0, 300.0]),
                     T + dt.timedelta(hours=rnd.randint(0, 3))))
    df = spark.createDataFrame(rows, "activity_nr bigint, citation_id string, pen_type string, hist_date date, "
                                     "hist_penalty double, load_dt timestamp")
    got = {(r.activity_nr, r.citation_id): (r.events, r.first_penalty, r.last_penalty, r.last_type, r.last_date)
           for r in latest_penalty_per_citation(df).collect()}
    expected = {}
    for key in {(r[0], r[1]) for r in rows}:
        group = list(set(r for r in rows if (r[0], r[1]) == key))
        neg = lambda v: float("inf") if v is None else -v
        first = min(group, key=lambda r: (r[3], -r[5].timestamp(), neg(r[4])))
        last = max(group, key=lambda r: (r[3], r[5], -1 if r[4] is None else r[4], r[2]))
        expected[key] = (len(group), first[4], last[4], last[2], last[3])
    assert got == expected
