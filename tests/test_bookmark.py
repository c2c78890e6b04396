"""Late ids and the distributed prefix maximum, against brute force."""

import datetime as dt
import random

from regwatch.operators.bookmark import late_inspection_ids, strict_prefix_max

T = dt.datetime(2021, 1, 1)


def _rows(seed, n=300):
    rnd = random.Random(seed)
    return [(rnd.randint(1, 120), T + dt.timedelta(minutes=rnd.randint(0, 60 * 72))) for _ in range(n)]


def test_prefix_max_matches_brute_force(spark):
    rows = _rows(1)
    df = spark.createDataFrame(rows, "activity_nr bigint, load_dt timestamp")
    got = {r.load_dt: r.prefix_max for r in strict_prefix_max(df, "load_dt", "activity_nr").collect()}
    for t in {r[1] for r in rows}:
        earlier = [a for a, l in rows if l < t]
        assert got[t] == (max(earlier) if earlier else None)


def test_late_ids_match_brute_force(spark):
    rows = _rows(2)
    df = spark.createDataFrame(rows, "activity_nr bigint, load_dt timestamp")
    got = {r.activity_nr: (r.first_load, r.ahead_top) for r in late_inspection_ids(df).collect()}
    late = {a for a, l in rows if any(b > a and m < l for b, m in rows)}
    expected = {}
    for a in late:
        first = min(l for b, l in rows if b == a)
        ahead = [b for b, l in rows if l < first]
        expected[a] = (first, max(ahead) if ahead else None)
    assert got == expected
