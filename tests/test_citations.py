"""Citation-code normalisation: golden cases in both modes, shapes and properties."""

import pytest
from regwatch.functions.citations import citation_kind, citation_shape, normalize_citation, state_key

# (input, default key, legacy key)
GOLDEN = [
    ("19100147 C07 I A 1", "1910.147(c)(7)(i)(A)(1)", "1910.147(c)(7)(i)(A)(1)"),
    ("19100147 C04 II B", "1910.147(c)(4)(ii)(B)", "1910.147(c)(4)(ii)(B)"),
    ("19100147 C04 I", "1910.147(c)(4)(i)", "1910.147(c)(4)(i)"),
    ("19260501 B13", "1926.501(b)(13)", "1926.501(b)(13)"),
    ("19100132 A", "1910.132(a)", "1910.132(a)"),
    ("19040039", "1904.39", "1904.39"),
    ("19100212 A03  II", "1910.212(a)(3)(ii)", "1910.212(a)(3)(ii)"),
    ("19100134 AA01", "1910.134(a)(A01)", "1910.134(a)(A01)"),
    ("19260501 B10", "1926.501(b)(10)", "1926.501(b)(1)"),
    ("19101200 E01", "1910.1200(e)(1)", "1910.12(e)(1)"),
    ("19260020 B02", "1926.20(b)(2)", "1926.2(b)(2)"),
    ("19100023 A00", "1910.23(a)(0)", "1910.23(a)()"),
    ("19100134 c01", "19100134c01", "19100134c01"),
    ("19100134 ", "19100134", "19100134"),
    ("OAR 437-001-0765(1)(a)", "437-001-0765", "437-001-0765"),
    ("OAR 437-001-0760", "437-001-0760", "437-001-0760"),
    ("OAR 437-002-0005 (2)", "437-002-0005", "437-002-0005 "),
    ("OAR 19100132 A", "1910.132(a)", "1910.132(a)"),
    ("5A0001", "5A0001", "5A0001"),
    (None, None, None),
]


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(GOLDEN, "s string, d string, l string")


def test_default_and_legacy_keys(golden):
    rows = golden.select("s", "d", "l", normalize_citation("s").alias("nd"),
                         normalize_citation("s", legacy=True).alias("nl")).collect()
    for r in rows:
        assert r.nd == r.d, r.s
        assert r.nl == r.l, r.s


def test_shapes_and_kinds(golden):
    got = {r.s: (r.shape, r.kind) for r in golden.select("s", citation_shape("s").alias("shape"),
                                                         citation_kind("s").alias("kind")).collect()}
    assert got["19100147 C07 I A 1"] == ("federal_7", "federal")
    assert got["19040039"] == ("federal_2", "federal")
    assert got["19100132 A"] == ("federal_3", "federal")
    assert got["19100134 c01"] == ("fallback", "federal")
    assert got["OAR 19100132 A"] == ("state", "state")
    assert got["5A0001"] == ("other", "federal")
    assert got[None] == ("null", "null")


def test_state_key_only_for_prefixed_codes(spark):
    df = spark.createDataFrame([("OAR 437-001-0765(1)(a)",), ("oar 437-001-0765",), ("19100132 A",)], "s string")
    assert [r.k for r in df.select(state_key("s").alias("k")).collect()] == ["437-001-0765", None, None]


def test_dotted_keys_pass_through(spark):
    dotted = [("1910.147(c)(4)(ii)(B)",), ("437-001-0765",), ("1926.501(b)(13)",)]
    df = spark.createDataFrame(dotted, "s string")
    assert [r.k for r in df.select(normalize_citation("s").alias("k")).collect()] == [d[0] for d in dotted]


def test_no_python_in_plan(golden):
    plan = golden.select(normalize_citation("s"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
