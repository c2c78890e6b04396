"""Extraction from stored pages: links, headers, paragraphs, state division pages, text."""

import datetime as dt

import pytest

from regwatch.operators import pages as P
from regwatch.operators.rules import RULE_COLUMNS, build_federal_rules, build_state_rules, combine_rules
from regwatch.operators.rules import federal_rules_ordered, state_rules_ordered

# made-up stored pages for the test
INDEX = P.INDEX_URL
FEDERAL_HTML = """<html><head><script>var s='</p>';</script></head><body>
<ul class="bulleted-list-header node-header">
<li><strong>Part Number:</strong>1910</li><li><strong>Part Title:</strong>General &amp; more</li>
<li><strong>Subpart:</strong>1910 Subpart J</li><li><strong>Subpart Title:</strong>Controls</li>
<li><strong>Standard Number:</strong>1910.147</li><li><strong>Title:</strong>Energy</li></ul>
<div class="field--item"><div class="paragraph paragraph--type--regulations-standard-number paragraph--view-mode--default"><a href="/laws-regs/interlinking/standards/1910.147(a)">a</a></div><strong><em>Scope</em></strong></div>
<div class="field--item"><span id="1910.147(c)(4)(i)"></span><div class="standard-paragraph-body-p">Write   <b>procedures</b>.</div></div>
<div class="field--item">No id here.</div>
</body></html>"""
SHORT_HEADER_HTML = FEDERAL_HTML.replace("<li><strong>Title:</strong>Energy</li>", "")
STATE_HTML = """<html><body><h2>Division&nbsp;1</h2>
<div class="anchor rule-section"><h4 class="text-green">General rules<br/>PDF</h4><table>
<tr><td>437-001-0765</td><td><a href="x">Safety committees</a></td></tr>
<tr><td>1910.1</td><td>Wrong prefix</td></tr>
<tr><td>437-001-0001</td><td>Three</td><td>cells</td></tr>
<tr class="alt"><td>437-001-0002</td><td>Has attributes</td></tr>
</table></div></body></html>"""
BASE = "https://regs.example.org/rules/standardnumber"
T0 = dt.datetime(2021, 12, 1, 3, 0, 0)


@pytest.fixture(scope="module")
def site(spark):
    rows = [
        (INDEX, T0, f'<a href="/rules/standardnumber/1910">Part</a><a href="/news/1911">News</a>'),
        (f"{BASE}/1910", T0, '<a href="/rules/standardnumber/1910/1910.147">s</a>'
                             "<A HREF='/rules/standardnumber/1910/1910.134AppA'>app</A>"
                             '<a href="/rules/standardnumber/1910/1910.999">missing</a>'
                             '<a href="/rules/standardnumber/1910/1910.12">short</a>'),
        (f"{BASE}/1910/1910.147", T0, FEDERAL_HTML),
        (f"{BASE}/1910/1910.147", T0 - dt.timedelta(days=3), "<html>old copy</html>"),
        (f"{BASE}/1910/1910.12", T0, SHORT_HEADER_HTML),
        ("https://state-rules.example.org/rules/final/division-1.html", T0, STATE_HTML),
    ]
    return spark.createDataFrame(rows, "url string, fetched_at timestamp, html string")


def test_links_resolved_in_order(site):
    links = P.page_links(site).where(f"url = '{BASE}/1910'").orderBy("pos").collect()
    assert [r.href for r in links] == [
        f"{BASE}/1910/1910.147", f"{BASE}/1910/1910.134AppA", f"{BASE}/1910/1910.999", f"{BASE}/1910/1910.12"
    ]
    assert [r.pos for r in links] == [0, 1, 2, 3]


def test_resolution_rules(spark):
    from pyspark.sql import functions as F
    from regwatch.functions.urls import resolve_url

    df = spark.createDataFrame([("https://h.org/a/b/page.html", h) for h in ["x.html", "/y", "https://o.net/z", "../up"]],
                               "u string, h string")
    got = [r.r for r in df.select(resolve_url(F.col("u"), F.col("h")).alias("r")).collect()]
    assert got == ["https://h.org/a/b/x.html", "https://h.org/y", "https://o.net/z", "https://h.org/a/b/../up"]


def test_crawl_keeps_rule_pages_only(site):
    got = {r.rule_url: (r.part_url, r.found) for r in P.crawl_rule_links(site).collect()}
    assert got == {
        f"{BASE}/1910/1910.147": (f"{BASE}/1910", True),
        f"{BASE}/1910/1910.999": (f"{BASE}/1910", False),
        f"{BASE}/1910/1910.12": (f"{BASE}/1910", True),
    }


def test_headers_paragraphs_and_rejects(site):
    links = P.crawl_rule_links(site)
    heads = P.rule_page_headers(site, links).collect()
    assert len(heads) == 1 and heads[0].part_title == "General & more" and heads[0].standard_title == "Energy"
    rejects = {r.url: r.reason for r in P.rejected_rule_pages(site, links).collect()}
    assert rejects == {f"{BASE}/1910/1910.999": "missing", f"{BASE}/1910/1910.12": "short_header"}
    rules, _ = build_federal_rules(site)
    got = sorted((r.standard_paragraph, r.paragraph_text) for r in rules.collect())
    assert got == [("1910.147", "Energy"), ("1910.147(a)", "Scope"), ("1910.147(c)(4)(i)", "Write procedures.")]
    assert rules.columns == RULE_COLUMNS


def test_state_rules(site):
    rows = build_state_rules(site).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.standard_paragraph, r.paragraph_text, r.part_title, r.standard_title) == (
        "437-001-0765", "Safety committees", "Division 1", "General rules")
    assert r.part_number is None and r.subpart is None and r.subpart_title is None
    sections = P.state_rule_sections(site).collect()
    assert [(s.pos, s.standard_title, s.rows) for s in sections] == [(0, "General rules", 4)]


def test_combined_lookup_prefers_state_rows(spark, site):
    fed, _ = federal_rules_ordered(site)
    state = state_rules_ordered(site)
    clash = state.limit(1).selectExpr("url", "pos", *[c if c != "standard_paragraph" else "'1910.147(a)' AS standard_paragraph"
                                                    for c in RULE_COLUMNS])
    lookup = {r.standard_paragraph: r for r in combine_rules(state.unionByName(clash), fed).collect()}
    assert lookup["1910.147(a)"].paragraph_text == "Safety committees"
    assert lookup["1910.147"].paragraph_text == "Energy"


def test_plain_text_drops_scripts_and_decodes(site):
    text = {r.url: r.text for r in P.page_plain_text(site).collect()}
    assert "var s" not in text[f"{BASE}/1910/1910.147"]
    assert text["https://state-rules.example.org/rules/final/division-1.html"].startswith("Division 1 General rules")


def test_duplicates(site):
    dup = P.duplicate_page_fetches(site).collect()
    assert [(d.url, d.copies, d.versions) for d in dup] == [(f"{BASE}/1910/1910.147", 2, 2)]


def test_federal_rules_agree_with_headers_and_paragraphs(spark, sf001):
    from regwatch.sources.tables import Tables

    p = Tables(spark, sf001).rule_pages
    links = P.crawl_rule_links(p)
    heads = P.rule_page_headers(p, links)
    paras = P.rule_paragraphs(P.latest_pages(p).join(heads.select("url"), "url", "left_semi")).join(heads, "url")
    expected = sorted(
        [(r.url, r.standard_paragraph, r.paragraph_text, r.standard_title) for r in paras.collect()]
        + [(r.url, r.standard_number, r.standard_title, r.standard_title) for r in heads.collect()]
    )
    fed, rejects = federal_rules_ordered(p)
    got = sorted((r.url, r.standard_paragraph, r.paragraph_text, r.standard_title) for r in fed.collect())
    assert got == expected
    assert sorted(tuple(r) for r in rejects.collect()) == sorted(tuple(r) for r in P.rejected_rule_pages(p, links).collect())


def test_divs_end_at_their_own_closing_tag(spark):
    # made-up pages: a block inside another, markup in a script, and a table after the last section
    item = '<div class="field--item">'
    page = (f'<div>{item}<span id="a"></span>{item}<span id="b"></span><strong><em>Inner</em></strong></div><em>x</em></div></div>'
            f'<script>"{item}"</script><p><span id="c"></span></p>{item}<span id="d"></span><div><div class="standard-paragraph-body-p">Last</div>')
    found = P.rule_paragraphs(spark.createDataFrame([("u", page)], "url string, html string")).orderBy("pos").collect()
    assert [(r.pos, r.standard_paragraph, r.paragraph_text) for r in found] == [(0, "a", "Inner"), (1, "b", "Inner"), (2, "d", "Last")]

    row = "<table><tr><td>437-00{}</td><td>Text</td></tr></table>"
    division = f'<h2>D</h2><DIV class="anchor rule-section"><div><h4 class="text-green">One<br></h4></div>{row.format(1)}</DIV>{row.format(2)}'
    stored = spark.createDataFrame([("https://x/division-1.html", "2021", division)], "url string, fetched_at string, html string")
    assert [(r.pos, r.standard_title, r.rows) for r in P.state_rule_sections(stored).collect()] == [(0, "One", 1)]
    assert [r.standard_number for r in P.state_rule_rows(stored).collect()] == ["437-001"]
