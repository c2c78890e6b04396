"""Stored web pages: links, crawl hops, rule-page headers and paragraphs, state division pages.

Pages are rows of ``(url, fetched_at, html)``. Every extraction is a regular-expression
Column expression over the html, and lists inside a page (links, paragraphs, sections, table
rows) become rows through ``posexplode``, so pages are processed in parallel with no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regwatch.functions.text import clean_html_text, div_contents, page_text
from regwatch.functions.urls import extract_hrefs, resolve_url, without_fragment

# Start page of the federal rule index and the federal parts it lists.
INDEX_URL = "https://regs.example.org/rules/standardnumber"
PART_NUMBERS = "1904|1910|1915|1917|1918|1926|1928"
# A rule page link names part/section, e.g. .../1910/1910.147; appendix pages are left out.
RULE_LINK_INCLUDE = r"[0-9]{4}/[0-9]{4}\.[0-9]"
RULE_LINK_EXCLUDE = r"App[A-Z]"
# Header list of a federal rule page and the six fields it holds, in order.
HEADER_LIST_PATTERN = r"""(?is)<ul\s(?:[^>]*?\s)?class\s*=\s*(["'])bulleted-list-header node-header\1[^>]*>(.*?)</ul\s*>"""
HEADER_FIELDS = ["part_number", "part_title", "subpart", "subpart_title", "standard_number", "standard_title"]
# Paragraph blocks of a federal rule page and where their id and text come from.
PARAGRAPH_BLOCK = r"""(?i)^<div\s(?:[^>]*?\s)?class\s*=\s*["']field--item["'][^>]*>"""
STANDARD_LINK_PATTERN = (
    r"""(?is)<div\s+class\s*=\s*["']paragraph paragraph--type--regulations-standard-number """
    r"""paragraph--view-mode--default["'][^>]*>.*?<a\s[^>]*?href\s*=\s*["']/laws-regs/interlinking/standards/([^"']*)["']"""
)
SPAN_ID_PATTERN = r"""(?is)<span\s(?:[^>]*?\s)?id\s*=\s*["']([^"']*)["']"""
HEADING_TEXT_PATTERN = r"(?is)<strong><em>(.*?)</em></strong>"
BODY_TEXT_PATTERN = r"""(?is)<div\s+class\s*=\s*["']standard-paragraph-body-p["'][^>]*>(.*?)</div>"""
# State division pages: url suffix, rule sections, their titles and table rows.
DIVISION_URL_PATTERN = r"division-([1-6])\.html$"
SECTION = r"""(?i)^<div\s+class\s*=\s*["']anchor rule-section["']\s*>"""
SECTION_TITLE_PATTERN = r"""(?is)<h4\s+class\s*=\s*["']text-green["']\s*>(.*?)<br"""
ANY_ROW_PATTERN = r"(?is)<tr\b[^>]*>"
PLAIN_ROW_PATTERN = r"(?is)<tr>(.*?)</tr>"
PLAIN_CELL_PATTERN = r"(?is)<td>(.*?)</td>"
STATE_RULE_PREFIX = "437"


def latest_pages(pages: DataFrame) -> DataFrame:
    """One row per url: the latest fetch (copies with equal url and fetched_at are identical)."""
    return pages.groupBy("url").agg(F.max(F.struct("fetched_at", "html")).alias("_p")).select(
        "url", F.col("_p.fetched_at").alias("fetched_at"), F.col("_p.html").alias("html")
    )


def page_links(pages: DataFrame) -> DataFrame:
    """(url, fetched_at, pos, href): every <a href> of every page row, resolved to absolute."""
    return pages.select(
        "url", "fetched_at", F.posexplode(extract_hrefs("html")).alias("pos", "_href")
    ).select("url", "fetched_at", F.col("pos").cast("int").alias("pos"),
             resolve_url(F.col("url"), F.col("_href")).alias("href"))


def page_plain_text(pages: DataFrame) -> DataFrame:
    """(url, fetched_at, text): visible text of every page row."""
    return pages.select("url", "fetched_at", page_text("html").alias("text"))


def duplicate_page_fetches(pages: DataFrame) -> DataFrame:
    """Urls stored more than once: number of copies, distinct versions and latest fetch."""
    return (
        pages.groupBy("url")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(F.xxhash64("html"), "html").alias("versions"),
             F.max("fetched_at").alias("latest"))
        .where(F.col("copies") >= 2)
    )


def crawl_rule_links(pages: DataFrame, index_url: str = INDEX_URL, parts: str = PART_NUMBERS) -> DataFrame:
    """(rule_url, part_url, found): links from the index to part pages, then to rule pages.

    Two join hops over the latest pages; ``part_url`` is the smallest part page linking to
    the rule page and ``found`` tells whether the rule page is stored.
    """
    latest = latest_pages(pages)
    links = page_links(latest)
    part_urls = (
        links.where((F.col("url") == index_url) & F.col("href").rlike(parts))
        .select(F.col("href").alias("part_url")).distinct()
    )
    rule_links = (
        links.join(part_urls, links["url"] == part_urls["part_url"], "inner")
        .where(F.col("href").rlike(RULE_LINK_INCLUDE) & ~F.col("href").rlike(RULE_LINK_EXCLUDE))
        .groupBy(F.col("href").alias("rule_url")).agg(F.min("part_url").alias("part_url"))
    )
    stored = latest.select(F.col("url").alias("rule_url"), F.lit(True).alias("found"))
    return rule_links.join(stored, "rule_url", "left").select(
        "rule_url", "part_url", F.coalesce("found", F.lit(False)).alias("found")
    )


def header_items(html) -> F.Column:
    """Cleaned items of the page's header list, labels removed (empty when there is none)."""
    return _header_items(F.col(html) if isinstance(html, str) else html)


def paragraph_blocks(html) -> F.Column:
    """The content of each ``field--item`` div, in page order; one inside another is in both."""
    return div_contents(html, PARAGRAPH_BLOCK)


def paragraph_id(block: F.Column) -> F.Column:
    """Interlinking path of the block's standard-number link, else its first span id."""
    return F.when(block.rlike(STANDARD_LINK_PATTERN), F.regexp_extract(block, STANDARD_LINK_PATTERN, 1)).otherwise(
        F.regexp_extract(block, SPAN_ID_PATTERN, 1))


def paragraph_text(block: F.Column) -> F.Column:
    """The block's ``<strong><em>`` heading, else its paragraph body, cleaned; null if neither."""
    text = (
        F.when(block.rlike(HEADING_TEXT_PATTERN), F.regexp_extract(block, HEADING_TEXT_PATTERN, 1))
        .when(block.rlike(BODY_TEXT_PATTERN), F.regexp_extract(block, BODY_TEXT_PATTERN, 1))
    )
    return clean_html_text(text)


def _header_items(html: F.Column) -> F.Column:
    inner = F.regexp_extract(html, HEADER_LIST_PATTERN, 2)
    items = F.regexp_extract_all(inner, F.lit(r"(?is)<li\b[^>]*>(.*?)</li\s*>"), 1)
    return F.transform(items, lambda i: clean_html_text(F.regexp_replace(i, r"(?is)<strong\b[^>]*>.*?</strong\s*>", "")))


def rule_pages_with_headers(pages: DataFrame, rule_urls: DataFrame) -> DataFrame:
    """Latest stored page of every crawled rule url, with its header status and items."""
    latest = latest_pages(pages)
    crawled = latest.join(rule_urls.select(F.col("rule_url").alias("url")).distinct(), "url", "left_semi")
    return crawled.select(
        "url", "fetched_at", "html",
        F.col("html").rlike(HEADER_LIST_PATTERN).alias("has_header"),
        _header_items(F.col("html")).alias("header_items"),
    )


def rule_page_headers(pages: DataFrame, rule_urls: DataFrame) -> DataFrame:
    """(url, six header fields) of crawled rule pages whose header list has six items or more."""
    heads = rule_pages_with_headers(pages, rule_urls).where(F.col("has_header") & (F.size("header_items") >= 6))
    return heads.select("url", *[F.get(F.col("header_items"), i).alias(n) for i, n in enumerate(HEADER_FIELDS)])


def rejected_rule_pages(pages: DataFrame, rule_links: DataFrame) -> DataFrame:
    """(url, reason) for crawled rule urls that give no rule rows: missing page, no header
    list, or a header list with fewer than six items."""
    heads = rule_pages_with_headers(pages, rule_links)
    status = rule_links.select(F.col("rule_url").alias("url")).distinct().join(
        heads.select("url", "has_header", F.size("header_items").alias("_n")), "url", "left"
    )
    reason = (
        F.when(F.col("has_header").isNull(), F.lit("missing"))
        .when(~F.col("has_header"), F.lit("no_header"))
        .when(F.col("_n") < 6, F.lit("short_header"))
    )
    return status.select("url", reason.alias("reason")).where(F.col("reason").isNotNull())


def rule_paragraphs(pages: DataFrame) -> DataFrame:
    """(url, pos, standard_paragraph, paragraph_text) for every identified paragraph block.

    A block is a ``field--item`` div up to its own closing tag; ``pos`` is its 0-based order. The id
    is the interlinking path of the standard-number link, else the first span id; the text is
    the ``<strong><em>`` heading, else the paragraph body, cleaned.
    """
    blocks = pages.select("url", F.posexplode(paragraph_blocks("html")).alias("pos", "block"))
    return (
        blocks.select("url", F.col("pos").cast("int").alias("pos"), paragraph_id(F.col("block")).alias("standard_paragraph"),
                      paragraph_text(F.col("block")).alias("paragraph_text"))
        .where(F.col("standard_paragraph").isNotNull() & (F.col("standard_paragraph") != ""))
    )


def division_pages(pages: DataFrame) -> DataFrame:
    """Latest fetch of the six state division pages, with their division number."""
    latest = latest_pages(pages.where(F.col("url").rlike(DIVISION_URL_PATTERN)))
    return latest.withColumn("division", F.regexp_extract("url", DIVISION_URL_PATTERN, 1).cast("int"))


def state_division_headings(pages: DataFrame) -> DataFrame:
    """(url, division, part_title): the first h2 of each division page, null when absent."""
    h2 = r"(?is)<h2\b[^>]*>(.*?)</h2\s*>"
    return division_pages(pages).select(
        "url", "division",
        F.when(F.col("html").rlike(h2), clean_html_text(F.regexp_extract("html", h2, 1))).alias("part_title"),
    )


def state_rule_sections(pages: DataFrame) -> DataFrame:
    """(url, pos, standard_title, rows, section): each rule section of each division page."""
    sections = division_pages(pages).select(
        "url", F.posexplode(div_contents("html", SECTION)).alias("pos", "section")
    )
    title = F.when(F.col("section").rlike(SECTION_TITLE_PATTERN),
                   clean_html_text(F.regexp_extract("section", SECTION_TITLE_PATTERN, 1)))
    return sections.select(
        "url", F.col("pos").cast("int").alias("pos"), title.alias("standard_title"),
        F.size(F.regexp_extract_all("section", F.lit(ANY_ROW_PATTERN), 0)).cast("int").alias("rows"),
        "section",
    )


def state_rule_rows(pages: DataFrame) -> DataFrame:
    """(url, section_pos, row_pos, standard_number, paragraph_text, standard_title): two-cell rows of
    attribute-free <tr>/<td> whose raw first cell starts with the state prefix."""
    rows = state_rule_sections(pages).select(
        "url", F.col("pos").alias("section_pos"), "standard_title",
        F.posexplode(F.regexp_extract_all("section", F.lit(PLAIN_ROW_PATTERN), 1)).alias("row_pos", "row"),
    )
    cells = rows.withColumn("cells", F.regexp_extract_all("row", F.lit(PLAIN_CELL_PATTERN), 1))
    return cells.where(
        (F.size("cells") == 2) & F.get(F.col("cells"), 0).startswith(STATE_RULE_PREFIX)
    ).select(
        "url", "section_pos", F.col("row_pos").cast("int").alias("row_pos"),
        clean_html_text(F.get(F.col("cells"), 0)).alias("standard_number"),
        clean_html_text(F.get(F.col("cells"), 1)).alias("paragraph_text"),
        "standard_title",
    )


def link_edges(pages: DataFrame) -> DataFrame:
    """(src, dst): links of the latest page of each url, fragments removed, absolute only."""
    links = page_links(latest_pages(pages))
    return (
        links.select(F.col("url").alias("src"), without_fragment("href").alias("dst"))
        .where(F.col("dst").rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"))
        .distinct()
    )
