"""Rule tables built from stored pages, the combined lookup, and describing violations with it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regwatch.functions.citations import citation_kind, normalize_citation
from regwatch.functions.urls import extract_hrefs, resolve_url
from regwatch.operators import pages as P

# Column order of the federal and state rule tables.
RULE_COLUMNS = [
    "part_title", "standard_paragraph", "standard_number", "subpart",
    "paragraph_text", "subpart_title", "part_number", "standard_title",
]
_SECTION_ROW_POS = 2_000_000_000


def _null_str() -> F.Column:
    return F.lit(None).cast("string")


def _page_facts(latest: DataFrame) -> DataFrame:
    """Everything the federal crawl needs from one page, extracted in a single pass:
    absolute links, header status and items, and the identified paragraphs."""
    hrefs = F.transform(extract_hrefs("html"), lambda h: resolve_url(F.col("url"), h))
    paragraphs = F.filter(
        F.transform(P.paragraph_blocks("html"), lambda b, i: F.struct(
            i.cast("int").alias("pos"), P.paragraph_id(b).alias("standard_paragraph"),
            P.paragraph_text(b).alias("paragraph_text"))),
        lambda p: p["standard_paragraph"].isNotNull() & (p["standard_paragraph"] != ""),
    )
    return latest.select(
        "url", hrefs.alias("hrefs"), F.col("html").rlike(P.HEADER_LIST_PATTERN).alias("has_header"),
        P.header_items("html").alias("items"), paragraphs.alias("paragraphs"),
    )


def federal_rules_ordered(pages: DataFrame, index_url: str = P.INDEX_URL, parts: str = P.PART_NUMBERS):
    """Federal rule rows with their page url and position, plus the rejected pages.

    Returns ``(rules, rejects)``. ``rules`` has the eight rule columns and ``url``, ``pos``;
    the section row of each page comes after its paragraphs. Each stored page is parsed once;
    the crawl is then two hops of joins over the extracted links (index -> part pages -> rule
    pages), and the rows come from exploding the accepted pages' paragraph lists.
    """
    facts = _page_facts(P.latest_pages(pages))
    part_urls = facts.where(F.col("url") == index_url).select(F.explode("hrefs").alias("part_url")).where(
        F.col("part_url").rlike(parts)).distinct()
    rule_links = (
        facts.join(part_urls, facts["url"] == part_urls["part_url"])
        .select("part_url", F.explode("hrefs").alias("rule_url"))
        .where(F.col("rule_url").rlike(P.RULE_LINK_INCLUDE) & ~F.col("rule_url").rlike(P.RULE_LINK_EXCLUDE))
        .groupBy("rule_url").agg(F.min("part_url").alias("part_url"))
    )
    crawled = rule_links.join(facts, rule_links["rule_url"] == facts["url"], "left")
    ok = F.col("has_header") & (F.size("items") >= 6)
    accepted = crawled.where(ok).select(
        F.col("rule_url").alias("url"), "paragraphs",
        *[F.get(F.col("items"), i).alias(n) for i, n in enumerate(P.HEADER_FIELDS)],
    )
    paragraph_rows = accepted.select("url", *P.HEADER_FIELDS, F.explode("paragraphs").alias("p")).select(
        "url", F.col("p.pos").alias("pos"),
        *[F.col(f"p.{c}").alias(c) if c in ("standard_paragraph", "paragraph_text") else
          (F.col(c) if c in P.HEADER_FIELDS else _null_str().alias(c)) for c in RULE_COLUMNS],
    )
    sections = accepted.select(
        "url", F.lit(_SECTION_ROW_POS).alias("pos"),
        *[(F.col("standard_number") if c == "standard_paragraph" else
           F.col("standard_title") if c == "paragraph_text" else F.col(c)).alias(c) for c in RULE_COLUMNS],
    )
    reason = (
        F.when(F.col("url").isNull(), F.lit("missing"))
        .when(~F.col("has_header"), F.lit("no_header"))
        .when(F.size("items") < 6, F.lit("short_header"))
    )
    rejects = crawled.select(F.col("rule_url").alias("url"), reason.alias("reason")).where(F.col("reason").isNotNull())
    return paragraph_rows.unionByName(sections), rejects


def build_federal_rules(pages: DataFrame, index_url: str = P.INDEX_URL, parts: str = P.PART_NUMBERS):
    """(rules, rejects): the federal rule table in its fixed column order, and rejected pages."""
    rules, rejects = federal_rules_ordered(pages, index_url, parts)
    return rules.select(*RULE_COLUMNS), rejects


def state_rules_ordered(pages: DataFrame) -> DataFrame:
    """State rule rows from the division pages, with url and in-page position."""
    headings = P.state_division_headings(pages).select("url", "part_title")
    rows = P.state_rule_rows(pages).join(headings, "url", "left")
    return rows.select(
        "url", (F.col("section_pos").cast("long") * 1_000_000 + F.col("row_pos")).alias("pos"),
        F.col("part_title"),
        F.col("standard_number").alias("standard_paragraph"),
        F.col("standard_number"),
        _null_str().alias("subpart"),
        F.col("paragraph_text"),
        _null_str().alias("subpart_title"),
        _null_str().alias("part_number"),
        F.col("standard_title"),
    )


def build_state_rules(pages: DataFrame) -> DataFrame:
    """The state rule table in the fixed column order."""
    return state_rules_ordered(pages).select(*RULE_COLUMNS)


def combine_rules(state_rules: DataFrame, federal_rules: DataFrame) -> DataFrame:
    """One row per non-empty standard_paragraph: a state row if any, else a federal one;
    among rows of one kind the smallest page url, then the earliest on its page."""
    stacked = state_rules.withColumn("_kind", F.lit(0)).unionByName(federal_rules.withColumn("_kind", F.lit(1)))
    stacked = stacked.where(F.col("standard_paragraph").isNotNull() & (F.col("standard_paragraph") != ""))
    others = [c for c in RULE_COLUMNS if c != "standard_paragraph"]
    best = stacked.groupBy("standard_paragraph").agg(
        F.min(F.struct("_kind", "url", "pos", *others)).alias("_b")
    )
    return best.select(*[F.col("standard_paragraph") if c == "standard_paragraph" else F.col("_b")[c].alias(c)
                         for c in RULE_COLUMNS])


def combined_rule_lookup(pages: DataFrame) -> DataFrame:
    """The rule lookup built from stored pages (state rules take precedence)."""
    federal, _ = federal_rules_ordered(pages)
    return combine_rules(state_rules_ordered(pages), federal)


def with_rule_key(violations: DataFrame, legacy: bool = False) -> DataFrame:
    """Adds ``standard_paragraph``, the normalised citation key of ``standard`` (null for null)."""
    return violations.withColumn("standard_paragraph", normalize_citation("standard", legacy))


def describe_violations(violations: DataFrame, lookup: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Violations with the rule columns of the exactly matching lookup row (left join).

    The lookup has one row per key, so the violation row count is preserved. Adaptive execution
    broadcasts the lookup when its measured size is small; else the join is by shuffle and a
    hot key's partition, that of null keys included, is split.
    """
    cols = columns or [c for c in RULE_COLUMNS if c != "standard_paragraph"]
    keyed = violations if "standard_paragraph" in violations.columns else with_rule_key(violations)
    return keyed.join(lookup.select("standard_paragraph", *cols), "standard_paragraph", "left")


def unmatched_citation_keys(violation: DataFrame, lookup: DataFrame) -> DataFrame:
    """Normalised keys with no rule: how many violation rows cite them and an example code."""
    per_code = violation.where(F.col("standard").isNotNull()).groupBy("standard").agg(F.count(F.lit(1)).alias("n"))
    per_key = with_rule_key(per_code).groupBy("standard_paragraph").agg(
        F.sum("n").alias("violations"), F.min("standard").alias("example_standard")
    )
    return per_key.join(lookup.select("standard_paragraph"), "standard_paragraph", "left_anti")


def rule_match_rate_by_year(violation: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per year of issuance and code kind: violations and how many the lookup describes."""
    # codes are normalised and joined once per year and code, not once per violation
    per_code = violation.where(F.col("issuance_date").isNotNull()).groupBy(
        F.year("issuance_date").alias("year"), "standard").agg(F.count(F.lit(1)).alias("n"))
    per_key = with_rule_key(per_code).select("year", citation_kind("standard").alias("kind"), "standard_paragraph", "n")
    matched = per_key.join(
        lookup.select("standard_paragraph", F.lit(True).alias("_m")), "standard_paragraph", "left"
    )
    return matched.groupBy("year", "kind").agg(
        F.sum("n").alias("violations"),
        F.coalesce(F.sum(F.when(F.col("_m"), F.col("n"))), F.lit(0)).cast("long").alias("matched"),
    )
