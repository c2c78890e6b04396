"""Ready-to-run jobs: each takes ``(spark, data_dir)``, reads the stored tables it needs from
``data_dir`` (one Parquet file or folder per table) and returns the job's result DataFrame.

Parameters default to the values of the nightly run (state ``OR``, inspections opened after
2019-01-01, run date 2022-01-20); every job also accepts them as keyword arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regwatch.functions.citations import normalize_citation, state_key
from regwatch.operators import accidents, bookmark, geocode, narratives, pages, penalties, profiles, quality
from regwatch.operators import rules, scope, sketches, versions
from regwatch.operators.clusters import establishment_clusters as _establishment_clusters
from regwatch.operators.changes import changes_between
from regwatch.operators.grid import enforcement_map_grid as _map_grid
from regwatch.operators.timelines import case_timelines
from regwatch.plans import consolidate, reports
from regwatch.plans.rule_tables import store_federal_rules, store_state_rules
from regwatch.session import scratch_path
from regwatch.sources import snapshots
from regwatch.sources.state import write_bookmark
from regwatch.sources.tables import RECORD_DATASETS, Tables

STATE = scope.DEFAULT_STATE
OPENED_AFTER = scope.DEFAULT_OPENED_AFTER
RUN_DATE = "2022-01-20"


# ---------------------------------------------------------------- landed snapshots

def consolidate_enforcement_datasets(spark: SparkSession, data_dir: str, run_date=RUN_DATE,
                                     short_history: bool = False) -> DataFrame:
    """Write one consolidated table per dataset with a snapshot for the run date, and return the rows
    of each."""
    t = Tables(spark, data_dir)
    datasets = {name: t.get(name) for name in RECORD_DATASETS}
    return consolidate.stored_counts(spark, consolidate.run_consolidation(
        spark, t.landed_files, datasets, run_date, scratch_path(spark, "consolidated"), short_history))


def select_latest_snapshots(spark: SparkSession, data_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Member files of each dataset's snapshot for the run date (else the day before)."""
    m = Tables(spark, data_dir).landed_files
    return snapshots.select_latest_snapshots(m, run_date).select("dataset", "snapshot_date", "path", "shard")


def short_history_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed member files kept in short-history mode."""
    m = Tables(spark, data_dir).landed_files
    return snapshots.short_history_shards(m).select("dataset", "snapshot_date", "path", "shard")


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a dataset landed no snapshot, and whether yesterday's can stand in."""
    return snapshots.snapshot_gaps(Tables(spark, data_dir).landed_files)


def snapshot_size_anomalies(spark: SparkSession, data_dir: str, factor: float = 2) -> DataFrame:
    """Landed members whose size differs sharply from those of the days around."""
    return snapshots.snapshot_size_anomalies(Tables(spark, data_dir).landed_files, factor)


# ---------------------------------------------------------------- citation codes

def normalize_citation_codes(spark: SparkSession, data_dir: str, legacy: bool = False) -> DataFrame:
    """Each distinct cited code with its dotted paragraph key."""
    v = Tables(spark, data_dir).violation
    return v.select("standard").distinct().select("standard", normalize_citation("standard", legacy).alias("standard_paragraph"))


def normalize_citation_codes_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct cited code with its key under the legacy normalisation."""
    return normalize_citation_codes(spark, data_dir, legacy=True)


def state_citation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct state-prefixed code with its state rule number."""
    v = Tables(spark, data_dir).violation
    return (
        v.select("standard").where(F.col("standard").startswith("OAR ")).distinct()
        .select("standard", state_key("standard").alias("state_key"))
    )


def citation_code_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations and distinct codes per code shape."""
    return quality.citation_code_shapes(Tables(spark, data_dir).violation)


def unmatched_citation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citation keys with no rule in the combined lookup, with their frequency."""
    t = Tables(spark, data_dir)
    return rules.unmatched_citation_keys(t.violation, rules.combined_rule_lookup(t.rule_pages))


def rule_match_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of violations the rule lookup describes, per year and code kind."""
    t = Tables(spark, data_dir)
    return rules.rule_match_rate_by_year(t.violation, rules.combined_rule_lookup(t.rule_pages))


# ---------------------------------------------------------------- narratives

def reassemble_citation_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """One narrative text per citation from its numbered lines."""
    return narratives.citation_narratives(Tables(spark, data_dir).violation_gen_duty_std)


def reassemble_accident_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One abstract per accident from its numbered lines."""
    return narratives.accident_abstracts(Tables(spark, data_dir).accident_abstract)


def attach_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every violation row with its citation narrative."""
    t = Tables(spark, data_dir)
    v = t.violation.select("activity_nr", "citation_id", "standard")
    return narratives.attach_narratives(v, t.violation_gen_duty_std).select(
        "activity_nr", "citation_id", "standard", "line_text"
    )


def narrative_phrase_search(spark: SparkSession, data_dir: str, phrase: str = "feasible means of abatement") -> DataFrame:
    """Citations whose narrative mentions the phrase, with hit counts."""
    t = Tables(spark, data_dir)
    return narratives.phrase_search(narratives.citation_narratives(t.violation_gen_duty_std), t.violation, phrase)


# ---------------------------------------------------------------- scope and counts

def scope_state_inspections(spark: SparkSession, data_dir: str, state: str = STATE,
                            opened_after=OPENED_AFTER) -> DataFrame:
    """Inspection rows of the state opened after the cutoff."""
    i = Tables(spark, data_dir).inspection
    return scope.scope_state_inspections(i, state, opened_after).select(
        "activity_nr", "site_state", "open_date", "site_zip", "load_dt"
    )


def violations_in_scope(spark: SparkSession, data_dir: str, state: str = STATE, opened_after=OPENED_AFTER) -> DataFrame:
    """Violation rows of in-scope inspections."""
    t = Tables(spark, data_dir)
    return scope.violations_in_scope(t.violation, t.inspection, state, opened_after).select(
        "activity_nr", "citation_id", "standard", "viol_type", "current_penalty"
    )


def violation_counts_per_inspection(spark: SparkSession, data_dir: str, state: str = STATE,
                                    opened_after=OPENED_AFTER) -> DataFrame:
    """Violation count of each in-scope inspection row (0 when none)."""
    t = Tables(spark, data_dir)
    return scope.violation_counts_per_inspection(t.inspection, t.violation, state, opened_after)


# ---------------------------------------------------------------- rules

def build_federal_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The federal rule table built from the stored rule pages, stored with the rejected pages."""
    return store_federal_rules(Tables(spark, data_dir).rule_pages, scratch_path(spark, "rules")).select(*rules.RULE_COLUMNS)


def build_state_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state rule table built from the stored division pages, and stored."""
    return store_state_rules(Tables(spark, data_dir).rule_pages, scratch_path(spark, "rules")).select(*rules.RULE_COLUMNS)


def combined_rule_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rule row per paragraph key, state rules first."""
    return rules.combined_rule_lookup(Tables(spark, data_dir).rule_pages)


def describe_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every violation row with its key and the rule title and text."""
    t = Tables(spark, data_dir)
    v = t.violation.select("activity_nr", "citation_id", "standard")
    return rules.describe_violations(v, rules.combined_rule_lookup(t.rule_pages), ["standard_title", "paragraph_text"]).select(
        "activity_nr", "citation_id", "standard", "standard_paragraph", "standard_title", "paragraph_text"
    )


# ---------------------------------------------------------------- pages

def extract_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hyperlink of every stored page, absolute, in page order."""
    return pages.page_links(Tables(spark, data_dir).rule_pages)


def crawl_rule_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule page links reached from the index through the part pages."""
    return pages.crawl_rule_links(Tables(spark, data_dir).rule_pages)


def rule_page_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six header fields of each crawled federal rule page."""
    p = Tables(spark, data_dir).rule_pages
    return pages.rule_page_headers(p, pages.crawl_rule_links(p))


def rule_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identified paragraphs of the crawled federal rule pages."""
    p = Tables(spark, data_dir).rule_pages
    heads = pages.rule_page_headers(p, pages.crawl_rule_links(p))
    accepted = pages.latest_pages(p).join(heads.select("url"), "url", "left_semi")
    return pages.rule_paragraphs(accepted)


def rejected_rule_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawled rule urls that give no rule rows, with the reason."""
    p = Tables(spark, data_dir).rule_pages
    return pages.rejected_rule_pages(p, pages.crawl_rule_links(p))


def state_division_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part title of each state division page."""
    return pages.state_division_headings(Tables(spark, data_dir).rule_pages)


def state_rule_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule sections of the state division pages with titles and row counts."""
    return pages.state_rule_sections(Tables(spark, data_dir).rule_pages).drop("section")


def state_rule_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-cell state rule rows of the division pages."""
    return pages.state_rule_rows(Tables(spark, data_dir).rule_pages).select(
        "url", "section_pos", "standard_number", "paragraph_text"
    )


def page_plain_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every stored page."""
    return pages.page_plain_text(Tables(spark, data_dir).rule_pages)


def duplicate_page_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages stored more than once and whether the copies differ."""
    return pages.duplicate_page_fetches(Tables(spark, data_dir).rule_pages)


def rule_link_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every url reachable from the index with its link distance."""
    from regwatch.operators.crawl import link_closure

    return link_closure(Tables(spark, data_dir).rule_pages, pages.INDEX_URL)


# ---------------------------------------------------------------- geocoding and reports

def format_site_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-digit ZIP and geocoding address of every inspection row."""
    return geocode.site_addresses(Tables(spark, data_dir).inspection).select("activity_nr", "zip5", "address")


def geocode_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gazetteer point of each inspection's address."""
    t = Tables(spark, data_dir)
    return geocode.geocode_inspections(t.inspection, t.gazetteer)


def ungeocoded_inspections(spark: SparkSession, data_dir: str, state: str = STATE, opened_after=OPENED_AFTER) -> DataFrame:
    """In-scope inspections without a point, with the reason."""
    t = Tables(spark, data_dir)
    g = geocode.geocode_inspections(t.inspection, t.gazetteer, with_site=True)
    return geocode.ungeocoded_inspections(g, scope.in_scope_ids(t.inspection, state, opened_after))


def geocode_coverage_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: how many inspections the gazetteer places and why the rest fail."""
    t = Tables(spark, data_dir)
    return geocode.geocode_coverage_by_state(geocode.geocode_inspections(t.inspection, t.gazetteer, with_site=True))


def state_violation_report(spark: SparkSession, data_dir: str, state: str = STATE, opened_after=OPENED_AFTER) -> DataFrame:
    """Recent in-state violations with narrative, key and rule description, stored as the latest report."""
    t = Tables(spark, data_dir)
    return spark.read.parquet(reports.run_violation_report(
        t.inspection, t.violation, t.violation_gen_duty_std, rules.combined_rule_lookup(t.rule_pages),
        f"{scratch_path(spark, 'violation-report')}/latest_violations", state, opened_after))


def state_inspection_report(spark: SparkSession, data_dir: str, state: str = STATE, opened_after=OPENED_AFTER) -> DataFrame:
    """Recent in-state inspections with violation counts and locations: a first run, which stores the
    report, the location history and the bookmark."""
    t = Tables(spark, data_dir)
    result = reports.run_inspection_report(spark, t.inspection, t.violation, t.gazetteer, scratch_path(spark, "inspection-report"),
                                           state, opened_after)
    if result["processed"]:
        return spark.read.parquet(result["latest_inspections"])
    return reports.state_inspection_report(t.inspection, t.violation, t.gazetteer, state, opened_after)


def export_sentinel_fill(spark: SparkSession, data_dir: str, state: str = STATE, opened_after=OPENED_AFTER) -> DataFrame:
    """The inspection report exported with '-1' in place of every missing value."""
    from regwatch.plans.export import sentinel_fill

    t = Tables(spark, data_dir)
    report = reports.state_inspection_report(t.inspection, t.violation, t.gazetteer, state, opened_after)
    return sentinel_fill(report.select("activity_nr", "site_address", "site_zip", "violations", "latitude", "longitude"))


def incremental_inspection_report(spark: SparkSession, data_dir: str, bookmark_value: int | None = None,
                                  state: str = STATE, opened_after=OPENED_AFTER) -> DataFrame:
    """One bookmark run: the report rows above the bookmark (all rows when there is none). The
    report, the location history and the next bookmark are stored in a fresh folder."""
    t = Tables(spark, data_dir)
    path = scratch_path(spark, "bookmark-run")
    write_bookmark(spark, f"{path}/bookmark", bookmark_value)
    result = reports.run_inspection_report(spark, t.inspection, t.violation, t.gazetteer, path, state, opened_after)
    columns = ["activity_nr", "open_date", "violations", "address", "latitude", "longitude"]
    if result["processed"]:
        return spark.read.parquet(result["latest_inspections"]).select(*columns)
    return spark.createDataFrame([], "activity_nr long, open_date date, violations long, address string, latitude double, longitude double")


def replay_bookmark_runs(spark: SparkSession, data_dir: str,
                         run_dates=("2019-12-31", "2020-12-31", "2021-12-31", "2022-01-20")) -> DataFrame:
    """Inspections processed by bookmark runs on several dates, as their rows arrived."""
    t = Tables(spark, data_dir)
    return reports.replay_bookmark_runs(spark, t.inspection, t.violation, t.gazetteer, list(run_dates), scratch_path(spark, "bookmark-runs"))


def inspections_after_bookmark(spark: SparkSession, data_dir: str, bookmark_value: int | None = None,
                               state: str = STATE, opened_after=OPENED_AFTER) -> DataFrame:
    """In-scope inspection rows above the bookmark."""
    i = Tables(spark, data_dir).inspection
    return bookmark.after_bookmark(scope.scope_state_inspections(i, state, opened_after), bookmark_value).select(
        "activity_nr", "open_date", "load_dt"
    )


def inspection_high_water_mark(spark: SparkSession, data_dir: str, bookmark_value: int | None = None,
                               state: str = STATE, opened_after=OPENED_AFTER) -> DataFrame:
    """The next bookmark and how many rows it covers."""
    rows = inspections_after_bookmark(spark, data_dir, bookmark_value, state, opened_after)
    return bookmark.high_water_mark(rows, bookmark_value)


def late_inspection_ids(spark: SparkSession, data_dir: str, state: str = STATE, opened_after=OPENED_AFTER) -> DataFrame:
    """In-scope ids loaded after a higher id, which a bookmark run never picks up."""
    i = Tables(spark, data_dir).inspection
    return bookmark.late_inspection_ids(scope.scope_state_inspections(i, state, opened_after))


# ---------------------------------------------------------------- versions

def latest_inspection_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently loaded version of each inspection."""
    return versions.latest_inspection_versions(Tables(spark, data_dir).inspection, ["load_dt", "case_mod_date", "close_case_date"]).select(
        "activity_nr", "load_dt", "case_mod_date", "close_case_date", "versions"
    )


def upsert_violations_by_citation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed violation table, merged from the stored rows: latest version per citation,
    withdrawn ones removed, rows without a full key set aside."""
    return versions.merge_violations(spark, Tables(spark, data_dir).violation, scratch_path(spark, "keyed-violations")).select(
        "activity_nr", "citation_id", "standard", "current_penalty", "load_dt"
    )


def latest_penalty_per_citation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each citation's first and latest penalty from its event history."""
    return versions.latest_penalty_per_citation(Tables(spark, data_dir).violation_event)


# ---------------------------------------------------------------- penalties and profiles

def penalty_totals_per_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations, type counts and penalty totals per inspection."""
    return penalties.penalty_totals_per_inspection(versions.latest_violation_versions(Tables(spark, data_dir).violation, ["viol_type", "initial_penalty", "current_penalty"]))


def penalties_by_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and mean current penalty per rule paragraph with its title."""
    t = Tables(spark, data_dir)
    return penalties.penalties_by_standard(versions.latest_violation_versions(t.violation, ["standard", "current_penalty"]),
                                           rules.combined_rule_lookup(t.rule_pages))


def penalty_reduction_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial versus current penalty totals per state and year."""
    t = Tables(spark, data_dir)
    return penalties.penalty_reduction_by_state_year(versions.latest_violation_versions(t.violation, ["issuance_date", "initial_penalty", "current_penalty"]),
                                                     versions.latest_inspection_versions(t.inspection, ["site_state"]))


def abatement_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abatement periods per violation type and year."""
    return penalties.abatement_period_stats(versions.latest_violation_versions(Tables(spark, data_dir).violation, ["viol_type", "issuance_date", "abate_date"]))


def approx_penalty_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of current penalty per type and year."""
    return penalties.approx_penalty_quantiles(Tables(spark, data_dir).violation)


def injuries_per_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victims and fatalities linked to each inspection."""
    t = Tables(spark, data_dir)
    return accidents.injuries_per_inspection(t.accident_injury, t.accident, versions.latest_inspection_versions(t.inspection, ["site_state", "open_date"]))


def accident_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per keyword and year."""
    return accidents.accident_keyword_counts(Tables(spark, data_dir).accident)


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose inspection id has no inspection row, per dataset."""
    t = Tables(spark, data_dir)
    return quality.orphan_records(t.inspection, {
        "violation": (t.violation, "activity_nr"),
        "violation_gen_duty_std": (t.violation_gen_duty_std, "activity_nr"),
        "violation_event": (t.violation_event, "activity_nr"),
        "accident_injury": (t.accident_injury, "rel_insp_nr"),
    })


def repeated_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows and repeated keys per raw dataset."""
    t = Tables(spark, data_dir)
    return quality.repeated_row_audit({
        "inspection": (t.inspection, ["activity_nr"]),
        "violation": (t.violation, ["activity_nr", "citation_id"]),
        "violation_gen_duty_std": (t.violation_gen_duty_std, ["activity_nr", "citation_id", "line_nr"]),
    })


def zip_code_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count per raw ZIP form."""
    return quality.zip_code_quality(Tables(spark, data_dir).inspection)


def inspections_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections per state and month with health share and mean staff."""
    return profiles.inspections_by_state_month(versions.latest_inspection_versions(Tables(spark, data_dir).inspection, ["site_state", "open_date", "safety_hlth", "nr_in_estab"]))


def inspection_case_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long cases stay open per inspection type and year."""
    return profiles.inspection_case_durations(versions.latest_inspection_versions(Tables(spark, data_dir).inspection, ["insp_type", "open_date", "close_case_date"]))


def open_cases_as_of(spark: SparkSession, data_dir: str, as_of: str = "2020-06-30") -> DataFrame:
    """Inspections open on the date according to the data loaded by then."""
    return profiles.open_cases_as_of(Tables(spark, data_dir).inspection, as_of)


def top_cited_standards_by_state_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most cited rule paragraphs per state and year."""
    t = Tables(spark, data_dir)
    return profiles.top_cited_standards_by_state_year(versions.latest_inspection_versions(t.inspection, ["site_state", "open_date"]), t.violation, k)


def repeat_offender_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishments cited for one rule paragraph in several inspections."""
    t = Tables(spark, data_dir)
    return profiles.repeat_offender_establishments(t.inspection, t.violation)


def establishment_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections grouped into workplaces by shared name or address."""
    return _establishment_clusters(Tables(spark, data_dir).inspection)


def approx_distinct_establishments_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct establishments per state and year."""
    return sketches.approx_distinct_establishments(Tables(spark, data_dir).inspection)


def heavy_hitter_standards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cited codes holding at least one percent of all violation rows."""
    return sketches.heavy_hitters(Tables(spark, data_dir).violation, "standard", 0.01).select("standard", "estimated_rows")



# ---------------------------------------------------------------- nightly run

def nightly_enforcement_refresh(spark: SparkSession, data_dir: str, run_date=RUN_DATE, out_dir: str | None = None) -> DataFrame:
    """Run the whole daily job into ``out_dir`` (a new folder under the shared checkpoint
    folder when not given) and return what it wrote: (step, output, rows)."""
    from regwatch.plans.nightly import run_nightly
    from regwatch.session import scratch_path

    return run_nightly(spark, data_dir, out_dir or scratch_path(spark, "nightly"), run_date)


# ---------------------------------------------------------------- text models

def similar_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citation narratives that are near copies of others, with their group and its size."""
    from regwatch.operators.similarity import similar_narratives as near_copies

    return near_copies(narratives.citation_narratives(Tables(spark, data_dir).violation_gen_duty_std))


def standard_from_narrative_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested rule paragraph for citations whose code is missing or has no rule, from a
    model trained on the narratives of described citations."""
    from regwatch.operators.classifier import labelled_citations, train_and_score

    t = Tables(spark, data_dir)
    cited = labelled_citations(t.violation, narratives.citation_narratives(t.violation_gen_duty_std),
                               rules.combined_rule_lookup(t.rule_pages))
    scored, _ = train_and_score(cited)
    return scored


# ---------------------------------------------------------------- further analyses

def violations_by_industry_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections, violations, serious violations and penalties per industry sector and year."""
    t = Tables(spark, data_dir)
    return profiles.violations_by_industry_sector(versions.latest_inspection_versions(t.inspection, ["naics_code", "open_date"]),
                                                  versions.latest_violation_versions(t.violation, ["viol_type", "current_penalty"]))


def inspection_to_accident_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from an accident to the opening of its related inspections, per state and year."""
    t = Tables(spark, data_dir)
    return accidents.inspection_to_accident_lag(t.accident_injury, t.accident,
                                                versions.latest_inspection_versions(t.inspection, ["site_state", "open_date"]))


def changes_since_last_download(spark: SparkSession, data_dir: str, since: str = "2019-12-31", until: str = "2020-12-31") -> DataFrame:
    """Inspections that changed between two downloads, with their new citations and penalty events."""
    t = Tables(spark, data_dir)
    return changes_between(t.inspection, t.violation, t.violation_event, since, until)


def enforcement_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located inspections, citations, penalties and deaths per eighth of a degree."""
    t = Tables(spark, data_dir)
    return _map_grid(geocode.geocode_inspections(t.inspection, t.gazetteer), penalty_totals_per_inspection(spark, data_dir), t.accident_injury)


def inspection_case_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dated events of every inspection case, numbered."""
    t = Tables(spark, data_dir)
    return case_timelines(versions.latest_inspection_versions(t.inspection, ["open_date", "close_case_date"]),
                          versions.latest_violation_versions(t.violation, ["issuance_date", "abate_date", "initial_penalty"]),
                          t.violation_event, t.accident, t.accident_injury)


def employer_enforcement_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per employer: inspections, citations, penalties, injuries and the rule cited most."""
    t = Tables(spark, data_dir)
    return profiles.employer_profiles(versions.latest_inspection_versions(t.inspection, ["estab_name", "site_state", "open_date"]),
                                      versions.latest_violation_versions(t.violation, ["standard", "viol_type", "current_penalty"]),
                                      t.accident_injury)


def accident_investigation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accident with its narrative, its victims, and what its inspections cited."""
    t = Tables(spark, data_dir)
    return accidents.accident_investigations(t.accident, narratives.accident_abstracts(t.accident_abstract), t.accident_injury,
                                             versions.latest_inspection_versions(t.inspection, ["site_state"]),
                                             versions.latest_violation_versions(t.violation, ["standard", "current_penalty"]))
