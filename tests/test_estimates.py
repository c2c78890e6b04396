"""Bounded-memory estimates against exact answers, and the classifier's held-out accuracy."""

import os

from pyspark.sql import functions as F

from regwatch import jobs
from regwatch.functions.addresses import clean_state, establishment_name_key
from regwatch.sources.tables import Tables


def test_distinct_establishments_within_error(spark, sf001):
    est = {(r.state, r.year): (r.establishments, r.inspections)
           for r in jobs.approx_distinct_establishments_by_state(spark, sf001).collect()}
    i = Tables(spark, sf001).inspection.where(F.col("estab_name").isNotNull() & F.col("site_state").isNotNull())
    exact = {(r.state, r.year): (r.e, r.i) for r in i.groupBy(clean_state("site_state").alias("state"),
                                                             F.year("open_date").alias("year")).agg(
        F.count_distinct(establishment_name_key("estab_name")).alias("e"), F.count_distinct("activity_nr").alias("i")
    ).where(F.col("year").isNotNull()).collect()}
    assert est.keys() == exact.keys()
    within = 0
    for k, (e, n) in exact.items():
        assert est[k][1] == n
        if e < 100:
            assert est[k][0] == e, k
        within += abs(est[k][0] - e) <= 0.05 * e
    assert within >= 0.95 * len(exact)


def test_penalty_quantiles_rank_error(spark, sf001):
    v = Tables(spark, sf001).violation.where(F.col("current_penalty").isNotNull() & F.col("viol_type").isNotNull())
    values = {}
    for r in v.select("viol_type", F.year("issuance_date").alias("y"), "current_penalty").collect():
        values.setdefault((r.viol_type, r.y), []).append(r.current_penalty)
    for r in jobs.approx_penalty_quantiles(spark, sf001).collect():
        xs = sorted(values[(r.viol_type, r.year)])
        assert r.n == len(xs)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(x < got for x in xs)
            hi = sum(x <= got for x in xs)
            target = q * len(xs)
            assert lo - 0.01 * len(xs) - 1 <= target <= hi + 0.01 * len(xs) + 1


def test_heavy_hitters_are_exact(spark, sf001):
    v = Tables(spark, sf001).violation
    total = v.count()
    counts = {r.standard: r["count"] for r in v.where(F.col("standard").isNotNull()).groupBy("standard").count().collect()}
    got = {r.standard: r.estimated_rows for r in jobs.heavy_hitter_standards(spark, sf001).collect()}
    assert got == {s: c for s, c in counts.items() if c >= 0.01 * total}


def test_classifier_scores_unmatched_citations(spark, sf001):
    from regwatch.operators import narratives, rules
    from regwatch.operators.classifier import labelled_citations, train_and_score

    t = Tables(spark, sf001)
    cited = labelled_citations(t.violation, narratives.citation_narratives(t.violation_gen_duty_std),
                               rules.combined_rule_lookup(t.rule_pages))
    scored, accuracy = train_and_score(cited)
    assert accuracy is not None and 0.0 <= accuracy <= 1.0
    rows = scored.collect()
    unmatched = cited.where(~F.col("matched")).count()
    assert len(rows) == unmatched
    assert all(r.suggested_paragraph is not None and 0.0 <= r.confidence <= 1.0 for r in rows)
    assert os.environ["TEST_DATA_DIR"]


def test_held_out_citations_do_not_depend_on_how_rows_are_dealt(spark):
    # made-up citations: one word tells the rule for most of them
    from regwatch.operators.classifier import train_and_score

    rows = [(n, "01", "x", f"rule {n % 3}" if n % 10 else None, f"{'guard ladder noise'.split()[(n + (n % 7 == 0)) % 3]} missing", n % 10 > 0)
            for n in range(300)]
    cited = spark.createDataFrame(rows, "activity_nr bigint, citation_id string, standard string, standard_paragraph string, line_text string, matched boolean")
    results = []
    for tasks in (1, 7):
        scored, accuracy = train_and_score(cited.repartition(tasks, "activity_nr"))
        results.append((accuracy, sorted((r.activity_nr, r.suggested_paragraph, round(r.confidence, 9)) for r in scored.collect())))
    assert results[0] == results[1] and results[0][0] > 0.6 and len(results[0][1]) == 30
