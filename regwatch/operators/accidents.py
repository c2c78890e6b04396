"""Accident summaries: victims per inspection and keyword counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regwatch.functions.addresses import clean_state
from regwatch.operators.rules import with_rule_key


def injuries_per_inspection(injury: DataFrame, accident: DataFrame, inspections: DataFrame) -> DataFrame:
    """Per related inspection: injured, fatal, accidents, fatal accidents, state and open date."""
    fatal_acc = accident.select("summary_nr", (F.col("fatality") == "X").alias("_fatal_acc"))
    rows = injury.where(F.col("rel_insp_nr").isNotNull()).join(fatal_acc, "summary_nr", "left")
    per_insp = rows.groupBy(F.col("rel_insp_nr").alias("activity_nr")).agg(
        F.count(F.lit(1)).alias("injured"),
        F.count(F.when(F.col("degree_of_inj") == 1, 1)).alias("fatal"),
        F.count_distinct("summary_nr").alias("accidents"),
        F.count_distinct(F.when(F.col("_fatal_acc"), F.col("summary_nr"))).alias("fatal_accidents"),
    )
    return per_insp.join(inspections.select("activity_nr", "site_state", "open_date"), "activity_nr", "left")


def accident_keyword_counts(accident: DataFrame) -> DataFrame:
    """Per keyword and event year: accidents and fatal accidents.

    Keywords are split on commas, trimmed and upper-cased; a keyword repeated in one row
    counts once.
    """
    words = F.array_distinct(F.filter(F.transform(F.split("event_keyword", ","), lambda k: F.upper(F.trim(k))),
                                      lambda k: k != ""))
    rows = accident.where(F.col("event_keyword").isNotNull()).select(
        "summary_nr", "fatality", F.year("event_date").alias("year"), F.explode(words).alias("keyword")
    )
    return rows.groupBy("keyword", "year").agg(
        F.count_distinct("summary_nr").alias("accidents"),
        F.count_distinct(F.when(F.col("fatality") == "X", F.col("summary_nr"))).alias("fatal"),
    )


def inspection_to_accident_lag(injury: DataFrame, accident: DataFrame, inspections: DataFrame) -> DataFrame:
    """Per cleaned state of the inspection and year of the accident: linked (accident,
    inspection) pairs, mean and largest days from the accident to the inspection's opening,
    and how many opened within seven days."""
    pairs = injury.where(F.col("rel_insp_nr").isNotNull()).select(
        "summary_nr", F.col("rel_insp_nr").alias("activity_nr")).distinct()
    dated = pairs.join(accident.select("summary_nr", "event_date"), "summary_nr").join(
        inspections.select("activity_nr", "open_date", clean_state("site_state").alias("state")), "activity_nr")
    lag = F.datediff("open_date", "event_date")
    return dated.where(F.col("event_date").isNotNull() & F.col("open_date").isNotNull()).groupBy(
        "state", F.year("event_date").alias("year")
    ).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(lag).alias("avg_lag_days"),
        F.max(lag).alias("max_lag_days"),
        F.count(F.when(lag <= 7, 1)).alias("within_week"),
    )


def accident_investigations(accident: DataFrame, abstracts: DataFrame, injury: DataFrame, inspections: DataFrame,
                            violations: DataFrame) -> DataFrame:
    """One row per accident: its narrative and victims, and what its inspections found.

    ``inspections`` and ``violations`` hold the versions in force, ``abstracts`` one text per accident. An
    inspection that followed several accidents counts for each of them, but its citations are summed
    once before they are attached. ``state`` is that of the smallest related inspection id; ``rules`` lists
    the distinct cited paragraphs in order.
    """
    victims = injury.groupBy("summary_nr").agg(
        F.count(F.lit(1)).alias("injured"), F.count_if(F.col("degree_of_inj") == 1).alias("killed"),
        F.count_distinct("rel_insp_nr").alias("inspections"), F.min("rel_insp_nr").alias("activity_nr"))
    states = inspections.select("activity_nr", clean_state("site_state").alias("state"))
    related = injury.where("rel_insp_nr is not null").select("summary_nr", F.col("rel_insp_nr").alias("activity_nr")).distinct()
    per_code = violations.join(related.select("activity_nr"), "activity_nr", "left_semi").groupBy("activity_nr", "standard").agg(
        F.count(F.lit(1)).alias("citations"), F.sum("current_penalty").alias("penalty"))
    found = related.join(with_rule_key(per_code), "activity_nr").groupBy("summary_nr").agg(
        F.sum("citations").alias("citations"), F.sum("penalty").alias("penalty"), F.sort_array(F.collect_set("standard_paragraph")).alias("rules"))
    joined = accident.select("summary_nr", "event_date", "fatality").join(abstracts.select("summary_nr", "abstract"), "summary_nr", "left").join(
        victims, "summary_nr", "left").join(states, "activity_nr", "left").join(found, "summary_nr", "left")
    return joined.select(
        "summary_nr", "event_date", F.col("fatality").eqNullSafe("X").alias("fatal"), "abstract",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("injured", "killed", "inspections")], "state", F.coalesce("citations", F.lit(0)).alias("citations"),
        F.coalesce("penalty", F.lit(0.0)).alias("penalty"), F.coalesce("rules", F.array().cast("array<string>")).alias("rules"))
