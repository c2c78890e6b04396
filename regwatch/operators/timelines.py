"""Everything that happened in an inspection case, in one dated sequence."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Events of one day stand in this order.
EVENTS = ["accident", "opened", "cited", "penalty", "abatement_due", "closed"]


def case_timelines(inspections: DataFrame, violations: DataFrame, violation_event: DataFrame, accident: DataFrame,
                   injury: DataFrame) -> DataFrame:
    """(activity_nr, seq, event_date, event, citation_id, amount, days_since_previous).

    ``inspections`` and ``violations`` hold the versions in force. Events without a date are left out and
    equal ones count once. Events of a day follow ``EVENTS``, then citation and amount, nulls first.
    Places are worked out within a day, and days are counted together, so a case with very many events
    is not put in order by one task.
    """
    def events(rows: DataFrame, name: str, date: str, citation: str | None = None, amount: str | None = None) -> DataFrame:
        return rows.select("activity_nr", F.col(date).alias("event_date"), F.lit(EVENTS.index(name)).alias("kind"),
                           F.col(citation).alias("citation_id") if citation else F.lit(None).cast("string").alias("citation_id"),
                           F.col(amount).alias("amount") if amount else F.lit(None).cast("double").alias("amount"))

    related = injury.where("rel_insp_nr is not null").select("summary_nr", F.col("rel_insp_nr").alias("activity_nr")).distinct()
    every = reduce(DataFrame.unionByName, [
        events(related.join(accident.select("summary_nr", "event_date"), "summary_nr"), "accident", "event_date"),
        events(inspections, "opened", "open_date"), events(inspections, "closed", "close_case_date"),
        events(violations, "cited", "issuance_date", "citation_id", "initial_penalty"),
        events(violations, "abatement_due", "abate_date", "citation_id"),
        events(violation_event, "penalty", "hist_date", "citation_id", "hist_penalty"),
    ]).where("event_date is not null and activity_nr is not null").distinct()

    in_case = Window.partitionBy("activity_nr").orderBy("event_date")
    days = every.groupBy("activity_nr", "event_date").agg(F.count(F.lit(1)).alias("events")).select(
        "activity_nr", "event_date", (F.sum("events").over(in_case) - F.col("events")).alias("earlier"), F.lag("event_date").over(in_case).alias("day_before"))
    in_day = Window.partitionBy("activity_nr", "event_date").orderBy("kind", F.asc_nulls_first("citation_id"), F.asc_nulls_first("amount"))
    placed = every.withColumn("place", F.row_number().over(in_day)).join(days, ["activity_nr", "event_date"])
    since = F.when(F.col("place") > 1, 0).otherwise(F.datediff("event_date", "day_before"))
    return placed.select("activity_nr", (F.col("earlier") + F.col("place")).cast("int").alias("seq"), "event_date",
                         F.get(F.array(*map(F.lit, EVENTS)), F.col("kind")).alias("event"), "citation_id", "amount", since.alias("days_since_previous"))
