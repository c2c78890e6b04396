"""What changed between two downloads of the records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regwatch.functions.dates import before_utc_day_end
from regwatch.operators.versions import inspection_version_order


def changes_between(inspection: DataFrame, violation: DataFrame, violation_event: DataFrame, since, until) -> DataFrame:
    """(activity_nr, change, new_citations, penalty_events) for each inspection with a row that was loaded
    after the day ``since`` and by the end (UTC) of the day ``until``, in any of the three tables.

    ``change`` compares the latest version of the inspection on both days: 'new', 'closed', 'reopened',
    else 'updated'; null when the inspection itself is unknown. ``new_citations`` counts citation ids that
    were not known before, ``penalty_events`` distinct new events. Each table is read once.
    """
    before = before_utc_day_end("load_dt", F.lit(since).cast("date"))
    known = before_utc_day_end("load_dt", F.lit(until).cast("date"))
    new = known & ~before

    # the version in force on each day, from the same rows; its order is decided up to the closing date
    version = F.struct(*[key.alias(f"o{i}") for i, key in enumerate(list(inspection_version_order().values())[:3])], "close_case_date")

    def closed(day: Column) -> Column:
        return F.min(F.when(day, version))["close_case_date"].isNotNull()

    cases = inspection.where(known).groupBy("activity_nr").agg(
        F.bool_or(before).alias("old"), closed(before).alias("was_closed"), closed(known).alias("is_closed"), F.bool_or(new).alias("touched"))
    change = (F.when(~F.col("old"), "new").when(~F.col("was_closed") & F.col("is_closed"), "closed")
              .when(F.col("was_closed") & ~F.col("is_closed"), "reopened").otherwise("updated"))
    zero = F.lit(0).cast("long")
    cited = violation.where(known).groupBy("activity_nr", "citation_id").agg(F.bool_or(before).alias("old"), F.bool_or(new).alias("touched"))
    parts = [
        cases.select("activity_nr", "touched", change.alias("change"), zero.alias("new_citations"), zero.alias("penalty_events")),
        cited.groupBy("activity_nr").agg(F.bool_or("touched").alias("touched"), F.lit(None).cast("string").alias("change"), F.count_if(
            ~F.col("old") & F.col("citation_id").isNotNull()).alias("new_citations"), zero.alias("penalty_events")),
        violation_event.where(new).distinct().groupBy("activity_nr").agg(F.lit(True).alias("touched"), F.lit(None).cast("string").alias(
            "change"), zero.alias("new_citations"), F.count(F.lit(1)).alias("penalty_events")),
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("activity_nr").agg(
        F.bool_or("touched").alias("touched"), F.max("change").alias("change"), F.sum("new_citations").alias("new_citations"),
        F.sum("penalty_events").alias("penalty_events")).where("touched").drop("touched")
