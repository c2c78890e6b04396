"""Bounded-memory estimates over the whole record tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regwatch.functions.addresses import clean_state, establishment_name_key


def approx_distinct_establishments(inspection: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per state and year: estimated distinct establishments (HLL sketch) and exact inspections.

    ``hll_sketch_agg`` builds a small mergeable sketch per group (relative standard error
    about 1.6% at lgK=12; small groups are held exactly in the sketch's list mode).
    """
    rows = inspection.select(
        clean_state("site_state").alias("state"), F.year("open_date").alias("year"),
        F.concat_ws("|", establishment_name_key("estab_name"), clean_state("site_state")).alias("_key"),
        "activity_nr", "estab_name",
    ).where(F.col("estab_name").isNotNull() & F.col("state").isNotNull() & F.col("year").isNotNull())
    return rows.groupBy("state", "year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("_key", lg_config_k)).alias("establishments"),
        F.count_distinct("activity_nr").alias("inspections"),
    )


def heavy_hitters(df: DataFrame, col: str, min_share: float = 0.01) -> DataFrame:
    """Values of ``col`` (nulls left out) holding at least ``min_share`` of all rows.

    Counted with a partial aggregate (one counter per distinct value per partition), then
    compared with the total row count as a scalar subquery.
    """
    rows = df.select(col)
    total = rows.agg(F.count(F.lit(1))).scalar()
    counts = rows.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("estimated_rows"))
    return counts.where(F.col("estimated_rows") >= total * F.lit(min_share))
