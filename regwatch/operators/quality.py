"""Data-quality profiles of the raw record tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regwatch.functions.citations import citation_shape


def orphan_counts(child: DataFrame, id_col: str, inspection_ids: DataFrame, dataset: str) -> DataFrame:
    """(dataset, orphan_rows, orphan_ids, null_ids) for one child table.

    Child rows are first counted per id (partial aggregate), so the join with the inspection
    ids moves one row per distinct id.
    """
    per_id = child.groupBy(F.col(id_col).alias("activity_nr")).agg(F.count(F.lit(1)).alias("_n"))
    known = inspection_ids.select("activity_nr", F.lit(True).alias("_known"))
    flagged = per_id.join(known, "activity_nr", "left")
    orphan = F.col("activity_nr").isNotNull() & F.col("_known").isNull()
    return flagged.agg(
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count(F.when(orphan, 1)).alias("orphan_ids"),
        F.coalesce(F.sum(F.when(F.col("activity_nr").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_ids"),
    ).select(F.lit(dataset).alias("dataset"), "orphan_rows", "orphan_ids", "null_ids")


def orphan_records(inspection: DataFrame, children: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per child dataset: rows and distinct ids pointing to no inspection, and null ids."""
    ids = inspection.select("activity_nr").distinct()
    parts = [orphan_counts(df, col, ids, name) for name, (df, col) in children.items()]
    return reduce(DataFrame.unionByName, parts)


def repeated_row_audit(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Per dataset: rows, extra exact copies, and keys held by two or more distinct rows."""
    parts = []
    for name, (df, keys) in tables.items():
        distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = distinct.groupBy(*keys).agg(F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_rows"))
        parts.append(per_key.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
            (F.coalesce(F.sum("_rows"), F.lit(0)) - F.coalesce(F.sum("_versions"), F.lit(0))).cast("long").alias("extra_copies"),
            F.count(F.when(F.col("_versions") >= 2, 1)).alias("repeated_keys"),
        ).select(F.lit(name).alias("dataset"), "rows", "extra_copies", "repeated_keys"))
    return reduce(DataFrame.unionByName, parts)


def zip_form(site_zip) -> F.Column:
    """Form of a raw ZIP value: null, five, short, decimal, plus4 or other."""
    z = F.trim(F.col(site_zip) if isinstance(site_zip, str) else site_zip)
    return (
        F.when(z.isNull() | (z == ""), F.lit("null"))
        .when(z.rlike(r"^[0-9]{5}$"), F.lit("five"))
        .when(z.rlike(r"^[0-9]{1,4}$"), F.lit("short"))
        .when(z.rlike(r"^[0-9]+\.[0-9]+$"), F.lit("decimal"))
        .when(z.rlike(r"^[0-9]{5}-[0-9]{4}$"), F.lit("plus4"))
        .otherwise(F.lit("other"))
    )


def zip_code_quality(inspection: DataFrame) -> DataFrame:
    """Row count per ZIP form."""
    return inspection.groupBy(zip_form("site_zip").alias("form")).agg(F.count(F.lit(1)).alias("rows"))


def citation_code_shapes(violation: DataFrame) -> DataFrame:
    """Per shape of cited code: violation rows and distinct codes."""
    per_code = violation.groupBy("standard").agg(F.count(F.lit(1)).alias("_n"))
    return per_code.groupBy(citation_shape("standard").alias("shape")).agg(
        F.sum("_n").alias("rows"), F.count("standard").alias("codes")
    )
