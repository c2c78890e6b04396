"""Geocoding inspection sites against a gazetteer table, and the location history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regwatch.functions.addresses import address_key, clean_state, format_address, zip5
from regwatch.operators.joins import left_join_nonnull

LOCATION_COLUMNS = ["latitude", "longitude", "geometry", "confidence"]


def site_addresses(inspection: DataFrame) -> DataFrame:
    """Every inspection row with its five-digit ZIP and one-line geocoding address."""
    z = zip5("site_zip")
    return inspection.withColumn("zip5", z).withColumn(
        "address", format_address("site_address", "site_city", "site_state", "zip5")
    )


def first_site_rows(inspection: DataFrame) -> DataFrame:
    """One row per activity_nr: its first row by load_dt, then by address (nulls last).

    Chosen with a ``min`` over a struct, so the work is a partial aggregate per partition.
    """
    rows = site_addresses(inspection.where(F.col("activity_nr").isNotNull()))
    first = rows.groupBy("activity_nr").agg(
        F.min(F.struct(
            F.col("load_dt"), F.col("address").isNull().alias("_n"), F.col("address"),
            F.col("zip5"), F.col("site_state"),
        )).alias("_f")
    )
    return first.select("activity_nr", "_f.address", "_f.zip5", "_f.site_state", "_f.load_dt")


def gazetteer_by_key(gazetteer: DataFrame) -> DataFrame:
    """One gazetteer row per normalised address: the one with the smallest gaz_id."""
    return gazetteer.groupBy(address_key("address").alias("_key")).agg(
        F.min(F.struct("gaz_id", *LOCATION_COLUMNS)).alias("_g")
    ).select("_key", *[F.col("_g")[c].alias(c) for c in LOCATION_COLUMNS])


def match_addresses(rows: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Left-join rows carrying ``address`` to the gazetteer by normalised address.

    Rows without an address skip the join entirely (they would all hash to one partition);
    they come back with null coordinates.
    """
    keyed = rows.withColumn("_key", address_key("address"))
    return left_join_nonnull(keyed, gazetteer_by_key(gazetteer), ["_key"]).drop("_key")


def geocode_inspections(inspection: DataFrame, gazetteer: DataFrame, with_site: bool = False) -> DataFrame:
    """One row per activity_nr: its address and the gazetteer point, null when unmatched."""
    out = match_addresses(first_site_rows(inspection), gazetteer)
    extra = ["zip5", "site_state"] if with_site else []
    return out.select("activity_nr", "address", *LOCATION_COLUMNS, *extra)


def ungeocoded_inspections(geocoded: DataFrame, ids: DataFrame) -> DataFrame:
    """Inspections among ``ids`` that found no point, with the reason."""
    g = geocoded.join(ids.select("activity_nr").distinct(), "activity_nr", "left_semi").where(F.col("latitude").isNull())
    reason = (
        F.when(F.col("address").isNull(), F.lit("no_address"))
        .when(F.col("zip5").isNull(), F.lit("bad_zip"))
        .otherwise(F.lit("no_match"))
    )
    return g.select("activity_nr", "address", reason.alias("reason"))


def geocode_coverage_by_state(geocoded: DataFrame) -> DataFrame:
    """Per cleaned state: inspections, matched, no address, bad ZIP and low-confidence matches."""
    return geocoded.groupBy(clean_state("site_state").alias("state")).agg(
        F.count(F.lit(1)).alias("inspections"),
        F.count("latitude").alias("matched"),
        F.count(F.when(F.col("address").isNull(), 1)).alias("no_address"),
        F.count(F.when(F.col("zip5").isNull() & F.col("address").isNotNull(), 1)).alias("bad_zip"),
        F.count(F.when(F.col("latitude").isNotNull() & (F.col("confidence") == "Low"), 1)).alias("low_confidence"),
    )


def append_new_locations(spark, batch: DataFrame, history_path: str, key: str = "activity_nr") -> None:
    """Append to the stored history only rows whose key it does not hold.

    A rerun of the same batch after a crash finds its rows present and appends nothing.
    """
    from regwatch.sources.state import read_table_or_none

    history = read_table_or_none(spark, history_path)
    new = batch.where(F.col("latitude").isNotNull()).dropDuplicates([key])
    if history is not None:
        new = new.join(history.select(key), key, "left_anti")
    new.write.mode("append").parquet(history_path)
