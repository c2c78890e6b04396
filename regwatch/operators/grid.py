"""Located inspections summed up on a map grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enforcement_map_grid(located: DataFrame, penalties: DataFrame, injury: DataFrame, cells_per_degree: int = 8) -> DataFrame:
    """(cell_lat, cell_lon, inspections, citations, current_total, fatal, nearby_citations) for each cell
    with an inspection.

    ``located`` has one row per inspection with ``latitude`` and ``longitude``, null when unknown; ``penalties``
    has (activity_nr, citations, current_total). ``fatal`` counts deaths in accidents that led to an
    inspection in the cell. ``nearby_citations`` adds the citations of the eight cells around: every
    cell adds its own to nine sums, so cells are never joined with each other.
    """
    deaths = injury.where("degree_of_inj = 1 and rel_insp_nr is not null").groupBy(F.col("rel_insp_nr").alias("activity_nr")).agg(
        F.count(F.lit(1)).alias("fatal"))
    places = located.where("latitude is not null and longitude is not null").select("activity_nr", *[F.floor(F.col(degrees) * cells_per_degree).cast(
        "int").alias(cell) for cell, degrees in (("cell_lat", "latitude"), ("cell_lon", "longitude"))])
    cells = places.join(penalties.select("activity_nr", "citations", "current_total"), "activity_nr", "left").join(
        deaths, "activity_nr", "left").groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("inspections"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("citations", "current_total", "fatal")])

    sums = ["inspections", "citations", "current_total", "fatal"]
    steps = F.array(*[F.struct(F.lit(lat).alias("lat"), F.lit(lon).alias("lon")) for lat in (-1, 0, 1) for lon in (-1, 0, 1)])
    spread = cells.withColumn("step", F.explode(steps))
    own = (F.col("step.lat") == 0) & (F.col("step.lon") == 0)
    return spread.groupBy((F.col("cell_lat") + F.col("step.lat")).alias("cell_lat"), (F.col("cell_lon") + F.col("step.lon")).alias("cell_lon")).agg(
        *[F.max(F.when(own, F.col(c))).alias(c) for c in sums], F.sum("citations").alias("nearby_citations")).where("inspections is not null")
