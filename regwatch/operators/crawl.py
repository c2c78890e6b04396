"""Transitive crawl over stored pages: breadth-first rounds of link joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regwatch.operators.pages import latest_pages, link_edges
from regwatch.session import shared_dir


def link_closure(pages: DataFrame, start_url: str) -> DataFrame:
    """(url, depth, stored): every url reachable from ``start_url`` with its fewest-edges
    distance. Each round joins the frontier with the edge table and keeps urls not seen yet;
    rounds continue until one adds nothing. Visited urls are checkpointed every round."""
    spark = pages.sparkSession
    shared_dir(spark)
    edges = link_edges(pages).checkpoint()
    visited = spark.createDataFrame([(start_url, 0)], "url string, depth int")
    frontier = visited
    depth = 0
    while True:
        depth += 1
        reached = (
            frontier.join(edges, frontier["url"] == edges["src"]).select(F.col("dst").alias("url")).distinct()
            .join(visited.select("url"), "url", "left_anti")
            .select("url", F.lit(depth).alias("depth"))
            .checkpoint()
        )
        if reached.isEmpty():
            break
        visited = visited.unionByName(reached).checkpoint()
        frontier = reached
    stored = latest_pages(pages).select("url", F.lit(True).alias("stored"))
    return visited.join(stored, "url", "left").select("url", "depth", F.coalesce("stored", F.lit(False)).alias("stored"))
