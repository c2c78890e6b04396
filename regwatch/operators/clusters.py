"""Connected components of records linked through shared keys (establishment clusters).

Records are linked through key nodes (a normalised name, a normalised address) rather than
record-to-record pairs, so a key shared by many records costs one edge per record, never a
pair per two records. Components are found by alternating minimum-label propagation
(record -> key -> record) with pointer jumping (a record takes its label's label), until no
label changes; each round's labels are checkpointed to
the shared checkpoint folder, which keeps the plan short and survives executor loss.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regwatch.functions.addresses import clean_state, establishment_name_key, format_address, zip5
from regwatch.session import shared_dir


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """(node, component, size) where component is the smallest node id reachable.

    ``nodes`` holds every node id once; ``edges`` holds (node, key) memberships. Nodes
    without edges form their own component.
    """
    spark = nodes.sparkSession
    shared_dir(spark)
    edges = edges.select(node, key).distinct().checkpoint()
    labels = nodes.select(node, F.col(node).alias("label")).checkpoint()
    while True:
        key_label = edges.join(labels, node).groupBy(key).agg(F.min("label").alias("klabel"))
        candidate = edges.join(key_label, key).groupBy(node).agg(F.min("klabel").alias("cand"))
        stepped = labels.join(candidate, node, "left").select(
            node, F.least("label", F.coalesce("cand", "label")).alias("label"), F.col("label").alias("_old")
        )
        # pointer jumping: take the label of the label, which halves chain lengths each round
        parent = stepped.select(F.col(node).alias("_p"), F.col("label").alias("_pl"))
        updated = stepped.join(parent, stepped["label"] == parent["_p"], "left").select(
            node, F.least("label", F.coalesce("_pl", "label")).alias("label"), "_old"
        ).checkpoint()
        changed = updated.where(F.col("label") < F.col("_old")).count()
        labels = updated.select(node, "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(node, F.col("label").alias("component"), "size")


def establishment_clusters(inspection: DataFrame) -> DataFrame:
    """(activity_nr, cluster, size): inspections linked by establishment name+state or address."""
    rows = inspection.where(F.col("activity_nr").isNotNull())
    name_key = F.when(
        F.col("estab_name").isNotNull() & F.col("site_state").isNotNull(),
        F.concat(F.lit("n|"), establishment_name_key("estab_name"), F.lit("|"), clean_state("site_state")),
    )
    address = format_address("site_address", "site_city", "site_state", zip5("site_zip"))
    addr_key = F.when(address.isNotNull(),
                      F.concat(F.lit("a|"), F.trim(F.regexp_replace(F.lower(address), r"\s+", " "))))
    keyed = rows.select("activity_nr", name_key.alias("k1"), addr_key.alias("k2"))
    edges = reduce(DataFrame.unionByName, [
        keyed.select(F.col("activity_nr").alias("node"), F.col(k).alias("key")).where(F.col("key").isNotNull())
        for k in ("k1", "k2")
    ])
    nodes = rows.select(F.col("activity_nr").alias("node")).distinct()
    comps = connected_components(nodes, edges)
    return comps.select(F.col("node").alias("activity_nr"), F.col("component").alias("cluster"), "size")
