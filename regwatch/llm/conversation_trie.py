"""The prefix tree of conversations, with totals over subtrees.

A node stands for all conversations that begin with the same turns. Its key is built from hashes of
the single turns and their places, which combine in any order, so the keys of a very long
conversation are worked out in parts.

Totals over subtrees come from a centroid decomposition of the tree. A component's centroid is its
lowest node with more than half of the weight below it; what lies below the centroid and what is left
above it hold at most half each. The total of all below goes to every node on the path from the
centroid up to the component's top, then both parts are split in the same way. Large components are
split by Spark, one level of all of them at a time; those that are small enough for a task are
finished there, many together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regwatch.session import scratch_path

#: Components with at most so many rows are finished in one task.
TASK_ROWS = 50_000
KEY = "struct<a: long, b: long>"


def root() -> Column:
    """The key of the node without turns."""
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


class Store:
    """Tables written below one new folder, so that a lost executor costs no more than a step."""

    def __init__(self, spark, name: str):
        self.spark, self.path = spark, scratch_path(spark, name)

    def __call__(self, rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{self.path}/{name}")
        return self.spark.read.parquet(f"{self.path}/{name}")


def in_parts(turns: DataFrame) -> DataFrame:
    """``turns`` with the column ``part``: parts of about equal size in the order of conversation and
    turn. A long conversation lies in several parts, which follow each other."""
    return turns.repartitionByRange("conv_id", F.asc_nulls_first("turn"), "role", "text").withColumn("part", F.spark_partition_id())


def scanned(turns: DataFrame, order: list[Column], value: Column, combine, name: str) -> DataFrame:
    """``combine`` (``F.sum`` or ``F.bit_xor``) over ``value`` from each conversation's first turn up to
    every turn: within the parts, and over the whole parts before."""
    within = Window.partitionBy("conv_id", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = turns.groupBy("conv_id", "part").agg(combine(value).alias("total")).withColumn("before", combine("total").over(before)).where(
        F.col("before").isNotNull()).select("conv_id", "part", "before")
    both = F.col("within") + F.coalesce("before", F.lit(0)) if combine is F.sum else F.col("within").bitwiseXOR(F.coalesce("before", F.lit(0)))
    return turns.withColumn("within", combine(value).over(within)).join(parts, ["conv_id", "part"], "left").withColumn(
        name, both).drop("within", "before")


def numbered(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, role, text, part): turns numbered from 1 in each conversation by ``turn``, null
    first, ties by role and text; null roles and texts become empty."""
    filled = turns.where("conv_id is not null").select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]
    return scanned(in_parts(filled), order, F.lit(1), F.sum, "depth").select("conv_id", "depth", "role", "text", "part")


def prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, words) for each turn of the rows of ``numbered``."""
    # two 64-bit hashes, as the number of prefixes may be too large for one
    hashed = turns.select("conv_id", "part", "depth", F.size(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0)).cast("long").alias("words"),
                          F.xxhash64("depth", "role", "text").alias("own_a"), F.xxhash64(F.lit(1), "depth", "role", "text").alias("own_b"))
    for name in ("a", "b"):
        hashed = scanned(hashed, [F.asc("depth")], F.col(f"own_{name}"), F.bit_xor, name)
    return hashed.select("conv_id", "depth", F.struct("a", "b").alias("node"), F.struct(
        F.col("a").bitwiseXOR(F.col("own_a")).alias("a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("b")).alias("parent"), "words")


# --- totals over subtrees ---

def subtree_totals(parent: list[int], weight: list[int], values: np.ndarray) -> np.ndarray:
    """Sums of the lines of ``values`` over each node's subtree, by centroid decomposition.

    ``parent`` holds each node's parent, a smaller number than its own, or -1 for the top of a tree.
    """
    totals = np.zeros_like(values)
    top = list(range(len(parent)))
    for node, above in enumerate(parent):
        if above >= 0:
            top[node] = top[above]
    trees: dict[int, list[int]] = {}
    for node, own in enumerate(top):
        trees.setdefault(own, []).append(node)
    # nodes of a component, parents first
    todo = list(trees.values())
    while todo:
        nodes = todo.pop()
        if len(nodes) == 1:
            totals[nodes[0]] += values[nodes[0]]
            continue
        below = {node: weight[node] for node in nodes}
        for node in reversed(nodes[1:]):
            below[parent[node]] += below[node]
        half = below[nodes[0]] / 2
        path = [node for node in nodes if below[node] > half]  # from the top down to the centroid
        centroid = path[-1]
        part = {centroid: centroid}  # nodes below the centroid, with the child of it that they are under
        parts: dict[int, list[int]] = {}
        for node in nodes:
            above = parent[node]
            if above in part and node != nodes[0]:
                part[node] = node if above == centroid else part[above]
                parts.setdefault(part[node], []).append(node)
        totals[path] += values[list(part)].sum(axis=0)
        todo += parts.values()
        rest = [node for node in nodes if node not in part]
        if rest:
            todo.append(rest)
    return totals


def small_components(table: pa.Table) -> pa.Table:
    """(node, totals) of all nodes in the components of one group."""
    table = table.sort_by("depth")
    nodes = [(n["a"], n["b"]) for n in table.column("node").to_pylist()]
    place = {(c, *n): i for i, (c, n) in enumerate(zip(map(repr, table.column("component").to_pylist()), nodes))}
    parents = zip(map(repr, table.column("component").to_pylist()), table.column("parent").to_pylist())
    parent = [place.get((c, p["a"], p["b"]), -1) if p else -1 for c, p in parents]
    values = np.stack([table.column(c).to_numpy() for c in ("leaves", "saved")], axis=1)
    totals = subtree_totals(parent, table.column("weight").to_pylist(), values)
    return pa.table({"node": table.column("node"), "leaves": totals[:, 0], "saved": totals[:, 1]})


def rolled_up(nodes: DataFrame, paths: DataFrame, store: Store) -> DataFrame:
    """(node, leaves, saved): the columns ``leaves`` and ``saved`` of ``nodes`` summed over subtrees.

    ``nodes`` has (node, parent, conv_id, depth, leaves, saved), ``paths`` has (conv_id, depth, node) for
    the conversations that ``nodes`` names, each from the root down.
    """
    spark, sums = store.spark, []
    own = nodes.select("conv_id", "depth", "parent", "leaves", "saved", F.lit(True).alias("own"))
    # a row for each conversation through a node; the node's values stand in one of them
    rows = store(paths.join(own, ["conv_id", "depth"], "left").withColumn("component", root()), "rows-0")
    small = []
    for level in range(1, 1000):
        # a node's weight: the rows of its component at and below it
        reach = rows.groupBy("component", "conv_id").agg(F.max("depth").alias("last"))
        below = store(rows.join(reach, ["component", "conv_id"]).groupBy("component", "node", "depth").agg(
            F.sum(F.col("last") - F.col("depth") + 1).alias("below")), f"below-{level}")
        sizes = below.groupBy("component").agg(F.max("below").alias("size"))
        small.append(rows.join(sizes.where(F.col("size") <= TASK_ROWS), "component"))
        large = store(sizes.where(F.col("size") > TASK_ROWS), f"large-{level}")
        if large.isEmpty():
            break
        path = below.join(large, "component").where(2 * F.col("below") > F.col("size")).select("component", "node", "depth")
        centroids = path.groupBy("component").agg(F.max(F.struct("depth", "node")).alias("centroid")).select(
            "component", F.col("centroid.depth").alias("at"), F.col("centroid.node").alias("centroid"))
        rows = rows.join(centroids, "component")
        passing = rows.groupBy("component", "conv_id").agg(
            F.max((F.col("node") == F.col("centroid")).cast("int")).alias("passes"),
            F.max(F.when(F.col("depth") == F.col("at") + 1, F.col("node"))).alias("under"))
        rows = store(rows.join(passing, ["component", "conv_id"]).withColumn(
            "is_below", (F.col("passes") == 1) & (F.col("depth") >= F.col("at"))), f"split-{level}")
        totals = rows.where("is_below and own").groupBy("component").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        sums.append(store(path.join(totals, "component").select("node", "leaves", "saved"), f"sums-{level}"))
        rows = store(rows.where("not is_below or depth > at").withColumn("component", F.when(F.col("is_below"), F.col("under")).otherwise(
            F.col("component"))).drop("at", "centroid", "passes", "under", "is_below"), f"rows-{level}")

    rest = store(reduce(DataFrame.unionByName, small).groupBy("component", "node").agg(
        F.min("depth").alias("depth"), F.count(F.lit(1)).alias("weight"), *[F.max(c).alias(c) for c in ("parent", "leaves", "saved")]), "small")
    groups = 1 + rest.count() // TASK_ROWS
    finished = rest.withColumn("group", F.pmod(F.xxhash64("component"), F.lit(groups))).groupBy("group").applyInArrow(
        small_components, f"node {KEY}, leaves long, saved long")
    return reduce(DataFrame.unionByName, sums, finished).groupBy("node").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


# --- conversations that end at a node ---

def hash_endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node, given rows in the order of node and id."""
    node, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.record_batch({"node": pa.array([node], pa.struct({"a": pa.int64(), "b": pa.int64()})), "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        ids, keys = batch.column("conv_id").to_numpy(), batch.column("node")
        a, b = (keys.field(i).to_numpy() for i in (0, 1))
        starts = np.flatnonzero((np.diff(a, prepend=a[:1] - 1) != 0) | (np.diff(b, prepend=b[:1]) != 0))
        for start, stop in zip(starts, [*starts[1:], len(ids)]):
            key = {"a": int(a[start]), "b": int(b[start])}
            text = ",".join(map(str, ids[start:stop].tolist())).encode()
            if key == node:
                digest.update(b"," + text)
            else:
                if node is not None:
                    yield done()
                node, digest = key, hashlib.sha256(text)
    if node is not None:
        yield done()


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256): one row
    for each distinct sequence of first turns, and one (depth 0) for all conversations.

    ``turns`` has (conv_id, turn, role, text); turns are ordered by ``turn``, null first, ties by role and
    text, and null roles and texts count as empty. Rows that repeat each other are turns of their own.
    ``conversations`` has the ``conv_id`` of every conversation, those without turns included; ids
    may repeat, and rows without one are left out, in ``turns`` too. Other columns are ignored.

    ``conv_id`` is the smallest conversation that starts with the node's turns, ``n_convs`` their number,
    ``n_leaves`` the number of nodes without children in the subtree. ``saved_tokens`` adds up, over the
    subtree, the words of each node's last text once for every conversation but one: what need not be
    read again. ``ends_sha256`` is the hash of the ids, in order, of the conversations that end there.
    """
    store = Store(turns.sparkSession, "conversation-tree")
    everyone = conversations.where("conv_id is not null").select("conv_id").distinct()
    roots = everyone.select("conv_id", F.lit(0).cast("long").alias("depth"), root().alias("node"), F.lit(None).cast(KEY).alias("parent"), F.lit(0).cast("long").alias("words"))
    placed = store(numbered(turns), "turns")
    paths = store(prefixes(placed).unionByName(roots), "paths")

    nodes = store(paths.groupBy("node", "depth").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                                                     F.min("parent").alias("parent"), F.min("words").alias("words")), "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = store(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "children")

    named = nodes.select("conv_id").distinct()
    values = nodes.select("node", "parent", "conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"),
                          ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    totals = rolled_up(values, paths.join(named, "conv_id").select("conv_id", "depth", "node"), store)

    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last")).select("conv_id", "last.node")
    endings = last.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(
        hash_endings, f"node {KEY}, ends_sha256 string")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(totals, "node").join(endings, "node", "left").join(parents, "parent", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
