"""Exact copies of texts: a static filter per stored snapshot screens what arrives.

Texts are equal when they are identical without white space. A snapshot never changes once it is
written, so its digests get a binary fuse filter: about nine bits per digest, no false negatives.
Digests of a new batch are grouped among themselves first, so a text that arrives a million times
is looked up once. Those that the filter lets through are joined to the snapshot's digests, and
the texts behind equal digests are compared byte by byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regwatch.llm.arrays import mix
from regwatch.llm.lookup import texts_of
from regwatch.session import scratch_path

#: Digests in one filter, on average.
FILTER_KEYS = 100_000
#: A group is large if it holds more than one row in so many.
LARGE = 1000
WHITE = " \t\n\x0b\x0c\r"


def normalised(text: str = "text"):
    """The text without white space; null counts as empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), WHITE, "")


def digests(documents: DataFrame) -> DataFrame:
    """(doc_id, digest, chars): SHA-256 of the normalised text, and the text's own length."""
    return documents.select("doc_id", F.sha2(normalised(), 256).alias("digest"),
                            F.char_length(F.coalesce("text", F.lit(""))).alias("chars"))


# --- binary fuse filter with three places a key and 8-bit fingerprints ---

def places(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Each key's three places, in three neighbouring segments, and its fingerprint."""
    h = mix(keys + np.uint64(seed))
    mask = np.uint64(segment - 1)
    start = ((h >> np.uint64(32)) * np.uint64(segments * segment)) >> np.uint64(32)
    second = (start + np.uint64(segment)) ^ ((h >> np.uint64(18)) & mask)
    third = (start + np.uint64(2 * segment)) ^ (h & mask)
    return [x.astype(np.int64) for x in (start, second, third)], (mix(h) & np.uint64(255)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> tuple[int, int, int, np.ndarray]:
    """(seed, segment, segments, table) for distinct 64-bit keys."""
    n = max(2, len(keys))
    segment = 1 << max(2, int(np.log(n) / np.log(3.33) + 2.25))
    room = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))
    segments = max(1, -(-int(room) // segment))
    number = np.arange(len(keys))
    for seed in range(1, 1000):
        at, prints = places(keys, seed, segment, segments)
        slots = (segments + 2) * segment
        count, held = np.zeros(slots, np.int64), np.zeros(slots, np.int64)
        for a in at:
            np.add.at(count, a, 1)
            np.bitwise_xor.at(held, a, number)
        order, single = [], np.flatnonzero(count == 1)
        while len(single):  # a place with one key left is that key's own; taking it away frees others
            key, first = np.unique(held[single], return_index=True)
            order.append((key, single[first]))
            for a in at:
                np.subtract.at(count, a[key], 1)
                np.bitwise_xor.at(held, a[key], key)
            touched = np.unique(np.concatenate([a[key] for a in at]))
            single = touched[count[touched] == 1]
        if sum(len(k) for k, _ in order) == len(keys):
            table = np.zeros(slots, np.uint8)
            for key, own in reversed(order):
                table[own] = 0
                table[own] = prints[key] ^ table[at[0][key]] ^ table[at[1][key]] ^ table[at[2][key]]
            return seed, segment, segments, table
        segments += 1 + segments // 50
    raise ValueError("keys must be distinct")


def passes(keys: np.ndarray, seed: int, segment: int, segments: int, table: np.ndarray) -> np.ndarray:
    """True for every key in the filter, and for about one other in 256."""
    at, prints = places(keys, seed, segment, segments)
    return table[at[0]] ^ table[at[1]] ^ table[at[2]] == prints


# --- snapshots ---

def group_copies(keys: DataFrame) -> DataFrame:
    """(digest, size, best): one row per distinct text; ``best`` has its longest original form,
    then the smallest id."""
    return keys.groupBy("digest").agg(F.count(F.lit(1)).alias("size"),
                                      F.max(F.struct("chars", (-F.col("doc_id")).alias("minus_id"))).alias("best"))


def with_shard(groups: DataFrame, shards: int) -> DataFrame:
    return groups.withColumns({"shard": F.pmod(F.hash("digest"), F.lit(shards)), "key": F.xxhash64("digest")})


def filters_of(groups: DataFrame, shards: int) -> DataFrame:
    """One filter per shard of a snapshot's digests."""

    def build(table: pa.Table) -> pa.Table:
        keys = np.unique(table.column("key").to_numpy().view(np.uint64))
        seed, segment, segments, slots = build_filter(keys)
        return pa.table({"shard": table.column("shard")[:1], "seed": [seed], "segment": [segment],
                         "segments": [segments], "slots": pa.array([slots.tobytes()], pa.binary())})

    return with_shard(groups, shards).select("shard", "key").groupBy("shard").applyInArrow(
        build, "shard int, seed long, segment long, segments long, slots binary")


def screen(groups: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """(digest) of the groups that a snapshot may hold: all that it does, and few others."""

    def let_through(new: pa.Table, held: pa.Table) -> pa.Table:
        if not len(held) or not len(new):
            return new.select(["digest"]).slice(0, 0)
        f = held.to_pylist()[0]
        keys = new.column("key").to_numpy().view(np.uint64)
        slots = np.frombuffer(f["slots"], np.uint8)
        return new.select(["digest"]).filter(pa.array(passes(keys, f["seed"], f["segment"], f["segments"], slots)))

    new = with_shard(groups, shards).select("shard", "digest", "key")
    return new.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(let_through, "digest string")


def different_texts(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """(digest) of pairs (digest, old_id, new_id) whose normalised texts differ in any byte. Of ids
    with several texts, one that both sides have is enough."""
    wanted = pairs.select("digest", F.posexplode(F.array("old_id", "new_id")).alias("side", "doc_id"))
    texts = texts_of(documents, wanted).join(wanted, "doc_id").select("digest", "side", normalised().alias("bytes"))
    sides = texts.groupBy("digest", "bytes").agg((F.min("side") < F.max("side")).alias("same"))
    return sides.groupBy("digest").agg(F.max("same").alias("same")).where("not same").select("digest")


def find_copies(documents: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest) for every row of ``documents``.

    Half of the ids, by hash, form the snapshot; the other half arrive as a new batch. Of equal
    texts, the row with the most characters stays, then the one with the smallest id. Null,
    empty and blank texts are equal to each other. Rows that repeat an id as well as the text
    count in the size and stay or go together; ``doc_id`` must be an integer.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "exact-copies")
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    digests(documents).withColumn("batch", batch).write.parquet(f"{path}/digests")
    keys = spark.read.parquet(f"{path}/digests")
    for name, number in (("snapshot", 0), ("arrived", 1)):
        group_copies(keys.where(F.col("batch") == number)).write.parquet(f"{path}/{name}")
    snapshot, arrived = spark.read.parquet(f"{path}/snapshot"), spark.read.parquet(f"{path}/arrived")

    shards = 1 + max(snapshot.count(), arrived.count()) // FILTER_KEYS
    filters_of(snapshot, shards).write.parquet(f"{path}/filters")
    maybe = screen(arrived, spark.read.parquet(f"{path}/filters"), shards)
    arrived.join(maybe, "digest").join(snapshot.toDF("digest", "old_size", "old_best"), "digest").write.parquet(f"{path}/met")
    met = spark.read.parquet(f"{path}/met")
    apart = different_texts(documents, met.select(
        "digest", (-F.col("old_best.minus_id")).alias("old_id"), (-F.col("best.minus_id")).alias("new_id")))
    # only groups that met in the filter and hold the same bytes become one; all others stay as they are
    met.join(apart, "digest", "left_anti").select(
        "digest", (F.col("size") + F.col("old_size")).alias("both"), F.greatest("best", "old_best").alias("first")) \
        .write.parquet(f"{path}/same")

    each = snapshot.withColumn("batch", F.lit(0).cast("long")).unionByName(arrived.withColumn("batch", F.lit(1).cast("long")))
    each.join(spark.read.parquet(f"{path}/same"), "digest", "left").select(
        "digest", "batch", F.coalesce("both", "size").alias("group_size"), F.coalesce("first", "best").alias("best")) \
        .write.parquet(f"{path}/groups")
    return with_group(keys, spark.read.parquet(f"{path}/groups")).select(
        "doc_id", (-F.col("best.minus_id")).alias("keep_id"), "group_size",
        (F.col("doc_id") == -F.col("best.minus_id")).alias("kept"), "digest")


def with_group(keys: DataFrame, groups: DataFrame) -> DataFrame:
    """Every row of ``keys`` with its group. Rows of groups that hold more than one row in ``LARGE``
    stay where they are: there are fewer than twice ``LARGE`` such groups, so every task gets them."""
    by = ["digest", "batch"]
    large = F.col("group_size") > keys.count() // LARGE
    few = F.broadcast(groups.where(large))
    return keys.join(few, by).unionByName(keys.join(few.select(by), by, "left_anti").join(groups.where(~large), by))


def drop_copies(documents: DataFrame) -> DataFrame:
    """The rows, with all their columns, that stay of each group of equal texts.

    Rows with one id and different texts are told apart. Of rows that repeat both, any one stays.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "copies-dropped") + "/found"
    find_copies(documents).select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"), "kept").write.parquet(path)
    found = spark.read.parquet(path)
    same = (F.col("doc_id") == F.col("_id")) & (F.sha2(normalised(), 256) == F.col("_digest"))
    left = documents.join(found.where("not kept").select("_id", "_digest"), same, "left_anti")
    repeated = found.where("kept").groupBy("_id", "_digest").count().where("count > 1").select("_id", "_digest")
    if repeated.isEmpty():
        return left
    one = left.join(repeated, same).dropDuplicates(["_id", "_digest"]).select([F.col(f"`{c}`") for c in documents.columns])
    return left.join(repeated, same, "left_anti").unionByName(one)
