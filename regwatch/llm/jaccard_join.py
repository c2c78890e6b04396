"""Near copies by a join on the similarity of word n-gram sets, through prefix trees.

Every text is a set of word 5-grams, kept in one order for the whole corpus: by how often an
n-gram occurs, as far as a fixed-size count table can tell. Two sets that are similar enough
share one of their rarest n-grams, so only texts that do are compared, and of those only pairs
whose bitmaps, with a few bits for each n-gram, leave enough in common. For a comparison, the
candidates' sets are laid out as a prefix tree, frequent n-grams first: overlaps found on a shared
path are counted once, and a subtree is left as soon as its remaining n-grams cannot reach the
overlap it needs.

Groups of near copies can be very large, and all pairs in one are too many. Only links that can
change a component are looked for: first between neighbours and to the first text of each shared
n-gram, then, where components still share an n-gram, twice between one text of the largest and all
texts of the others, and finally between all texts of different components. No link between
components is lost by that. Of texts with equal sets, only the one with the smallest id takes part;
the others are linked to it.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regwatch.llm.arrays import per_task, shingle_sets, sum_vectors, text_blocks, vector_blocks
from regwatch.llm.lookup import PLACES, rows_of, texts_of
from regwatch.session import scratch_path

#: Places of the count table. More tell frequent n-grams apart in a larger corpus.
COUNTERS = 1 << 20
#: The top bits of an ordered n-gram hold its frequency level.
LEVEL_BITS = 58
#: Chance hardly fills a place so far that its n-grams get this level.
FREQUENT = 8
#: A frequent n-gram's texts are compared in so many groups at first.
LANES = 64
#: Bits for each n-gram of a set in its bitmap, at least.
BITS = 4


def count_ngrams(documents: DataFrame, words: int, path: str) -> tuple[np.ndarray, DataFrame]:
    """The count table over all texts, and (doc_id, n_shingles, bits, digest) of every text."""

    def count(task: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch, data, offsets in text_blocks(batches):
            sets = shingle_sets(data, offsets, words)
            total += np.bincount((np.concatenate(sets) & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
            sizes = pa.array([len(s) for s in sets], pa.int64())
            nothing = pa.nulls(len(sets), pa.int64())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_shingles": sizes,
                                   "bits": pa.array([bitmap(s) for s in sets], pa.binary()), "digest": digests(sets),
                                   "task": nothing, "block": nothing, "part": pa.nulls(len(sets), pa.binary())})
        parts = vector_blocks(task, total)
        nothing = pa.nulls(len(parts), pa.int64())
        yield pa.record_batch([nothing, nothing, pa.nulls(len(parts), pa.binary()), nothing, *parts.columns],
                              ["doc_id", "n_shingles", "bits", "digest", *parts.schema.names])

    counted = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        per_task(count), "doc_id long, n_shingles long, bits binary, digest long, task long, block long, part binary")
    counted.write.parquet(path)
    counted = documents.sparkSession.read.parquet(path)
    table = sum_vectors(counted.where("part is not null").select("task", "block", "part"), COUNTERS)
    return table, counted.where("part is null").select("doc_id", "n_shingles", "bits", "digest")


def digests(sets: list[np.ndarray]) -> np.ndarray:
    """One number for each set; equal sets have the same."""
    return np.frombuffer(b"".join(hashlib.blake2b(s.tobytes(), digest_size=8).digest() for s in sets), np.int64)


def first_of_equal(sets: DataFrame, path: str) -> DataFrame:
    """(digest, first, n) of the sets that several texts have; ``first`` is the smallest id. Empty sets are left out."""
    sets.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("doc_id").alias("n")).where("n > 1").write.parquet(path)
    return sets.sparkSession.read.parquet(path)


def most_repeated(equal: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(digests, first ids) of repeated sets in order: the most frequent one for each of ``PLACES`` places, so the
    list has a bound. The texts of sets that find no place are all compared."""
    top = equal.groupBy(F.pmod("digest", F.lit(PLACES))).agg(F.max(F.struct("n", "digest", "first")).alias("top")).select("top.*").toArrow()
    found, first = top.column("digest").to_numpy(), top.column("first").to_numpy()
    order = np.argsort(found)
    return found[order], first[order]


def bitmap(ngrams: np.ndarray) -> bytes:
    """One bit for each n-gram, at the place that its last bits name; longer for larger sets."""
    places = 1 << max(6, int(BITS * len(ngrams) - 1).bit_length() if len(ngrams) else 0)
    bits = np.zeros(places, bool)
    bits[(ngrams & np.uint64(places - 1)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def may_link(sizes: np.ndarray, others: np.ndarray, bits: list[bytes], other_bits: list[bytes], percent: int) -> np.ndarray:
    """False for pairs of sets whose bitmaps show that they share too little.

    A bit that only one of the two has set stands for at least one n-gram that the other lacks.
    Of a longer bitmap, the halves are laid over each other until both are as long.
    """
    keep = np.ones(len(sizes), bool)
    lengths = np.array([(len(a), len(b)) for a, b in zip(bits, other_bits)]).reshape(-1, 2)
    for pair in np.unique(lengths, axis=0):
        at = np.flatnonzero((lengths == pair).all(axis=1))
        mine, theirs = (np.bitwise_or.reduce(np.frombuffer(b"".join(x[i] for i in at), np.uint64).reshape(len(at), -1, pair.min() // 8), axis=1)
                        for x in (bits, other_bits))
        shared = np.minimum(sizes[at] - np.bitwise_count(mine & ~theirs).sum(axis=1, dtype=np.int64),
                            others[at] - np.bitwise_count(theirs & ~mine).sum(axis=1, dtype=np.int64))
        keep[at] = shared * (100 + percent) >= percent * (sizes[at] + others[at])
    return keep


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """0 for places no fuller than the mean, one more for each usual deviation from it, and from
    ``FREQUENT`` on one more for each doubling."""
    above = (counts - counts.mean()) / (np.sqrt(counts.mean()) + 1)
    return np.where(above < FREQUENT, np.ceil(np.maximum(above, 0)), np.minimum(
        FREQUENT + np.log2(np.maximum(above, FREQUENT) / FREQUENT), 31)).astype(np.uint8)


def in_order(ngrams: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The n-grams as numbers that sort by frequency level, rare ones first."""
    level = levels[(ngrams & np.uint64(COUNTERS - 1)).astype(np.int64)].astype(np.uint64)
    return np.sort((level << np.uint64(LEVEL_BITS)) | (ngrams >> np.uint64(64 - LEVEL_BITS))).view(np.int64)


def rarest_ngrams(documents: DataFrame, levels, repeated, words: int, percent: int) -> DataFrame:
    """(doc_id, ngram, size_reach): the n-grams of each set that a similar set may meet first.

    ``size_reach`` is the set's size << 32 | its reach: the largest size that a similar set can have
    if this n-gram is the first that both share. All n-grams before it are then lost for the overlap.
    Of the ``repeated`` sets, only the texts with the first id have rows.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            sets = shingle_sets(data, offsets, words)
            sizes = np.array([len(s) for s in sets])
            known, first = repeated.value
            own, ids = digests(sets), pc.fill_null(batch.column("doc_id"), -1).to_numpy()
            at = np.searchsorted(known, own)
            copy = (np.append(known, 0)[at] == own) & (np.append(first, -1)[at] != ids) & (at < len(known))
            prefix = np.where((sizes > 0) & ~copy, sizes - -(-percent * sizes // 100) + 1, 0)
            total = int(prefix.sum())
            place = np.arange(total) - np.repeat(np.cumsum(prefix) - prefix, prefix)
            size = np.repeat(sizes, prefix)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(sets)), prefix))),
                "ngram": np.concatenate([in_order(s, levels.value)[:p] for s, p in zip(sets, prefix)]),
                "size_reach": size << 32 | (100 + percent) * (size - place) // percent - size})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        emit, "doc_id long, ngram long, size_reach long")


def size(column: str = "size_reach") -> Column:
    return F.shiftright(column, 32)


def reach(column: str = "size_reach") -> Column:
    return F.col(column).bitwiseAND(F.lit((1 << 32) - 1))


def in_reach(column: str, other: str) -> Column:
    """Whether two sets that share an n-gram can be similar if it is the first they share."""
    return (size(other) <= reach(column)) & (size(column) <= reach(other))


def smallest_leader() -> Column:
    """The size of the smallest set in a group that reaches sets of its own size. In two similar sets
    the smaller one always does, so sets that do not reach this size have no partner here."""
    return F.min(F.when(reach() >= size(), size()))


def candidates(meetings: DataFrame) -> DataFrame:
    """The distinct pairs (a, b) of rows (doc_id, size_reach, other, other_reach) that can be similar."""
    return meetings.where(in_reach("size_reach", "other_reach")).select(
        F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()


class PrefixTree:
    """Ordered sets as paths from a root. Sorted by path, each set is stored with the length of the
    path that it shares with the one before, which is all a depth-first walk needs."""

    def __init__(self, sets: list[np.ndarray]):
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">i8").tobytes())
        self.paths = [sets[i] for i in self.order]
        self.shared = [0]
        for a, b in zip(self.paths, self.paths[1:]):
            n = min(len(a), len(b))
            differ = np.flatnonzero(a[:n] != b[:n])
            self.shared.append(int(differ[0]) if len(differ) else n)

    def similar(self, probe: np.ndarray, percent: int, step: int = 256) -> list[int]:
        """The numbers of the sets similar enough to ``probe``, whose n-grams are in descending order."""
        found, size = [], len(probe)
        ascending = probe[::-1]
        # hits[d]: overlap of the current path's first d n-grams; valid up to depth `known`
        hits, known = np.zeros(1, np.int64), 0
        for i, path, shared in zip(self.order, self.paths, self.shared):
            known = min(known, shared)
            need = -(-percent * (size + len(path)) // (100 + percent))
            if len(path) + 1 > len(hits):
                hits = np.concatenate([hits, np.zeros(len(path) + 1 - len(hits), np.int64)])
            while known < len(path) and hits[known] + min(len(path) - known, size - hits[known]) >= need:
                part = path[known:known + step]
                at = np.minimum(np.searchsorted(ascending, part), size - 1)
                hits[known + 1:known + 1 + len(part)] = hits[known] + np.cumsum(ascending[at] == part)
                known += len(part)
            if known == len(path) and hits[known] >= need:
                found.append(i)
        return found


def likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose bitmaps leave a link possible. ``sets`` has (doc_id, n_shingles, bits)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            keep = may_link(rows.column("size").to_numpy(), rows.column("other").to_numpy(),
                            rows.column("bits").to_pylist(), rows.column("other_bits").to_pylist(), percent)
            yield rows.select(["a", "b"]).filter(pa.array(keep))

    return pairs.join(sets.toDF("a", "size", "bits"), "a").join(sets.toDF("b", "other", "other_bits"), "b").select(
        "a", "b", "size", "other", "bits", "other_bits").mapInArrow(compare, "a long, b long")


def linked(documents: DataFrame, sets: DataFrame, pairs: DataFrame, levels, words: int, percent: int, path: str) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    spark = documents.sparkSession
    pairs.write.parquet(f"{path}/candidates")
    pairs = spark.read.parquet(f"{path}/candidates")
    own = rows_of(sets.select("doc_id", "n_shingles", "bits"), pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    likely(pairs, own, percent).write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")

    members = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("doc_id"))
    texts = texts_of(documents, members).join(members, "doc_id")
    both = texts.groupBy("a", "b").agg(F.max(F.when(F.col("doc_id") == F.col("a"), F.col("text"))).alias("mine"),
                                       F.max(F.when(F.col("doc_id") == F.col("b"), F.col("text"))).alias("other"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, "other"):
            a, b = rows.column("a").to_numpy(), rows.column("b").to_numpy()
            sets = [in_order(s, levels.value)[::-1] for s in shingle_sets(data, offsets, words)]
            keep = []
            for same in np.split(np.arange(len(a)), np.flatnonzero(np.diff(a)) + 1):
                _, data, offsets = next(text_blocks(iter([rows.slice(same[0], 1)]), "mine"))
                probe = in_order(shingle_sets(data, offsets, words)[0], levels.value)[::-1]
                keep += [same[i] for i in PrefixTree([sets[i] for i in same]).similar(probe, percent)]
            yield pa.record_batch({"a": a[keep], "b": b[keep]})

    both.mapInArrow(compare, "a long, b long").write.parquet(f"{path}/links")
    return spark.read.parquet(f"{path}/links")


def near_copies(documents: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row.

    A text's set holds its distinct runs of ``words`` words, A-Z in lower case; a shorter text has
    its whole word sequence as one. Two texts link when their sets' intersection makes up at least
    ``percent`` of the union; ``component_id`` is the smallest id reachable by links. Null, empty
    and blank texts have an empty set and link with nothing. Other columns are ignored. Sets are
    compared by 64-bit hashes.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "near-copies")
    counts, sets = count_ngrams(documents, words, f"{path}/counts")
    levels = spark.sparkContext.broadcast(frequency_levels(counts))  # COUNTERS numbers, whatever the input
    equal = first_of_equal(sets, f"{path}/equal")
    repeated = spark.sparkContext.broadcast(most_repeated(equal))

    frequent = F.col("ngram") >= (FREQUENT << LEVEL_BITS)
    lane = F.when(frequent, F.pmod(F.hash("doc_id"), F.lit(LANES))).otherwise(0)
    lanes = Window.partitionBy("ngram", "lane")
    group = lanes.orderBy("size_reach", "doc_id")
    met = rarest_ngrams(documents, levels, repeated, words, percent).withColumn("lane", lane).select(
        "*", F.lag(F.struct("doc_id", "size_reach")).over(group).alias("before"),
        F.lead("doc_id").over(group).alias("after"),
        F.first(F.struct("doc_id", "size_reach")).over(group).alias("first"),
        smallest_leader().over(lanes).alias("leader"))
    several = F.col("before").isNotNull() | F.col("after").isNotNull()
    met.where(frequent | several & (F.col("leader") <= reach())).drop("after", "lane", "leader").write.parquet(f"{path}/met")
    met = spark.read.parquet(f"{path}/met")

    near = met.where("before is not null").select(
        "doc_id", "size_reach", F.explode(F.array_distinct(F.array("before", "first"))).alias("near")).select(
        "doc_id", "size_reach", F.col("near.doc_id").alias("other"), F.col("near.size_reach").alias("other_reach"))
    links = linked(documents, sets, candidates(near.where("doc_id != other")), levels, words, percent, f"{path}/neighbours")
    met = met.select("doc_id", "ngram", "size_reach")
    groups = components(links, f"{path}/neighbours/components")

    for step in ("members", "others", "rest"):
        own = met.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        open_groups = own.groupBy("ngram").agg(F.min("component").alias("low"), F.max("component").alias("high"), smallest_leader().alias("leader"))
        own = own.join(open_groups.where("low < high").select("ngram", "leader"), "ngram").where(F.col("leader") <= reach()).drop("leader")
        own.write.parquet(f"{path}/{step}-open")
        own = spark.read.parquet(f"{path}/{step}-open")
        met = own.select("doc_id", "ngram", "size_reach")  # what is settled stays so
        # the same text stands for a component in most of the n-grams that the component shares
        one = F.struct(F.xxhash64("doc_id", F.lit(step)).alias("mark"), "doc_id", "size_reach")
        largest = own.groupBy("ngram", "component").agg(F.count(F.lit(1)).alias("n"), F.min(one).alias("one")).groupBy("ngram").agg(
            F.max(F.struct("n", "component", "one")).alias("top"))
        small = own.join(largest.select("ngram", F.col("top.component").alias("top"), "top.one"), "ngram").where("component != top")
        if step != "rest":
            both = small.select("doc_id", "size_reach", F.col("one.doc_id").alias("other"), F.col("one.size_reach").alias("other_reach"))
        else:
            # all pairs between components; the rows of the largest one are never paired among themselves
            others = own.select(F.col("ngram").alias("shared"), F.col("doc_id").alias("other"), F.col("size_reach").alias("other_reach"),
                                F.col("component").alias("other_component"))
            both = small.drop("one").join(others, (F.col("ngram") == F.col("shared")) & in_reach("size_reach", "other_reach") & F.expr(
                "component != other_component and (other_component = top or doc_id < other)"))
        links = linked(documents, sets, candidates(both), levels, words, percent, f"{path}/{step}")
        links = groups.toDF("a", "b").unionByName(links)
        if step == "rest":
            links = links.unionByName(sets.join(equal, "digest").where("n_shingles > 0 and first < doc_id").select(F.col("first").alias("a"), F.col("doc_id").alias("b")))
        groups = components(links, f"{path}/{step}/components")

    return sets.join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def components(links: DataFrame, path: str) -> DataFrame:
    """(doc_id, component) of the texts that are linked to one with a smaller id.

    Links run from larger to smaller ids. By turns, all that link to a text are linked to the
    smallest id next to it, and all that a text links to are linked to the smallest of them, until
    every component is a star around its smallest id. What a turn changes is stored before it is
    joined, so Spark knows its size and can split the links of a text that very many link to.
    """
    spark = links.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    for turn in itertools.count():
        ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("near")),
                                              F.struct(F.col("b").alias("node"), F.col("a").alias("near")))).alias("end")).select("end.*")
        smaller = F.count_if(F.col("near") < F.col("node"))
        between = stored(ends.groupBy("node").agg(F.min("near").alias("least"), smaller.alias("smaller"), F.count(F.lit(1)).alias("all"))
                         .where("smaller > 1 or smaller = 1 and all > 1").select("node", "least"), f"{turn}-between")
        if between.isEmpty():
            return links.select(F.col("a").alias("doc_id"), F.col("b").alias("component"))
        links = stored(links.join(between, F.col("b") == F.col("node"), "left").select(
            "a", F.coalesce("least", "b").alias("b")).distinct(), f"{turn}-outer")
        several = stored(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"), F.count(F.lit(1)).alias("n"))
                         .where("n > 1").select("node", "least"), f"{turn}-several")
        links = stored(links.join(several, F.col("a") == F.col("node"), "left").select(
            F.when(F.col("b") > F.col("least"), F.col("b")).otherwise(F.col("a")).alias("a"),
            F.coalesce("least", "b").alias("b")).distinct(), f"{turn}-inner")


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """The rows, with all their columns, of the texts with the smallest id of their component."""
    gone = near_copies(documents).where("doc_id != component_id").select("doc_id")
    return documents.join(gone, "doc_id", "left_anti").select(documents.columns)
