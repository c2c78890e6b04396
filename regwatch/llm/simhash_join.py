"""Near copies by SimHash fingerprints, joined on a grid of bit counts.

A fingerprint's 64 bits are cut into 32 segments of two bits, and each segment is reduced to how
many of its bits are set. The Manhattan distance of two such count vectors is never more than the
number of bits in which the fingerprints differ, so a range join on the counts misses no link. Counts
are written as 00, 01 and 11, which makes their Manhattan distance a bit count as well.

The range join uses a grid: the segments are cut into more blocks than the distance allows, so two
near vectors are equal in some of the blocks, whichever these are. Each choice of blocks is one
grid, and the counts in them name the cell. Points that share a cell are compared by their counts
first and by their fingerprints then. A cell returns one link for each point that joins a group, not
all pairs, and a very full cell is cut into blocks of points that are compared two at a time.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regwatch.llm.arrays import LOWER, NOT_WHITE, runs, text_blocks
from regwatch.llm.jaccard_join import components
from regwatch.session import scratch_path

#: Every other bit: the first one of each segment.
FIRST_BITS = 0x5555555555555555
#: Bits of information in the count of a segment, for the chance that two counts are equal.
SEGMENT_BITS = 1.415
#: The grid is made finer when its cells would hold more points than this on average.
CELL_POINTS = 2000
#: Fuller cells are cut into blocks of so many points.
BLOCK_POINTS = 1 << 15
#: Runs of up to this many points are compared together with those of other cells.
SHORT_RUN = 256
#: Shingles whose bits are counted at once.
STEP = 1 << 18


def text_fingerprints(data: np.ndarray, offsets: np.ndarray, words: int) -> np.ndarray:
    """One fingerprint per text of a block of bytes (see ``fingerprints``)."""
    low = LOWER[data]
    inside = NOT_WHITE[low]
    starts, ends, first = runs(inside, offsets)
    # words of a text with one space between them, so that every shingle is a slice
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    place = np.cumsum(keep) - keep
    joined = np.where(inside, low, 32).astype(np.uint8)[keep].tobytes()
    begin, end = place[starts], place[ends - 1] + 1

    count = np.diff(first)
    shingles = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    text = np.repeat(np.arange(len(count)), shingles)
    at = np.arange(len(text)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + first[text]
    last = at + np.minimum(count[text], words) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(begin[at].tolist(), end[last].tolist())), np.uint64, len(at))

    votes = np.zeros((len(count), 64), np.int64)
    for i in range(0, len(hashes), STEP):
        bits = np.unpackbits(hashes[i:i + STEP].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        own = text[i:i + STEP]
        new = np.flatnonzero(np.diff(own, prepend=-1))
        votes[own[new]] += np.add.reduceat(bits, new, axis=0, dtype=np.int64)
    return np.packbits(2 * votes > shingles[:, None], axis=1, bitorder="little").view(np.uint64).reshape(-1)


def fingerprints(documents: DataFrame, words: int = 4) -> DataFrame:
    """(doc_id, fingerprint) for every row, the fingerprint as a signed 64-bit number.

    A text's shingles are all its runs of ``words`` words, repeats included, A-Z in lower case and
    joined by one space; a shorter text has its whole word sequence as one. A bit is set if more
    than half of the shingles' XXH64 (seed 42) have it. Texts without words have fingerprint zero.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "fingerprint": text_fingerprints(data, offsets, words).view(np.int64)})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(emit, "doc_id long, fingerprint long")


def segment_counts(fingerprint: str) -> Column:
    """Set bits in each two-bit segment, written as 00, 01 or 11 in the segment's place."""
    own, next_bit, firsts = F.col(fingerprint), F.shiftrightunsigned(fingerprint, 1), F.lit(FIRST_BITS)
    either, both = own.bitwiseOR(next_bit).bitwiseAND(firsts), own.bitwiseAND(next_bit).bitwiseAND(firsts)
    return either.bitwiseOR(F.shiftleft(both, 1))


def grid_masks(points: int, distance: int) -> list[int]:
    """One mask for each grid, as signed numbers: the segments whose counts name a cell.

    With b blocks, vectors at most ``distance`` apart are equal in b - distance of them. More blocks
    make smaller cells and more grids; the first b whose cells are small enough is taken.
    """
    for blocks in range(distance + 2, 33):
        if points / 2 ** (32 * SEGMENT_BITS * (blocks - distance) / blocks) <= CELL_POINTS:
            break
    edges = [2 * (32 * i // blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [int(np.array(sum(chosen), np.uint64).view(np.int64)) for chosen in itertools.combinations(parts, blocks - distance)]


def near(codes: np.ndarray, prints: np.ndarray, other_codes: np.ndarray, other_prints: np.ndarray, distance: int) -> np.ndarray:
    """Whether points lie within ``distance``: by their counts, then exactly where these allow it."""
    close = np.bitwise_count(codes ^ other_codes) <= distance
    if close.any():
        at = np.nonzero(close)
        left, right = np.broadcast_to(prints, close.shape), np.broadcast_to(other_prints, close.shape)
        close[at] = np.bitwise_count(left[at] ^ right[at]) <= distance
    return close


def short_links(cell: np.ndarray, codes: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """For each point the first point of its group, within cells of at most ``SHORT_RUN`` points."""
    pairs = [np.zeros((2, 0), np.int64)]
    left = np.arange(len(cell) - 1)
    for step in range(1, SHORT_RUN):
        left = left[left + step < len(cell)]
        left = left[cell[left] == cell[left + step]]
        if not len(left):
            break
        hit = left[near(codes[left], prints[left], codes[left + step], prints[left + step], distance)]
        pairs.append(np.stack([hit, hit + step]))
    a, b = np.concatenate(pairs, axis=1)
    group = np.arange(len(cell))
    while True:
        new = group.copy()
        np.minimum.at(new, a, group[b])
        np.minimum.at(new, b, group[a])
        new = new[new]
        if (new == group).all():
            return group
        group = new


def long_links(codes: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """For each point of one full cell the first point of its group; every point is looked at once
    from the group it belongs to, with a bounded number of comparisons in memory."""
    group, left = np.arange(len(codes)), np.arange(len(codes))
    while len(left):
        first, left = left[0], left[1:]
        front = np.array([first])
        while len(front) and len(left):
            rows = max(1, (1 << 21) // len(left))
            found = np.zeros(len(left), bool)
            for i in range(0, len(front), rows):
                some = front[i:i + rows, None]
                found |= near(codes[some], prints[some], codes[left][None], prints[left][None], distance).any(axis=0)
            front, left = left[found], left[~found]
            group[front] = first
    return group


def cell_links(distance: int):
    """A function for ``mapInArrow`` over points sorted by cell: links (a, b) that join all points of
    a cell that are joined by links within it."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                ends = batch.column("cell")
                # a cell can go on in the next batch; wait until another one starts
                if len(ends) and ends[0] == ends[-1] and held[0].column("cell")[0] == ends[0]:
                    continue
            if not held:
                return
            table = pa.Table.from_batches(held).combine_chunks()
            cell, codes, prints, ids = (table.column(c).to_numpy() for c in ("cell", "counts", "fingerprint", "first_id"))
            full = len(cell) if batch is None else int(np.searchsorted(cell, cell[-1], "left"))
            held = table.slice(full).to_batches()
            cell, codes, prints, ids = cell[:full], codes[:full].view(np.uint64), prints[:full].view(np.uint64), ids[:full]
            if full:
                start = np.flatnonzero(np.diff(cell, prepend=cell[0] - 1))
                size = np.diff(start, append=full)
                group = np.arange(full)
                short = np.flatnonzero(np.repeat(size <= SHORT_RUN, size))
                group[short] = short[short_links(cell[short], codes[short], prints[short], distance)] if len(short) else short
                for i in np.flatnonzero(size > SHORT_RUN):
                    at = slice(start[i], start[i] + size[i])
                    group[at] = start[i] + long_links(codes[at], prints[at], distance)
                linked = np.flatnonzero(group != np.arange(full))
                yield pa.record_batch({"a": ids[linked], "b": ids[group[linked]]})
            if batch is None:
                return

    return compare


def near_copies(documents: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row.

    Two texts link when their fingerprints differ in at most ``distance`` bits (below 31); ``component_id``
    is the smallest id reachable by links, the own one included. Null, empty and blank texts have
    fingerprint zero and link like all others. Rows that repeat an id count one by one. Other columns
    are ignored.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "simhash")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    prints = stored(fingerprints(documents, words), "fingerprints")
    points = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "points")
    masks = grid_masks(points.count(), distance)

    counts = F.col("counts")
    cells = points.withColumn("counts", segment_counts("fingerprint")).select("*", F.explode(F.array(*[
        F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(mask))) for i, mask in enumerate(masks)])).alias("cell"))
    full = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("points")).where(F.col("points") > BLOCK_POINTS).select(
        "cell", F.ceil(F.col("points") / BLOCK_POINTS).cast("int").alias("blocks"))
    # points of a full cell go to all pairs of blocks that their own block is in
    block = F.pmod(F.hash("fingerprint"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64(
        "cell", F.least(block, other), F.greatest(block, other)))
    cells = cells.join(full, "cell", "left").withColumn("cell", F.explode(F.coalesce(pairs, F.array("cell")))).drop("blocks")

    links = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(cell_links(distance), "a long, b long")
    groups = components(stored(links.distinct(), "links"), f"{path}/components")
    named = points.join(groups.withColumnRenamed("doc_id", "first_id"), "first_id", "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
