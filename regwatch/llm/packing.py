"""Documents packed into training sequences of a fixed number of tokens.

Every task packs its own share of the pieces by best fit. Nearly full sequences are done; the
others go on as single items to the next round, where the leftovers of several tasks are packed
together, until a round saves no sequence any more.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regwatch.llm.arrays import text_blocks
from regwatch.llm.bpe import WordEncoder
from regwatch.session import scratch_path

#: A sequence this close to full is done.
SPARE = 4
#: Items in one group of a round, on average.
GROUP_ITEMS = 50_000
#: The tokenizer library gets so many words at once; its results take a few kB for each until their ids are read.
WORDS_AT_ONCE = 2048
#: Distinct words that a worker remembers; most words beyond the frequent ones never come again.
REMEMBERED = 1 << 18


@functools.lru_cache(1)
def encoder_of(tokenizer: str) -> WordEncoder:
    """An encoder for a tokenizer's JSON; a worker keeps it between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer)
    library.encode_special_tokens = True  # their strings in a text are ordinary text

    def encode(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw = data.tobytes()
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for at in range(0, len(starts), WORDS_AT_ONCE):
            words = [raw[a:b].decode() for a, b in zip(starts[at:at + WORDS_AT_ONCE].tolist(), ends[at:at + WORDS_AT_ONCE].tolist())]
            found = [x.ids for x in library.encode_batch_fast(words, add_special_tokens=False)]
            ids.append(np.array([i for x in found for i in x], np.uint32))
            counts.append(np.array([len(x) for x in found], np.int64))
        return np.concatenate(ids), np.concatenate(counts)

    return WordEncoder(encode, REMEMBERED)


def cut(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) and the ids if asked for: one piece for a document
    that fits, else pieces of full length but for the first."""
    shared = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        for batch, data, offsets in text_blocks(batches):
            ids, ends = encoder.texts(data, offsets)
            ids = np.insert(ids, ends[1:], end_id).astype("<u4")
            ends = ends + np.arange(len(ends))
            length = np.diff(ends)
            pieces = -(-length // capacity)
            row = np.repeat(np.arange(len(batch)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            head = (length - 1) % capacity + 1
            start = np.where(piece == 0, 0, head[row] + (piece - 1) * capacity)
            size = np.where(piece == 0, head[row], capacity)
            own = [ids[a:a + n] for a, n in zip((ends[row] + start).tolist(), size.tolist())]
            out = {"doc_id": batch.column("doc_id").take(pa.array(row)), "piece": piece.astype(np.int32), "start": start,
                   "length": size, "ids_crc32": pa.array([zlib.crc32(x) for x in own], pa.int64())}
            if with_ids:
                out["ids"] = pa.array([x.astype(np.int32) for x in own], pa.list_(pa.int32()))
            yield pa.record_batch(out)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int], list[int]]:
    """(bin, offset) of each item, taken in the given order, and what each bin holds in the end.

    An item goes to the open bin that it leaves with the least room."""
    room_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has room for r
    bins, offsets, held = [], [], []
    for n in lengths:
        fits = rooms >> n
        if fits:
            room = n + (fits & -fits).bit_length() - 1
            own = room_bins[room].pop()
            if not room_bins[room]:
                rooms &= ~(1 << room)
        else:
            own, room = len(held), capacity
            held.append(0)
        bins.append(own)
        offsets.append(held[own])
        held[own] += n
        if room > n:
            room_bins[room - n].append(own)
            rooms |= 1 << (room - n)
    return bins, offsets, held


def pack_round(items: DataFrame, number: int, groups: int, capacity: int) -> DataFrame:
    """(item, bin, offset, held) for items (item, length), packed within each of ``groups``."""

    def pack(table: pa.Table) -> pa.Table:
        item, length = table.column("item").to_numpy(), table.column("length").to_numpy()
        order = np.lexsort((item, -length))
        bins, offsets, held = best_fit(length[order].tolist(), capacity)
        group = table.column("group")[0].as_py()
        return pa.table({"item": item[order], "bin": np.array(bins, np.int64) + (number << 56 | group << 28),
                         "offset": np.array(offsets, np.int64), "held": np.array(held, np.int64)[bins]})

    return items.withColumn("group", F.pmod(F.xxhash64("item", F.lit(number)), F.lit(groups))).groupBy("group").applyInArrow(
        pack, "item long, bin long, offset long, held long")


def pack(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset), one row per piece.

    A document's tokens are those of its whole text and ``end_id``; a null or empty text has only
    that. Only documents of more than ``capacity`` tokens are cut. ``offset`` is a piece's place in
    its sequence, which has no gaps; ``with_ids`` adds the piece's tokens. Rows that repeat a
    doc_id are packed one by one.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "packing")
    cut(documents, tokenizer_file, capacity, end_id, with_ids).withColumn("item", F.monotonically_increasing_id()) \
        .write.parquet(f"{path}/pieces")
    pieces = spark.read.parquet(f"{path}/pieces")
    items, number, rounds = pieces.select("item", "length"), 0, []
    left = items.count()
    groups = 1 + left // GROUP_ITEMS
    while left:
        pack_round(items, number, groups, capacity).write.parquet(f"{path}/round{number}")
        packed = spark.read.parquet(f"{path}/round{number}")
        rounds.append(packed)
        items = packed.where(f"held < {capacity - SPARE}").select(F.col("bin").alias("item"), F.col("held").alias("length")).distinct()
        before, left = left, items.count()
        if groups == 1 or (number and packed.select("bin").distinct().count() > 0.999 * before):
            break
        groups, number = max(1 + left // GROUP_ITEMS, groups // 8), number + 1
    if not rounds:
        return pieces.withColumns({"sequence_id": F.col("item"), "offset": F.lit(0).cast("long")}).drop("item")

    # follow merged sequences from the last round back to the first
    place = rounds[-1].select("item", "bin", "offset")
    for packed in reversed(rounds[:-1]):
        later = place.select(F.col("item").alias("bin"), F.col("bin").alias("later_bin"), F.col("offset").alias("later_offset"))
        place = packed.join(later, "bin", "left").select(
            "item", F.coalesce("later_bin", "bin").alias("bin"), (F.col("offset") + F.coalesce("later_offset", F.lit(0))).alias("offset"))
    return pieces.join(place.withColumnRenamed("bin", "sequence_id"), "item").drop("item")
