"""Array helpers shared by the text operators: whole texts of an Arrow batch are handled as
one byte array, so splitting, hashing and counting words needs no Python loop per word."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts are handled in blocks of about so many bytes; a longer text forms a block of its own.
BLOCK_BYTES = 2 << 20
#: Words beyond this many bytes are hashed one by one instead of eight bytes at a time.
LONG_WORD = 1024
M1, M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
GOLDEN = np.uint64(0x9E3779B97F4A7C15)

NOT_WHITE = np.ones(256, bool)
NOT_WHITE[[9, 10, 11, 12, 13, 32]] = False
NOT_NEWLINE = np.ones(256, bool)
NOT_NEWLINE[10] = False
#: Letters, digits and every byte of a non-ASCII character.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: Lower case for A-Z only.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, bytes, offsets) for slices of the batches; a null text counts as empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1)
            yield batch.slice(at, to - at), data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
            at = to


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first): maximal runs of true bytes within each text, and the index of
    each text's first run (one entry more than texts)."""
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(inside))]
    begin[edges] = inside[edges]
    end[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * M1
    x = (x ^ (x >> np.uint64(27))) * M2
    return x ^ (x >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; all bytes count."""
    left = ends - starts
    out = mix(left.astype(np.uint64) + GOLDEN)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    for i in np.flatnonzero(left > LONG_WORD):
        out[i] = np.frombuffer(hashlib.blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest(), "<u8")[0]
    live, at = np.flatnonzero((left > 0) & (left <= LONG_WORD)), starts.copy()
    while len(live):
        x, n = eight[at[live]], left[live]
        short = n < 8
        x[short] &= (np.uint64(1) << (n[short].astype(np.uint64) * np.uint64(8))) - np.uint64(1)
        out[live] = mix(out[live] ^ x)
        left[live] -= 8
        at[live] += 8
        live = live[left[live] > 0]
    return out


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first) of all windows of ``size`` words that lie within one text."""
    n = max(0, len(hashes) - size + 1)
    out = mix(hashes[:n] + np.uint64(size))
    for k in range(1, size):
        out = mix(out ^ hashes[k:n + k])
    whole = np.ones(n, bool)
    for k in range(1, size):
        cut = first[1:] - k
        whole[cut[(cut >= first[:-1]) & (cut < n)]] = False
    return out[whole], np.concatenate([[0], np.cumsum(whole)])[np.minimum(first, n)]


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = 5) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its word windows in lower case (A-Z); a text of
    fewer words has one for all of them, a text without words none."""
    low = LOWER[data]
    starts, ends, first = runs(NOT_WHITE[low], offsets)
    words = hash_spans(low, starts, ends)
    grams, at = windows(words, first, size)
    out = []
    for d in range(len(offsets) - 1):
        if at[d + 1] > at[d]:
            out.append(distinct(grams[at[d]:at[d + 1]]))
        elif first[d + 1] > first[d]:
            own = words[first[d]:first[d + 1]]
            out.append(windows(own, np.array([0, len(own)]), len(own))[0])
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def vector_blocks(task: int, vector: np.ndarray, width: int = 1 << 14) -> pa.RecordBatch:
    """One task's partial sums as (task, block, part) rows, blocks of zeros left out."""
    flat = np.ascontiguousarray(vector, np.float32).reshape(-1)
    blocks = [i for i in range(0, len(flat), width) if flat[i:i + width].any()]
    return pa.record_batch({
        "task": pa.array([task] * len(blocks), pa.int64()),
        "block": pa.array([i // width for i in blocks], pa.int64()),
        "part": pa.array([flat[i:i + width].tobytes() for i in blocks], pa.binary()),
    })


def sum_vectors(parts: DataFrame, length: int, fan_in: int = 256, width: int = 1 << 14) -> np.ndarray:
    """The sum of all tasks' vectors, added up in Spark in two levels of at most ``fan_in`` and
    tasks / ``fan_in`` parts. ``length`` is a model's fixed size, so the driver gets as much
    however large the input is."""

    def add(batch: pa.Table) -> pa.Table:
        total = np.zeros(width, np.float64)
        for part in batch.column("part"):
            v = np.frombuffer(part.as_buffer(), np.float32)
            total[:len(v)] += v
        return pa.table({"task": batch.column("task")[:1], "block": batch.column("block")[:1],
                         "part": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    schema = "task long, block long, part binary"
    some = parts.withColumn("task", F.floor(F.col("task") / fan_in)).groupBy("task", "block").applyInArrow(add, schema)
    rows = some.groupBy("block").applyInArrow(add, schema).select("block", "part").toLocalIterator()
    total = np.zeros(-(-length // width) * width, np.float32)
    for row in rows:
        total[row["block"] * width:(row["block"] + 1) * width] = np.frombuffer(row["part"], np.float32)
    return total[:length]


def per_task(fold: Callable[[int, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """A function for ``mapInArrow`` that also gets its task's partition id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        yield from fold(TaskContext.get().partitionId(), batches)

    return run
