"""Byte-level BPE over whole texts: split once, merge each distinct word once.

Words are cut out of a block of texts with array operations and looked up by hash. Those not seen
before are encoded together by replaying the merges in rank order: an index from each rank to the
places where that pair stands says where a merge applies, and only its neighbours change.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
from bisect import bisect_right
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from regwatch.llm.arrays import hash_spans, text_blocks

WHITE, LETTER, NUMBER, OTHER = range(4)
#: Unicode's White_Space property.
SPACES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Distinct words that a task remembers; beyond that it starts anew.
REMEMBERED = 1 << 20


@functools.cache
def character_kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    every = "".join(" " if 0xD800 <= c < 0xE000 else chr(c) for c in range(0x110000))
    for name, kind in (("L", LETTER), ("N", NUMBER)):
        for found in regex.finditer(rf"\p{{{name}}}+", every):
            kinds[found.start():found.end()] = kind
    kinds[SPACES] = WHITE
    return kinds


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, first): where each word begins, and each text's first word.

    As the pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``
    cuts: every byte belongs to one word.
    """
    n = len(data)
    table = character_kinds()
    kind = table[:256][data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        padded = np.concatenate([data, np.zeros(3, np.uint8)])
        a, b, c, d = (padded[lead + k].astype(np.int64) for k in range(4))
        point = np.where(a < 0xE0, (a & 31) << 6 | b & 63, np.where(
            a < 0xF0, (a & 15) << 12 | (b & 63) << 6 | c & 63, (a & 7) << 18 | (b & 63) << 12 | (c & 63) << 6 | d & 63))
        kinds = table[np.minimum(point, 0x10FFFF)]
        kind[lead] = kinds
        for k, longer in enumerate((0xC0, 0xE0, 0xF0), 1):
            kind[lead[a >= longer] + k] = kinds[a >= longer]
    begin = np.ones(n + 1, bool)
    begin[1:-1] = kind[1:] != kind[:-1]
    begin[offsets] = True
    runs = np.flatnonzero(begin)
    text_end = np.zeros(n + 1, bool)
    text_end[offsets] = True

    # the last white character before a word stands alone, or leads the word if it is a space
    white = np.flatnonzero(kind[runs[:-1]] == WHITE)
    after = runs[white + 1]
    after = after[~text_end[after]]
    last = after - 1
    while len(back := np.flatnonzero((data[last] & 0xC0) == 0x80)):
        last[back] -= 1
    begin[last] = True
    begin[after[data[last] == 32]] = False

    # contractions
    quote = np.flatnonzero((data == 39) & begin[:-1])
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    one, two = padded[quote + 1], padded[quote + 2]
    inside = ~text_end[np.minimum(quote + 1, n)]
    short = inside & np.isin(one, [ord(x) for x in "stmd"])
    pairs = np.isin(one.astype(np.int64) << 8 | two, [ord(x) << 8 | ord(y) for x, y in ("re", "ve", "ll")])
    pairs &= inside & ~text_end[np.minimum(quote + 2, n)]
    for found, length in ((quote[short], 2), (quote[pairs], 3)):
        begin[found + 1] = False
        begin[found + length] = True
    starts = np.flatnonzero(begin[:n])
    return starts, np.searchsorted(starts, offsets)


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The given slices of ``flat``, one after the other."""
    ends = np.cumsum(lengths)
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]


class WordEncoder:
    """Ids of texts, from a function that encodes the distinct words at (data, starts, ends) to
    (ids, counts). Words are remembered by hash, one to a slot; one that lost its slot to another
    is encoded again."""

    SLOTS = 1 << 21

    def __init__(self, encode: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]], remembered: int = REMEMBERED):
        self.encode, self.remembered = encode, remembered
        self.forget()

    def forget(self) -> None:
        self.slots = np.zeros(self.SLOTS, np.int32)
        self.hashes, self.starts = np.zeros(1, np.uint64), np.zeros(1, np.int64)
        self.lengths, self.ids = np.full(1, -1), np.zeros(0, np.uint32)

    def texts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets) of a block of texts."""
        starts, first = split_words(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes = hash_spans(data, starts, ends)
        if len(self.hashes) > self.remembered:
            self.forget()
        slots = (hashes & np.uint64(self.SLOTS - 1)).astype(np.int64)
        word = self.slots[slots].astype(np.int64)
        missing = np.flatnonzero((self.hashes[word] != hashes) | (word == 0))
        if len(missing):
            _, new, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
            new = missing[new]
            ids, counts = self.encode(data, starts[new], ends[new])
            word[missing] = len(self.hashes) + which
            self.slots[slots[new]] = len(self.hashes) + np.arange(len(new))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
            self.lengths = np.concatenate([self.lengths, counts])
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
            self.hashes = np.concatenate([self.hashes, hashes[new]])
        lengths = self.lengths[word]
        return gather(self.ids, self.starts[word], lengths), np.concatenate([[0], np.cumsum(lengths)])[first]


class MergeReplay:
    """Encodes distinct words by a rank file's merges."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        self.merges = {ranks[t[:k]] << 32 | ranks[t[k:]]: r for t, r in ranks.items()
                       for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks}
        sizes = np.array([len(t) for t in ranks])
        ends = np.cumsum(sizes)
        self.longest = sizes.max()
        self.token_hashes = np.sort(hash_spans(np.frombuffer(b"".join(ranks), np.uint8), ends - sizes, ends))
        self.two = np.full((256, 256), -1)
        for token, rank in ranks.items():
            if len(token) == 2:
                self.two[token[0], token[1]] = rank

    def alone(self, word: bytes) -> list[int]:
        """One word's ids, always merging its lowest-ranked pair."""
        ids = [self.ranks[word[i:i + 1]] for i in range(len(word))]
        while len(ids) > 1:
            ranks = [self.merges.get(a << 32 | b, 1 << 40) for a, b in zip(ids, ids[1:])]
            low = min(ranks)
            if low == 1 << 40:
                break
            at = ranks.index(low)
            ids[at:at + 2] = [low]
        return ids

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = ends - starts
        text = gather(data, starts, sizes)
        begin = np.cumsum(sizes) - sizes
        n = len(text)
        ids, after, before = self.bytes[text].tolist(), np.arange(1, n + 1), np.arange(-1, n - 1)
        after[begin + sizes - 1], before[begin] = -1, -1
        pairs = np.full(n, -1)
        pairs[:-1] = self.two[text[:-1], text[1:]]
        pairs[after < 0] = -1
        after, before, find = after.tolist(), before.tolist(), self.merges.get

        # where each rank's pair stands; a list of ascending ranks is a heap
        there = np.flatnonzero(pairs >= 0)
        there = there[np.argsort(pairs[there], kind="stable")]
        ranks, cuts = np.unique(pairs[there], return_index=True)
        places = dict(zip(ranks.tolist(), (x.tolist() for x in np.split(there, cuts[1:]))))
        heap, odd = ranks.tolist(), set()
        while heap:
            rank = heapq.heappop(heap)
            for at in sorted(places.pop(rank)):
                right = after[at]
                if right < 0 or ids[at] < 0 or find(ids[at] << 32 | ids[right]) != rank:
                    continue  # an earlier merge took one of the two
                ids[at], ids[right] = rank, -1
                after[at] = follow = after[right]
                left = before[at]
                new = other = None
                if follow >= 0:
                    before[follow] = at
                    new = find(rank << 32 | ids[follow])
                if left >= 0:
                    other = find(ids[left] << 32 | rank)
                for new, where in ((new, at), (other, left)):
                    if new is not None:
                        if new < rank:  # belongs before merges that are done by now
                            odd.add(bisect_right(begin, where) - 1)
                        if new in places:
                            places[new].append(where)
                        else:
                            places[new] = [where]
                            heapq.heappush(heap, new)
        ids = np.array(ids, np.int64)
        counts = np.add.reduceat((ids >= 0).astype(np.int64), begin) if n else np.zeros(0, np.int64)
        ids = ids[ids >= 0]
        # a word that is a token counts as one, even where merges do not lead to it
        short = np.flatnonzero((counts > 1) & (sizes <= self.longest))
        at = np.searchsorted(self.token_hashes, own := hash_spans(text, begin[short], begin[short] + sizes[short]))
        short = short[np.append(self.token_hashes, 0)[at] == own]
        whole = {w: [self.ranks[text[begin[w]:begin[w] + sizes[w]].tobytes()]] for w in short.tolist()}
        redo = {w: self.alone(text[begin[w]:begin[w] + sizes[w]].tobytes()) for w in odd} | whole
        if redo:
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for w, own in redo.items():
                parts[w], counts[w] = np.array(own, np.int64), len(own)
            ids = np.concatenate(parts)
        return ids, counts


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Lines of a token in base64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


@functools.lru_cache(1)
def encoder_of(lines: bytes) -> tuple[WordEncoder, np.ndarray, np.ndarray, np.ndarray]:
    """The encoder of a rank file, and all tokens' bytes, starts and lengths. A worker keeps it between tasks."""
    ranks = read_ranks(lines)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    sizes = np.array([len(t) for t in tokens])
    return WordEncoder(MergeReplay(ranks)), np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(sizes) - sizes, sizes


def encode(documents: DataFrame, rank_file: str, key: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """(key, n_tokens, ids_sha256, decoded_sha256) of every row, and its ids and the text decoded
    from them if ``with_ids``.

    ``ids_sha256`` is that of the decimal ids joined by commas. Special tokens' strings are
    ordinary text. A null text is encoded as an empty one, which has no ids.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, flat, starts, sizes = encoder_of(shared.value)
        digits = [b"%d," % i for i in range(len(sizes))]
        digit_sizes = np.array([len(x) for x in digits])
        digit_flat, digit_starts = np.frombuffer(b"".join(digits), np.uint8), np.cumsum(digit_sizes) - digit_sizes
        for batch, data, offsets in text_blocks(batches):
            ids, ends = encoder.texts(data, offsets)

            def spelled(flat, starts, sizes, cut):
                length = sizes[ids]
                text, at = memoryview(gather(flat, starts[ids], length)), np.concatenate([[0], np.cumsum(length)])[ends]
                return [text[a:max(a, b - cut)] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]

            written, decoded = spelled(digit_flat, digit_starts, digit_sizes, 1), spelled(flat, starts, sizes, 0)
            out = {key: batch.column(key), "n_tokens": np.diff(ends),
                   "ids_sha256": [hashlib.sha256(x).hexdigest() for x in written],
                   "decoded_sha256": [hashlib.sha256(x).hexdigest() for x in decoded]}
            if with_ids:
                out |= {"ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())),
                        "decoded": [bytes(x).decode() for x in decoded]}
            yield pa.record_batch(out)

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, "text").mapInArrow(
        run, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
        + ", ids array<int>, decoded string" * with_ids)
