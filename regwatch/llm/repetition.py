"""Quality rules for texts, among them how much of a text repeats itself.

The words of a block of texts are sorted into a suffix array by prefix doubling. From the longest
common prefix of neighbouring suffixes follows the longest repeat that starts at each word; these
spans cover every maximal repeated run of words. A text fails when such spans cover too large a
part of it, or when one repeat is too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from regwatch.llm.arrays import NOT_NEWLINE, NOT_WHITE, hash_spans, mix, runs, text_blocks

SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True


def longest_repeats(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, how many words from there on occur again elsewhere in the same text."""
    n = len(words)
    longest = np.zeros(n, np.int64)
    if n < 2:
        return longest
    # equal words of different texts count as different, so no repeat crosses texts
    key = mix(words ^ mix(text.astype(np.uint64)))
    suffixes = np.argsort(key, kind="stable")
    new = np.concatenate([[True], key[suffixes[1:]] != key[suffixes[:-1]]])
    start = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank = np.empty(n, np.int64)
    rank[suffixes] = start
    ranks, length = [rank], 1
    open_slots = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(open_slots):  # slots whose suffixes agree in their first `length` words
        own = suffixes[open_slots]
        later = own + length
        follow = np.where(later < n, rank[np.minimum(later, n - 1)] + 1, 0)
        own_text, later_text = text[own], text[np.minimum(later, n - 1)]
        follow[later_text != own_text] = 0
        pair = rank[own] * (n + 1) + follow
        order = np.argsort(pair, kind="stable")
        pair, own = pair[order], own[order]
        suffixes[open_slots] = own
        new = np.concatenate([[True], pair[1:] != pair[:-1]])
        rank = rank.copy()
        rank[own] = open_slots[np.maximum.accumulate(np.where(new, np.arange(len(own)), 0))]
        ranks.append(rank)
        open_slots = open_slots[~(new & np.append(new[1:], True))]
        length *= 2
    a, b = suffixes[:-1], suffixes[1:]
    same = ranks[0][a] == ranks[0][b]
    a, b = a[same], b[same]
    common = np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        x, y = a + common, b + common
        inside = np.maximum(x, y) < n
        x, y = np.minimum(x, n - 1), np.minimum(y, n - 1)
        common[inside & (ranks[level][x] == ranks[level][y]) & (x != y)] += 1 << level
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def covered(starts: np.ndarray, lengths, n: int) -> np.ndarray:
    """True for each of n words within any of the spans."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def copies(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, again): items sorted by text and value; ``again`` marks those equal to the one before."""
    key = mix(hashes ^ mix(text.astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    again = np.zeros(len(key), bool)
    again[1:] = key[order[1:]] == key[order[:-1]]
    return order, again


def measure(data: np.ndarray, offsets: np.ndarray, min_repeat: int) -> dict[str, np.ndarray]:
    texts = len(offsets) - 1
    inside = NOT_WHITE[data]

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])

    starts, ends, first = runs(inside, offsets)
    words, text = hash_spans(data, starts, ends), np.repeat(np.arange(texts), np.diff(first))
    n = len(words)

    begin, end, line_first = runs(NOT_NEWLINE[data], offsets)
    line_text = np.repeat(np.arange(texts), np.diff(line_first))
    filled = np.searchsorted(starts, end) > np.searchsorted(ends, begin, "right")
    begin, end, line_text = begin[filled], end[filled], line_text[filled]
    order, again = copies(hash_spans(data, begin, end), line_text)
    dup_lines = np.bincount(line_text[order[again]], minlength=texts)

    repeated = np.zeros(n, bool)
    if n > 2:
        three = np.flatnonzero(text[2:] == text[:-2])
        order, again = copies(mix(mix(mix(words[three]) ^ words[three + 1]) ^ words[three + 2]), text[three])
        twice = three[order[again | np.append(again[1:], False)]]
        repeated = covered(twice, 3, n)

    longest = longest_repeats(words, text)
    long = np.flatnonzero(longest >= min_repeat)
    most = np.zeros(texts, np.int64)
    np.maximum.at(most, text[long], longest[long])
    return {"n_words": np.diff(first), "word_chars": per_text(inside & ((data & 0xC0) != 0x80)),
            "n_symbols": per_text(SYMBOLS[data]), "n_dup_lines": dup_lines,
            "n_repeat_words": np.bincount(text[repeated], minlength=texts),
            "covered_words": np.bincount(text[covered(long, longest[long], n)], minlength=texts), "longest_repeat": most}


def quality(documents: DataFrame, min_words: int = 50, min_repeat: int = 8, max_covered: float = 0.3,
            max_repeat: int = 200, key: str = "doc_id") -> DataFrame:
    """Counts and a verdict for every row; a null text has no words.

    Words are runs of characters other than ASCII white space. ``base_failed``: fewer than
    ``min_words`` words, or over half of them in three-word runs that occur twice. ``kept``: not
    base_failed, repeats of ``min_repeat`` words or more cover at most ``max_covered`` of the
    words (``covered_words``), and none is longer than ``max_repeat`` words (``longest_repeat``).
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            m = measure(data, offsets, min_repeat)
            failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
            kept = ~failed & (m["covered_words"] <= max_covered * m["n_words"]) & (m["longest_repeat"] <= max_repeat)
            yield pa.record_batch({key: batch.column(key), **m, "base_failed": failed, "kept": kept})

    names = "n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, covered_words, longest_repeat".split(", ")
    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, "text").mapInArrow(
        judge, f"`{key}` {kind}, " + ", ".join(f"{x} long" for x in names) + ", base_failed boolean, kept boolean")
