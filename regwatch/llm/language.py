"""The languages of a text, word by word, also where it changes between languages.

Every word gets a score for each language: the log probability of its letters, four bytes at a
time. The script of a word's first letter rules out languages that do not use it. The most likely
sequence of languages is then found by Viterbi's method, with a penalty for each switch, so a
text falls into spans of one language each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regwatch.llm.arrays import LETTERS, LOWER, mix, per_task, runs, sum_vectors, text_blocks, vector_blocks

#: Hashed places for runs of four bytes.
PLACES = 1 << 16
#: The first code point of each script range; a range ends where the next begins.
SCRIPTS = {"Latin": 0x0, "Greek": 0x370, "Cyrillic": 0x400, "Armenian": 0x530, "Hebrew": 0x590, "Arabic": 0x600,
           "Indic": 0x900, "Thai": 0xE00, "Tibetan": 0xF00, "Georgian": 0x10A0, "Hangul Jamo": 0x1100,
           "Ethiopic": 0x1200, "other": 0x1380, "Latin extended": 0x1E00, "Greek extended": 0x1F00, "symbols": 0x2000,
           "Kana": 0x3040, "Bopomofo": 0x3100, "Han": 0x3400, "Yi": 0xA000, "Hangul": 0xAC00, "rest": 0xD7B0}
SCRIPT_STARTS = np.array(list(SCRIPTS.values()))
SWITCH = 12.0


@dataclass
class LanguageModel:
    languages: list[str]
    grams: np.ndarray  # log probability of each place, by language
    scripts: np.ndarray  # True where a language uses a script


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first, place of each byte's gram, word of each byte, script of each word) for words of letters."""
    low = LOWER[data]
    letters = LETTERS[low] & ~((low >= 48) & (low <= 57))
    starts, ends, first = runs(letters, offsets)
    at = np.flatnonzero(letters)
    word = np.repeat(np.arange(len(starts)), ends - starts)
    padded = np.concatenate([np.where(letters, low, 0), np.zeros(4, np.uint8)])
    four = np.ndarray((len(low) + 1,), "<u4", padded, strides=(1,))[at]
    # bytes beyond the word do not count: the next word may follow at once in another text
    left = ends[word] - at
    four = four & np.where(left >= 4, 0xFFFFFFFF, (1 << (8 * np.minimum(left, 4))) - 1).astype(np.uint32)
    place = ((four * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64)
    lead, then = low[starts].astype(np.int64), [padded[starts + k].astype(np.int64) & 63 for k in (1, 2, 3)]
    point = np.select([lead < 0x80, lead < 0xE0, lead < 0xF0],
                      [lead, (lead & 31) << 6 | then[0], (lead & 15) << 12 | then[0] << 6 | then[1]],
                      (lead & 7) << 18 | then[0] << 12 | then[1] << 6 | then[2])
    return first, place, word, np.searchsorted(SCRIPT_STARTS, point, "right") - 1


def train(documents: DataFrame) -> LanguageModel:
    """Count runs of bytes over all texts with a language; others are left out."""
    known = documents.where("text is not null and lang is not null").select("text", "lang")
    languages = [r[0] for r in known.select("lang").distinct().orderBy("lang").collect()]
    number = {x: i for i, x in enumerate(languages)}
    width = PLACES + len(SCRIPTS)

    def count(task: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), width))
        for batch, data, offsets in text_blocks(batches):
            first, place, word, script = split_words(data, offsets)
            lang = np.repeat([number[x] for x in batch.column("lang").to_pylist()], np.diff(first)).astype(np.int64)
            total += np.bincount(np.concatenate([lang[word] * width + place, lang * width + PLACES + script]),
                                 minlength=total.size).reshape(total.shape)
        yield vector_blocks(task, total)

    if not languages:
        return LanguageModel([], np.zeros((0, PLACES)), np.zeros((0, len(SCRIPTS)), bool))
    counts = sum_vectors(known.mapInArrow(per_task(count), "task long, block long, part binary"),
                         len(languages) * width).reshape(-1, width)
    grams, scripts = counts[:, :PLACES] + 0.5, counts[:, PLACES:]
    uses = scripts >= 0.01 * np.maximum(1, scripts.sum(1, keepdims=True))
    return LanguageModel(languages, np.log(grams / grams.sum(1, keepdims=True)).astype(np.float32), uses)


def label_words(scores: np.ndarray, first: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The language of every word on each text's best path. All texts advance together, the
    longest first, so those still running are always the leading rows."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    starts, lengths = first[:-1][order], sizes[order]
    steps = int(lengths[0]) if len(lengths) else 0
    running = np.searchsorted(-lengths, -np.arange(steps), "left")
    came = np.empty(len(scores), np.int16)  # the best language before, for a word that switched
    switched = np.zeros(scores.shape, bool)
    best = np.zeros((len(sizes), scores.shape[1]), np.float32)
    for t in range(steps):
        k = running[t]
        at = starts[:k] + t
        now = best[:k]
        if t:
            top = now.argmax(1)
            jump = now[np.arange(k), top][:, None] - switch
            came[at], switched[at] = top, now < jump
            np.maximum(now, jump, out=now)
        now += scores[at]
    labels = np.zeros(len(scores), np.int64)
    current = best.argmax(1)
    for t in range(steps - 1, -1, -1):
        k = running[t]
        at = starts[:k] + t
        now = current[:k]
        labels[at] = now
        if t:
            current[:k] = np.where(switched[at, now], came[at], now)
    return labels


def word_languages(data: np.ndarray, offsets: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, letters, language) of the words of a block."""
    first, place, word, script = split_words(data, offsets)
    letters = np.bincount(word, minlength=first[-1])
    begin = np.concatenate([[0], np.cumsum(letters)[:-1]]) if len(letters) else np.zeros(0, np.int64)
    scores = np.stack([np.add.reduceat(g[place], begin) if len(begin) else np.zeros(0, np.float32) for g in model.grams], 1)
    allowed = model.scripts[:, script].T
    allowed |= ~allowed.any(1, keepdims=True)  # a script that no language uses leaves all of them
    return first, letters, label_words(np.where(allowed, scores, scores - 1000).astype(np.float32), first)


def identify(documents: DataFrame, model: LanguageModel, key: str = "doc_id") -> DataFrame:
    """(key, lang_pred, score, spans) for every row.

    ``lang_pred`` is the language of most letters and ``score`` its share of them; ``spans`` lists
    (language, words) in the text's order. Texts without a letter, null ones among them, get
    ``und`` and 0, as do all texts under a model without languages. Ties go to the language that
    sorts first.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, "und"], object)
        for batch, data, offsets in text_blocks(batches):
            n, count = len(batch), len(names) - 1
            if not count:
                yield pa.record_batch({key: batch.column(key), "lang_pred": ["und"] * n, "score": np.zeros(n),
                                       "spans": pa.array([[]] * n, SPANS)})
                continue
            first, letters, lang = word_languages(data, offsets, shared.value)
            text = np.repeat(np.arange(n), np.diff(first))
            share = np.bincount(text * count + lang, letters, n * count).reshape(n, count)
            total, top = share.sum(1), share.argmax(1)
            wordy = np.flatnonzero(total > 0)
            # bytes beyond ASCII may be punctuation or symbols: ask for a letter where nothing else is
            plain = np.add.reduceat(np.append((data | 32) - np.uint8(97) < 26, False), np.minimum(offsets[:-1], len(data)), dtype=np.int64)
            texts = batch.column("text")
            none = [d for d in wordy if not plain[d] and not any(map(str.isalpha, texts[int(d)].as_py()))]
            total[none] = 0
            begin = np.flatnonzero(np.concatenate([[True], (lang[1:] != lang[:-1]) | (text[1:] != text[:-1])])) if len(lang) else np.zeros(0, np.int64)
            spans = pa.StructArray.from_arrays([pa.array(names[lang[begin]], pa.string()),
                                                pa.array(np.diff(np.append(begin, len(lang))), pa.int64())], ["lang", "words"])
            yield pa.record_batch({
                key: batch.column(key), "lang_pred": pa.array(np.where(total > 0, names[top], "und"), pa.string()),
                "score": np.where(total > 0, share[np.arange(n), top] / np.maximum(total, 1), 0.0),
                "spans": pa.ListArray.from_arrays(pa.array(np.searchsorted(begin, first), pa.int32()), spans)})

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, "text").mapInArrow(
        predict, f"`{key}` {kind}, lang_pred string, score double, spans array<struct<lang: string, words: long>>")


SPANS = pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int64())]))
