"""Log probabilities of texts under a maximum-entropy model of words in context.

Frequent words fall into classes of about equal weight, all others share the last class. The class
of the next word follows from hashed features of the words before it (the last one, the last two,
and the one before the last) through a softmax over classes; within its class a word has the
probability of its count. The weights are learned by gradient steps in every task over its own
documents, and the tasks' weights are averaged after each round.

Counts of the frequent words go to every task. Those of the others, however many there are, are
joined to the documents' words by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regwatch.llm.arrays import (LOWER, NOT_WHITE, hash_spans, mix, per_task, runs, sum_vectors, text_blocks,
                                 vector_blocks)
from regwatch.session import scratch_path

#: Frequent words, and classes including that of all other words.
FREQUENT, CLASSES = 1 << 17, 32
#: Hashed rows of weights for features.
ROWS = 1 << 14
STEP_TOKENS, RATE = 8192, 0.5
#: Stands for the end of a text.
END = np.uint64(0x5851F42D4C957F2D)
#: A task sums up the counts of about so many distinct words before it hands them on.
HELD_WORDS = 1 << 21


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(tokens, first): hashes of the words in lower case (A-Z), each text's end included."""
    low = LOWER[data]
    starts, ends, first = runs(NOT_WHITE[low], offsets)
    return np.insert(hash_spans(low, starts, ends), first[1:], END), first + np.arange(len(first))


def add_up(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(words)
    words = words[order]
    new = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]])) if len(words) else np.zeros(0, np.int64)
    return words[new], np.add.reduceat(counts[order], new) if len(new) else counts


def count_words(documents: DataFrame) -> DataFrame:
    """(word, n) of every distinct token; words are given by hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts, wait = np.zeros(0, np.uint64), np.zeros(0, np.int64), []

        def merged():
            parts = [add_up(x, np.ones(len(x), np.int64)) for x in wait]
            wait.clear()
            return add_up(np.concatenate([words, *(p[0] for p in parts)]), np.concatenate([counts, *(p[1] for p in parts)]))

        for _, data, offsets in text_blocks(batches):
            wait.append(tokens(data, offsets)[0])
            if len(wait) == 8:
                words, counts = merged()
                if len(words) > HELD_WORDS:
                    yield pa.record_batch({"word": words.view(np.int64), "n": counts})
                    words, counts = words[:0], counts[:0]
        words, counts = merged()
        yield pa.record_batch({"word": words.view(np.int64), "n": counts})

    return documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class WordClasses:
    words: np.ndarray  # hashes of the frequent words, sorted
    counts: np.ndarray
    classes: np.ndarray
    within: np.ndarray  # log10 probability of each word in its class
    tokens: int
    distinct: int
    rest_tokens: int

    def find(self, words: np.ndarray) -> np.ndarray:
        """Places of the words, -1 for those that are not frequent."""
        at = np.searchsorted(self.words, words)
        at[at == len(self.words)] = 0
        return np.where(self.words[at] == words, at, -1) if len(self.words) else np.full(len(words), -1)


def classify(counts: DataFrame, frequent: int = FREQUENT) -> WordClasses:
    """Classes of the ``frequent`` most common words, ties by hash: at most so many reach the driver."""
    total = counts.agg(F.sum("n"), F.count("n")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(frequent).toPandas()
    n = top["n"].to_numpy(np.int64)
    n_all, held = int(total[0] or 0), int(n.sum())
    classes = np.minimum((np.cumsum(n) - n) * (CLASSES - 1) // max(1, held), CLASSES - 2)
    sums = np.bincount(classes, n, CLASSES)
    words = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return WordClasses(words[order], n[order], classes[order], np.log10(n / sums[classes])[order], n_all, int(total[1]), n_all - held)


def features(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Three rows of weights for every token, from the one or two tokens before it in its text."""
    before = [np.full(len(words), END), np.full(len(words), END)]
    place = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
    for k in (1, 2):
        before[k - 1][k:] = np.where(place[k:] >= k, words[:-k], END)
    keys = [mix(before[0]), mix(before[1] + np.uint64(1)), mix(mix(before[1]) ^ before[0])]
    return np.stack([(x % np.uint64(ROWS)).astype(np.int64) for x in keys])


def class_probabilities(weights: np.ndarray, bias: np.ndarray, rows: np.ndarray) -> np.ndarray:
    logits = weights[rows[0]]
    logits += weights[rows[1]]
    logits += weights[rows[2]]
    logits += bias
    logits -= logits.max(1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(1, keepdims=True)
    return logits


def prior(model: WordClasses) -> np.ndarray:
    """The classes' log probabilities without any feature."""
    sums = np.bincount(model.classes, model.counts, CLASSES)
    sums[-1] = model.rest_tokens
    return np.log((sums + 0.5) / (sums.sum() + 0.5 * CLASSES)).astype(np.float32)


def train(documents: DataFrame, shared, rounds: int = 2) -> np.ndarray:
    """The classes' weights; every document is used in one of the rounds."""
    spark = documents.sparkSession
    weights = np.zeros(ROWS * CLASSES + 1, np.float32)
    for number in range(rounds):
        start = spark.sparkContext.broadcast(weights)

        def learn(task: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model, bias = shared.value, prior(shared.value)
            own = start.value[:-1].reshape(ROWS, CLASSES).copy()
            squares, seen = np.full(own.shape, 1.0, np.float32), 0
            for _, data, offsets in text_blocks(batches):
                words, first = tokens(data, offsets)
                rows, at = features(words, first), model.find(words)
                target = np.where(at >= 0, model.classes[at], CLASSES - 1) if len(model.words) else at + CLASSES
                for a in range(0, len(words), STEP_TOKENS):
                    part = rows[:, a:a + STEP_TOKENS]
                    error = class_probabilities(own, bias, part)
                    error[np.arange(part.shape[1]), target[a:a + STEP_TOKENS]] -= 1
                    flat = part.reshape(-1)
                    order = np.argsort(flat, kind="stable")
                    begin = np.flatnonzero(np.concatenate([[True], np.diff(flat[order]) > 0]))
                    touched = flat[order[begin]]
                    gradient = np.add.reduceat(error[order % part.shape[1]], begin, axis=0)
                    squares[touched] += gradient * gradient
                    own[touched] -= RATE * gradient / np.sqrt(squares[touched])
                seen += len(words)
            if seen:
                yield vector_blocks(task, np.append(own * (seen / 1e6), seen / 1e6))

        share = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == number).select("text")
        total = sum_vectors(share.mapInArrow(per_task(learn), "task long, block long, part binary"), len(weights))
        if total[-1]:
            weights = total / total[-1]
    return weights[:-1].reshape(ROWS, CLASSES)


def score(documents: DataFrame, training: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every row of ``documents``.

    Tokens are the words and one end of text. ``score`` is the model's log10 probability of the
    text, ``base_score`` that of single words with 0.5 added to each count. Words that ``training``
    lacks have a count of 0; a null or empty text has only its end. ``doc_id`` must be an integer;
    rows that repeat one are scored together.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "language-model")
    count_words(training).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    model = classify(counts)
    shared = spark.sparkContext.broadcast(model)
    weights = spark.sparkContext.broadcast(train(training, shared))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, bias = shared.value, prior(shared.value)
        for batch, data, offsets in text_blocks(batches):
            words, first = tokens(data, offsets)
            rows, at = features(words, first), model.find(words)
            often = at >= 0
            target = np.full(len(words), CLASSES - 1)
            logs, base = np.zeros(len(words)), np.zeros(len(words))
            target[often], logs[often], base[often] = model.classes[at[often]], model.within[at[often]], np.log10(model.counts[at[often]] + 0.5)
            for a in range(0, len(words), STEP_TOKENS):
                p = class_probabilities(weights.value, bias, rows[:, a:a + STEP_TOKENS])
                logs[a:a + STEP_TOKENS] += np.log10(np.maximum(p[np.arange(len(p)), target[a:a + STEP_TOKENS]], 1e-30))
            text = np.repeat(np.arange(len(batch)), np.diff(first))
            rare = np.flatnonzero(~often)
            # one row per text and rare word, and one per text for all its frequent words
            key = mix(words[rare] ^ mix(text[rare].astype(np.uint64)))
            _, one, times = np.unique(key, return_index=True, return_counts=True)
            one, n, none = rare[one], len(batch), np.zeros(len(one))
            ids = batch.column("doc_id")
            yield pa.record_batch({
                "doc_id": pa.concat_arrays([ids, ids.take(pa.array(text[one]))]),
                # any word will do for a row without rare words; different ones spread the rows
                "word": np.concatenate([mix(np.arange(n, dtype=np.uint64) + words[0]), words[one]]).view(np.int64),
                "times": np.concatenate([np.zeros(n, np.int64), times]),
                "tokens": np.concatenate([np.diff(first), np.zeros(len(one), np.int64)]),
                "known": np.concatenate([np.bincount(text[often], minlength=n), np.zeros(len(one), np.int64)]),
                "base": np.concatenate([np.bincount(text, base, n), none]),
                "logs": np.concatenate([np.bincount(text, logs, n), none])})

    parts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scored, "doc_id long, word long, times long, tokens long, known long, base double, logs double")
    count = F.coalesce("n", F.lit(0))
    own = F.col("times") * F.log10(count + 0.5)
    rest = float(np.log10(model.rest_tokens + 0.5 * (model.distinct - len(model.words) + 1)))
    every = float(np.log10(model.tokens + 0.5 * (model.distinct + 1)))
    return parts.join(counts, "word", "left").groupBy("doc_id").agg(
        F.sum("tokens").alias("n_tokens"),
        F.sum(F.col("known") + F.when(count > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.sum(F.col("base") + own) - F.sum("tokens") * every).alias("base_score"),
        F.sum(F.col("logs") + own - F.col("times") * rest).alias("score"))
