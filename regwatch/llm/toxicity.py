"""Toxic texts by logistic regression on hashed words, word stems, word pairs and pairs that
skip a word.

The weights are learned with FTRL-proximal: every coordinate has its own learning rate, and an
L1 penalty leaves most weights at exactly zero, so the model that is sent to the tasks is a
short list of (feature, weight). Each round, every task runs the updates over its own share of
the labelled rows from the common state, and the states are averaged by their numbers of rows.
``fold_loss`` compares settings by cross-validation within the rows given for training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regwatch.llm.arrays import (LETTERS, LOWER, distinct, hash_spans, mix, per_task, runs, sum_vectors, text_blocks,
                                 vector_blocks)
from regwatch.session import scratch_path



@dataclass(frozen=True)
class Settings:
    """What is fixed before the weights are learned."""

    alpha: float = 1.0  # scale of every coordinate's rate
    beta: float = 1.0  # the larger, the slower rates fall at first
    l1: float = 6.0  # weights whose gradients sum up to less stay zero
    l2: float = 0.1
    rounds: int = 4  # passes over the rows
    #: A word's first so many bytes stand for its stem: insults in inflected languages rarely repeat whole.
    stems: tuple[int, ...] = (5, 7)


@dataclass
class ToxicityModel:
    """The weights that are not zero. ``features`` are positions in a table of ``size``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    size: int
    stems: tuple[int, ...]


def feature_keys(data: np.ndarray, offsets: np.ndarray, size: int, stems: tuple[int, ...]) -> np.ndarray:
    """Sorted distinct (text << 32 | feature) of a block of texts."""
    low = LOWER[data]
    starts, ends, first = runs(LETTERS[low], offsets)
    words = hash_spans(low, starts, ends)
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(first)) << np.uint64(32)
    keys = [text | (mix(words) % np.uint64(size))]
    for length in stems:
        long = np.flatnonzero(ends - starts >= length)
        stem = hash_spans(low, starts[long], starts[long] + length)
        keys.append(text[long] | (mix(stem + np.uint64(length)) % np.uint64(size)))
    for gap in (1, 2):
        if len(words) > gap:
            both = mix(mix(words[:-gap] + np.uint64(gap)) ^ words[gap:]) % np.uint64(size)
            keys.append((text[gap:] | both)[text[gap:] == text[:-gap]])
    return distinct(np.concatenate(keys))


def current_weights(z: np.ndarray, n: np.ndarray, use: Settings) -> np.ndarray:
    """The proximal solution; zero wherever the gradients' sum stays within the L1 penalty."""
    return np.where(np.abs(z) <= use.l1, 0, (np.sign(z) * use.l1 - z) / ((use.beta + np.sqrt(n)) / use.alpha + use.l2)).astype(np.float32)


def current_bias(z: float, n: float, use: Settings) -> float:
    """The constant term, which has no penalty."""
    return -z / ((use.beta + np.sqrt(n)) / use.alpha)


def train(labelled: DataFrame, size: int = 1 << 20, shard_rows: int = 5000, use: Settings = Settings()) -> ToxicityModel:
    """Learn from the ``text`` and ``label`` (0 or 1) of all given rows; other rows are left out.

    Rows are shared out in about ``shard_rows`` a task. Without any row, every text scores 0.
    """
    spark = labelled.sparkSession
    path = scratch_path(spark, "toxicity-rows") + "/rows"
    labelled.select("text", F.col("label").cast("double").alias("label")).where(F.col("label").isin(0.0, 1.0)) \
        .write.parquet(path)
    rows = spark.read.parquet(path)
    rows = rows.repartition(1 + rows.count() // shard_rows)
    # the last place of z and n is the bias, after it comes the number of rows
    state = np.zeros(2 * (size + 1) + 1, np.float32)
    for _ in range(use.rounds):
        shared = spark.sparkContext.broadcast(state)

        def learn(task: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            z, n = shared.value[:-1].astype(np.float64).reshape(2, -1)
            seen = 0
            for batch, data, offsets in text_blocks(batches):
                keys = feature_keys(data, offsets, size, use.stems)
                ends = np.searchsorted(keys >> np.uint64(32), np.arange(len(batch) + 1, dtype=np.uint64))
                places = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
                for d, label in enumerate(batch.column("label").to_pylist()):
                    at = np.append(places[ends[d]:ends[d + 1]], size)
                    w = current_weights(z[at], n[at], use)
                    w[-1] = current_bias(z[size], n[size], use)
                    g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
                    z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / use.alpha * w
                    n[at] += g * g
                    seen += 1
            if seen:
                yield vector_blocks(task, np.append(np.concatenate([z, n]) * seen, seen))

        total = sum_vectors(rows.mapInArrow(per_task(learn), "task long, block long, part binary"), len(state))
        shared.destroy()
        if not total[-1]:
            return ToxicityModel(np.zeros(0, np.int64), np.zeros(0, np.float32), -np.inf, size, use.stems)
        state = total / total[-1]
    z, n = state[:-1].reshape(2, -1)
    weights = current_weights(z[:size], n[:size], use)
    kept = np.flatnonzero(weights)
    return ToxicityModel(kept, weights[kept], float(current_bias(z[size], n[size], use)), size, use.stems)


def text_scores(data: np.ndarray, offsets: np.ndarray, model: ToxicityModel, table: np.ndarray) -> np.ndarray:
    """The probability of label 1 for each text of a block."""
    keys = feature_keys(data, offsets, model.size, model.stems)
    weights = table[(keys & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    total = np.bincount((keys >> np.uint64(32)).astype(np.int64), weights, len(offsets) - 1) + model.bias
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-total))


def weight_table(model: ToxicityModel) -> np.ndarray:
    table = np.zeros(model.size, np.float32)
    table[model.features] = model.weights
    return table


def score(documents: DataFrame, model: ToxicityModel, key: str = "doc_id") -> DataFrame:
    """(key, score) of every row; null and empty texts get the score of a text without words."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = weight_table(shared.value)
        for batch, data, offsets in text_blocks(batches):
            yield pa.record_batch({key: batch.column(key), "score": text_scores(data, offsets, shared.value, table)})

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, "text").mapInArrow(scored, f"`{key}` {kind}, score double")


def fold_loss(labelled: DataFrame, use: Settings, folds: int = 4) -> float:
    """Mean log loss over all labelled rows, each scored by a model of the other folds.

    ``labelled`` has ``doc_id``, ``text`` and ``label``; rows with equal texts share a fold.
    Settings can so be compared without a look at any row that is kept for testing.
    """
    fold = F.pmod(F.xxhash64("text"), F.lit(folds))
    losses = []
    for number in range(folds):
        model = train(labelled.where(fold != number), use=use)
        rows = labelled.where((fold == number) & F.col("label").isin(0, 1))
        right = F.when(F.col("label") == 1, F.col("score")).otherwise(1 - F.col("score"))
        losses.append(score(rows, model).join(rows.select("doc_id", "label"), "doc_id").agg(
            F.sum(-F.log(F.greatest(right, F.lit(1e-9)))), F.count(F.lit(1))).first())
    return sum(x[0] or 0.0 for x in losses) / max(1, sum(x[1] for x in losses))


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose text scores below the threshold."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = weight_table(shared.value)
        for batch, data, offsets in text_blocks(batches):
            yield batch.filter(pa.array(text_scores(data, offsets, shared.value, table) < threshold))

    return documents.mapInArrow(clean, documents.schema)


def labelled_texts(documents: DataFrame, labels: DataFrame, max_rows: int = 40_000) -> DataFrame:
    """(doc_id, text, label) of documents that ``labels`` marks as toxic or not.

    Documents whose crc32(doc_id) mod 5 is 0 are kept for testing. Of the others at most
    ``max_rows`` are used, those with the smallest hash of their id, whatever the input's size.
    """
    known = labels.where("toxic in (0, 1) and crc32(cast(doc_id as string)) % 5 != 0")
    some = known.select("doc_id", F.col("toxic").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    # at most max_rows ids: small enough for every task
    return documents.select("doc_id", "text").join(F.broadcast(some), "doc_id")


def train_on_labels(documents: DataFrame, labels: DataFrame, max_rows: int = 40_000) -> ToxicityModel:
    """Learn from ``labelled_texts``."""
    return train(labelled_texts(documents, labels, max_rows))
