"""Hard negatives for contrastive training: rows of other labels that score almost like a positive.

Every anchor is compared with all rows, tile by tile: a task holds one tile of rows and one of
anchors and multiplies them by Strassen's method, in whole numbers. From each tile it keeps the best
few rows for every anchor, and the best few in each window of scores; these short lists merge into
those of all tiles. Positives come first, as they set the windows; only rows of the anchor's own
label are multiplied for them, and only the other ones matter afterwards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regwatch.session import scratch_path

#: Rows and anchors in one tile, on average.
TILE_ROWS, TILE_ANCHORS = 4096, 8192
#: Anchors of a tile that are multiplied at once.
STEP = 1024
#: Matrices with a side up to this are multiplied directly.
LEAF = 32
#: Scores beyond this are not packed with a row's place into one number.
PACKED = 1 << 48


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices; in floating point where that is exact and faster."""
    if not a.size or not b.size:
        return np.zeros((a.shape[0], b.shape[1]), np.int64)
    most = a.shape[1] * max(int(a.max()), -int(a.min())) * max(int(b.max()), -int(b.min()))
    return (a.astype(float) @ b.astype(float)).astype(np.int64) if most < 1 << 53 else a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices from seven products of their quarters, and so on; odd
    sides are filled up with zeros."""
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return product(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    m, k, n = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    p1, p2, p3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    p4, p5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    p6, p7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:rows, :columns]


def best_first(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per line of a matrix: its scores from high to low and their columns, the first of equal ones first."""
    width = scores.shape[1]
    if not scores.size or max(int(scores.max()), -int(scores.min())) < PACKED // width:
        packed = np.sort(-scores * width + np.arange(width), axis=1)
        return -(packed // width), packed % width
    order = np.argsort(-scores, axis=1, kind="stable")
    return np.take_along_axis(scores, order, axis=1), order


def matrix(rows: pa.Table) -> np.ndarray:
    return rows.column("vector").combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def tile_positives(count: int):
    """For a pair of tiles: each anchor's best ``count`` other rows of its label."""

    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        ids, labels, own = rows.column("id").to_numpy(), rows.column("label").to_numpy(), anchors.column("label").to_numpy()
        anchor_ids, vectors, mine = anchors.column("id").to_numpy(), matrix(rows), matrix(anchors)
        found = [np.zeros((3, 0), np.int64)]
        for label in np.unique(own) if len(rows) else []:
            same = np.flatnonzero(labels == label)
            of_label = np.flatnonzero(own == label)
            for at in np.split(of_label, range(STEP, len(of_label), STEP)):
                if not len(same):
                    continue
                # one more than asked for, as the anchor itself can be among them
                scores, order = (x[:, :count + 1] for x in best_first(strassen(mine[at], vectors[same].T)))
                other = ids[same[order]]
                differs = other != anchor_ids[at, None]
                keep = differs & (np.cumsum(differs, axis=1) <= count)
                found.append(np.stack([np.broadcast_to(anchor_ids[at, None], keep.shape)[keep], other[keep], scores[keep]]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), np.concatenate(found, axis=1))))

    return find


def tile_negatives(count: int, low: int, high: int):
    """For a pair of tiles: the best ``count`` rows of other labels in the window of each positive."""

    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        ids, labels, own = rows.column("id").to_numpy(), rows.column("label").to_numpy(), anchors.column("label").to_numpy()
        anchor_ids, vectors, mine = anchors.column("id").to_numpy(), matrix(rows), matrix(anchors)
        positives = anchors.column("positives").to_pylist()
        found = []
        for start in range(0, len(anchors) if len(rows) else 0, STEP):
            at = np.arange(start, min(start + STEP, len(anchors)))
            scores, order = best_first(strassen(mine[at], vectors.T))
            others = labels[order] != own[at, None]
            for i, anchor in enumerate(at):
                other = np.flatnonzero(others[i])
                falling = -scores[i, other]
                for positive in positives[anchor]:
                    score = positive["positive_score"]
                    # the first score of at most high % of the positive one, and the last of at least low %
                    begin = np.searchsorted(falling, -(high * score // 100), "left")
                    end = min(begin + count, np.searchsorted(falling, -low * score // 100, "right"))
                    found += [(anchor_ids[anchor], positive["positive_id"], score, ids[order[i, j]], scores[i, j]) for j in other[begin:end]]
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"),
                                 np.array(found, np.int64).reshape(-1, 5).T)))

    return find


def over_tiles(rows: DataFrame, anchors: DataFrame, sizes: tuple[int, int], find, schema: str) -> DataFrame:
    """``find`` applied to each pair of a tile of rows and a tile of anchors."""
    row_tiles, anchor_tiles = (max(1, -(-n // size)) for n, size in zip(sizes, (TILE_ROWS, TILE_ANCHORS)))

    def tile(tiles: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(tiles))

    def all_tiles(tiles: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1).cast("long")))

    rows = rows.withColumn("row_tile", tile(row_tiles)).withColumn("anchor_tile", all_tiles(anchor_tiles))
    anchors = anchors.withColumn("anchor_tile", tile(anchor_tiles)).withColumn("row_tile", all_tiles(row_tiles))
    return rows.groupBy("row_tile", "anchor_tile").cogroup(anchors.groupBy("row_tile", "anchor_tile")).applyInArrow(find, schema)


def first_ranked(rows: DataFrame, keys: list[str], score: str, other: str, count: int) -> DataFrame:
    """The ``count`` rows with the highest score for each key, ties by the smaller id, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(rows: DataFrame, is_anchor: Column, scale: float = 256.0, positives: int = 5, negatives: int = 3, low: int = 50,
         high: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` has (id, label, vector); ``is_anchor`` picks the anchors by ``id`` or ``label``. Numbers x of
    a vector become floor(``scale`` * x), and a score is the product of two such vectors. An anchor's
    positives are the ``positives`` other rows of its label with the highest scores. For each of them
    follow the ``negatives`` rows of other labels with the highest scores among those that reach
    ``low`` % and at most ``high`` % of the positive score. Equal scores are ordered by the smaller id.

    Rows without an id, a label or a vector, and those with a number that is null or not finite, take no
    part. Of rows that repeat an id, the smallest by label and vector counts. Shorter vectors are
    filled up with zeros. Scores must fit into 63 bits. Other columns are ignored.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "hard-negatives")
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~F.exists(
        "vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = rows.where(usable).select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.transform(
        "vector", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long")).alias("vector"))
    whole.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*").withColumn(
        "anchor", is_anchor).write.parquet(f"{path}/rows")
    stored = spark.read.parquet(f"{path}/rows")
    total, anchors, width = stored.agg(F.count(F.lit(1)), F.count_if("anchor"), F.max(F.size("vector"))).first()
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width or 0) - F.size("vector")))
    vectors = stored.select("id", "label", filled.alias("vector"))
    chosen = stored.where("anchor").select("id", "label", filled.alias("vector"))

    best = over_tiles(vectors, chosen, (total, anchors), tile_positives(positives), "anchor_id long, positive_id long, positive_score long")
    first_ranked(best, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank").write.parquet(f"{path}/positives")
    windows = spark.read.parquet(f"{path}/positives").groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))  # a few for each anchor
    chosen.join(windows, "id").write.parquet(f"{path}/anchors")
    found = over_tiles(vectors, spark.read.parquet(f"{path}/anchors"), (total, anchors), tile_negatives(negatives, low, high),
                       "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return first_ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
