"""Hard negatives against plain Python over made-up vectors."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from regwatch.llm import hard_negatives

SCHEMA = "id long, label int, vector array<float>, rank string, score int"


def brute_force(rows, anchors):
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows}
    out = []
    for a in anchors:
        scores = {i: sum(map(int.__mul__, v, rows[a][1])) for i, (_, v) in rows.items()}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if rows[i][0] == rows[a][0] and i != a][:5]:
            window = [i for i in order if rows[i][0] != rows[a][0] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            out += [(a, p, k + 1, i, scores[p], scores[i]) for k, i in enumerate(window[:3])]
    return sorted(out)


def test_equal_brute_force_over_several_tiles(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", 7)
    rng = random.Random(1)
    rows = [(i, rng.randrange(3), [rng.randrange(-4, 9) / 8 for _ in range(3)]) for i in range(200)]  # many ties
    odd = [(900, None, [1.0, 1.0, 1.0]), (901, 1, None), (902, 1, [1.0, None, 1.0]), (903, 1, [math.nan, 1.0, 1.0]),
           (904, 1, [math.inf, 1.0, 1.0]), (None, 1, [1.0, 1.0, 1.0]), rows[20]]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], SCHEMA)
    found = hard_negatives.mine(table, F.col("id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, range(0, 200, 20))
    assert hard_negatives.mine(table.limit(0), F.col("id") % 20 == 0).count() == 0


def test_matrix_product_is_exact():
    rng = np.random.default_rng(0)
    for shape, size in (((70, 45, 131), 300), ((33, 64, 40), 2**27), ((1, 1, 1), 5), ((0, 4, 3), 5)):
        a, b = rng.integers(-size, size, shape[:2]), rng.integers(-size, size, shape[1:])
        assert (hard_negatives.strassen(a, b) == a @ b).all()


def test_large_scores_are_ordered_like_small_ones():
    scores = np.array([[5, 9, 9, -3, 5]])
    for factor in (1, 2**58):
        ordered, places = hard_negatives.best_first(scores * factor)
        assert places.tolist() == [[1, 2, 0, 4, 3]] and (ordered // factor).tolist() == [[9, 9, 5, 5, -3]]
