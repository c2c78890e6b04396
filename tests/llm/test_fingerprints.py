"""Fingerprints and their groups against plain Python over made-up texts."""

import random
import re

import numpy as np
import xxhash

from regwatch.llm import simhash_join


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(prints, distance=4):
    label = {i: i for i in prints}
    for _ in label:
        for a in label:
            for b in label:
                if (prints[a] ^ prints[b]).bit_count() <= distance:
                    label[a] = min(label[a], label[b])
    return label


def check(spark, texts):
    found = simhash_join.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    prints = {i: fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == groups(prints)


def test_groups_equal_brute_force(spark):
    rng, texts = random.Random(2), [None, "", " \n", "One two", "one  TWO", "É é", "a b c d", "a b c d e"]
    for size in (30, 200, 400):
        base = [f"W{rng.randrange(900)}" for _ in range(size)]
        for _ in range(15):  # chains of copies, each with one more word changed
            texts.append(" ".join(base))
            base[rng.randrange(size)] = f"n{rng.randrange(999)}"
    check(spark, texts)


def test_full_cells_are_cut_and_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash_join, "BLOCK_POINTS", 8)
    monkeypatch.setattr(simhash_join, "SHORT_RUN", 4)
    rng = random.Random(3)
    base = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(60):
        own = list(base)
        for _ in range(rng.randrange(9)):
            own[rng.randrange(500)] = f"n{rng.randrange(999)}"
        texts.append(" ".join(own))
    check(spark, texts)


def test_grids_meet_all_near_points():
    rng = np.random.default_rng(1)
    for points in (100, 10**8, 10**10):
        masks = [m % 2**64 for m in simhash_join.grid_masks(points, 4)]
        for _ in range(300):
            a = int(rng.integers(0, 2**63))
            b = a
            for bit in rng.choice(64, 4, replace=False):
                b ^= 1 << int(bit)

            def counts(x):
                first = simhash_join.FIRST_BITS
                return ((x | x >> 1) & first) | (x & x >> 1 & first) << 1

            assert (counts(a) ^ counts(b)).bit_count() <= 4
            assert any(not (counts(a) ^ counts(b)) & m for m in masks)


def test_odd_and_no_rows(odd_documents, no_documents):
    found = {r.doc_id: r.component_id for r in simhash_join.near_copies(odd_documents).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 5, 6: 6, 7: 7}
    assert simhash_join.near_copies(no_documents).count() == 0
