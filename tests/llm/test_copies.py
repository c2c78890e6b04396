"""Exact and near copies against plain Python over the same rows."""

import random
import re

import numpy as np

from regwatch.llm import exact_dedup, jaccard_join


def test_filter_passes_all_its_keys_and_few_others():
    rng = np.random.default_rng(1)
    for n in (1, 2, 100, 5000):
        keys = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
        built = exact_dedup.build_filter(keys)
        assert exact_dedup.passes(keys, *built).all()
        assert exact_dedup.passes(rng.integers(0, 2**63, 20_000).astype(np.uint64), *built).mean() < 0.01


def test_of_equal_texts_the_longest_then_first_stays(spark, odd_documents):
    texts = ["a b", "ab ", " a  b", "ab", "c", None, ""]
    rows = exact_dedup.find_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == {
        0: (2, 4, False), 1: (2, 4, False), 2: (2, 4, True), 3: (2, 4, False), 4: (4, 1, True), 5: (5, 2, True), 6: (5, 2, False)}
    left = exact_dedup.drop_copies(odd_documents)
    assert left.columns == odd_documents.columns
    assert {r.doc_id for r in left.collect()} == {2, 3, 5, 6, 7}


def random_texts(spark, n=400):
    rng = random.Random(8)
    rows = [(i, "".join(rng.choice("ab \t") for _ in range(rng.randrange(7)))) for i in range(n)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string")


def test_exact_copies_equal_brute_force(spark):
    rows, documents = random_texts(spark)
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append((-len(text), i))
    expected = {i: (min(group)[1], len(group), min(group)[1] == i) for group in groups.values() for _, i in group}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.find_copies(documents).collect()} == expected


def test_only_what_the_filter_lets_through_meets_the_snapshot(spark, monkeypatch):
    rows, documents = random_texts(spark)
    distinct = len({re.sub(r"\s", "", text) for _, text in rows})
    monkeypatch.setattr(exact_dedup, "screen", lambda groups, filters, shards: groups.select("digest").limit(0))
    assert exact_dedup.find_copies(documents).where("kept").count() > distinct


def test_rows_that_share_an_id_are_told_apart(spark):
    rows = [(1, "some text"), (2, "some text"), (2, "its own text"), (3, "twice"), (3, "twice")]
    left = exact_dedup.drop_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, left.collect())) == [(1, "some text"), (2, "its own text"), (3, "twice")]


def test_different_texts_behind_one_digest_are_noticed(spark):
    documents = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c d"), (4, "cd")], "doc_id long, text string")
    pairs = spark.createDataFrame([("x", 1, 2), ("y", 3, 4)], "digest string, old_id long, new_id long")
    assert [r.digest for r in exact_dedup.different_texts(documents, pairs).collect()] == ["x"]


def components(rows):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
    return {i: (len(s), label[i]) for i, s in sets.items()}


def test_near_copies_equal_brute_force(spark):
    rng, texts = random.Random(3), [None, "", "a b", "A b", "  "]
    for size in (12, 40, 90):
        base = [f"w{rng.randrange(300)}" for _ in range(size)]
        for _ in range(12):  # chains of copies, each with one more word changed
            texts.append(" ".join(base))
            base[rng.randrange(size)] = f"n{rng.randrange(999)}"
    rows = [(i, t) for i, t in enumerate(texts)]
    found = jaccard_join.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(rows)


def test_texts_that_share_a_passage_make_few_pairs(spark, monkeypatch):
    # six tenths of each made-up text are a common passage, too little to link; the last four do link
    passage = " ".join(f"common{i}" for i in range(64))
    texts = [f"{passage} " + " ".join(f"own{n}x{i}" for i in range(40)) for n in range(2000)]
    texts += [f"{passage} " + " ".join(f"near{i}" for i in range(36)) + f" last{n}" for n in range(4)]
    counted, candidates = [], jaccard_join.candidates

    def count(meetings):
        pairs = candidates(meetings)
        counted.append(pairs.count())
        return pairs

    monkeypatch.setattr(jaccard_join, "candidates", count)
    found = jaccard_join.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: min(i, 2000) for i in range(2004)}
    assert sum(counted) < 2 * len(texts)


def test_of_equal_sets_one_text_is_compared(spark, monkeypatch):
    # made-up texts: copies that differ in case and blanks, one near copy, and an id that stands for two texts
    words = [f"w{i}" for i in range(60)]
    texts = [(i, (" " * (1 + i % 3)).join(words).replace("w7", "W7" if i % 2 else "w7")) for i in range(5, 305)]
    texts += [(3, " ".join([*words, "more"])), (9, "another text"), (400, "another text"), (401, None), (None, " ".join(words))]
    counted, candidates = [], jaccard_join.candidates

    def count(meetings):
        pairs = candidates(meetings)
        counted.append(pairs.count())
        return pairs

    monkeypatch.setattr(jaccard_join, "candidates", count)
    found = jaccard_join.near_copies(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 3 for i in [3, *range(5, 305), 400]} | {401: 401, None: None}
    assert sum(counted) < 10


def test_components_of_chains_stars_and_random_links(spark, tmp_path):
    rng = random.Random(5)
    pairs = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 40)] + [(239, i) for i in range(200, 239)]
    pairs += [(rng.randrange(300, 400), rng.randrange(400, 450)) for _ in range(70)]
    label = {i: i for pair in pairs for i in pair}
    for _ in label:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    found = jaccard_join.components(spark.createDataFrame(pairs, "a long, b long"), str(tmp_path)).collect()
    assert sorted((r.doc_id, r.component) for r in found) == sorted((i, c) for i, c in label.items() if i != c)


def test_prefix_tree_finds_what_comparing_finds():
    rng = np.random.default_rng(0)
    sets = [np.sort(rng.choice(40, rng.integers(1, 35), replace=False))[::-1] for _ in range(200)]
    tree = jaccard_join.PrefixTree(sets)
    for probe in sets[:40]:
        expected = [i for i, s in enumerate(sets) if 100 * len(np.intersect1d(s, probe)) >= 75 * len(np.union1d(s, probe))]
        assert sorted(tree.similar(probe, 75, step=4)) == expected


def test_bitmaps_keep_all_similar_sets_and_few_others():
    rng = np.random.default_rng(4)
    base = rng.integers(0, 2**63, 3000).astype(np.uint64)
    pairs = []
    for size in (1, 15, 60, 130, 900):
        for new in (0, 1, size // 8, size // 3, size):
            own = rng.integers(0, 2**63, new).astype(np.uint64)
            pairs.append((base[:size], np.unique(np.concatenate([base[new:size], own]))))
    a, b = zip(*pairs)
    kept = jaccard_join.may_link(np.array([len(x) for x in a]), np.array([len(x) for x in b]), [jaccard_join.bitmap(x) for x in a],
                                 [jaccard_join.bitmap(x) for x in b], 75)
    similar = np.array([100 * len(np.intersect1d(x, y)) >= 75 * len(np.union1d(x, y)) for x, y in pairs])
    assert kept[similar].all() and (kept & ~similar).sum() <= 2


def test_odd_and_no_rows(odd_documents, no_documents):
    found = {r.doc_id: r.component_id for r in jaccard_join.near_copies(odd_documents).collect()}
    assert found == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 6, 7: 7}
    assert jaccard_join.near_copies(no_documents).count() == 0
    assert exact_dedup.find_copies(no_documents).count() == 0
