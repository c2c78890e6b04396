"""Learned operators by held-out accuracy, and their exact columns against plain Python."""

import math
import random
import re
import zlib
from collections import Counter

from regwatch.llm import language, language_model, toxicity


def made_up_text(rng, letters, n=40):
    return " ".join("".join(rng.choices(letters, k=rng.randrange(2, 7))) for _ in range(n))


def test_toxic_words_are_learned(spark, odd_documents, no_documents):
    rng = random.Random(1)
    rows = [(i, made_up_text(rng, "abcde") + (" vilest" if i % 4 == 0 else "") + made_up_text(rng, "abcde"), int(i % 4 == 0)) for i in range(600)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_on_labels(documents.drop("toxic"), documents.select("doc_id", "toxic"))
    assert len(model.features) < 0.05 * model.size
    scores = {r.doc_id: r.score for r in toxicity.score(documents, model).collect()}
    held_out = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 5 == 0]
    assert sum((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r.score < 0.5 for r in toxicity.score(odd_documents, model).collect())
    kept = toxicity.drop_toxic(odd_documents, model)
    assert kept.columns == odd_documents.columns and kept.count() == odd_documents.count()
    nothing = toxicity.train(no_documents.selectExpr("text", "1 as label"))
    assert [r.score for r in toxicity.score(odd_documents, nothing).collect()] == [0.0] * 8


def test_folds_tell_useful_settings_from_useless_ones(spark, odd_documents):
    rng = random.Random(4)
    rows = [(i, made_up_text(rng, "abcde") + (" vilest" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    labelled = spark.createDataFrame([*rows, (300, None, 0), (301, "not labelled", None)], "doc_id long, text string, label int")
    good = toxicity.fold_loss(labelled, toxicity.Settings(), folds=2)
    # so high a penalty keeps every weight at zero, which leaves the share of the labels
    none = toxicity.fold_loss(labelled, toxicity.Settings(l1=1e6), folds=2)
    assert good < 0.3 < 0.6 < none < 0.75
    assert toxicity.fold_loss(odd_documents.selectExpr("doc_id", "text", "null as label"), toxicity.Settings(), folds=2) == 0


def test_languages_and_where_they_change(spark, odd_documents, no_documents):
    rng = random.Random(2)
    letters = {"aa": "abcdef", "bb": "defghi", "el": "αβγδε"}
    rows = [(i, made_up_text(rng, letters[x]), x) for i, x in enumerate(["aa", "bb", "el"] * 60)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(0, made_up_text(rng, "abcdef"), "aa"), (1, made_up_text(rng, "defghi"), "bb"), (2, made_up_text(rng, "αβγδε"), "el")]
    mixed = new[0][1] + " " + new[1][1]
    found = language.identify(spark.createDataFrame([*new, (3, mixed, ""), (4, "12 — 😀", "")], "doc_id long, text string, lang string"), model)
    rows = {r.doc_id: r for r in found.collect()}
    assert [rows[i].lang_pred for i in range(3)] == ["aa", "bb", "el"]
    assert [s.lang for s in rows[3].spans] == ["aa", "bb"] and abs(rows[3].spans[0].words - 40) <= 2
    assert (rows[4].lang_pred, rows[4].score) == ("und", 0.0)
    assert [r.lang_pred for r in language.identify(odd_documents, model).orderBy("doc_id").collect()][:3] == ["und"] * 3
    assert {r.lang_pred for r in language.identify(odd_documents, language.train(no_documents)).collect()} == {"und"}


def test_likelihoods(spark, odd_documents, no_documents):
    rng = random.Random(3)
    texts = [(i, " ".join(rng.choice(["the cat sat", "a dog ran", "The end"]) for _ in range(30)) + f" rare{i}") for i in range(200)]
    training = spark.createDataFrame(texts, "doc_id long, text string")
    rows = {r.doc_id: r for r in language_model.score(odd_documents, training).collect()}
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    counts = Counter(w for _, t in texts for w in words(t))
    total = sum(counts.values())
    for r in odd_documents.collect():
        own, got = words(r.text), rows[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (got.n_tokens, got.n_known, got.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(got.base_score, base, rel_tol=1e-9) and got.score < 0
    # word order helps the model, not the base
    seen = language_model.score(training, training).selectExpr("sum(score) > sum(base_score) as better").first()
    assert seen.better
    assert language_model.score(odd_documents, no_documents).count() == 8
    assert language_model.score(no_documents, training).count() == 0
