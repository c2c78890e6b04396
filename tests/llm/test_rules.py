"""Personal data, licence notices and repetition against plain Python and hand-written rows."""

import re

import numpy as np

from regwatch.llm import licenses, personal_data, repetition

# made-up identifiers
TEXTS = ["a@b.com_d@e.fg x@y", "1.2.3.4.5.6.7.8 300.1.1.1 001.002.003.0255", "4111 1111 1111 1111 or 4111-1111-1111-1112",
         "😀 call +49 (30) 123456-78, me@x.org", "1 2" * 20_000, "a@b" + ".c" * 20_000, "😀 me@x.org " * 1200, None, ""]


def luhn(word):
    return sum((2 * int(c) - 9 * (c > "4")) if i % 2 else int(c) for i, c in enumerate(re.sub("[^0-9]", "", word)[::-1])) % 10 == 0


FORMS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda w: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda w: all(int(p) <= 255 for p in w.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda w: 13 <= len(re.sub("[^0-9]", "", w)) <= 19 and luhn(w)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda w: 9 <= len(re.sub("[^0-9]", "", w)) <= 15),
}


def test_known_forms_equal_plain_search(spark, no_documents):
    found = personal_data.find_spans(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string"))
    for r in found.collect():
        for kind, (form, holds) in FORMS.items():
            expected = [m.span() for m in re.finditer(form, TEXTS[r.doc_id] or "") if holds(m[0])]
            assert [(s.start, s.stop) for s in r[kind]] == expected
    assert personal_data.find_spans(no_documents).count() == 0


def test_labels_lead_to_unseen_forms(spark):
    rows = [(i, f"Mail: u{i}@x.org ok") for i in range(10)] + [(10, "Mail: u7(at)x2, ok"), (11, "Page: 12 ok")]
    clean = personal_data.redact(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as kind", "text as more"))
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert clean.columns == ["doc_id", "text", "kind", "more"]
    assert (texts[3], texts[10], texts[11]) == ("Mail: [EMAIL] ok", "Mail: [EMAIL], ok", "Page: 12 ok")


def test_values_run_on_over_groups_of_digits(spark):
    # made-up numbers
    forms = ["030 1234 5678", "(030) 1234-5678", "030 - 12 34 56", "030/1234.5678", "0301234567"]
    rows = [(i, f"Tel: +49 30 12345{i:02} ok") for i in range(20)] + [(20 + i, f"Tel: {form}, ok") for i, form in enumerate(forms)]
    rows += [(30, "Tel: 030 1234 Room: 5 ok"), (31, "Tel: " + "1 2" * 20_000)]
    texts = {r.doc_id: r.text for r in personal_data.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [texts[20 + i] for i in range(len(forms))] == ["Tel: [PHONE], ok"] * len(forms)
    assert (texts[30], texts[31]) == ("Tel: [PHONE] Room: 5 ok", "Tel: [PHONE]")


def test_words_lead_to_unseen_forms(spark):
    # made-up numbers
    rows = [(i, f"Please call me on +49 30 12345{i:02} soon") for i in range(8)]
    rows += [(10 + i, f"It has number 12345678{i:02} here") for i in range(8)]
    rows += [(20, "call me on 030-1234567"), (21, "It has number 030-1234567"), (22, "Call me on 12 May 2020")]
    texts = {r.doc_id: r.text for r in personal_data.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [texts[i] for i in (20, 21, 22)] == ["call me on [PHONE]", rows[-2][1], rows[-1][1]]


def test_rows_with_one_id_keep_their_own_spans(spark):
    # made-up addresses
    rows = [(1, "a@b.org first"), (1, "then c@d.org"), (1, "nothing"), (None, "e@f.org"), (2, None)]
    clean = personal_data.redact(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.text for r in clean.collect()} == {"[EMAIL] first", "then [EMAIL]", "nothing", "[EMAIL]", None}


def test_license_notices(spark, odd_documents):
    rows = [(0, "Some code.\nReleased under the MIT license\nmore"), (1, "licensed under the apache license, version 2.0!"),
            (2, "The driver showed a licence."), (3, None), (4, "Data here are under CC BY 4.0, free to share."),
            (5, "Data here are under CC BY 4.0, free to share. My driving license expired.")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.license for r in found] == ["MIT", "Apache-2.0", None, None, "CC-BY-4.0", "CC-BY-4.0"] and found[0].dice == 1.0
    assert licenses.find_licenses(odd_documents).where("license is not null").count() == 0


def test_license_texts_inside_other_text(spark):
    known = licenses.known_texts()
    mit = next(t for t in known["MIT"] if t.startswith("Permission"))
    header = next(t for t in known["GPL-3.0"] if t.startswith("This program")).split()
    comment = "/*\n" + "".join(f" * {' '.join(header[i:i + 9])}\n" for i in range(0, len(header), 9)) + " */\nint main() { return 0; }"
    see = "Released under the MIT License. See the LICENSE file in the project root for details."
    rows = [("text", f"Some words first.\nCopyright (c) 2020 A. Body\n{mit}\nand more words after it"), ("comment", comment), ("see", see),
            ("reserved", "A story.\nAll rights reserved."), ("nc", "Licensed under CC BY-NC 4.0."),
            ("two", f"{comment}\n{see}"), *[(name, texts[-2]) for name, texts in known.items() if len(texts) > 1 and len(texts[-2]) > 500]]
    found = {r.doc_id: r for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert [found[k].license for k in ("text", "comment", "see", "reserved", "nc")] == [
        "MIT", "GPL-3.0", "MIT", licenses.RESERVED, "CC-BY-NC-4.0"]
    assert found["see"].licenses[0].passage == "Released under the MIT License."
    assert {m.license for m in found["two"].licenses} == {"GPL-3.0", "MIT"}
    full = [k for k in found if k in known]
    assert len(full) == 22 and all(found[k].license == k and found[k].dice == 1.0 for k in full)


def test_longest_repeats_equal_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(40):
        texts = [rng.integers(0, 3, rng.integers(0, 20)) for _ in range(3)]
        expected = []
        for x in (t.tolist() for t in texts):
            common = lambda i, j: next((k for k in range(len(x)) if max(i, j) + k >= len(x) or x[i + k] != x[j + k]), len(x))
            expected += [max([common(i, j) for j in range(len(x)) if j != i], default=0) for i in range(len(x))]
        got = repetition.longest_repeats(np.concatenate(texts).astype(np.uint64), np.repeat(np.arange(3), [len(t) for t in texts]))
        assert got.tolist() == expected


def test_quality_verdicts(spark, odd_documents, no_documents):
    fresh = " ".join(f"w{i}" for i in range(100))
    twice = " ".join([*(f"w{i}" for i in range(30)), *(f"v{i}" for i in range(40)), *(f"w{i}" for i in range(30))])
    rows = spark.createDataFrame([(0, fresh), (1, twice), (2, "a b\na b\n\n#")], "doc_id long, text string")
    found = {r.doc_id: r for r in repetition.quality(rows).collect()}
    assert (found[0].kept, found[1].kept, found[1].base_failed) == (True, False, True)
    assert (found[1].covered_words, found[1].longest_repeat) == (60, 30)
    assert (found[2].n_words, found[2].word_chars, found[2].n_symbols, found[2].n_dup_lines, found[2].n_repeat_words) == (5, 5, 1, 1, 0)
    assert [r.n_words for r in repetition.quality(odd_documents).orderBy("doc_id").collect()] == [0, 0, 0, 3, 3, 60_000, 5, 1]
    assert repetition.quality(no_documents).count() == 0
