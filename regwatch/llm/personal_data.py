"""Personal data in texts: known forms first, then what stands behind the same labels.

E-mail and IP addresses, card and phone numbers are found by their form. Many of them follow a
label, such as ``Mobile:`` or ``card #``, or the same few words, such as ``call me on``. These
patterns and the values behind them make up a graph: a pattern is as sure as the values seen behind
it, a value as sure as its best pattern. After a few rounds, patterns that nearly always lead to one
kind of data mark further values as that kind: behind a label whatever their form, behind plain
words only long numbers. All of it is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regwatch.session import scratch_path

# Possessive repeats, and starts only where a run of characters starts or the last match ended,
# keep the search linear in a text's length; they match what the plain forms match.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must contain for a form to be looked for.
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
#: A word, or groups of digits joined by blanks, dots, dashes, slashes or brackets, behind a colon,
#: equals or number sign, and the label before it.
VALUE = (r"(?<=[:=#]|[:=#] )(?:[+(]{0,2}+[0-9]++(?:(?: - |\)?[ ./-]?\(?)[0-9]++(?![:=#]))*+"
         r"|[^\s:=#])\S*+")
LABEL = r"([^\s:=#]+ ?[:=#]+) ?$"
#: Groups of digits in running text, and the one to three plain words before them.
NUMBER = r"[+(]?[0-9]++(?:[ ./()-]{1,2}+[0-9]++)*+"
WORDS = r"(?<!\S)((?:\p{L}[\p{L}']*+ ){0,2}\p{L}[\p{L}']*+) $"
#: Matches whose places are worked out together.
PART = 500


def is_card(found: Column) -> Column:
    """13 to 19 digits whose Luhn sum is a multiple of 10."""
    digits = F.reverse(F.translate(found, " -", ""))
    doubled = F.translate(digits, "0123456789", "0246813579")
    total = F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), lambda sum_, i: sum_ + F.when(
        i % 2 == 0, F.substring(doubled, i, F.lit(1))).otherwise(F.substring(digits, i, F.lit(1))).cast("int"))
    return F.when(F.char_length(digits).between(13, 19), total % 10 == 0).otherwise(False)


def is_ip(found: Column) -> Column:
    """No part above 255, leading zeros aside."""
    return F.forall(F.split(found, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(
        "^(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def is_phone(found: Column) -> Column:
    return F.char_length(F.regexp_replace(found, "[^0-9]", "")).between(9, 15)


def has_number(found: Column) -> Column:
    return found.rlike("[0-9@]")


def is_long_number(found: Column) -> Column:
    """As many digits as phone and card numbers have; dates and prices have fewer."""
    return F.char_length(F.regexp_replace(found, "[^0-9]", "")).between(9, 19)


def endings(words: Column) -> Column:
    """The last word, the last two and the last three of up to three words."""
    return F.array_distinct(F.array(words, F.regexp_extract(words, r"(\S+ \S+)$", 1), F.regexp_extract(words, r"(\S+)$", 1)))


HOLDS = {"email": lambda found: F.lit(True), "ip": is_ip, "card": is_card, "phone": is_phone}
SPAN = "struct<start: int, stop: int, word: string, label: string>"


def matches(text: Column, form: str, holds, label: str = LABEL) -> Column:
    """Spans of all matches that pass the check, with the label before each. Places count
    characters; they follow from the lengths of the matches and of the text between them."""
    none = F.array().cast(f"array<{SPAN}>")

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.char_length(x["gap"])
        stop = start + F.char_length(x["word"])
        span = F.struct(start.alias("start"), stop.alias("stop"), x["word"].alias("word"),
                        F.lower(F.regexp_extract(F.right(x["gap"], F.lit(60)), label, 1)).alias("label"))
        return F.struct(stop.alias("at"), F.when(holds(x["word"]), F.concat(done["spans"], F.array(span))).otherwise(
            done["spans"]).alias("spans"))

    def join(done: Column, part: Column) -> Column:
        moved = F.transform(part["spans"], lambda s: F.struct(
            (s["start"] + done["at"]).alias("start"), (s["stop"] + done["at"]).alias("stop"), s["word"].alias("word"), s["label"].alias("label")))
        return F.struct((done["at"] + part["at"]).alias("at"), F.concat(done["spans"], moved).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    words = F.regexp_extract_all(text, F.lit(form), F.lit(0))
    gaps = F.slice(F.split(text, form, -1), 1, F.greatest(F.size(words), F.lit(0)))
    pairs = F.zip_with(gaps, words, lambda gap, word: F.struct(gap.alias("gap"), word.alias("word")))
    parts = F.transform(F.sequence(F.lit(0), F.floor((F.size(words) - 1) / PART).cast("int")),
                        lambda i: F.aggregate(F.slice(pairs, i * PART + 1, F.lit(PART)), begin, add))
    return F.when(F.size(words) > 0, F.aggregate(parts, begin, join)["spans"]).otherwise(none)


def find_known(documents: DataFrame) -> DataFrame:
    """(doc_id, version, email, ip, card, phone, value, number): spans of each form, of words behind
    a label, and of long numbers behind plain words. ``version`` tells texts with the same id apart."""
    text = F.coalesce("text", F.lit(""))
    empty = F.array().cast(f"array<{SPAN}>")
    rows = documents.select("doc_id", text.alias("text"), F.xxhash64(text).alias("version"), text.rlike("[0-9]").alias("digits"))
    known = [F.when(F.col("text").contains(NEEDS[kind]) & (F.lit(kind == "email") | F.col("digits")),
                    matches(F.col("text"), form, HOLDS[kind])).otherwise(empty).alias(kind) for kind, form in FORMS.items()]
    value = F.when(F.col("text").rlike("[:=#] ?[^ :=#]*[0-9@]"), matches(F.col("text"), VALUE, has_number)).otherwise(empty)
    number = F.when(F.col("digits"), F.filter(matches(F.col("text"), NUMBER, is_long_number, WORDS), lambda s: s["label"] != "")).otherwise(empty)
    return rows.select("doc_id", "version", *known, value.alias("value"), number.alias("number"))


def learn_labels(values: DataFrame, rounds: int = 3, min_seeds: int = 3, min_score: float = 0.7) -> DataFrame:
    """(label, kind) of the labels that lead to one kind of data.

    ``values`` has a row (label, word, kind) for each value; kind is null where its form is none
    of the known ones. A label's score for a kind is the mean over its distinct values, a value's
    that of its best label, or 1 for a known form.
    """
    pairs = values.where("label != ''").groupBy("label", "word").agg(F.max("kind").alias("kind"))
    sizes = pairs.groupBy("label").agg(F.count(F.lit(1)).alias("words"))
    seeds = pairs.where("kind is not null")
    known = seeds.groupBy("label", "kind").agg(F.count(F.lit(1)).alias("seeds")).join(sizes, "label")
    scores = known.select("label", "kind", "seeds", "words", (F.col("seeds") / F.col("words")).alias("score"))
    unknown = pairs.where("kind is null").select("label", "word")
    for _ in range(rounds - 1):
        best = unknown.join(scores.select("label", "kind", "score"), "label").groupBy("word", "kind").agg(F.max("score").alias("score"))
        gained = unknown.join(best, "word").groupBy("label", "kind").agg(F.sum("score").alias("gained"))
        scores = known.join(gained, ["label", "kind"], "left").select(
            "label", "kind", "seeds", "words", ((F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / F.col("words")).alias("score"))
    return scores.where((F.col("seeds") >= min_seeds) & (F.col("score") >= min_score)).groupBy("label").agg(
        F.max_by("kind", F.struct("score", "kind")).alias("kind"))


def overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["stop"]) & (b["start"] < a["stop"])


def find_spans(documents: DataFrame) -> DataFrame:
    """(doc_id, version, email, ip, card, phone, more) for every row: spans (start, stop) of each
    known form, and those (kind, start, stop) that only the label or the words before give away.

    Null and empty texts have none. Places count characters from 0, ``stop`` is exclusive. Rows
    may repeat an id, with the same text or another.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "personal-data")
    find_known(documents).write.parquet(f"{path}/known")
    known = spark.read.parquet(f"{path}/known")

    # a value that a known form covers counts as what that form found there
    form = F.coalesce(*[F.get(F.transform(F.filter(kind, lambda s: overlap(s, F.col("v"))), lambda s: F.struct(
        F.lit(kind).alias("kind"), s["word"].alias("word"))), 0) for kind in FORMS])
    behind_words = F.flatten(F.transform("number", lambda s: F.transform(endings(s["label"]), lambda words: F.struct(
        s["start"].alias("start"), s["stop"].alias("stop"), s["word"].alias("word"), words.alias("label")))))
    values = known.select("doc_id", "version", *FORMS, F.explode(F.concat("value", behind_words)).alias("v")).withColumn("form", form).select(
        "doc_id", "version", "v.start", F.coalesce("form.word", F.regexp_replace("v.word", r"[.,;:!?)\]}>'\"]+$", "")).alias("word"),
        "v.label", "form.kind")
    values.write.parquet(f"{path}/values")
    values = spark.read.parquet(f"{path}/values")
    more = values.where("kind is null").drop("kind").join(learn_labels(values), "label").groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).agg(
        F.array_sort(F.collect_set(F.struct("kind", "start", (F.col("start") + F.char_length("word")).alias("stop")))).alias("more"))
    return known.join(more, same_text(F.col("version")), "left").select(
        "doc_id", "version", *FORMS, F.coalesce("more", F.array().cast("array<struct<kind: string, start: int, stop: int>>")).alias("more"))


def same_text(version: Column) -> Column:
    """Whether a row's id, which may be null, and its text are those that (_id, _version) name."""
    return F.col("doc_id").eqNullSafe(F.col("_id")) & (version == F.col("_version"))


def all_spans(with_more: bool) -> Column:
    """(kind, start, stop), by kind in the order of the forms, then by start."""
    def of(kind: str) -> Column:
        own = F.transform(F.col(kind), lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop")))
        if with_more:
            added = F.filter(F.col("more"), lambda s: s["kind"] == kind)
            own = F.array_sort(F.concat(own, F.transform(added, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop")))))
        return F.transform(own, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")))

    return F.concat(*map(of, FORMS))


def spelled(spans: Column) -> Column:
    """kind:start:stop of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def redact(documents: DataFrame) -> DataFrame:
    """All rows and columns, with ``[EMAIL]`` and the like in place of personal data in ``text``."""
    found = find_spans(documents).select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.array_sort(F.transform(
        all_spans(True), lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind")))).alias("_spans"))
    found = found.where(F.size("_spans") > 0).dropDuplicates(["_id", "_version"])
    text = F.col("text")

    def put(done: Column, s: Column) -> Column:
        before = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        # a span that begins within the last one only makes it longer
        new = F.when(s["start"] >= done["at"], F.concat(done["parts"], F.array(before, F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))))
        return F.struct(F.greatest(done["at"], s["stop"]).alias("at"), new.otherwise(done["parts"]).alias("parts"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate("_spans", begin, put, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.char_length(text))))
    joined = documents.join(found, same_text(F.xxhash64("text")), "left")
    return joined.withColumn("text", F.when(F.col("_spans").isNull(), text).otherwise(clean)).select(
        *[F.col(f"`{c}`") for c in documents.columns])
