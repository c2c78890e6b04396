"""Licence texts and notices in documents, by how many word pairs they share with known ones.

Three kinds of passages are compared with each known text by Dice's coefficient over distinct word
pairs: lines, paragraphs, and every stretch of as many words as the known text has, so that a notice
is found inside longer lines, and across the line ends and marks of a comment. With a threshold t,
two sets can only match if they share at least t / (2 - t) as many pairs as either holds; documents
that share fewer with a known text are not compared with it.
"""

from __future__ import annotations

import json
import math
from importlib import resources

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regwatch.session import scratch_path

#: Names under which licences are referred to in notices.
TITLES = {
    "MIT": ["MIT License"], "ISC": ["ISC License"], "Zlib": ["zlib License"], "Unlicense": ["Unlicense"],
    "0BSD": ["Zero-Clause BSD License"], "BSL-1.0": ["Boost Software License, Version 1.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"], "EPL-2.0": ["Eclipse Public License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2 license"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3 license"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
}
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
GNU_NOTICE = ("{} is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
              "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
#: A statement that grants nothing; it is listed behind all licences.
RESERVED = "all-rights-reserved"
#: What starts a word; each piece of a text is a word with all that follows up to the next.
WORD_START = r"(?<![\p{L}\p{N}])(?=[\p{L}\p{N}])"
#: Comment marks that are words, at the start of a line.
WORD_MARKS = r"(?im)^[ \t]*(?:dnl|rem)(?=[ \t\r\n])"
KNOWN = "array<struct<id: int, need: int, length: int, pairs: array<bigint>>>"
#: Known texts that need at most so many pairs are only compared around the pairs they share.
SHORT = 50


def known_texts() -> dict[str, list[str]]:
    """Full texts and usual notices by licence, named as in the SPDX list."""
    notices = {name: [f"{start} the {title}" for title in titles for start in ("Released under", "Licensed under", "This work is licensed under")]
               for name, titles in TITLES.items()}
    for short, long in CREATIVE_COMMONS.items():
        notices[f"CC-{short}-4.0"] = [
            f"Licensed under CC {short} 4.0.", f"This work is licensed under a Creative Commons {long} 4.0 International License."]
    notices["Apache-2.0"].append(
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at")
    notices["MPL-2.0"].append("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.")
    for kind, versions in {"": ("2.0", "3.0"), "Lesser ": ("2.1", "3.0"), "Affero ": ("3.0",)}.items():
        for version in versions:
            notices[f"{kind[:1]}GPL-{version}"].append(GNU_NOTICE.format("This program", kind, version.removesuffix(".0")))
    for file in sorted(resources.files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name):
        notices.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text())
    for name, texts in notices.items():
        texts.append(f"SPDX-License-Identifier: {name}")
    return notices | {RESERVED: ["All rights reserved."]}


def word_pairs(text: Column) -> Column:
    """Hashes of the pairs of neighbouring words in lower case, punctuation aside, in their order."""
    words = F.split(F.lower(F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))), " ")
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, count), F.slice(words, 2, count), lambda a, b: F.xxhash64(a, b))


def place_pairs(near: DataFrame, pairs: DataFrame) -> DataFrame:
    """A row for each word pair of a text and each known text it may hold: the place ``at``, whether
    the known text has the pair (``hit``), the place ``last`` where the pair stood before, and the
    ``line`` and ``part`` (paragraph) of its first word, with those of the pair's last place."""
    def cut(column: str) -> Column:
        return F.slice(column, F.col("low") + 1, F.col("high") - F.col("low")).alias(column)

    rows = near.select("row", "pairs", "pieces", F.inline("ids")).select("row", "id", "low", cut("pairs"), cut("pieces"))
    breaks = F.transform("pieces", lambda p: F.when(p.rlike(r"\n[^\p{L}\p{N}\n]*\n"), 2).when(p.contains("\n"), 1).otherwise(0))
    rows = rows.select("row", "id", "low", F.posexplode(F.arrays_zip("pairs", breaks.alias("breaks"))).alias("at", "one")).where(
        "one.pairs is not null").select("row", "id", (F.col("at") + F.col("low")).alias("at"), F.col("one.pairs").alias("pair"),
                                        F.col("one.breaks").alias("break"))
    rows = rows.join(F.broadcast(pairs), ["id", "pair"], "left").repartition("row", "id")
    one = Window.partitionBy("row", "id")
    before = one.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("line", F.coalesce(F.sum((F.col("break") > 0).cast("int")).over(before), F.lit(0))).withColumn(
        "part", F.coalesce(F.sum((F.col("break") > 1).cast("int")).over(before), F.lit(0)))
    same = Window.partitionBy("row", "id", "pair").orderBy("at")
    return rows.select("row", "id", "at", "break", F.col("hit").isNotNull().cast("int").alias("hit"), "line", "part",
                       F.lag("at").over(same).alias("last"), F.lag("line").over(same).alias("last_line"), F.lag("part").over(same).alias("last_part"))


def match_blocks(placed: DataFrame) -> DataFrame:
    """(row, id, start, stop, size, common) of lines and paragraphs: distinct pairs, and those in common."""
    blocks = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("number"), (F.col("break") < least).alias("inside"),
                                (~F.col(kind).eqNullSafe(F.col(f"last_{kind}"))).cast("int").alias("new"))
                       for kind, least in (("line", 1), ("part", 2))])
    return placed.select("row", "id", "at", "hit", F.inline(blocks)).where("inside").groupBy("row", "id", "kind", "number").agg(
        F.min("at").alias("start"), (F.max("at") + 1).alias("stop"), F.sum("new").alias("size"), F.sum(F.col("new") * F.col("hit")).alias("common")).drop(
        "kind", "number")


def match_stretches(placed: DataFrame, lengths: DataFrame) -> DataFrame:
    """(row, id, start, stop, size, common) of the stretches as long as the known text.

    A pair counts in the stretches that hold it and not its last place before: those that start
    behind the last place, or so late that they reach the pair, and at the pair at the latest.
    """
    first = F.greatest(F.coalesce(F.col("last") + 1, F.lit(0)), F.col("at") - F.col("length") + 1)
    steps = placed.join(F.broadcast(lengths), "id").select("row", "id", "length", "hit", F.inline(F.array(
        F.struct(first.alias("start"), F.lit(1).alias("step")), F.struct((F.col("at") + 1).alias("start"), F.lit(-1).alias("step")))))
    so_far = Window.partitionBy("row", "id").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    return steps.select("row", "id", "start", (F.col("start") + F.col("length")).alias("stop"), F.sum("step").over(so_far).alias("size"),
                        F.sum(F.col("step") * F.col("hit")).over(so_far).alias("common"))


def choose(found: Column) -> Column:
    """Matches, best first, without those that lie half or more within a better one, or it in them;
    then the best match of each licence."""
    def shared(a: Column, b: Column) -> Column:
        return 2 * (F.least(a["stop"], b["stop"]) - F.greatest(a["start"], b["start"])) >= F.least(a["stop"] - a["start"], b["stop"] - b["start"])

    free = F.aggregate(F.slice(found, 2, F.size(found)), F.slice(found, 1, 1), lambda kept, m: F.when(
        F.exists(kept, lambda k: shared(k, m)), kept).otherwise(F.concat(kept, F.array(m))))
    return F.aggregate(F.slice(free, 2, F.size(free)), F.slice(free, 1, 1), lambda kept, m: F.when(
        F.exists(kept, lambda k: k["license"] == m["license"]), kept).otherwise(F.concat(kept, F.array(m))))


def find_licenses(documents: DataFrame, notices: dict[str, list[str]] | None = None, threshold: float = 0.8) -> DataFrame:
    """(doc_id, licenses, license, dice) for every row.

    ``licenses`` lists each licence found once, with its best coefficient and the passage that
    reached it, best first, then by the longer known text, then by name. A passage counts for the
    licence that it matches best only. ``license`` and ``dice`` are the first one's, null without
    any, as for null and empty texts. ``notices`` holds the known texts by licence, by default
    those of ``known_texts``.
    """
    spark = documents.sparkSession
    texts = [(i, k, t) for i, (k, t) in enumerate((k, t) for k, ts in (notices or known_texts()).items() for t in ts)]
    known = spark.createDataFrame(texts, "id int, license string, text string").select("id", "license", word_pairs(F.col("text")).alias("pairs")).collect()
    need = {r["id"]: math.ceil(threshold / (2 - threshold) * len(set(r["pairs"])) - 1e-9) for r in known}
    pairs = spark.createDataFrame([(r["id"], p, 1) for r in known for p in set(r["pairs"])], "id int, pair bigint, hit int")
    about = spark.createDataFrame([(r["id"], r["license"], len(r["pairs"]), len(set(r["pairs"]))) for r in known],
                                  "id int, license string, length int, known_size int")
    listed = F.from_json(F.lit(json.dumps([{"id": r["id"], "need": need[r["id"]], "length": len(r["pairs"]), "pairs": sorted(set(r["pairs"]))} for r in known])), KNOWN)
    any_known = F.from_json(F.lit(json.dumps(sorted({p for r in known for p in r["pairs"]}))), "array<bigint>")

    row = F.struct("doc_id", F.xxhash64("text").alias("text")).alias("row")

    def held(x: Column) -> Column:
        """Known texts of which the text has enough pairs, and from where to where they can match:
        as far as their own length around the first and last pair they share with it."""
        def reach(t: Column) -> Column:
            shared, size = F.array_intersect(x["common"], t["pairs"]), F.size(x["pairs"])
            first = F.array_min(F.transform(shared, lambda p: F.array_position(x["pairs"], p))).cast("int")
            last = size + 1 - F.array_min(F.transform(shared, lambda p: F.array_position(x["back"], p))).cast("int")
            short = t["need"] <= SHORT
            return F.struct(t["id"].alias("id"), F.when(short, F.greatest(first - 1 - t["length"], F.lit(0))).otherwise(0).alias("low"),
                            F.when(short, F.least(last + t["length"], size)).otherwise(size).alias("high"))

        return F.transform(F.filter(listed, lambda t: (F.size(x["common"]) >= t["need"]) & (
            F.size(F.array_intersect(x["common"], t["pairs"])) >= t["need"])), reach)

    # values bound by a lambda are worked out once, however often they are used
    def compare(text: Column) -> Column:
        return F.transform(F.transform(F.array(word_pairs(text)), lambda pairs: F.struct(
            pairs.alias("pairs"), F.reverse(pairs).alias("back"), F.array_intersect(pairs, any_known).alias("common"))), lambda x: F.struct(
                text.alias("text"), x["pairs"].alias("pairs"), held(x).alias("ids")))

    texts = F.array(F.regexp_replace("text", WORD_MARKS, ""))
    near = documents.where("text is not null").select(row, F.inline(F.filter(
        F.flatten(F.transform(texts, compare)), lambda x: F.size(x["ids"]) > 0))).select(
        "row", "ids", "pairs", F.filter(F.split("text", WORD_START), lambda p: p.rlike(r"^[\p{L}\p{N}]")).alias("pieces"))
    path = scratch_path(spark, "licenses")
    near.write.parquet(f"{path}/near")
    near = spark.read.parquet(f"{path}/near")
    place_pairs(near, pairs).write.parquet(f"{path}/placed")
    placed = spark.read.parquet(f"{path}/placed")

    dice = 2.0 * F.col("common") / (F.col("size") + F.col("known_size"))
    matched = match_blocks(placed).unionByName(match_stretches(placed, about.select("id", "length"))).join(
        F.broadcast(about), "id").withColumn("minus_dice", -dice).where(F.col("minus_dice") <= -threshold)
    # of stretches that start near each other only the best can count
    match = F.struct((F.col("license") == RESERVED).alias("last"), "minus_dice", (-F.col("known_size")).alias("minus_size"), "license", "start", "stop")
    best = matched.groupBy("row", "id", F.floor(F.col("start") / F.col("length")).alias("near")).agg(F.min(match).alias("match"))
    chosen = best.groupBy("row").agg(F.array_sort(F.collect_list("match")).alias("found")).withColumn("found", choose(F.col("found")))

    def passage(m: Column) -> Column:
        words = F.array_join(F.slice("pieces", m["start"] + 1, m["stop"] - m["start"] + 1), "")
        return F.rtrim(F.regexp_replace(words, r"\s*\n[^\p{L}\p{N}]*$", ""))

    spelled = chosen.join(near.select("row", "pieces").dropDuplicates(["row"]), "row").select("row", F.transform("found", lambda m: F.struct(
        m["license"].alias("license"), (-m["minus_dice"]).alias("dice"), passage(m).alias("passage"))).alias("licenses"))
    licenses = F.coalesce("licenses", F.array().cast("array<struct<license: string, dice: double, passage: string>>"))
    return documents.select("doc_id", row).join(spelled, "row", "left").select("doc_id", licenses.alias("licenses")).select(
        "doc_id", "licenses", F.get("licenses", F.lit(0))["license"].alias("license"), F.get("licenses", F.lit(0))["dice"].alias("dice"))
