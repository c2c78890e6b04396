"""Near-copy narratives (reused boilerplate) by MinHash signatures and banding.

Each narrative becomes a set of word shingles and a signature of MinHash values, cut into bands.
Texts with equal signatures are one group from the start. The others are grouped around leaders: in
each turn up to four texts of every band are compared with all texts of that band; of two whose
signatures agree in at least ``THRESHOLD`` of all values, the one with the larger key joins the
other. Texts that joined one leave, and leaders leave the bands they have led. The next turn has four
times as many leaders, so few turns are needed until no band has two texts left. Groups are not
chained: every member is similar to the text that names its group. With 8 bands of 5 values, two
narratives with shingle Jaccard similarity 0.8 share a band with probability about 0.96, at 0.9 above
0.99, and at 0.5 about 0.22.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regwatch.session import scratch_path

SHINGLE_WORDS = 3
BANDS = 8
ROWS_PER_BAND = 5
#: Least estimated similarity of a text to the one that names its group.
THRESHOLD = 0.7
#: A group's members are joined to it in so many parts, as one group can hold much of the table.
LANES = 16


def shingle_hashes(text) -> F.Column:
    """Distinct hashes of the word k-shingles of a case-folded, space-normalised text; a text of
    fewer words has one hash for all of them, a text without words none.

    Shingles are built by zipping the word array with its shifted copies, so each lambda
    sees only its own elements and the word split runs once per shift, not once per word.
    """
    folded = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    words = F.split(folded, " ")
    grams = words
    for k in range(1, SHINGLE_WORDS):
        shifted = F.slice(words, k + 1, 1_000_000_000)
        grams = F.zip_with(grams, shifted, lambda a, b: F.concat(a, F.lit(" "), b))
    grams = F.filter(grams, lambda g: g.isNotNull())
    grams = F.when(F.size(words) >= SHINGLE_WORDS, grams).when(folded != "", F.array(folded))
    return F.array_distinct(F.transform(grams, lambda g: F.xxhash64(g)))


def _join_groups(members: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """``members`` with the columns of the rows that ``groups`` has for their ``key``."""
    lane = F.pmod(F.xxhash64("member"), F.lit(LANES))
    spread = groups.withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(LANES - 1).cast("long"))))
    return members.withColumn("lane", lane).join(spread, [key, "lane"]).drop("lane")


def _follow_leaders(texts: DataFrame, path: str) -> DataFrame:
    """(member, name, similarity) of the texts (member, signature) that are similar to one with a smaller key."""
    spark = texts.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    num = BANDS * ROWS_PER_BAND
    agree = F.size(F.filter(F.zip_with("signature", "leader.signature", lambda a, b: a == b), lambda same: same)) / num
    waiting = texts.select("member", "signature", F.explode(F.array(*[
        F.xxhash64(F.lit(b), F.slice("signature", b * ROWS_PER_BAND + 1, ROWS_PER_BAND)) for b in range(BANDS)])).alias("band"))
    followers = None
    for turn in itertools.count():
        shared = waiting.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
        waiting = stored(waiting.join(shared, "band"), f"{turn}-waiting")
        if followers is not None and waiting.isEmpty():
            return followers
        part = F.pmod(F.xxhash64("member"), F.lit(4 ** (turn + 1)))
        leaders = waiting.groupBy("band", part.alias("part")).agg(F.min(F.struct("member", "signature")).alias("leader")).drop("part")
        led = leaders.select("band", F.col("leader.member").alias("member"))
        # of two similar texts the larger one follows, even if it is the leader, so no two follow each other
        found = stored(_join_groups(waiting, leaders, "band").where(F.col("member") != F.col("leader.member")).select(
            F.greatest("member", "leader.member").alias("member"), F.least("member", "leader.member").alias("name"),
            agree.alias("similarity")).where(F.col("similarity") >= THRESHOLD).groupBy(
            "member").agg(F.min(F.struct("name", "similarity")).alias("best")).select("member", "best.*"), f"{turn}-found")
        followers = found if followers is None else followers.unionByName(found)
        waiting = waiting.join(led, ["band", "member"], "left_anti").join(found, "member", "left_anti")


def near_copy_groups(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """(keys..., group key columns prefixed ``group_``, group_size, similarity) for texts in
    groups of two or more near copies; ``keys`` identify a text.

    ``similarity`` is the estimate for a text and the one that names its group. ``group_size``
    counts the members and the one that names the group, which may itself belong to a group with a still smaller key.
    Of texts with equal signatures, the one with the smallest key stands for all.
    """
    path = scratch_path(texts.sparkSession, "similar-texts")
    shingles = texts.select(F.struct(*keys).alias("member"), F.explode(shingle_hashes(F.col(text))).alias("h"))
    num = BANDS * ROWS_PER_BAND
    shingles.groupBy("member").agg(*[F.min(F.hash("h", F.lit(s))).alias(f"m{s}") for s in range(num)]).select(
        "member", F.array(*[f"m{s}" for s in range(num)]).alias("signature")).write.parquet(f"{path}/signatures")
    signed = texts.sparkSession.read.parquet(f"{path}/signatures")
    alike = signed.groupBy("signature").agg(F.min("member").alias("first"), F.count(F.lit(1)).alias("n"))
    followers = _follow_leaders(alike.select(F.col("first").alias("member"), "signature"), path)

    several = alike.where("n > 1").select("signature", "first")
    copies = _join_groups(signed, several, "signature").select("member", "first")
    # copies follow where the first of them does; if it follows no one, it names their group
    copies = copies.join(followers.withColumnRenamed("member", "first"), "first", "left").select(
        "member", F.coalesce("name", "first").alias("name"), F.coalesce("similarity", F.lit(1.0)).alias("similarity"))
    chosen = copies.unionByName(followers.join(several, F.col("member") == F.col("first"), "left_anti"))
    named = chosen.select("name").distinct().withColumnRenamed("name", "member")
    alone = named.join(chosen, "member", "left_anti").select("member", F.col("member").alias("name"), F.lit(1.0).alias("similarity"))
    chosen = chosen.unionByName(alone)
    sizes = chosen.where("member != name").groupBy("name").agg((F.count(F.lit(1)) + 1).alias("group_size"))
    return _join_groups(chosen, sizes, "name").select(
        "member.*", *[F.col("name")[k].alias(f"group_{k}") for k in keys], "group_size", "similarity")


def similar_narratives(narratives: DataFrame) -> DataFrame:
    """Citation narratives that are near copies of at least one other narrative."""
    return near_copy_groups(narratives, ["activity_nr", "citation_id"], "line_text")
