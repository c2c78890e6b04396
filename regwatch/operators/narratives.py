"""Narrative text split into numbered lines, reassembled into one text per record."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regwatch.functions.text import fold_text, remove_breaks


def reassemble_lines(lines: DataFrame, keys: Sequence[str], order: str, text: str,
                     out_text: str, out_lines: str = "lines") -> DataFrame:
    """Join numbered lines into one text per key.

    Lines are ordered by ``order`` ascending with nulls last, ties broken by the text in binary
    order, so the result does not depend on arrival order or partitioning. Null texts are
    skipped (but counted in ``out_lines``); line feeds and carriage returns are removed; no
    separator is added and nothing is trimmed. Rows with a null key part are left out.
    """
    keyed = lines.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    piece = F.struct(F.col(order).isNull().alias("n"), F.col(order).alias("o"), F.col(text).alias("t"))
    grouped = keyed.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.when(F.col(text).isNotNull(), piece))).alias("_pieces"),
        F.count(F.lit(1)).alias(out_lines),
    )
    joined = F.array_join(F.transform("_pieces", lambda p: p["t"]), "")
    return grouped.select(*keys, remove_breaks(joined).alias(out_text), out_lines)


def citation_narratives(gen_duty: DataFrame) -> DataFrame:
    """(activity_nr, citation_id, line_text, lines): one narrative per citation."""
    return reassemble_lines(gen_duty, ["activity_nr", "citation_id"], "line_nr", "line_text", "line_text")


def accident_abstracts(abstract: DataFrame) -> DataFrame:
    """(summary_nr, abstract, lines): one narrative per accident."""
    return reassemble_lines(abstract, ["summary_nr"], "line_nr", "abstract_text", "abstract")


def attach_narratives(violations: DataFrame, gen_duty: DataFrame) -> DataFrame:
    """Each violation row with its citation narrative as ``line_text`` (null when none)."""
    text = citation_narratives(gen_duty).select("activity_nr", "citation_id", "line_text")
    return violations.join(text, ["activity_nr", "citation_id"], "left")


def count_occurrences(haystack, needle) -> F.Column:
    """Non-overlapping occurrences of ``needle`` (a non-empty literal) in ``haystack``."""
    h = F.col(haystack) if isinstance(haystack, str) else haystack
    n = F.lit(needle) if isinstance(needle, str) else needle
    return ((F.length(h) - F.length(F.replace(h, n, F.lit("")))) / F.length(n)).cast("int")


def phrase_search(narratives: DataFrame, violation: DataFrame, phrase: str) -> DataFrame:
    """Citations whose narrative contains ``phrase`` regardless of case and spacing.

    Both sides are lower-cased and white-space runs collapsed; ``hits`` counts non-overlapping
    occurrences; ``standard`` is the smallest cited code of the matching violation rows.
    """
    import re

    folded_phrase = re.sub(r"\s+", " ", phrase.lower())
    hits = (
        narratives.select("activity_nr", "citation_id", fold_text("line_text").alias("_folded"))
        .where(F.col("_folded").contains(folded_phrase))
        .select("activity_nr", "citation_id", count_occurrences("_folded", folded_phrase).alias("hits"))
    )
    standards = (
        violation.join(hits.select("activity_nr", "citation_id"), ["activity_nr", "citation_id"], "left_semi")
        .groupBy("activity_nr", "citation_id").agg(F.min("standard").alias("standard"))
    )
    return hits.join(standards, ["activity_nr", "citation_id"], "left")
