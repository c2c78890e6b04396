"""Picking few documents out of many without moving the others' texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ids are first looked up by hash in a list of at most so many places, which every task gets.
PLACES = 1 << 20


def rows_of(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is in ``ids``, and few others.

    The list of places is as long as ``PLACES`` at most, however many ids there are. With far more
    ids than places it lets more rows through; a join on ``doc_id`` is exact in any case.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(PLACES))
    places = ids.select(place.alias("place")).distinct()
    return rows.join(F.broadcast(places), place == F.col("place"), "left_semi")


def texts_of(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, text) of the documents whose ``doc_id`` is in ``ids``, and of few others."""
    return rows_of(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), ids)
