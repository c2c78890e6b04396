"""Left joins whose left side may hold many null keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_nonnull(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """``left`` left-joined to ``right`` on ``keys``, with rows whose key has a null part kept
    out of the join: they cannot match, and in a shuffle join they would all land in the one
    partition that null hashes to. They come back with the right side's columns null."""
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    joined = left.where(~has_null).join(right, keys, "left")
    extra = [f for f in right.schema.fields if f.name not in keys]
    nulls = left.where(has_null).select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra])
    return joined.unionByName(nulls)
