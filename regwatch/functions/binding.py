"""Naming an intermediate value inside a Column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once per row however often ``use`` needs it.

    An expression that stands in several places of a ``when`` is otherwise evaluated in each.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
