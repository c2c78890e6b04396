"""Export options of the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampType

SENTINEL = "-1"


def sentinel_fill(df: DataFrame, sentinel: str = SENTINEL) -> DataFrame:
    """Every column as text with ``sentinel`` in place of nulls (for consumers that cannot
    read empty fields). Dates print as yyyy-MM-dd; numbers in their plain text form."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, DateType):
            text = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, TimestampType):
            text = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        else:
            text = c.cast("string")
        cols.append(F.coalesce(text, F.lit(sentinel)).alias(f.name))
    return df.select(*cols)
