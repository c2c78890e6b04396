"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """Calendar day of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def before_utc_day_end(ts, day) -> Column:
    """True when the instant is before the start (UTC) of the day after ``day``."""
    limit = (F.unix_date(_col(day)).cast("long") + 1) * F.lit(_MICROS_PER_DAY)
    return F.unix_micros(_col(ts)) < limit


def snapshot_stamp(day, days_back: int = 0) -> Column:
    """``yyyyMMdd`` text of a date, optionally some days earlier (used in snapshot names)."""
    return F.date_format(F.date_sub(_col(day), days_back), "yyyyMMdd")


def source_key(template: str, *cols) -> Column:
    """A name built from a ``format_string`` template, e.g. a snapshot archive name
    ``source_key('enf_%s_%s.csv.zip', 'dataset', snapshot_stamp('snapshot_date'))``."""
    return F.format_string(template, *[_col(c) for c in cols])


def numbered_keys(template: str, first: int, last: int) -> Column:
    """Array of names for the numbers first..last, e.g. the six state division page urls
    ``numbered_keys('https://state-rules.example.org/rules/final/division-%d.html', 1, 6)``."""
    return F.transform(F.sequence(F.lit(first), F.lit(last)), lambda n: F.format_string(template, n))
