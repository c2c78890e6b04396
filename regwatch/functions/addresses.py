"""Site addresses: five-digit ZIPs, the one-line geocoding address and its match key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zip5(site_zip) -> Column:
    """A decimal ZIP ('97301', '4154', '97301.0') as five digits; anything else null."""
    z = F.trim(_col(site_zip))
    digits = F.regexp_extract(z, r"^([0-9]+)(\.[0-9]+)?$", 1)
    # integer part without leading zeros, then padded back to five digits
    value = F.regexp_replace(digits, r"^0+(.)", "$1")
    padded = F.when(F.length(value) < 5, F.lpad(value, 5, "0")).otherwise(value)
    return F.when(z.rlike(r"^[0-9]+(\.[0-9]+)?$"), padded)


def _part(c: Column) -> Column:
    return F.when(c != "", c)


def format_address(street, city, state, zip_code) -> Column:
    """``street,city,state,zip`` leaving out null or empty parts; null when nothing is left."""
    parts = [_part(_col(x)) for x in (street, city, state, zip_code)]
    joined = F.concat_ws(",", *parts)
    return F.when(joined != "", joined)


def address_key(address) -> Column:
    """Match key: lower-cased, trimmed, white-space runs made one space, no space beside commas."""
    a = F.trim(F.regexp_replace(F.lower(_col(address)), r"\s+", " "))
    return F.regexp_replace(a, r" ?, ?", ",")


def establishment_name_key(estab_name) -> Column:
    """Establishment name lower-cased, trimmed, white-space runs made one space."""
    return F.trim(F.regexp_replace(F.lower(_col(estab_name)), r"\s+", " "))


def clean_state(site_state) -> Column:
    """State code trimmed and upper-cased."""
    return F.upper(F.trim(_col(site_state)))
