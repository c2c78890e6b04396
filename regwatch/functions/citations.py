"""Citation codes as Column expressions.

Violations cite rules as packed codes such as ``19100147 C04 II B``; the rule tables key their
rows by the dotted paragraph form ``1910.147(c)(4)(ii)(B)``. State rules are cited as
``OAR 437-001-0765(1)(a)`` and keyed by the rule number ``437-001-0765``. The grammar:

1. A value starting ``OAR `` keeps the text after the prefix up to the first ``(``.
2. A value matching ``FEDERAL_PATTERN`` is rewritten part by part.
3. Any other value that starts like a packed federal code (``FALLBACK_PATTERN``) loses its spaces.
4. Anything else is unchanged; null stays null.

Legacy mode reproduces an older normalisation that stripped zeros from both ends of numbers
and left a space before ``(`` in state keys, so old outputs can be compared.
Everything is a native expression: no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from regwatch.functions.binding import bind

# Prefix of state rule citations.
STATE_PREFIX = "OAR "
# Packed federal code: part, section, then letter, number, roman, subletter, subnumber.
FEDERAL_PATTERN = r"^(19\d\d)(\d{4})(?: ([A-Z])(.*?)(?: ([A-Za-z]+)(?: ([A-Za-z])(?: (\d+))?)?)?)?$"
# Codes that look federal but that the pattern above does not parse.
FALLBACK_PATTERN = r"^19\d{6}( |$)"
STATE_KEY_PATTERN = r"^OAR ([^(]*)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip_leading_zeros(c: Column) -> Column:
    # drop leading zeros but keep the last character, so '00' -> '0' and '03' -> '3'
    return F.regexp_replace(c, r"^0+(.)", "$1")


def _strip_zeros_both_ends(c: Column) -> Column:
    return F.regexp_replace(c, r"^0+|0+$", "")


def _paren(c: Column, keep: Column) -> Column:
    return F.when(keep, F.concat(F.lit("("), c, F.lit(")"))).otherwise(F.lit(""))


def state_key(standard, legacy: bool = False) -> Column:
    """Rule number of an ``OAR`` citation: text after the prefix up to the first ``(``.

    Trimmed of spaces by default; legacy mode keeps a space that stood before ``(``.
    Null for values without the prefix.
    """
    s = _col(standard)
    key = F.regexp_extract(s, STATE_KEY_PATTERN, 1)
    if not legacy:
        key = F.trim(key)
    return F.when(s.startswith(STATE_PREFIX), key)


def _after_state_step(standard, legacy: bool) -> Column:
    s = _col(standard)
    return F.when(s.startswith(STATE_PREFIX), state_key(s, legacy)).otherwise(s)


_SEP = "\u001f"


def _with_federal_groups(s: Column, parsed: Callable[[list[Column]], Column], otherwise: Column) -> Column:
    """``parsed`` of the seven groups of ``FEDERAL_PATTERN`` ('' when absent), or ``otherwise`` where it
    does not match. The pattern runs once: its match is replaced by the groups with a separator."""
    joined = F.regexp_replace(s, FEDERAL_PATTERN, _SEP.join(f"${i}" for i in range(1, 8)))
    return bind(joined, lambda j: F.when(j == s, otherwise).otherwise(
        bind(F.split(j, _SEP), lambda parts: parsed([F.get(parts, i) for i in range(7)]))))


def _federal_form(g: list[Column], legacy: bool) -> Column:
    part, section, letter, number, roman, subletter, subnumber = g
    if legacy:
        section_v = F.trim(_strip_zeros_both_ends(section))
        number_v = F.trim(_strip_zeros_both_ends(number))
        subnumber_v = F.trim(_strip_zeros_both_ends(subnumber))
        letter_v, roman_v, subletter_v = F.trim(F.lower(letter)), F.trim(F.lower(roman)), F.trim(subletter)
        # a group that captured something keeps its parentheses even when stripped empty
        keep = [letter != "", number != "", roman != "", subletter != "", subnumber != ""]
    else:
        section_v = _strip_leading_zeros(section)
        number_v = F.trim(_strip_leading_zeros(number))
        subnumber_v = _strip_leading_zeros(subnumber)
        letter_v, roman_v, subletter_v = F.lower(letter), F.lower(roman), subletter
        keep = [letter_v != "", number_v != "", roman_v != "", subletter_v != "", subnumber_v != ""]
    tail = [letter_v, number_v, roman_v, subletter_v, subnumber_v]
    return F.concat(part, F.lit("."), section_v, *[_paren(v, k) for v, k in zip(tail, keep)])


def normalize_citation(standard, legacy: bool = False) -> Column:
    """Dotted paragraph key of a cited code (see the module docstring for the grammar)."""
    def key(s: Column) -> Column:
        other = F.when(s.rlike(FALLBACK_PATTERN), F.replace(s, F.lit(" "), F.lit(""))).otherwise(s)
        return _with_federal_groups(s, lambda groups: _federal_form(groups, legacy), other)

    return bind(_after_state_step(standard, legacy), key)


def citation_shape(standard) -> Column:
    """Shape of a cited code: 'null', 'state', 'federal_N' (N parsed parts), 'fallback' or 'other'."""
    raw = _col(standard)

    def federal(groups: list[Column]) -> Column:
        return F.concat(F.lit("federal_"), sum((g != "").cast("int") for g in groups).cast("string"))

    other = F.when(raw.rlike(FALLBACK_PATTERN), F.lit("fallback")).otherwise(F.lit("other"))
    return F.when(raw.isNull(), F.lit("null")).when(raw.startswith(STATE_PREFIX), F.lit("state")).otherwise(
        _with_federal_groups(raw, federal, other))


def citation_kind(standard) -> Column:
    """'state' for OAR citations, 'null' for a missing code, 'federal' for everything else."""
    s = _col(standard)
    return F.when(s.isNull(), F.lit("null")).when(s.startswith(STATE_PREFIX), F.lit("state")).otherwise(F.lit("federal"))
