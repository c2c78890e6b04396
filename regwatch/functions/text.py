"""Text and HTML cleaning as native Column expressions.

Stored rule pages are matched with regular expressions rather than a DOM: the pages are
machine-generated and regular, and keeping the work in JVM expressions keeps it inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regwatch.functions.binding import bind

# Named character references decoded by ``decode_entities`` (name -> character).
# &nbsp; becomes a plain space on purpose: cleaned text never carries U+00A0.
NAMED_ENTITIES = {
    "&amp;": "&",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&apos;": "'",
    "&nbsp;": " ",
    "&ndash;": "–",
    "&mdash;": "—",
    "&lsquo;": "‘",
    "&rsquo;": "’",
    "&ldquo;": "“",
    "&rdquo;": "”",
    "&hellip;": "…",
    "&sect;": "§",
    "&para;": "¶",
    "&copy;": "©",
    "&reg;": "®",
    "&deg;": "°",
    "&frac12;": "½",
    "&bull;": "•",
}

_ENTITY_TOKEN = r"(&#[0-9]{1,7};|&#[xX][0-9a-fA-F]{1,6};|&[A-Za-z][A-Za-z0-9]{1,31};|[^&]+|&)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def remove_breaks(c) -> Column:
    """Delete line feeds and carriage returns without adding a space."""
    return F.regexp_replace(_col(c), r"[\r\n]", "")


def collapse_whitespace(c) -> Column:
    """Trim and make every run of white space one space."""
    return F.trim(F.regexp_replace(_col(c), r"\s+", " "))


def strip_markup(c) -> Column:
    """Remove comments, script and style elements with their content, then every tag."""
    s = _col(c)
    s = F.regexp_replace(s, r"(?s)<!--.*?-->", "")
    s = F.regexp_replace(s, r"(?is)<script\b[^>]*>.*?</script\s*>", "")
    s = F.regexp_replace(s, r"(?is)<style\b[^>]*>.*?</style\s*>", "")
    return F.regexp_replace(s, r"(?s)<[^>]*>", "")


def strip_tags(c) -> Column:
    """Remove every tag, adding no space."""
    return F.regexp_replace(_col(c), r"(?s)<[^>]*>", "")


def div_contents(html, opening: str) -> Column:
    """What stands between the tags of every div whose opening tag matches ``opening``, in page order.

    Each div ends at its own closing tag, or with the page if it is never closed. Markup inside
    scripts, styles and comments does not count. The page is cut before each div tag, and the depth
    after each piece tells which closing tag belongs to which div.
    """
    quiet = F.regexp_replace(_col(html), r"(?is)<!--.*?-->|<(script|style)\b[^>]*>.*?</\1\s*>", "")

    def contents(pieces: Column) -> Column:
        def step(piece: Column) -> Column:
            return F.when(piece.rlike(r"(?i)^</div\s*>"), -1).when(piece.rlike(r"(?i)^<div\b"), 1).otherwise(0)

        depths = F.aggregate(pieces, F.array(F.lit(0)), lambda depths, piece: F.array_append(depths, F.element_at(depths, -1) + step(piece)))

        def content(depths: Column, i: Column) -> Column:
            later = F.slice(depths, i + 3, F.size(depths))
            closing = F.array_position(F.transform(later, lambda d: d < F.get(depths, i + 1)), True).cast("int")
            inside = F.array_join(F.slice(pieces, i + 1, F.when(closing > 0, closing).otherwise(F.size(pieces))), "")
            return F.regexp_replace(inside, r"^<[^>]*>", "")

        starts = F.filter(F.transform(pieces, lambda piece, i: F.when(piece.rlike(opening), i)), lambda i: i.isNotNull())
        return bind(depths, lambda depths: F.transform(starts, lambda i: content(depths, i)))

    return bind(F.split(quiet, r"(?i)(?=<div\b)|(?=</div\s*>)"), contents)


def decode_entities(c) -> Column:
    """Decode character references: the named ones above and decimal / hex numeric ones.

    The text is cut into entity and non-entity tokens; each entity token is replaced and the
    tokens are joined again. Values without '&' skip the work.
    """
    s = _col(c)
    names = F.create_map(*[x for k, v in NAMED_ENTITIES.items() for x in (F.lit(k), F.lit(v))])

    def decode_token(t: Column) -> Column:
        dec = F.regexp_extract(t, r"^&#([0-9]+);$", 1)
        hexa = F.regexp_extract(t, r"^&#[xX]([0-9a-fA-F]+);$", 1)
        code = F.when(dec != "", F.conv(dec, 10, 16)).when(hexa != "", hexa)
        as_char = F.decode(F.unhex(F.lpad(code, 8, "0")), "utf-32")
        return F.coalesce(
            F.when(t.startswith("&#") & code.isNotNull() & (F.conv(code, 16, 10).cast("long") <= 0x10FFFF), as_char),
            F.element_at(names, t),
            t,
        )

    tokens = F.regexp_extract_all(s, F.lit(_ENTITY_TOKEN), 1)
    decoded = F.array_join(F.transform(tokens, decode_token), "")
    return F.when(s.contains("&"), decoded).otherwise(s)


def clean_html_text(c) -> Column:
    """Text of an HTML fragment: tags removed (no space added), entities decoded,
    tabs and line breaks removed, trimmed, runs of spaces collapsed to one."""
    s = decode_entities(strip_tags(_col(c)))
    s = F.regexp_replace(s, r"[\t\r\n]", "")
    return F.regexp_replace(F.trim(s), r" {2,}", " ")


def page_text(html) -> Column:
    """Visible text of a whole page, white space collapsed."""
    return collapse_whitespace(decode_entities(strip_markup(_col(html))))


def fold_text(c) -> Column:
    """Case-folded text with white-space runs made one space (for phrase search)."""
    return F.regexp_replace(F.lower(_col(c)), r"\s+", " ")
