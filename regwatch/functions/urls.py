"""Hyperlinks in stored pages: extraction and resolution against the page URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# <a ... href="..."> or href='...'; the tag name in any case.
ANCHOR_HREF_PATTERN = r"""(?is)<a\s[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)')"""


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_hrefs(html) -> Column:
    """Array of href values of every <a> element, in document order."""
    tags = F.regexp_extract_all(_col(html), F.lit(ANCHOR_HREF_PATTERN), 0)
    return F.transform(
        tags,
        lambda t: F.when(t.endswith('"'), F.regexp_extract(t, r'"([^"]*)"$', 1)).otherwise(
            F.regexp_extract(t, r"'([^']*)'$", 1)
        ),
    )


def resolve_url(page_url, href) -> Column:
    """Resolve ``href`` against ``page_url``: absolute URLs unchanged, '/x' against the host,
    other relative paths against the page's directory."""
    base = _col(page_url)
    h = F.trim(_col(href))
    origin = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)
    directory = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*://[^?#]*/)", 1)
    directory = F.when(directory == "", F.concat(origin, F.lit("/"))).otherwise(directory)
    scheme = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*):", 1)
    return (
        F.when(h.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), h)
        .when(h.startswith("//"), F.concat(scheme, F.lit(":"), h))
        .when(h.startswith("/"), F.concat(origin, h))
        .when(h.startswith("#") | h.startswith("?"), F.concat(F.regexp_extract(base, r"^([^#]*)", 1), h))
        .otherwise(F.concat(directory, h))
    )


def without_fragment(url) -> Column:
    """URL with any '#...' fragment removed."""
    return F.regexp_replace(_col(url), r"#.*$", "")
