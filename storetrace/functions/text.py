"""Text Column expressions: ID cleaning, catalog keys, URL parts and name forms.

All of these are native Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts (spaces, tabs, newlines, the
# Unicode space separators and the four information separators). Stripping
# with this set matches str.strip() exactly.
PY_WHITESPACE = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace())

# The same set as a regex character class body.
_WS_CLASS = "".join(f"\\x{{{ord(ch):x}}}" for ch in PY_WHITESPACE)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_strip(c: Column | str) -> Column:
    """Remove leading and trailing whitespace the way Python's ``str.strip()`` does."""
    return F.btrim(_col(c), F.lit(PY_WHITESPACE))


def normalize_numeric_key(c: Column | str) -> Column:
    """Strip whitespace, then drop one trailing ``.0`` left by float-typed spreadsheets.

    ``'551376.0 '`` becomes ``'551376'``; a ``.0`` elsewhere stays. Null stays null.
    """
    return F.regexp_replace(py_strip(c), r"\.0\z", "")


def normalize_name(c: Column | str) -> Column:
    """Lower-case and keep only ASCII letters and digits (``'Blue-Bolt'`` -> ``'bluebolt'``)."""
    return F.regexp_replace(F.lower(_col(c)), "[^a-z0-9]", "")


def words(c: Column | str) -> Column:
    """Array of the runs of ASCII letters and digits in the lower-cased text."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit("[a-z0-9]+"), 0)


def url_domain(c: Column | str) -> Column:
    """Bare host of a URL: drop a lower-case ``http(s)://`` and ``www.``, cut at the first ``/``.

    Ports and TLDs stay; upper-case schemes are left alone.
    """
    return F.substring_index(F.regexp_replace(_col(c), r"^https?://(www\.)?", ""), "/", 1)


def url_slug(c: Column | str) -> Column:
    """Last path segment of a URL after stripping whitespace and trailing slashes; null -> ''."""
    trimmed = F.regexp_replace(py_strip(c), r"/+\z", "")
    return F.coalesce(F.substring_index(trimmed, "/", -1), F.lit(""))


def blank_to_empty(c: Column | str) -> Column:
    """Null becomes ''."""
    return F.coalesce(_col(c), F.lit(""))


def na_to_empty(c: Column | str) -> Column:
    """Null and the spreadsheet marker ``N/A`` become ''."""
    c = _col(c)
    return F.when(c.isNull() | (c == "N/A"), F.lit("")).otherwise(c)


def search_variations(name: Column | str) -> Column:
    """Ordered, de-duplicated search query variations of an app name, each ending in ``.com``.

    First the name with everything but ASCII letters, digits and whitespace
    deleted (whitespace runs collapsed, ends trimmed, case kept); then, for a
    name of two or more words, each word longer than three characters and each
    adjacent word pair. Blanks and later duplicates are dropped.
    """
    name = _col(name)
    cleaned = py_strip(F.regexp_replace(
        F.regexp_replace(name, f"[^a-zA-Z0-9{_WS_CLASS}]", ""), f"[{_WS_CLASS}]+", " "))
    w = words(name)
    n = F.size(w)
    long_words = F.filter(w, lambda x: F.length(x) > 3)
    pairs = F.transform(F.slice(w, 1, F.greatest(n - 1, F.lit(0))),
                        lambda x, i: F.concat(x, F.lit(" "), F.get(w, i + 1)))
    extra = F.when(n > 1, F.concat(long_words, pairs)).otherwise(F.array().cast("array<string>"))
    every = F.concat(F.array(cleaned), extra)
    kept = F.array_distinct(F.filter(every, lambda v: F.length(py_strip(v)) > 0))
    return F.transform(kept, lambda v: F.concat(v, F.lit(".com")))
