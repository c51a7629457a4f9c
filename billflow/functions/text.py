"""Whitespace stripping, name normalization and character n-grams."""

from __future__ import annotations

import functools
import re
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

NAME_KEY = "name_key"

_COMBINING_MARKS = "".join(map(chr, range(0x0300, 0x0370)))
_STROKED_LETTER_PATTERN = "LATIN SMALL LETTER (.) WITH (?:STROKE|MIDDLE DOT)"


def strip(text: Column | str, extra_chars: str = "") -> Column:
    """Strip Unicode whitespace and `extra_chars` from both ends. `trim` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE + extra_chars))


@functools.cache
def _build_accent_table() -> tuple[str, str]:
    """Return accented or stroked lowercase Latin, Greek and Cyrillic letters and their base forms."""
    base_letters = {"ς": "σ"}
    for letter in filter(str.islower, map(chr, range(0x00C0, 0x2000))):
        base, *marks = unicodedata.normalize("NFD", letter)
        if stroke_match := re.fullmatch(
            _STROKED_LETTER_PATTERN, unicodedata.name(base, "")
        ):
            base = stroke_match[1].lower()
        if base != letter and all(mark in _COMBINING_MARKS for mark in marks):
            base_letters[letter] = base
    return "".join(base_letters), "".join(base_letters.values())


def name_key(name: Column | str) -> Column:
    """Normalize a name to a case- and accent-insensitive key. Null is treated as an empty string.

    Uppercasing first expands letters such as ß, and strokes are treated as accents. The
    `UNICODE_CI_AI` collation would also equate different kinds of whitespace, and full-width with
    half-width forms, but those differences distinguish merchants here.
    """
    accented, unaccented = _build_accent_table()
    casefolded = F.lower(
        F.replace(F.upper(F.coalesce(name, F.lit(""))), F.lit("ẞ"), F.lit("SS"))
    )
    return F.translate(casefolded, accented + _COMBINING_MARKS, unaccented)


def with_name_key(df: DataFrame, name_col: str) -> DataFrame:
    """Add a `name_key` column derived from `name_col`, unless it already exists."""
    return df if NAME_KEY in df.columns else df.withColumn(NAME_KEY, name_key(name_col))


def char_ngrams(text_col: str, min_n: int, max_n: int) -> Column:
    """Return the distinct n-grams of `min_n` to `max_n` code points in `text_col`."""
    ngram_exprs = ", ".join(
        f"regexp_extract_all({text_col}, '(?s)(?=(.{{{size}}})).', 1)"
        for size in range(min_n, max_n + 1)
    )
    return F.expr(f"array_distinct(concat({ngram_exprs}))")
