"""Column expressions for filtering and labeling keywords."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billflow.taxonomy import Taxonomy

# Matches at most one character, an ellipsis, or two ASCII alphanumeric or `_*-` characters.
_NOISE_PATTERN = r"(?s)\A(?:.?|\.\.\.|[A-Za-z0-9_*-]{2})\z"


def is_noise(keyword: Column) -> Column:
    """Check whether a stripped keyword is so short or generic that it would match unrelated names."""
    return keyword.rlike(_NOISE_PATTERN)


def match_pattern_label(keyword: Column, taxonomy: Taxonomy) -> Column:
    """Return the highest-priority category with a pattern found in the keyword, or null."""
    labels = [
        F.when(
            keyword.rlike(_build_alternation_regex(category.patterns)),
            category.main_cat,
        )
        for category in taxonomy.overriding
    ]
    return F.coalesce(*labels, F.lit(None).cast("string"))


def label_position(label: Column, labels: list[str]) -> Column:
    """Return the one-based position of `label` in `labels`, or null if it is missing."""
    return F.nullifzero(F.array_position(F.lit(labels).cast("array<string>"), label))


def _build_alternation_regex(literals: tuple[str, ...]) -> str:
    """Build a Java regex that matches any of the literal strings."""
    return "|".join(
        r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E" for text in literals
    )
