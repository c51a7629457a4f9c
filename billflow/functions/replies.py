"""Parsing and sanitization of LLM replies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billflow.functions.text import strip
from billflow.taxonomy import FALLBACK_LABEL, Taxonomy

# Delimiters between a label and its explanation, in the order they are applied.
SEPARATORS = ["\n", "，", ",", "。", ":", "："]

CODE_FENCE = "```"

# ASCII information separators, treated as whitespace around a label.
_CONTROL_CHARS = "\x1c\x1d\x1e\x1f"


def extract_label(reply: Column) -> Column:
    """Extract the label from a reply, removing double quotes and any trailing explanation."""
    return F.aggregate(
        F.lit(SEPARATORS),
        F.replace(strip(reply, _CONTROL_CHARS), F.lit('"')),
        lambda text, separator: F.when(
            text.contains(separator),
            strip(F.split_part(text, separator, F.lit(1)), _CONTROL_CHARS),
        ).otherwise(text),
    )


def sanitize_label(label: Column, taxonomy: Taxonomy) -> Column:
    """Replace a label outside the taxonomy with the fallback. Null (a failed call) stays null."""
    return F.when(label.isin(taxonomy.labels), label).when(
        label.isNotNull(), FALLBACK_LABEL
    )


def strip_code_fence(reply: Column) -> Column:
    """Remove the code fence around a reply. Return null if a fenced reply is a single line."""
    text = strip(reply)
    body = F.regexp_replace(text, r"\A[^\n]*+\n", "")
    unfenced = F.regexp_replace(body, rf"(?s)\A(.*){CODE_FENCE}.*+", "$1")
    return F.when(~text.startswith(CODE_FENCE), text).when(
        text.contains("\n"), unfenced
    )
