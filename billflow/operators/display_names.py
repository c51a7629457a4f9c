"""Suggest short merchant display names, learned from manually assigned ones.

Users shorten a name by removing a prefix (a platform or a street) and truncating at a suffix
marker (a word for "shop", "Ltd" and so on). Both kinds of affix are learned from the examples,
and an affix is used only if it was removed more often than it was retained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.functions.text import strip
from billflow.operators.substrings import find_keywords
from billflow.workspace import materialize

DISPLAY_WIDTH = 64

_MARKER_LENGTH = 2
_MIN_NAME_LENGTH = 2


def learn_affixes(merchants: DataFrame) -> DataFrame:
    """Return each removable affix as `keyword`, flagged `lead_in` (prefix) or `marker` (suffix)."""
    examples = merchants.selectExpr(
        "peer_id",
        "original_name",
        "refined_name",
        "instr(original_name, refined_name) AS start",
    ).where("start > 0 AND refined_name != ''")
    prefix = "left(original_name, start - 1)"
    marker = f"substr(original_name, start + length(refined_name), {_MARKER_LENGTH})"
    removed_affixes = examples.selectExpr(
        f"stack(2, {prefix}, 1, 0, {marker}, 0, 1) AS (keyword, lead_in, marker)"
    ).where("keyword != ''")

    display_names = examples.select("peer_id", "refined_name")
    retained_affixes = (
        find_keywords(
            display_names, "refined_name", removed_affixes.select("keyword").distinct()
        )
        .where("keyword IS NOT NULL")
        .distinct()
        .selectExpr("keyword", "-int(startswith(refined_name, keyword))", "-1")
    )
    return (
        removed_affixes.union(retained_affixes)
        .groupBy("keyword")
        .agg(F.expr("sum(lead_in) > 0 AS lead_in"), F.expr("sum(marker) > 0 AS marker"))
        .where("lead_in OR marker")
    )


def shorten_names(merchants: DataFrame, affixes: DataFrame) -> DataFrame:
    """Return each merchant's `suggested_name`, flagged `shortened` if an affix was removed.

    A whitespace-only name gets a null suggestion. A suggestion that exceeds the store's column
    width is flagged as `too_long` rather than truncated.
    """
    is_prefix = (
        "lead_in AND startswith(original_name, keyword) "
        f"AND length(original_name) - length(keyword) >= {_MIN_NAME_LENGTH}"
    )
    marker_offsets = f"transform(markers, marker -> locate(marker, rest, {_MIN_NAME_LENGTH + 1}) - 1)"
    names = merchants.select("peer_id", "original_name")
    return (
        find_keywords(names, "original_name", materialize(affixes))
        .groupBy(*names.columns)
        .agg(
            F.expr(f"max(IF({is_prefix}, length(keyword), 0)) AS skipped"),
            F.expr("collect_set(IF(marker, keyword, NULL)) AS markers"),
        )
        .withColumn("rest", F.expr("substr(original_name, skipped + 1)"))
        .withColumn("kept", F.expr(f"array_min(array_remove({marker_offsets}, -1))"))
        .select(
            *names.columns,
            strip(F.expr("coalesce(left(rest, kept), rest)")).alias("suggested_name"),
            F.expr("skipped > 0 OR kept IS NOT NULL AS shortened"),
        )
        .withColumn("too_long", F.length("suggested_name") > DISPLAY_WIDTH)
        .withColumn("suggested_name", F.expr("nullif(suggested_name, '')"))
    )


def suggest_display_names(merchants: DataFrame) -> DataFrame:
    """Suggest a display name for every merchant that has no `refined_name`."""
    return shorten_names(
        merchants.where("refined_name IS NULL"), learn_affixes(merchants)
    )
