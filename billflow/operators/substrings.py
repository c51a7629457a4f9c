"""Substring join between a text column and a keyword dictionary of any size.

Testing every text against every keyword is quadratic, and the dictionary grows with the number
of merchants. Two equi-joins replace that cross join:

1. Each keyword has an anchor: its first 4 code points (2, 1 or 0 if it is shorter). An index maps
   each anchor to its keyword lengths, and every position of a text is looked up in that index.
2. Where an anchor matches, substrings of those lengths are extracted and joined to the keywords.

The index stores lengths rather than keywords, so a thousand keywords with the same brand prefix
cost no more than one keyword of each length. The result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.operators.joins import fits_broadcast, lookup_join
from billflow.workspace import (
    materialize,
    materialize_with_metrics,
    repartition_if_small,
)

_ANCHOR_WIDTHS = (1, 2, 4)
_SEGMENT_LENGTH = 32


class _AnchorIndex(NamedTuple):
    """A materialized anchor `index` and the distinct `widths` of its anchors."""

    index: DataFrame
    widths: Sequence[int]


class KeywordIndex(NamedTuple):
    """Materialized `keywords` and their anchor indexes. `anchors` is empty for a broadcast join."""

    keywords: DataFrame
    anchors: Sequence[_AnchorIndex]


def index_keywords(keywords: DataFrame) -> KeywordIndex:
    """Precompute a keyword index that can be reused across calls to `find_keywords`."""
    materialized_keywords = materialize(keywords)
    keyword_groups = (
        [] if fits_broadcast(keywords) else _split_by_length(materialized_keywords)
    )
    return KeywordIndex(
        materialized_keywords,
        [_materialize_anchor_index(group) for group in keyword_groups],
    )


def find_keywords(
    df: DataFrame, text_col: str, keywords: DataFrame | KeywordIndex
) -> DataFrame:
    """Join the rows of `df` to the `keywords` that are literal substrings of `text_col`.

    The rows of `df` must be distinct, and `keywords` must have one row per `keyword`. The result
    has the columns of both and may contain duplicate matches. Every input row also appears once
    with null keyword columns, so that a downstream aggregation includes unmatched rows. An empty
    keyword matches every text.
    """
    keyword_groups = []
    if isinstance(keywords, KeywordIndex):
        keywords, keyword_groups = keywords
    elif not fits_broadcast(keywords):
        keywords = materialize(keywords)
        keyword_groups = _split_by_length(keywords)
    if not keyword_groups:
        return _find_by_broadcast(df, text_col, keywords)
    return _find_by_shuffle(materialize(df), text_col, keywords, keyword_groups)


def _find_by_broadcast(df: DataFrame, text_col: str, keywords: DataFrame) -> DataFrame:
    """Match keywords with broadcast joins, in a single pass and without shuffling `df`."""
    return (
        _explode_anchors(df, text_col, _ANCHOR_WIDTHS)
        .join(F.broadcast(_build_anchor_index(keywords)), "_anchor", "left")
        .where("_lengths IS NOT NULL OR _anchor IS NULL")
        .selectExpr("*", "explode_outer(_lengths) AS _length")
        .join(
            F.broadcast(keywords),
            F.expr(f"keyword = substr({text_col}, _start, _length)"),
            "left",
        )
        .where("keyword IS NOT NULL OR _anchor IS NULL")
        .drop("_start", "_anchor", "_lengths", "_length")
    )


def _find_by_shuffle(
    df: DataFrame,
    text_col: str,
    keywords: DataFrame,
    keyword_groups: Sequence[DataFrame | _AnchorIndex],
) -> DataFrame:
    """Match keywords when the dictionary is too large to broadcast.

    Positions are shuffled with a row hash instead of the text, and only those that match an
    anchor are joined back to it. A hash collision only adds candidate substrings, which the
    keyword join filters out.
    """
    hashed_df = repartition_if_small(df).withColumn("_row", F.xxhash64(*df.columns))
    short_positions, long_positions = (
        _filter_candidate_positions(hashed_df, text_col, group)
        for group in keyword_groups
    )
    substrings = (
        short_positions.union(long_positions)
        .join(hashed_df, "_row")
        .selectExpr("*", "explode(_lengths) AS _length")
        .where(f"_start + _length - 1 <= length({text_col})")
        .selectExpr(*df.columns, f"substr({text_col}, _start, _length) AS keyword")
    )
    matches = lookup_join(materialize(substrings), keywords, "keyword", "inner")
    return df.unionByName(matches, allowMissingColumns=True)


def _split_by_length(keywords: DataFrame) -> list[DataFrame]:
    """Split keywords into a short and a long group.

    Short keywords are few, so their index can usually be broadcast even when the other cannot.
    """
    return [
        keywords.where(f"length(keyword) {op} {_ANCHOR_WIDTHS[-1]}")
        for op in ("<", ">=")
    ]


def _materialize_anchor_index(keywords: DataFrame) -> _AnchorIndex:
    index, metrics = materialize_with_metrics(
        _build_anchor_index(keywords), widths="sort_array(collect_set(length(_anchor)))"
    )
    return _AnchorIndex(index, metrics["widths"])


def _filter_candidate_positions(
    hashed_df: DataFrame, text_col: str, keywords: DataFrame | _AnchorIndex
) -> DataFrame:
    """Return the text positions that match the anchor of any keyword."""
    index, widths = (
        keywords
        if isinstance(keywords, _AnchorIndex)
        else _materialize_anchor_index(keywords)
    )
    anchors = _explode_anchors(
        hashed_df, text_col, [width for width in widths if width]
    )
    positions = anchors.select("_row", "_start", "_anchor").where(
        F.length("_anchor").isin(widths)
    )
    # Recomputing the positions to detect skewed anchors is cheaper than materializing them all.
    return lookup_join(positions, index, "_anchor", "inner")


def _build_anchor_index(keywords: DataFrame) -> DataFrame:
    """Collect the distinct keyword lengths for each anchor."""
    anchor_expr = "substr(keyword, 1, IF(length(keyword) = 3, 2, 4)) AS _anchor"
    return keywords.groupBy(F.expr(anchor_expr)).agg(
        F.expr("collect_set(length(keyword)) AS _lengths")
    )


def _explode_anchors(df: DataFrame, text_col: str, widths: Sequence[int]) -> DataFrame:
    """Explode each text into one row per position and candidate anchor.

    Position 0 holds the null anchor and the empty anchor. `substr` scans a string from its start,
    so long texts are first split into overlapping segments.
    """
    segment_pattern = f"(?s)(?=(.{{1,{_SEGMENT_LENGTH + _ANCHOR_WIDTHS[-1]}}})).{{1,{_SEGMENT_LENGTH}}}"
    split_expr = f"regexp_extract_all({text_col}, '{segment_pattern}', 1)"
    offsets_expr = f"sequence(least(_before, 1), least(coalesce(length(_stretch), 0), {_SEGMENT_LENGTH}))"
    anchors_expr = ", ".join(f"substr(_stretch, _offset, {width})" for width in widths)
    segments_expr = (
        f"IF(length({text_col}) > {_SEGMENT_LENGTH}, {split_expr}, array({text_col}))"
    )
    return (
        df.selectExpr("*", f"posexplode({segments_expr}) AS (_before, _stretch)")
        .selectExpr("*", f"explode({offsets_expr}) AS _offset")
        .selectExpr(
            *df.columns,
            f"_before * {_SEGMENT_LENGTH} + _offset AS _start",
            f"explode(IF(_offset = 0, array(NULL, ''), array({anchors_expr}))) AS _anchor",
        )
    )
