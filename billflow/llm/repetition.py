"""Quality rules that measure repetition within a text, using a word-level suffix array.

In a suffix array, the occurrences of a repeated substring form a contiguous interval with a long
common prefix (Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix
arrays", 2004). This finds repeats of every length at once, rather than only fixed-size n-grams.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.llm.frames import let, restore_columns, add_working_columns
from billflow.llm.text_arrays import make_text_udf

_METRICS = (
    "n_words",
    "word_chars",
    "n_repeat_words",
    "covered_chars",
    "longest_repeat",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a text as too short or too repetitive. Lengths are in words."""

    min_words: int = 50
    window_words: int = 3
    max_window_percent: int = 50
    min_repeat_words: int = 8
    max_covered_fraction: float = 0.3
    max_repeat_words: int = 200


def apply_quality_rules(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add quality metrics and pass/fail flags for `text`, splitting words on ASCII whitespace.

    - `n_words`, `word_chars`: the number of words and the number of code points in them;
    - `n_symbols`: the number of characters from `#*$%&|<>`;
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: the number of words in repeated n-grams of length `window_words`;
    - `covered_fraction`: the fraction of `word_chars` in repeats of `min_repeat_words` or more;
    - `longest_repeat`: the length of the longest repeated word sequence, allowing overlaps;
    - `base_failed`: the text has too few words, or too many of them are in repeated n-grams;
    - `kept`: not `base_failed`, and both covered fraction and longest repeat are within limits.

    A value equal to its limit passes. A null or empty text has all-zero metrics and is not kept.
    Each row is evaluated independently on its full text, regardless of length, with no shuffle.
    Empty input gives empty output, and existing columns with the output names are overwritten.
    """
    schema = ", ".join(f"{name} long" for name in _METRICS)
    metrics_udf = make_text_udf(
        functools.partial(_compute_metrics, limits=limits), schema
    )
    text = F.coalesce("text", F.lit(""))
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    num_dup_lines = let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )
    num_symbols = F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]", ""))

    metrics_df = add_working_columns(
        docs,
        measures=metrics_udf("text"),
        n_symbols=num_symbols.cast("long"),
        n_dup_lines=num_dup_lines.cast("long"),
    ).select("*", "measures.*")
    base_failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_window_percent * F.col("n_words")
    )
    covered_fraction = F.col("covered_chars") / F.greatest("word_chars", F.lit(1))
    passes_rules = (
        ~base_failed
        & (covered_fraction <= limits.max_covered_fraction)
        & (F.col("longest_repeat") <= limits.max_repeat_words)
    )
    derived_cols = {
        "covered_fraction": covered_fraction,
        "base_failed": base_failed,
        "kept": passes_rules,
    }
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return restore_columns(
        metrics_df.withColumns(derived_cols),
        *count_cols,
        "longest_repeat",
        *derived_cols,
    )


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's longest common prefix (LCP) length with the next.

    The last symbol must be a unique sentinel. Uses prefix doubling, where each pass re-sorts only
    the suffixes that are still tied (Larsson and Sadakane, "Faster suffix sorting", 2007). The LCP
    lengths are then computed bit by bit from the ranks saved after each pass.
    """
    suffix_array = np.arange(len(symbols))
    rank = np.empty(len(symbols), np.int32)
    tied = suffix_array.copy()
    keys = symbols
    rank_history = []
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied], keys = suffix_array[tied[sort_order]], keys[sort_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[suffix_array[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = (
            rank[suffix_array[tied]].astype(np.int64) << 32
            | rank[suffix_array[tied] + (1 << len(rank_history))]
        )
        rank_history.append(rank.copy())

    lcp = np.zeros(len(symbols), np.int64)
    for power in reversed(range(len(rank_history) - 1)):
        left = suffix_array[:-1] + lcp[:-1]
        right = suffix_array[1:] + lcp[:-1]
        lcp[:-1] += (
            rank_history[power].take(left) == rank_history[power].take(right)
        ) << power
    return suffix_array, lcp


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each repeat occurrence not contained in a longer one."""
    suffix_array, lcp = build_suffix_array(symbols)
    # A suffix belongs to nested LCP intervals; the deepest is shared with an adjacent suffix.
    max_lcp = np.empty_like(lcp)
    max_lcp[suffix_array] = np.maximum(lcp, np.roll(lcp, 1))
    starts = np.flatnonzero((max_lcp > 0) & (max_lcp >= np.roll(max_lcp, 1)))
    return starts, max_lcp[starts]


def _compute_metrics(texts: pa.Array, limits: QualityThresholds) -> pa.Array:
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten().dictionary_encode()
    text_ids = pc.list_parent_indices(word_lists).to_numpy()
    word_lengths = pc.utf8_length(words.dictionary).take(words.indices).to_numpy()
    word_ids, text_ids, word_lengths = (
        a[word_lengths > 0] for a in (words.indices.to_numpy(), text_ids, word_lengths)
    )

    # Build one suffix array per batch: texts share no symbols, and each has its own end sentinel.
    all_text_ids = np.arange(len(texts))
    ends = np.searchsorted(text_ids, all_text_ids, "right")
    text_ids, word_lengths = np.insert(text_ids, ends, all_text_ids), np.insert(
        word_lengths, ends, 0
    )
    starts, lengths = find_maximal_repeats(
        text_ids << 32 | np.insert(word_ids + 1, ends, 0)
    )

    def build_repeat_mask(min_words: int) -> np.ndarray:
        repeat_ends = np.zeros(len(text_ids), np.int64)
        repeat_ends[starts] = (starts + lengths) * (lengths >= min_words)
        return np.maximum.accumulate(repeat_ends) > np.arange(len(repeat_ends))

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, values).astype(np.int64)

    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_ids[starts], lengths)
    in_windows = build_repeat_mask(limits.window_words)
    in_repeats = build_repeat_mask(limits.min_repeat_words)
    per_word_metrics = (
        word_lengths > 0,
        word_lengths,
        in_windows,
        word_lengths * in_repeats,
    )
    return pa.StructArray.from_arrays(
        [*map(sum_per_text, per_word_metrics), longest_repeat], _METRICS
    )
