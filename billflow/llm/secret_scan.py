"""Credential detection and redaction using regex patterns and sliding-window entropy.

All logic is native column expressions over a single text, so a scan needs no shuffle or Python UDF.
Spans are structs of `start`, `kind` and `end`, with 0-based, end-exclusive code point offsets.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billflow.llm.frames import let, array_literal


class SecretPattern(NamedTuple):
    """A regex detector that flags `group` of `pattern` if it has at least `min_length` characters.

    The capture group must end where the match ends.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


class CharacterClass(NamedTuple):
    """An entropy detector that flags a run of `alphabet` if any `window` reaches `min_bits`.

    Entropy is measured in bits per character.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)

# Random windows of these classes have about 3.5, 3.9, 4.25, 3.9 and 4.05 bits per character.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.1),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.7),
    CharacterClass(
        "entropy_mixed", string.ascii_letters + string.digits + "+/_-", 24, 4.1
    ),
    CharacterClass("entropy_lower", string.ascii_lowercase + string.digits, 20, 3.5),
    CharacterClass(
        "entropy_mixed", string.ascii_letters + string.digits + "+/_-", 20, 3.8
    ),
)

_SHORT_WORD = r"(?:A[st]|By|Db|I[dfnos]|No|O[fnr]|Py|To|Up)(?![a-z])"
_ACRONYM = r"[A-Z]{2,6}(?![a-z])(?=[A-Z][a-z]|[^A-Z]|$)"
_CAMEL_CASE_PART = (
    rf"(?:[A-Z][a-z]{{2,}}+|{_SHORT_WORD}|{_ACRONYM}|V?[0-9]{{1,4}}+(?![0-9]))"
)

# Substrings of a candidate that are treated as safe regardless of their entropy.
ALLOW_LIST = (
    # Slugs, constants and paths made up only of words and numbers.
    r"^[+/_-]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)[0-9]*+(?:[+/_-]++|$))++$",
    # A delimited segment that looks like a word, with at least four lowercase letters.
    r"(?<![^/_-])[A-Z]?(?=[a-z]{0,4}[aeiouy])[a-z]{4,}+(?![^/_-])",
    # A segment that is a camelCase identifier with at least two words.
    rf"(?<![^/_-])(?=(?:[A-Z0-9]*+[a-z]++){{2}})[a-z]*+{_CAMEL_CASE_PART}++(?![^/_-])",
    # UUIDs.
    r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",
    # Placeholders and sequential letters or digits.
    rf"(?i:example|placeholder|redacted|x{{6,}}|{string.ascii_lowercase}|abcdefgh|{string.digits})",
)

# Long candidates are scanned in blocks of this many windows.
_WINDOWS_PER_BLOCK = 32

_SPANS_TYPE = "array<struct<start: bigint, kind: string, end: bigint>>"


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> DataFrame:
    """Add `secrets`: the spans found in `text`, sorted by start and then by detector order.

    Spans of the same kind do not overlap; spans of different kinds may. The allow-list suppresses
    only the entropy windows that overlap its matches, so a token is still detected next to a
    placeholder or inside a path. An entropy finding spans its whole candidate, and is dropped if it
    duplicates the span of an earlier detector.

    A pattern's span covers only the secret, which is the part that gets redacted. With
    `whole_matches` it covers the full match, so an assignment starts at its keyword.

    A null or empty text has no spans, and long texts are not truncated. Each row is scanned
    independently, empty input gives empty output, and an existing `secrets` column is overwritten.
    """
    spans = find_secret_spans(
        F.col("text"), patterns, classes, allow_list, whole_matches
    )
    return docs.withColumn("secrets", spans)


def redact_secrets(
    docs: DataFrame, marker: str = "[SECRET]", **options: Sequence
) -> DataFrame:
    """Replace the secrets in `text` with `marker`. Takes the same options as `scan_secrets`.

    Overlapping and adjacent spans are merged into one marker. No rows are dropped, and texts
    without secrets, including null or empty ones, are unchanged.
    """
    text = F.col("text")

    def redact(spans: Column) -> Column:
        return F.when(F.size(spans) > 0, _redact_spans(text, spans, marker)).otherwise(
            text
        )

    return docs.withColumn("text", let(find_secret_spans(text, **options), redact))


def find_secret_spans(
    text: Column,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> Column:
    """Build the column expression for the secret spans in `text`. See `scan_secrets`."""
    text = F.coalesce(text, F.lit(""))
    allow_regex = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"

    def find_pattern_spans(detector: SecretPattern) -> Column:
        def meets_min_length(secret: Column) -> Column:
            return F.length(secret) >= detector.min_length

        return _find_match_spans(
            text, detector.pattern, detector.group, meets_min_length, whole_matches
        )

    def find_entropy_spans(detector: CharacterClass) -> Column:
        max_block_length = detector.window + _WINDOWS_PER_BLOCK - 1
        block_regex = f"(?s)(?=(.{{{detector.window},{max_block_length}}})).{{1,{_WINDOWS_PER_BLOCK}}}"

        def is_high_entropy(block: Column) -> Column:
            # A window's entropy is at most log2 of its number of distinct characters.
            has_enough_distinct = (
                F.size(F.array_distinct(F.split(block, ""))) >= 2**detector.min_bits
            )
            max_entropy = max_window_entropy(
                block, detector.alphabet, detector.window, enough=detector.min_bits
            )
            return has_enough_distinct & (max_entropy >= detector.min_bits)

        def has_high_entropy_block(segment: Column) -> Column:
            blocks = F.regexp_extract_all(segment, F.lit(block_regex), 1)
            return F.exists(F.array_distinct(blocks), is_high_entropy)

        def is_secret(candidate: Column) -> Column:
            # Apply the allow-list twice, since the first pass may leave only short words.
            segments = F.transform(
                F.split(candidate, allow_regex), lambda part: F.split(part, allow_regex)
            )
            return F.exists(F.flatten(segments), has_high_entropy_block)

        char_regex = _build_char_class_regex(detector.alphabet)
        return _find_match_spans(
            text, f"(?<!{char_regex}){char_regex}{{{detector.window},}}+", 0, is_secret
        )

    def add_rank(spans: Column, rank: int) -> Column:
        return F.transform(
            spans, lambda s: _struct(start=s["start"], rank=F.lit(rank), end=s["end"])
        )

    detector_spans = [
        *map(find_pattern_spans, patterns),
        *map(find_entropy_spans, classes),
    ]
    if not detector_spans:
        return F.array().cast(_SPANS_TYPE)
    kinds = array_literal(
        [detector.kind for detector in (*patterns, *classes)], "array<string>"
    )

    def deduplicate_spans(spans: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            preceding = F.array(
                *(
                    F.get(spans, index - lag)
                    for lag in range(1, len(detector_spans) + 1)
                )
            )
            is_duplicate = F.exists(
                preceding,
                lambda s: s["start"].eqNullSafe(span["start"])
                & (s["end"] == span["end"]),
            )
            return (span["rank"] < len(patterns)) | ~is_duplicate

        return F.transform(
            F.filter(spans, should_keep),
            lambda s: _struct(start=s["start"], kind=kinds[s["rank"]], end=s["end"]),
        )

    # Most texts have no entropy candidates, so prefilter with a single regex pass.
    ranked_spans = [add_rank(spans, rank) for rank, spans in enumerate(detector_spans)]
    if classes:
        char_regex = _build_char_class_regex(
            "".join(detector.alphabet for detector in classes)
        )
        prefilter_regex = f"(?<!{char_regex}){char_regex}{{{min(detector.window for detector in classes)}}}"
        entropy_spans = F.concat(*ranked_spans[len(patterns) :])
        ranked_spans[len(patterns) :] = [
            F.when(text.rlike(prefilter_regex), entropy_spans).otherwise(F.array())
        ]
    return let(F.sort_array(F.concat(*ranked_spans)), deduplicate_spans)


def max_window_entropy(
    candidate: Column, alphabet: str, window: int, enough: float = math.inf
) -> Column:
    """Return the maximum Shannon entropy, in bits per character, of any `window` of a candidate.

    With counts c, the entropy is log2(window) - sum(c * log2(c)) / window. Sliding the window
    changes two counts, so the sum is updated incrementally from a lookup table. The candidate must
    contain only `alphabet` characters; if it is shorter than the window, the result is null.
    Counting stops at the first window that reaches `enough` bits, which skips most of a long blob.
    """
    weights = [count * math.log2(max(count, 1)) for count in range(window + 1)]
    deltas = array_literal(
        [high - low for low, high in zip(weights, weights[1:])], "array<double>"
    )

    def to_entropy(state: Column) -> Column:
        return math.log2(window) - state["lowest"] / window

    def scan_windows(symbols: Column) -> Column:
        def slide_window(state: Column, index: Column) -> Column:
            counts = state["counts"]

            def update_state(shift: Column) -> Column:
                incoming = shift["enters"]
                outgoing = shift["leaves"]
                decrement = F.when(
                    outgoing >= 0, deltas[counts[outgoing] - 1]
                ).otherwise(0.0)
                change = F.when(
                    incoming != outgoing, deltas[counts[incoming]] - decrement
                ).otherwise(0.0)
                total = state["total"] + change
                return _struct(
                    counts=F.transform(
                        counts,
                        lambda c, i: c
                        + (i == incoming).cast("int")
                        - (i == outgoing).cast("int"),
                    ),
                    total=total,
                    lowest=F.when(index >= window - 1, F.least(state["lowest"], total)),
                )

            outgoing = F.coalesce(F.get(symbols, index - window), F.lit(-1))
            next_state = let(
                _struct(enters=symbols[index], leaves=outgoing), update_state
            )
            return F.when(to_entropy(state) >= enough, state).otherwise(next_state)

        initial_state = _struct(
            counts=array_literal([0] * len(alphabet), "array<int>"),
            total=F.lit(0.0),
            lowest=F.lit(None).cast("double"),
        )
        indices = F.transform(symbols, lambda _, index: index)
        return F.aggregate(indices, initial_state, slide_window, to_entropy)

    symbols = F.transform(
        F.split(candidate, ""), lambda c: F.position(c, F.lit(alphabet)) - 1
    )
    return let(symbols, scan_windows)


def _find_match_spans(
    text: Column,
    pattern: str,
    group: int,
    is_secret: Callable[[Column], Column],
    whole_matches: bool = False,
) -> Column:
    """Return `start` and `end` for each leftmost match whose `group` satisfies `is_secret`.

    A span covers the group, or the full match with `whole_matches`. Spark returns the matches and
    the text between them but not their offsets, so each end is the running total of their lengths.
    """

    def locate_secrets(candidates: Column) -> Column:
        matches = F.regexp_extract_all(text, F.lit(pattern), 0) if group else candidates
        strides = F.zip_with(
            F.split(text, pattern),
            matches,
            lambda a, b: (F.length(a) + F.length(b)).cast("long"),
        )
        ends = _prefix_scan(strides, lambda a, b: a + b)

        def build_spans(lengths: Column) -> Column:
            spans = F.zip_with(
                ends, lengths, lambda end, n: _struct(start=end - n, end=end)
            )
            valid_spans = F.filter(spans, lambda span: span["start"].isNotNull())
            return F.when(
                F.exists(lengths, lambda n: n.isNotNull()), valid_spans
            ).otherwise(F.array())

        def get_span_length(candidate: Column, span_text: Column) -> Column:
            return F.when(is_secret(candidate), F.length(span_text))

        return let(
            F.zip_with(
                candidates, matches if whole_matches else candidates, get_span_length
            ),
            build_spans,
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), group), locate_secrets)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array with `combine`, in O(log n) passes."""

    def combine_at_offset(acc: Column, offset: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i >= offset, combine(acc[i - offset], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        offsets = array_literal([1 << power for power in range(31)], "array<int>")
        return F.aggregate(
            F.filter(offsets, lambda offset: offset < F.size(array)),
            array,
            combine_at_offset,
        )

    return let(values, scan)


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    """Join the text segments outside `spans` with `marker`. Spans must be sorted by start."""
    running_max_ends = _prefix_scan(
        F.transform(spans, lambda span: span["end"]), F.greatest
    )
    gaps = F.zip_with(
        F.concat(F.array(F.lit(0)), running_max_ends),
        F.concat(
            F.transform(spans, lambda span: span["start"]), F.array(F.length(text))
        ),
        lambda start, end: _struct(
            start=start.cast("int"), length=(end - start).cast("int")
        ),
    )
    segments = F.filter(
        gaps, lambda s, i: (s["length"] > 0) | (i == 0) | (i == F.size(spans))
    )

    # UTF-32 is fixed-width, so a segment can be sliced without scanning the text. Prepend a byte
    # order mark so that the decoder does not strip one that belongs to the text.
    def extract_segments(utf32_bytes: Column) -> Column:
        def decode_segment(segment: Column) -> Column:
            segment_bytes = F.substring(
                utf32_bytes, 4 * segment["start"] + 1, 4 * segment["length"]
            )
            return F.decode(
                F.concat(F.unhex(F.lit("0000FEFF")), segment_bytes), "UTF-32"
            )

        return F.transform(segments, decode_segment)

    return F.array_join(let(F.encode(text, "UTF-32"), extract_segments), marker)


def _build_char_class_regex(alphabet: str) -> str:
    """Build a regex character class for the alphabet, using ranges because they match faster."""
    code_points = set(map(ord, alphabet))
    range_starts = sorted(
        (code for code in code_points if code - 1 not in code_points), reverse=True
    )
    range_ends = sorted(
        (code for code in code_points if code + 1 not in code_points), reverse=True
    )
    ranges = (
        f"{re.escape(chr(a))}-{re.escape(chr(b))}"
        for a, b in zip(range_starts, range_ends)
    )
    return f"[{''.join(ranges)}]"


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
