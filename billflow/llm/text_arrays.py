"""NumPy helpers for processing a task's text data in chunks of bounded size."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1024

# Any large odd number works as the base of a polynomial hash. This one is 2^64 / golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15

# Inclusive code point ranges of scripts written without spaces: kana and ideographs.
_UNSPACED_SCRIPT_RANGES = (
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x323AF),
)


class Characters(NamedTuple):
    """Concatenated code points of a batch of texts. Text `i` is `codes[bounds[i]:bounds[i + 1]]`,
    with a trailing newline appended so that no word spans two texts."""

    codes: np.ndarray
    bounds: np.ndarray

    def where(self, predicate: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Return a mask of the characters matching a `numpy.strings` predicate, e.g. `isalpha`."""
        alphabet = np.arange(self.codes.max(initial=0) + 1, dtype=np.uint32)
        return predicate(alphabet.view("U1")).take(self.codes)


class Words(NamedTuple):
    """Words of a batch of texts, as 64-bit hashes and offsets into their `Characters`. Text `i`
    contains the words from `bounds[i]` up to, but excluding, `bounds[i + 1]`."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def iter_chunk_slices(
    values: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split a string or binary column into row slices of about `chunk_bytes` each."""
    weights = (
        pc.binary_length(values).fill_null(0).to_numpy() + chunk_bytes // CHUNK_ROWS
    )
    chunk_starts = np.flatnonzero(np.diff(weights.cumsum() // chunk_bytes, prepend=-1))
    return itertools.starmap(
        slice, itertools.pairwise([*chunk_starts.tolist(), len(values)])
    )


def iter_chunked_batches(
    batches: Iterator[pa.RecordBatch],
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in iter_chunk_slices(batch[column], chunk_bytes)
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], sql_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` chunk by chunk, returning one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in iter_chunk_slices(texts)]
        )

    return F.arrow_udf(apply_in_chunks, sql_type)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return [raw or b"" for raw in texts.cast(pa.large_binary()).to_pylist()]


def decode_characters(texts: pa.Array, lower: bool = False) -> Characters:
    decoded = [raw.decode(errors="replace") + "\n" for raw in to_utf8_bytes(texts)]
    if lower:
        decoded = [text.lower() for text in decoded]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    return Characters(code_points, np.cumsum([0, *map(len, decoded)]))


def spaced_words(text: Characters) -> Words:
    """Split the texts into words on ASCII whitespace."""
    is_word_char = (text.codes != 0x20) & ((text.codes < 0x09) | (text.codes > 0x0D))
    return _words(text, is_word_char, is_word_char)


def alphanumeric_words(text: Characters) -> Words:
    """Extract runs of letters and digits. In scripts without spaces, each character is a word."""
    is_word_char = text.where(np.strings.isalnum)
    is_joinable = is_word_char.copy()
    for first, last in _UNSPACED_SCRIPT_RANGES:
        is_joinable &= (text.codes < first) | (text.codes > last)
    return _words(text, is_word_char, is_joinable)


def _words(
    text: Characters, is_word_char: np.ndarray, is_joinable: np.ndarray
) -> Words:
    joins_previous = np.concatenate(
        [[False], is_joinable[:-1] & is_joinable[1:], [False]]
    )
    starts = np.flatnonzero(is_word_char & ~joins_previous[:-1])
    ends = np.flatnonzero(is_word_char & ~joins_previous[1:]) + 1

    # A word's polynomial hash is a difference of two prefix sums, rescaled to cancel its offset.
    size = len(text.codes)
    powers = np.full(size, _HASH_BASE, np.uint64).cumprod()
    prefix_sums = np.zeros(size + 1, np.uint64)
    np.cumsum(powers * (text.codes + 1), out=prefix_sums[1:])
    inverse_powers = powers[size - 1 - starts] * np.uint64(
        pow(_HASH_BASE, -size, 1 << 64)
    )
    hashes = mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers)
    return Words(hashes, starts, ends, np.searchsorted(starts, text.bounds))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    x = values.view(np.uint64)
    x = (x ^ (x >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> 27)) * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> 31)).view(np.int64)


def bounds_to_run_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the boundary offsets of consecutive runs."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ngram_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every word n-gram contained in a single text."""
    return gapped_hashes(words, range(n))


def gapped_hashes(
    words: Words, offsets: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Like `ngram_hashes`, but for skip-grams with these word offsets. Gaps are not hashed."""
    count = max(len(words.hashes) - offsets[-1], 0)
    combined = np.zeros(count, np.uint64)
    for offset in offsets:
        combined = combined * np.uint64(_HASH_BASE) + words.hashes[
            offset : offset + count
        ].view(np.uint64)
    text_ids = bounds_to_run_ids(words.bounds)
    starts = np.flatnonzero(text_ids[:count] == text_ids[offsets[-1] :])
    return starts, mix64(combined[starts])


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))
