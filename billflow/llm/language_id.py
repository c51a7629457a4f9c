"""Language identification with hyperdimensional computing.

Each letter maps to a random bipolar (+1/-1) vector. An n-gram is encoded by binding: its letter
vectors are rotated by position and multiplied element-wise. A text vector bundles (sums) its n-gram
vectors, and a language profile bundles its text vectors (Joshi, Halseth and Kanerva, "Language
geometry using random indexing", 2016). All values are integers, so results do not depend on
partitioning.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.llm.text_arrays import (
    decode_characters,
    iter_chunked_batches,
    mix64,
    bounds_to_run_ids,
    make_text_udf,
)

UNDETERMINED = "und"

# Vectors are stored bit-packed and unpacked to signs in tiles that fit in the CPU cache.
_GRAMS_AT_ONCE, _DIMENSIONS_AT_ONCE = 512, 512
_BYTE_TO_SIGNS = 1 - 2 * np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1
).astype(np.float32)

# N-grams found in fewer of a chunk's texts are added per text, not multiplied against all texts.
_MIN_SHARING_TEXTS = 4


@dataclass(frozen=True)
class NgramEncoder:
    """Encodes texts as integer vectors of length `dimensions` from their letter n-grams."""

    dimensions: int = 4096
    gram_letters: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions <= 0 or self.dimensions % 64 or self.gram_letters < 2:
            raise ValueError(
                "dimensions must be a multiple of 64, and gram_letters at least 2"
            )

    def letter_vectors(self, code_points: np.ndarray) -> np.ndarray:
        """Return a bipolar vector per code point. Vectors are hash-based, so any alphabet works."""
        return _bits_to_signs(self._letter_bits(code_points))

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the vector of each n-gram, given one row of code points per n-gram."""
        return _bits_to_signs(self._bound_bits(ngrams))

    def bundle(self, texts: pa.Array, group_ids: np.ndarray) -> np.ndarray:
        """Sum the n-gram vectors of `texts` by group ID.

        Within a text, each n-gram is weighted by the bit length of its count, so that a heavily
        repeated word does not dominate the vector.
        """
        ngrams, ngram_ids, text_ids, counts = self._count_grams(texts)
        is_shared = np.bincount(ngram_ids)[ngram_ids] >= _MIN_SHARING_TEXTS
        entry_groups = group_ids[text_ids]
        order = np.argsort(np.where(is_shared, -1, entry_groups), kind="stable")
        ngram_ids = ngram_ids[order]
        entry_groups = entry_groups[order]
        weights = np.frexp(counts[order])[1]
        is_new_column = np.diff(ngram_ids, prepend=-1) != 0
        column_ngrams = ngrams[ngram_ids[is_new_column]]
        column_ids = is_new_column.cumsum() - 1

        bundles = np.zeros((group_ids.max() + 1, self.dimensions), np.float32)
        for tile_start in range(0, len(column_ngrams), _GRAMS_AT_ONCE):
            bits = self._bound_bits(
                column_ngrams[tile_start : tile_start + _GRAMS_AT_ONCE]
            )
            tile = slice(
                *np.searchsorted(column_ids, [tile_start, tile_start + _GRAMS_AT_ONCE])
            )
            low = entry_groups[tile].min()
            high = entry_groups[tile].max() + 1
            flat_indices = (
                (entry_groups[tile] - low) * len(bits) + column_ids[tile] - tile_start
            )
            weight_matrix = np.bincount(
                flat_indices, weights[tile], (high - low) * len(bits)
            )
            weight_matrix = weight_matrix.astype(np.float32).reshape(high - low, -1)
            for start in range(0, self.dimensions, _DIMENSIONS_AT_ONCE):
                end = start + _DIMENSIONS_AT_ONCE
                bundles[low:high, start:end] += weight_matrix @ _bits_to_signs(
                    bits[:, start // 8 : end // 8]
                )
        return bundles.astype(np.float64)

    def _letter_bits(self, code_points: np.ndarray) -> np.ndarray:
        states = mix64(code_points.astype(np.int64) + (self.seed << 21))
        return mix64(states[:, None] + np.arange(self.dimensions // 64)).view(np.uint8)

    def _bound_bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return bit-packed n-gram vectors. XOR on bits is equivalent to multiplying signs."""
        bound_bits = np.zeros((len(ngrams), self.dimensions // 8), np.uint8)
        alphabet, letter_ids = np.unique(ngrams, return_inverse=True)
        bits = np.unpackbits(self._letter_bits(alphabet), axis=1)
        for position, column in enumerate(letter_ids.T):
            bound_bits ^= np.packbits(np.roll(bits, position, axis=1), axis=1)[column]
        return bound_bits

    def _count_grams(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the distinct n-grams, plus n-gram IDs, text IDs and counts sorted by n-gram ID.

        Non-letters are treated as spaces, and each text is padded with spaces. N-grams that
        contain only spaces are not counted.
        """
        chars = decode_characters(texts, lower=True)
        n = self.gram_letters
        letters = np.where(chars.where(np.strings.isalpha), chars.codes, 0x20)
        letters = np.insert(letters, np.repeat(chars.bounds, n - 1), 0x20)
        text_ids = bounds_to_run_ids(
            chars.bounds + (n - 1) * np.arange(len(chars.bounds))
        )
        windows = np.lib.stride_tricks.sliding_window_view(letters, n)

        ngram_ids = windows[:, 0].astype(np.int64) << 21 | windows[:, 1]
        for position in range(2, n):
            ngram_ids = _factorize(ngram_ids << 21 | windows[:, position])
        ngram_ids = _factorize(ngram_ids) if n == 2 else ngram_ids
        window_indices = np.empty(ngram_ids.max() + 1, np.int64)
        window_indices[ngram_ids] = np.arange(len(ngram_ids))
        ngrams = windows[window_indices]

        pair_keys, counts = np.unique(
            ngram_ids * len(texts) + text_ids, return_counts=True
        )
        ngram_ids, text_ids = np.divmod(pair_keys, len(texts))
        has_letter = (ngrams != 0x20).any(axis=1)[ngram_ids]
        return ngrams, ngram_ids[has_letter], text_ids[has_letter], counts[has_letter]


@dataclass(frozen=True)
class LanguageProfiles:
    """One prototype vector per language, in alphabetical order."""

    encoder: NgramEncoder
    languages: tuple[str, ...]
    prototypes: np.ndarray


def fit_language_profiles(
    docs: DataFrame, encoder: NgramEncoder = NgramEncoder(), max_languages: int = 2000
) -> LanguageProfiles:
    """Fit one prototype vector per language from `docs` (`text`, `lang`).

    Rows with a null language or no letters are ignored. Duplicate rows count each time they occur.
    The prototypes are broadcast, so more than `max_languages` languages raises a `ValueError`.
    """

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums_by_language = defaultdict(int)
        for batch in iter_chunked_batches(batches):
            languages = batch["lang"].dictionary_encode()
            bundles = encoder.bundle(batch["text"], languages.indices.to_numpy())
            for language, bundle in zip(languages.dictionary.to_pylist(), bundles):
                sums_by_language[language] += bundle.astype(np.int64)
        for language, total in sums_by_language.items():
            if total.any():
                yield pa.record_batch({"lang": [language], "bundle": [total]})

    rows = (
        docs.where(F.col("lang").isNotNull())
        .select("text", "lang")
        .mapInArrow(bundle_partition, "lang string, bundle array<long>")
        .select("lang", F.posexplode("bundle").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(dimension, value))).value AS prototype"
            )
        )
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(rows) > max_languages:
        raise ValueError(
            f"the documents have more than max_languages = {max_languages} languages"
        )
    prototypes = np.array([row.prototype for row in rows], float).reshape(
        -1, encoder.dimensions
    )
    return LanguageProfiles(encoder, tuple(row.lang for row in rows), prototypes)


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred`, the language with the highest cosine similarity, and its `score`.

    Negative similarities are clipped to 0, and ties are broken alphabetically. Null texts and texts
    without letters get `und` with score 0, as do all texts if `profiles` is empty. Each row is
    classified independently on its full text, with no truncation and no shuffle. Empty input
    returns an empty result. Existing `lang_pred` and `score` columns are overwritten, so rename an
    upstream `score` column to keep it.
    """
    prototypes_bc = docs.sparkSession.sparkContext.broadcast(profiles.prototypes)
    encoder = profiles.encoder
    labels = pa.array([*profiles.languages, UNDETERMINED])

    def predict(texts: pa.Array) -> pa.Array:
        vectors = encoder.bundle(texts, np.arange(len(texts)))
        prototypes = prototypes_bc.value
        norms = np.outer(
            np.linalg.norm(vectors, axis=1), np.linalg.norm(prototypes, axis=1)
        )
        # The last column is the `und` fallback, selected only when no similarity is defined.
        similarities = np.full((len(texts), len(labels)), -3.0)
        similarities[:, -1] = -2.0
        np.divide(
            vectors @ prototypes.T, norms, out=similarities[:, :-1], where=norms > 0
        )
        columns = [
            labels.take(similarities.argmax(axis=1)),
            similarities.max(axis=1).clip(0, 1),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    prediction = make_text_udf(predict, "lang_pred string, score double")("text")
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def _bits_to_signs(bits: np.ndarray) -> np.ndarray:
    """Unpack rows of bytes to signs: -1 for each set bit and 1 for each clear bit."""
    return _BYTE_TO_SIGNS.take(bits, axis=0).reshape(len(bits), -1)


def _factorize(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
