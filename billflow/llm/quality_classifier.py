"""Document quality scoring with a k-nearest-neighbours (kNN) classifier over LSA embeddings.

Texts are converted to hashed TF-IDF vectors and reduced to a few dimensions with a truncated SVD
fitted on the labelled examples (Deerwester et al., "Indexing by latent semantic analysis", 1990).
The examples are broadcast, and every document is compared with all of them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billflow.llm.text_arrays import (
    decode_characters,
    mix64,
    bounds_to_run_ids,
    spaced_words,
    make_text_udf,
)
from billflow.workspace import materialize

_NUM_WORD_TERMS = 768
_NUM_FORM_TERMS = 256
NUM_TERMS = _NUM_WORD_TERMS + _NUM_FORM_TERMS

_MAX_PRODUCTS_PER_BLOCK = 1 << 20
_EXAMPLES_PER_BLOCK = 512


class QualityModel(NamedTuple):
    """The LSA projection matrix, with the training examples' normalized embeddings and labels."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000, dimensions: int = 64
) -> QualityModel:
    """Fit the model on the documents that have a row in `labels` (`doc_id`, `quality` 0 or 1).

    At most `max_examples` documents are sampled by a hash of the id, which bounds the data that is
    collected (2 KB each) and broadcast. Null labels, null ids, labels with no matching document and
    texts without words are ignored. Multiple labels for a document are averaged, and if several
    texts share an id, the first in binary order is used.
    """
    sampled_labels = materialize(
        labels.where(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    term_weights_udf = make_text_udf(
        lambda texts: pa.array(map(bytes, compute_term_weights(texts))), "binary"
    )
    sampled_rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("doc_id", "label", term_weights_udf("text").alias("terms"))
        .collect()
    )
    training_rows = sorted(row for row in sampled_rows if any(row.terms))
    term_weights = np.frombuffer(
        b"".join(row.terms for row in training_rows), np.float16
    ).reshape(-1, NUM_TERMS)
    blocks = np.array_split(term_weights, 1 + len(term_weights) // _EXAMPLES_PER_BLOCK)

    idf = 1 + np.log(
        (1 + len(term_weights)) / (1 + np.count_nonzero(term_weights, axis=0)),
        dtype=np.float32,
    )
    tfidf_blocks = (_normalize_rows(block * idf) for block in blocks)
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum(block.T @ block for block in tfidf_blocks)
    )
    top_components = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues[-1])[-dimensions:]
    projection = idf[:, None] * eigenvectors[:, top_components]
    embeddings = np.concatenate([embed(block, projection) for block in blocks])
    return QualityModel(
        projection, embeddings, np.array([row.label for row in training_rows])
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 15
) -> DataFrame:
    """Add `score` (0 to 1): the mean label of the nearest examples, weighted by cosine similarity.

    `neighbours` sets k, and examples tied with the k-th neighbour are included. A text that is null
    or has no words scores 0. A text with no similar example gets the mean label, or 0.5 if the
    model has no examples. Each row is scored independently on its full text, regardless of length,
    with no shuffle. Empty input gives empty output. An existing `score` column is overwritten, so
    rename an upstream operator's `score` to keep it.
    """
    return docs.withColumn("score", _score(docs, model, neighbours))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float, neighbours: int = 15
) -> DataFrame:
    """Return the rows whose `score_quality` score is at least `min_score`."""
    return docs.where(_score(docs, model, neighbours) >= min_score)


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text, holding the square roots of its hashed term counts.

    Each whitespace-delimited word produces two terms: the word itself and its form. The form
    encodes the classes of its first and last characters and whether it repeats the previous word.
    """
    chars = decode_characters(texts)
    words = spaced_words(chars)
    text_ids = bounds_to_run_ids(words.bounds)
    is_repeat = np.zeros(len(text_ids), bool)
    is_repeat[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    first_class = _kinds(chars.codes[words.starts])
    last_class = _kinds(chars.codes[words.ends - 1])
    form_hashes = mix64(first_class << 22 | last_class << 1 | is_repeat)

    term_ids = np.stack(
        [
            words.hashes % _NUM_WORD_TERMS,
            _NUM_WORD_TERMS + form_hashes % _NUM_FORM_TERMS,
        ]
    )
    counts = np.bincount(
        (text_ids * NUM_TERMS + term_ids).ravel(), minlength=len(texts) * NUM_TERMS
    )
    return np.sqrt(counts).astype(np.float16).reshape(-1, NUM_TERMS)


def embed(term_weights: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Project term weights to unit-length embeddings. Near-zero projections become zero vectors."""
    return _normalize_rows(term_weights.astype(np.float64) @ projection)


def predict_knn_scores(
    embeddings: np.ndarray, model: QualityModel, neighbours: int
) -> np.ndarray:
    """Score each embedding by exact cosine-similarity kNN over all examples, computed in blocks."""
    if not len(model.labels):
        return np.full(len(embeddings), 0.5)
    scores = np.full(len(embeddings), model.labels.mean())
    kth = -min(neighbours, len(model.labels))
    block_size = max(1, _MAX_PRODUCTS_PER_BLOCK // len(model.labels))
    for start in range(0, len(embeddings), block_size):
        similarities = embeddings[start : start + block_size] @ model.examples.T
        # The tolerance lets identical examples tie despite floating-point rounding errors.
        threshold = np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]] - 1e-12, 1e-9
        )
        row_idx, neighbour_idx = np.nonzero(similarities >= threshold)
        weights = similarities[row_idx, neighbour_idx]
        total_weight = np.bincount(row_idx, weights, len(similarities))
        positive_weight = np.bincount(
            row_idx, weights * model.labels[neighbour_idx], len(similarities)
        )
        np.divide(
            positive_weight,
            total_weight,
            out=scores[start : start + block_size],
            where=total_weight > 0,
        )
    return scores.clip(0, 1).round(12)


def _score(docs: DataFrame, model: QualityModel, neighbours: int) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> pa.Array:
        local_model = QualityModel(*broadcast_model.value)
        term_weights = compute_term_weights(texts)
        scores = predict_knn_scores(
            embed(term_weights, local_model.projection), local_model, neighbours
        )
        return pa.array(scores * term_weights.any(axis=1))

    return make_text_udf(score_batch, "double")("text")


def _kinds(code_points: np.ndarray) -> np.ndarray:
    """Map uppercase letters to `A`, other letters to `a` and digits to `0`; keep the rest as is."""
    chars = code_points.view("U1")
    conditions = [
        np.strings.isupper(chars),
        np.strings.isalpha(chars),
        np.strings.isdigit(chars),
    ]
    return np.select(
        conditions, [ord("A"), ord("a"), ord("0")], code_points.astype(np.int64)
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > 1e-4)
