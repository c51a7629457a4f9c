"""Masked pseudo-likelihood scoring of documents, using a model trained on the whole corpus.

Each word is masked in turn and predicted from its left and right context, and the log-probabilities
are summed (Salazar et al., "Masked language model scoring", 2020). Words are split on ASCII
whitespace. The most frequent words, about 48,000 by default, get dedicated network symbols. The top
few hundred are ungrouped (the network's `singles`), and the rest are grouped by word form: the last
two characters and whether the word is capitalized. Rarer words share symbols by form, so the
network still sees and predicts their inflection and punctuation. Corpus counts distinguish words
that share a symbol: P(word | window) = P(symbol | window) * P(word | symbol). Every word in the
corpus therefore has its own probability, and the vocabulary is never truncated.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.llm.text_arrays import (
    Words,
    decode_characters,
    iter_chunked_batches,
    to_list_array,
    mix64,
    bounds_to_run_ids,
    spaced_words,
    make_text_udf,
)
from billflow.llm.window_network import WindowNetwork
from billflow.operators.joins import lookup_join
from billflow.workspace import materialize

NUM_WORD_FORMS = 1 << 12

_CHUNKS_PER_COUNT_BATCH = 32
_SMALLEST_BATCH, _LARGEST_BATCH = 256, 65_536


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training with federated averaging (McMahan et al., 2017).

    Documents are split into `rounds`, and each round into shards of about `shard_words` words. Each
    shard trains a copy of the model for about `steps` batches, and the next round starts from their
    weighted average. An epoch sees each document once, even if its row is duplicated. Assignment is
    hash-based, so the model does not depend on input partitioning.
    """

    epochs: int = 1
    rounds: int = 4
    shard_words: int = 1_000_000
    steps: int = 200
    rate: float = 0.02


@dataclass(frozen=True)
class Vocabulary:
    """The full word `counts` table (`word`, `uses`), plus a bounded subset to broadcast to tasks.

    `common` holds the hashes of the most frequent words, and `common_symbols` their symbols.
    Symbols 1 to `shared_symbols` represent word forms, and each higher symbol represents one word.
    All other words are looked up in `counts`, so the size of the subset does not affect results.
    """

    counts: DataFrame
    common: np.ndarray
    common_uses: np.ndarray
    common_symbols: np.ndarray
    shared_symbols: int
    symbol_uses: np.ndarray

    @property
    def coverage(self) -> float:
        """The fraction of corpus tokens that have a dedicated symbol."""
        dedicated_counts = self.symbol_uses[1 + self.shared_symbols :]
        return float(dedicated_counts.sum() / max(self.symbol_uses.sum(), 1))


@dataclass(frozen=True)
class MaskedModel:
    """A trained network with its vocabulary."""

    vocabulary: Vocabulary
    network: WindowNetwork
    parameters: np.ndarray


def fit_masked_model(
    docs: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    config: TrainingConfig = TrainingConfig(),
) -> MaskedModel:
    """Build a vocabulary and train a model on `docs`, for use in scoring other documents."""
    vocabulary = build_vocabulary(docs, network)
    return _train(materialize(_encode(docs, vocabulary)), vocabulary, network, config)


def score_pseudo_likelihood(
    docs: DataFrame, model: MaskedModel | None = None
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `log_likelihood` and `perplexity` for each document.

    `log_likelihood` is the sum of natural log-probabilities over all words in the text, and
    `perplexity` is exp(-log_likelihood / n_tokens). If no `model` is given, one is trained on
    `docs`. Out-of-vocabulary words are treated as having a count of 1.

    A null or empty text has no tokens, a log-likelihood of 0 and a null perplexity. Each row is
    scored as a separate document without truncation, even if its `doc_id` is null or duplicated.
    Other columns are ignored and cannot cause name collisions. Empty input returns an empty result.
    """
    network = model.network if model else WindowNetwork()
    vocabulary = model.vocabulary if model else build_vocabulary(docs, network)
    encoded = materialize(_encode(docs, vocabulary))
    parameters = (
        model or _train(encoded, vocabulary, network, TrainingConfig())
    ).parameters

    rare_words = encoded.select("row_no", F.explode("rare_words").alias("word"))
    repeated_words = vocabulary.counts.where("uses > 1")
    # A word that is rare in the training corpus can be a hot key only when scoring other documents.
    with_counts = (
        lookup_join(rare_words, repeated_words, "word", "inner")
        if model
        else rare_words.join(repeated_words, "word")
    )
    rare_log_counts = with_counts.groupBy("row_no").agg(
        F.sum(F.log("uses")).alias("rare_part")
    )
    log_likelihood_udf = make_text_udf(
        lambda texts: pa.array(network.log_likelihoods(parameters, texts.to_pylist())),
        "double",
    )
    return (
        encoded.withColumn(
            "common_part", F.col("common_part") + log_likelihood_udf("symbols")
        )
        .drop("symbols", "rare_words")
        .join(rare_log_counts, "row_no", "left")
        .selectExpr(
            "doc_id",
            "n_tokens",
            "common_part + coalesce(rare_part, 0) AS log_likelihood",
        )
        .withColumn("perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens")))
    )


def hash_words_with_form(texts: pa.Array) -> Words:
    """Split texts into words and hash them so that `hash % NUM_WORD_FORMS` encodes the word form."""
    chars = decode_characters(texts)
    words = spaced_words(chars)
    first, last, second_last = (
        chars.codes[indices]
        for indices in (
            words.starts,
            words.ends - 1,
            np.maximum(words.ends - 2, words.starts),
        )
    )
    is_capitalized = np.strings.isupper(first.view("U1"))
    form_hashes = mix64(second_last.astype(np.int64) << 22 | last << 1 | is_capitalized)
    return words._replace(
        hashes=(words.hashes & -NUM_WORD_FORMS) | (form_hashes & (NUM_WORD_FORMS - 1))
    )


def build_vocabulary(
    docs: DataFrame, network: WindowNetwork, max_common_words: int = 1 << 18
) -> Vocabulary:
    """Count all words, collecting only the top `max_common_words` and symbol totals to the driver."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = (
            hash_words_with_form(b["text"]).hashes
            for b in iter_chunked_batches(batches)
        )
        while chunks := list(itertools.islice(hashes, _CHUNKS_PER_COUNT_BATCH)):
            words, word_counts = np.unique(np.concatenate(chunks), return_counts=True)
            yield pa.record_batch({"word": words, "uses": word_counts})

    counts = materialize(
        docs.select("text")
        .mapInArrow(count_words, "word long, uses long")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    num_shared = max(network.singles // 4 - 1, 1)
    num_dedicated = network.symbols - 1 - num_shared
    # Words seen once keep their shared form symbols, which trains the network for unseen words.
    ranked = counts.where("uses > 1").orderBy(F.desc("uses"), "word")
    top_words = ranked.limit(max(max_common_words, num_dedicated)).toArrow()
    common_hashes = np.asarray(top_words["word"])
    common_counts = np.asarray(top_words["uses"])
    common_symbols = _form_symbols(common_hashes, num_shared)

    symbol_counts = np.zeros(network.symbols, np.int64)
    by_form = counts.groupBy(F.expr(f"pmod(word, {NUM_WORD_FORMS}) % {num_shared:d}"))
    for bucket, count in by_form.sum("uses").collect():
        symbol_counts[1 + bucket] = count
    forms = common_hashes[:num_dedicated] % NUM_WORD_FORMS
    forms[: network.singles - 1 - num_shared] = -1
    dedicated_indices = np.argsort(forms, kind="stable")
    np.subtract.at(
        symbol_counts,
        common_symbols[dedicated_indices],
        common_counts[dedicated_indices],
    )
    common_symbols[dedicated_indices] = (
        1 + num_shared + np.arange(len(dedicated_indices))
    )
    symbol_counts[common_symbols[dedicated_indices]] = common_counts[dedicated_indices]
    return Vocabulary(
        counts, common_hashes, common_counts, common_symbols, num_shared, symbol_counts
    )


def _form_symbols(word_hashes: np.ndarray, num_shared: int) -> np.ndarray:
    return 1 + word_hashes % NUM_WORD_FORMS % num_shared


def _encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each text as 16-bit `symbols` and compute a partial sum of log P(word | symbol).

    The partial sum, `common_part`, omits only the log counts of the `rare_words`.
    """
    # Append a sentinel entry at index -1 for words outside the common vocabulary.
    lookup_arrays = np.append(vocabulary.common_symbols, 0), np.log(
        np.append(vocabulary.common_uses, 1)
    )
    vocab_bc = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.common, *lookup_arrays)
    )
    num_shared = vocabulary.shared_symbols
    log_totals = np.log(np.maximum(vocabulary.symbol_uses, 1))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_index, (common_symbols, log_counts) = (
            pd.Index(vocab_bc.value[0]),
            vocab_bc.value[1:],
        )
        for batch in iter_chunked_batches(batches):
            words = hash_words_with_form(batch["text"])
            positions = vocab_index.get_indexer(words.hashes)
            fallback_symbols = _form_symbols(words.hashes, num_shared)
            symbols = np.where(
                positions >= 0, common_symbols[positions], fallback_symbols
            )
            log_prob_sums = np.bincount(
                bounds_to_run_ids(words.bounds),
                log_counts[positions] - log_totals[symbols],
                len(batch),
            )
            encoded_texts = np.split(symbols.astype("<u2"), words.bounds[1:-1])
            rare_indices = np.flatnonzero(positions < 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(words.bounds),
                    "symbols": pa.array([text.tobytes() for text in encoded_texts]),
                    "common_part": log_prob_sums.astype(np.float64),
                    "rare_words": to_list_array(
                        words.hashes[rare_indices],
                        rare_indices.searchsorted(words.bounds),
                    ),
                }
            )

    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, symbols binary,"
        " common_part double, rare_words array<long>"
    )
    encoded = docs.select("doc_id", "text").mapInArrow(encode_partition, schema)
    return encoded.withColumn("row_no", F.monotonically_increasing_id())


def _train(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    network: WindowNetwork,
    config: TrainingConfig,
) -> MaskedModel:
    parameters = network.initial(vocabulary.symbol_uses)
    num_words = int(vocabulary.symbol_uses.sum())
    num_shards = max(1, math.ceil(num_words / config.rounds / config.shard_words))
    doc_hash = F.xxhash64("doc_id", "symbols")
    sharded = encoded.where("n_tokens > 0").select(
        F.pmod(doc_hash, F.lit(config.rounds)).alias("round"),
        F.pmod(F.xxhash64(doc_hash), F.lit(num_shards)).alias("shard"),
        F.struct(doc_hash, "symbols").alias("document"),
    )
    total_rounds = config.epochs * config.rounds
    for round_index in range(total_rounds):
        shards = (
            sharded.where(F.col("round") == round_index % config.rounds)
            .groupBy("shard")
            .agg(F.sort_array(F.collect_set("document"))["symbols"].alias("texts"))
        )
        learning_rate = config.rate * (1 - round_index / total_rounds) ** 2
        parameters = _train_and_average(
            shards, network, parameters, learning_rate, config.steps
        )
    return MaskedModel(vocabulary, network, parameters)


def _train_and_average(
    shards: DataFrame,
    network: WindowNetwork,
    initial_params: np.ndarray,
    learning_rate: float,
    steps: int,
) -> np.ndarray:
    """Train one model copy per shard and return the average parameters, weighted by word count.

    Deltas are summed within each task and then aggregated by Spark. Only nonzero deltas are
    shuffled. An extra element after the last parameter holds the total word count.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted_deltas = np.zeros(len(initial_params) + 1)
        for texts in (shard.as_py() for batch in batches for shard in batch["texts"]):
            num_words = sum(map(len, texts)) // 2
            batch_size = min(max(num_words // steps, _SMALLEST_BATCH), _LARGEST_BATCH)
            trained_params = network.train(
                initial_params, texts, learning_rate, math.ceil(num_words / batch_size)
            )
            weighted_deltas += num_words * np.append(
                trained_params - initial_params, 1.0
            )
        nonzero_indices = np.flatnonzero(weighted_deltas)
        yield pa.record_batch(
            {"place": nonzero_indices, "change": weighted_deltas[nonzero_indices]}
        )

    delta_sums = (
        shards.mapInArrow(train_partition, "place long, change double")
        .groupBy("place")
        .agg(F.sum("change").alias("change"))
        .toArrow()
    )
    deltas = np.zeros(len(initial_params) + 1)
    deltas[np.asarray(delta_sums["place"])] = delta_sums["change"]
    return (initial_params + deltas[:-1] / max(deltas[-1], 1)).astype(
        initial_params.dtype
    )
