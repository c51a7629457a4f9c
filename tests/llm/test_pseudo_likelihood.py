"""Test the network against reference formulas and the trained model on held-out text."""

import dataclasses
import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from billflow.llm import queries
from billflow.llm.pseudo_likelihood import (
    NUM_WORD_FORMS,
    TrainingConfig,
    build_vocabulary,
    fit_masked_model,
    hash_words_with_form,
    score_pseudo_likelihood,
)
from billflow.llm.window_network import WindowNetwork
from tests.llm.corpora import documents, edge_case_rows, random_text

TINY_NETWORK = WindowNetwork(
    reach=2, classes=3, embedding=2, hidden=4, singles=5, leaves=3, projection=2
)


def random_parameters(network):
    size = len(network.initial(np.ones(network.symbols)))
    return np.random.default_rng(0).normal(size=size)


def group(symbol):
    return symbol if symbol < 5 else 5 + (symbol - 5) // 3


def reference_log_probability(layers, window, symbol):
    inputs = np.concatenate(
        [layers.embeddings[group(neighbour)] for neighbour in window]
    )
    hidden_state = np.maximum(layers.hidden @ inputs + layers.hidden_bias[:, 0], 0)
    class_index, member_index = divmod(group(symbol), TINY_NETWORK.classes)
    class_scores = np.exp(layers.classes @ hidden_state + layers.class_bias[:, 0])
    member_scores = np.exp(
        layers.members[class_index] @ hidden_state
        + layers.member_bias[class_index, :, 0]
    )
    probability = (
        class_scores[class_index]
        / class_scores.sum()
        * member_scores[member_index]
        / member_scores.sum()
    )
    if symbol >= 5:
        table_index, leaf_index = divmod(symbol - 5, 3)
        leaf_scores = np.exp(
            layers.projection @ hidden_state @ layers.leaves[table_index]
            + layers.leaf_bias[table_index]
        )
        probability *= leaf_scores[leaf_index] / leaf_scores.sum()
    return math.log(probability)


def make_word_pair_text(seed):
    """Generate synthetic word pairs in which each word determines its partner."""
    rng = random.Random(seed)
    return [
        f"{side}{n}"
        for n in rng.choices(range(20), k=100)
        for side in ("left", "right")
    ]


def collect_log_likelihoods(docs, model=None):
    return {
        r.doc_id: r.log_likelihood
        for r in score_pseudo_likelihood(docs, model).collect()
    }


def test_log_likelihoods_use_bidirectional_context_within_each_text():
    parameters = random_parameters(TINY_NETWORK)
    texts = [[1, 8, 3, 3, 16, 5, 9, 2], [], [7], [4, 12]]
    expected = []
    for text in texts:
        padded = [0, 0, *text, 0, 0]
        windows = (padded[i : i + 2] + padded[i + 3 : i + 5] for i in range(len(text)))
        layers = TINY_NETWORK.layers(parameters)
        expected.append(
            sum(reference_log_probability(layers, w, s) for w, s in zip(windows, text))
        )
    encoded = [np.array(text, "<u2").tobytes() for text in texts]
    assert TINY_NETWORK.log_likelihoods(parameters, encoded) == pytest.approx(expected)


def test_network_rejects_too_many_symbols():
    with pytest.raises(ValueError, match="at most 65,536 symbols"):
        WindowNetwork(leaves=100)


@pytest.mark.parametrize("text", [[1, 8, 3, 3, 5], [9, 16, 9, 2, 10], [1, 2, 3, 4, 4]])
def test_gradient_matches_finite_differences(text):
    parameters = random_parameters(TINY_NETWORK)
    stream = np.array([0, 0, *text, 0, 0], "<u2")

    def loss(delta):
        return (
            -TINY_NETWORK.log_likelihoods(parameters + delta, [stream[2:-2].tobytes()])[
                0
            ]
            / 5
        )

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(parameters))
    ]
    assert TINY_NETWORK.gradient(parameters, stream, np.arange(2, 7)) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark):
    model = fit_masked_model(
        documents(spark, [(n, " ".join(make_word_pair_text(n))) for n in range(400)])
    )
    words = make_word_pair_text(1000)
    texts = [words, random.Random(0).sample(words, len(words)), ["never", "seen"]]
    scored_df = score_pseudo_likelihood(
        documents(spark, enumerate(map(" ".join, texts))), model
    )
    ordered_ppl, shuffled_ppl, unseen_ppl = (
        row.perplexity for row in sorted(scored_df.collect())
    )
    # With one-sided context, half of the words would have probability 1/20 (perplexity sqrt(20)).
    assert (
        ordered_ppl < 1.5 < math.sqrt(20)
        and shuffled_ppl > 40
        and 40 < unseen_ppl < math.inf
    )


def test_untrained_model_matches_unigram_frequencies_regardless_of_broadcast(
    spark, any_size
):
    texts = [random_text(n, 300) for n in range(12)]
    docs = documents(spark, enumerate(texts))
    corpus = " ".join(texts).split()
    model = fit_masked_model(docs, TINY_NETWORK, TrainingConfig(epochs=0))
    expected = {
        n: sum(math.log(corpus.count(word) / len(corpus)) for word in text.split())
        for n, text in enumerate(texts)
    }
    few_common_words_model = dataclasses.replace(
        model, vocabulary=build_vocabulary(docs, TINY_NETWORK, 50)
    )
    assert collect_log_likelihoods(docs, model) == pytest.approx(expected, rel=1e-4)
    assert collect_log_likelihoods(docs, few_common_words_model) == pytest.approx(
        expected, rel=1e-4
    )


def test_trained_model_scores_match_reference(spark):
    texts = [" ".join(make_word_pair_text(n)[: 2 * n]) for n in range(30)]
    docs = documents(spark, enumerate(texts))
    model = fit_masked_model(docs, TINY_NETWORK)
    word_counts = Counter(" ".join(texts).split())
    word_hashes = dict(
        zip(
            word_counts,
            hash_words_with_form(pa.array(list(word_counts))).hashes.tolist(),
        )
    )
    word_forms = {
        word: word_hash % NUM_WORD_FORMS for word, word_hash in word_hashes.items()
    }
    ranked_words = sorted(
        word_counts, key=lambda word: (-word_counts[word], word_hashes[word])
    )
    vocab_words = ranked_words[:3] + sorted(ranked_words[3:15], key=word_forms.get)
    symbol_ids = {
        word: 2 + vocab_words.index(word) if word in vocab_words else 1
        for word in word_counts
    }
    layers = TINY_NETWORK.layers(model.parameters)
    expected = {}
    for n, words in enumerate(map(str.split, texts)):
        padded, expected[n] = [0, 0, *map(symbol_ids.get, words), 0, 0], 0
        for i, word in enumerate(words):
            window = padded[i : i + 2] + padded[i + 3 : i + 5]
            symbol_count = sum(
                count
                for other, count in word_counts.items()
                if symbol_ids[other] == symbol_ids[word]
            )
            expected[n] += reference_log_probability(layers, window, symbol_ids[word])
            expected[n] += math.log(word_counts[word] / symbol_count)
    assert collect_log_likelihoods(docs, model) == pytest.approx(expected, rel=1e-4)


def test_predicts_forms_of_out_of_vocabulary_words(spark):
    def make_words(seed):
        templates = itertools.cycle(["A{}{}er", "b{}{}ed", "c{}{}ly", "d{}{}s."])
        return [
            template.format(word, seed)
            for word, template in zip(random_text(seed, 400).split(), templates)
        ]

    model = fit_masked_model(
        documents(spark, [(n, " ".join(make_words(n))) for n in range(200)])
    )
    texts = [make_words(900), random.Random(0).sample(make_words(900), 400)]
    scored_df = score_pseudo_likelihood(
        documents(spark, enumerate(map(" ".join, texts))), model
    )
    ordered_ppl, shuffled_ppl = (row.perplexity for row in sorted(scored_df.collect()))
    assert ordered_ppl < shuffled_ppl / 3


def test_edge_case_scores_are_independent_of_partitioning(spark):
    rows = edge_case_rows()
    scored_dfs = (
        score_pseudo_likelihood(documents(spark, rows, num_partitions))
        for num_partitions in (1, 4)
    )
    single_partition_rows, multi_partition_rows = (
        sorted(df.collect(), key=str) for df in scored_dfs
    )
    token_counts = [
        (doc_id, len((text or "").encode().split())) for doc_id, text in rows
    ]
    assert sorted((row[:2] for row in single_partition_rows), key=str) == sorted(
        token_counts, key=str
    )
    for row, other_row in zip(single_partition_rows, multi_partition_rows):
        assert row.log_likelihood == pytest.approx(other_row.log_likelihood, rel=1e-4)
        if row.n_tokens:
            assert row.perplexity == pytest.approx(
                math.exp(-row.log_likelihood / row.n_tokens)
            )
        else:
            assert (row.log_likelihood, row.perplexity) == (0, None)


def test_vocabulary_covers_most_tokens_of_largest_sample(spark, samples):
    docs = queries.read(spark, f"{samples}/sf0.1", "documents")
    assert build_vocabulary(docs, WindowNetwork()).coverage > 0.8


def test_empty_input(spark):
    assert collect_log_likelihoods(documents(spark, [])) == {}


def test_trained_model_beats_unigram_baseline_on_held_out_sample(spark, sample_dir):
    docs = queries.read(spark, sample_dir, "documents")
    model = fit_masked_model(docs.where("doc_id % 4 != 0"))
    initial_parameters = model.network.initial(model.vocabulary.symbol_uses)
    held_out_df = docs.where("doc_id % 4 = 0")
    trained_scores = collect_log_likelihoods(held_out_df, model)
    unigram_scores = collect_log_likelihoods(
        held_out_df, dataclasses.replace(model, parameters=initial_parameters)
    )
    assert (
        np.mean([trained_scores[n] > unigram_scores[n] for n in trained_scores]) > 0.9
    )
    assert queries.pseudo_likelihoods(spark, sample_dir).count() == docs.count()
