"""Test the suffix array against a naive sort and the repetition metrics against n-gram counts."""

import os
import re
from collections import Counter
from itertools import pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from billflow.llm import queries
from billflow.llm.repetition import (
    apply_quality_rules,
    find_maximal_repeats,
    build_suffix_array,
)
from tests.llm.corpora import documents, edge_case_rows, sample


def find_repeated_positions(words, n):
    ngrams = list(zip(*(words[i:] for i in range(n))))
    counts = Counter(ngrams)
    return {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(n)
    }


def assert_repetition_metrics(row, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    word_chars = sum(map(len, words))
    n_repeat_words = len(find_repeated_positions(words, 3))
    covered_fraction = sum(
        len(words[pos]) for pos in find_repeated_positions(words, 8)
    ) / max(word_chars, 1)
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    assert (row.n_words, row.word_chars, row.n_repeat_words) == (
        len(words),
        word_chars,
        n_repeat_words,
    )
    assert row.n_symbols == len(re.findall("[#*$%&|<>]", text))
    assert row.n_dup_lines == len(lines) - len(set(lines))
    assert row.longest_repeat == 0 or find_repeated_positions(words, row.longest_repeat)
    assert not find_repeated_positions(words, row.longest_repeat + 1)
    assert (row.covered_fraction, row.base_failed) == (covered_fraction, base_failed)
    assert row.kept == (
        not base_failed and covered_fraction <= 0.3 and row.longest_repeat <= 200
    )


@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_and_lcp_arrays_match_naive_sort(symbols):
    symbols = [*symbols, 0]
    suffix_array, lcp = build_suffix_array(np.array(symbols))
    suffixes = [symbols[start:] for start in suffix_array]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    assert lcp[:-1].tolist() == [
        len(os.path.commonprefix(pair)) for pair in pairwise(suffixes)
    ]


def test_returns_only_maximal_repeats():
    starts, lengths = find_maximal_repeats(np.array(list(b"abcd-abcd+bc.")))
    assert list(zip(starts, lengths)) == [(0, 4), (5, 4), (10, 2)]


def test_computes_metrics_for_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (20, "a a a a"),
        (21, "a b\n \na b\n \na b \n<a|b>"),
        (22, "go " * 500),
    ]
    actual = apply_quality_rules(
        documents(spark, rows).withColumnRenamed("id", "KEPT")
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert_repetition_metrics(row, row.text or "")


def test_thresholds_are_inclusive(spark):
    def make_repeated_text(n_repeated, n_unique):
        block = [f"a{n:04d}" for n in range(n_repeated)]
        return " ".join([*block, *(f"b{n:04d}" for n in range(n_unique)), *block])

    cases = [
        (0, 50),
        (0, 49),
        (15, 70),
        (15, 69),
        (200, 2000),
        (201, 2000),
        (25, 50),
        (25, 49),
    ]
    result_df = apply_quality_rules(
        documents(spark, enumerate(make_repeated_text(*case) for case in cases))
    )
    verdicts = [(row.base_failed, row.kept) for row in sorted(result_df.collect())]
    passed = (False, True)
    too_short = (True, False)
    repetitive = (False, False)
    assert verdicts[:6] == [passed, too_short, passed, repetitive, passed, repetitive]
    assert [base_failed for base_failed, _ in verdicts[6:]] == [False, True]


def test_empty_input(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_sample_documents_match_reference(spark, sample_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in sample(sample_dir, "documents")}
    for row in queries.repetition_verdicts(spark, sample_dir).collect():
        assert_repetition_metrics(row, texts.pop(row.doc_id))
    assert not texts
