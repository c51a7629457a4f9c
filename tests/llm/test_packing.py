"""Test token ids against the `tokenizers` library, and packing against best-fit decreasing."""

import bisect
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from billflow.llm import queries
from billflow.llm.packing import (
    _filter_matchable_counts,
    assemble_sequences,
    pack_pieces,
)
from billflow.llm.tokenization import TextEncoder, tokenize_pieces
from tests.llm.corpora import documents, edge_case_rows, sample, table


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))


def reference_chunks(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        split_points = range(len(ids) % capacity or capacity, len(ids), capacity)
        for chunk_index, (start, chunk_ids) in enumerate(
            zip([0, *split_points], np.split(ids, split_points))
        ):
            yield doc_id, chunk_index, start, len(chunk_ids), chunk_ids.tobytes()


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validated_sequence_lengths(packed_rows, capacity):
    """Return each sequence's chunk lengths, asserting that chunks are contiguous and fit."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id]) <= capacity - row.length
        sequences[row.sequence_id].append(row.length)
    return sorted(sequences.values(), reverse=True)


def make_chunks_df(spark, lengths, num_partitions=3):
    rows = [(n, 0, length) for n, length in enumerate(lengths)]
    return table(
        spark, rows, num_partitions, doc_id="int64", piece="int32", length="int64"
    )


@given(
    st.lists(
        st.text() | st.sampled_from([" ", "\n", "'s", "'LL", "12", "<|endoftext|>"])
    )
)
def test_token_ids_match_tokenizers_library(tokenizer, encoder, parts):
    text = "".join(parts)
    assert (
        encoder.encode(text).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_handles_long_whitespace_runs_and_other_tokenizer_types(
    tokenizer, encoder, tokenizer_file
):
    text = " " * 1_100_000 + "end"
    assert tokenizer.decode(encoder.encode(text).tolist()) == text
    word_tokenizer = Tokenizer.from_file(
        os.path.join(os.path.dirname(tokenizer_file), "word_bpe_49k.json")
    )
    expected = word_tokenizer.encode("Some Words", add_special_tokens=False).ids
    assert (
        TextEncoder(word_tokenizer.to_str()).encode("Some Words").tolist() == expected
    )


def test_assigns_each_chunk_to_best_fit_sequence(spark):
    packed_rows = pack_pieces(
        make_chunks_df(spark, [12, 15, 17, 3, 5, 7]), 20
    ).collect()
    assert validated_sequence_lengths(packed_rows, 20) == [[17, 3], [15, 5], [12, 7]]


@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3)), min_size=1, max_size=10)
)
def test_packing_round_excludes_exactly_the_unmatched_sizes(counts):
    pops, pushes = np.array(counts).T
    stack = []
    is_matched = np.zeros((2, len(counts)), bool)
    for size in reversed(range(len(counts))):
        stack += [size] * pushes[size]
        for _ in range(min(pops[size], len(stack))):
            is_matched[0, size] = is_matched[1, stack.pop()] = True
    assert np.array_equal(
        _filter_matchable_counts(pops, pushes), is_matched * [pops, pushes]
    )


@pytest.mark.parametrize("shape", ["uniform", "mostly short", "a third alike"])
def test_sequence_count_is_close_to_sequential_best_fit(spark, shape):
    rng = random.Random(0)
    lengths = {
        "uniform": [rng.randint(1, 256) for _ in range(2000)],
        "mostly short": [
            min(256, 1 + int(rng.expovariate(1 / 50))) for _ in range(2000)
        ],
        "a third alike": [1] * 1000 + [rng.randint(60, 140) for _ in range(2000)],
    }[shape]
    sequences = validated_sequence_lengths(
        pack_pieces(make_chunks_df(spark, lengths), 256).collect(), 256
    )
    assert sorted(length for sequence in sequences for length in sequence) == sorted(
        lengths
    )
    assert len(sequences) <= 1.01 * sequential_best_fit(lengths, 256)


def test_packing_is_independent_of_partitioning(spark, request):
    lengths = [1 + n * 7 % 30 for n in range(300)]
    single_partition_rows = sorted(
        pack_pieces(make_chunks_df(spark, lengths, 1), 32).collect()
    )
    request.getfixturevalue("as_if_large")
    assert (
        sorted(pack_pieces(make_chunks_df(spark, lengths, 5), 32).collect())
        == single_partition_rows
    )


def test_edge_case_rows_round_trip_through_packed_sequences(
    spark, tokenizer, tokenizer_file
):
    chunks_df = tokenize_pieces(documents(spark, edge_case_rows()), tokenizer_file, 512)
    packed_df = pack_pieces(
        chunks_df.withColumns({"id": F.lit("id"), "Offset": F.lit(-1)}), 512
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter()
    for row in packed_df.collect():
        sequence = sequences[row.sequence_id]
        assert (row.doc_id, row.offset) in zip(sequence.doc_ids, sequence.offsets)
        actual[*row[:4], bytes(sequence.ids[4 * row.offset :][: 4 * row.length])] += 1
    assert actual == Counter(reference_chunks(tokenizer, edge_case_rows(), 512))


def test_handles_empty_input_and_rejects_invalid_chunk_lengths(spark, tokenizer_file):
    assert (
        pack_pieces(tokenize_pieces(documents(spark, []), tokenizer_file)).collect()
        == []
    )
    for length in (None, 0, 9):
        with pytest.raises(ValueError, match="from 1 to 8"):
            pack_pieces(make_chunks_df(spark, [length]), 8)


def test_sample_documents_match_reference_and_pack_efficiently(
    spark, sample_dir, tokenizer
):
    rows = [(doc["doc_id"], doc["text"]) for doc in sample(sample_dir, "documents")]
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(tokenizer, rows, 2048)
    ]
    actual = queries.packed_pieces(spark, sample_dir).collect()
    assert sorted(row[:5] for row in actual) == sorted(expected)
    assert (
        len(validated_sequence_lengths(actual, 2048))
        <= 1.01 * sum(row.length for row in actual) / 2048
    )
