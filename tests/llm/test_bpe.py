"""Test the BPE automaton against a naive merge implementation and the `tokenizers` library."""

import hashlib
import json
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from billflow.llm import queries
from billflow.llm.bpe import TOKEN_ID_DTYPE, Codec, decode_ids, encode_texts
from billflow.llm.token_automaton import Merge, compile_merges
from tests.helpers import physical_plan
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    edge_case_rows,
    sample,
)

TEXT_FRAGMENTS = [
    *"ab e'\n\t\xa0　́\x1cΣİ9.汉😀",
    "  ",
    " a",
    "'s",
    "'LL",
    "<|endoftext|>",
    "</w>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request, tokenizer_file):
    path = queries.get_tokenizer_path(request.param)
    return Codec(path), Tokenizer.from_file(path)


def reference_merge(word, merges):
    for left, right, merged in merges:
        pos = 0
        while pos < len(word) - 1:
            if word[pos : pos + 2] == [left, right]:
                word = [*word[:pos], merged, *word[pos + 2 :]]
            pos += 1
    return word


def reference_encode_decode(tokenizer, texts):
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    ids = [encoding.ids for encoding in encodings]
    return ids, tokenizer.decode_batch(ids, skip_special_tokens=False)


def assert_matches_reference(pair, texts):
    codec, tokenizer = pair
    encoded = codec.encode(pa.array(texts, pa.string()))
    ids, decoded = reference_encode_decode(tokenizer, texts)
    assert [
        np.frombuffer(raw, TOKEN_ID_DTYPE).tolist() for raw in encoded.to_pylist()
    ] == ids
    assert codec.decode(encoded).to_pylist() == decoded


@pytest.mark.parametrize("words", [5, 120])
@pytest.mark.parametrize("symbols", [1, 2, 3])
def test_automaton_matches_applying_merges_sequentially(symbols, words):
    """The random merges include pairs of identical tokens and merges that can never apply."""
    rng = random.Random(symbols)
    for _ in range(60):
        tokens = range(symbols, symbols + rng.randint(0, 14))
        merges = [Merge(rng.randrange(n), rng.randrange(n), n) for n in tokens]
        texts = [
            rng.choices(range(symbols), k=rng.randint(0, 24)) for _ in range(words)
        ]
        automaton = compile_merges(merges, tokens.stop)
        offsets = np.cumsum([0, *map(len, texts)])
        ids, id_offsets = automaton.encode(np.array(sum(texts, []), np.int64), offsets)
        actual = [part.tolist() for part in np.split(ids, id_offsets[1:-1])]
        assert actual == [reference_merge(text, merges) for text in texts]


def test_each_merge_adds_one_state_and_at_most_two_entries(pair):
    codec, tokenizer = pair
    num_merges = len(json.loads(tokenizer.to_str())["model"]["merges"])
    assert codec.automaton.states == num_merges + 1
    assert len(codec.automaton.cells) <= 2 * num_merges + 1


@pytest.mark.parametrize("merges", [[(0, 2, 3), (0, 1, 2)], [(0, 1, 2), (1, 0, 2)]])
def test_rejects_merges_that_training_cannot_produce(merges):
    with pytest.raises(ValueError, match="merge 2"):
        compile_merges([Merge(*merge) for merge in merges], 4)


@settings(max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_random_texts_match_reference(pair, texts):
    assert_matches_reference(pair, texts)


def test_edge_case_texts_and_low_code_points_match_reference(pair):
    chars = [chr(code) for code in range(0x3100)]
    assert_matches_reference(
        pair, [*EDGE_CASE_TEXTS, *(f"a{c} {c}{c}b {c} " for c in chars)]
    )


def test_every_vocabulary_token_matches_reference(pair):
    tokenizer = pair[1]
    token_texts = tokenizer.decode_batch(
        [[n] for n in range(tokenizer.get_vocab_size())]
    )
    assert_matches_reference(pair, [text.removesuffix("</w>") for text in token_texts])


def test_very_long_word_encodes_in_linear_time(pair):
    word = "".join(random.Random(1).choices("aaeinst", k=300_000))
    start_time = time.process_time()
    assert_matches_reference(pair, [word])
    assert time.process_time() - start_time < 20


def test_decode_skips_unknown_and_incomplete_ids(pair):
    codec, tokenizer = pair
    ids = [70, 4_000_000_000, 300, 60_000]
    decoded = codec.decode(
        pa.array([np.array(ids, TOKEN_ID_DTYPE).tobytes() + b"\x01", None])
    )
    assert decoded.to_pylist() == [tokenizer.decode(ids, skip_special_tokens=False), ""]


@pytest.mark.parametrize(
    "part, value",
    [
        ("pre_tokenizer", None),
        ("pre_tokenizer", {"type": "Whitespace"}),
        ("dropout", 0.1),
    ],
)
def test_rejects_unsupported_tokenizer_config(tokenizer_file, tmp_path, part, value):
    config = json.loads(Tokenizer.from_file(tokenizer_file).to_str())
    (config if part in config else config["model"])[part] = value
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="must"):
        Codec(str(tmp_path / "other.json"))


def test_edge_case_rows_keep_columns_and_are_encoded_once(spark, pair):
    (codec, tokenizer), rows = pair, edge_case_rows()
    docs_df = documents(spark, rows).selectExpr("*", "'old' AS ids", "0 AS Decoded")
    result_df = decode_ids(encode_texts(docs_df, codec), codec)
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "ids",
        "decoded",
        "n_tokens",
    ]
    assert physical_plan(result_df).count("ArrowEvalPython") == 2
    actual = result_df.collect()
    ids, decoded = reference_encode_decode(tokenizer, [row.text for row in actual])
    assert len(actual) == len(rows)
    assert [np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist() for row in actual] == ids
    assert [(row.n_tokens, row.decoded) for row in actual] == list(
        zip(map(len, ids), decoded)
    )


def test_byte_level_tokenizer_round_trips_all_texts(spark, tokenizer_file):
    codec = Codec(tokenizer_file)
    result_df = decode_ids(
        encode_texts(documents(spark, edge_case_rows()), codec), codec
    )
    assert all(row.decoded == (row.text or "") for row in result_df.collect())


def test_empty_input_returns_no_rows(spark, pair):
    assert decode_ids(encode_texts(documents(spark, []), pair[0]), pair[0]).count() == 0


def test_sample_corpus_matches_reference(spark, sample_dir, tokenizer_file):
    docs = sample(sample_dir, "documents")
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path("word_bpe_49k.json"))
    expected = {
        doc["doc_id"]: (
            len(ids),
            hashlib.sha256(np.array(ids, TOKEN_ID_DTYPE).tobytes()).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )
        for doc, ids, decoded in zip(
            docs, *reference_encode_decode(tokenizer, [d["text"] for d in docs])
        )
    }
    actual = queries.token_round_trips(spark, sample_dir).collect()
    assert {row.doc_id: tuple(row[1:]) for row in actual} == expected
