"""Test the array-based text utilities, using regular expressions as the tokenization reference."""

import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from billflow.llm.text_arrays import (
    alphanumeric_words,
    decode_characters,
    iter_chunk_slices,
    ngram_hashes,
    spaced_words,
)

TEXTS = st.lists(
    st.none() | st.text("ab é,\n\t\x00字😀", max_size=12), min_size=1, max_size=6
)


@given(TEXTS, TEXTS)
def test_word_hashes_are_collision_free_and_consistent_across_chunks(
    first_chunk, second_chunk
):
    for tokenize, pattern in [
        (spaced_words, r"[^ \t\n]+"),
        (alphanumeric_words, "[abé]+|字"),
    ]:
        pairs = set()
        for texts in (first_chunk, second_chunk):
            words = tokenize(decode_characters(pa.array(texts, pa.string())))
            for text, start, end in zip(texts, words.bounds, words.bounds[1:]):
                expected = re.findall(pattern, text or "")
                pairs.update(zip(expected, words.hashes[start:end], strict=True))
        assert (
            len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})
        )


def test_ngrams_do_not_cross_text_boundaries():
    words = spaced_words(decode_characters(pa.array(["a b c d", "a b", "", "b c d"])))
    start_indices, hashes = ngram_hashes(words, 3)
    assert start_indices.tolist() == [0, 1, 6]
    assert hashes[0] != hashes[1] == hashes[2]


def test_chunks_cover_all_rows_within_byte_and_row_limits():
    texts = pa.array([None] * 3000 + ["x" * 400_000] * 6 + ["x" * 3_000_000])
    chunks = [texts[row_slice] for row_slice in iter_chunk_slices(texts)]
    assert pa.concat_arrays(chunks) == texts
    assert all(
        len(chunk) <= 1024 and (chunk.nbytes < 1.5e6 or len(chunk) == 1)
        for chunk in chunks
    )
