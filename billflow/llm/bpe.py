"""BPE encoding and decoding of a corpus, using a tokenization automaton.

Text is split into words by the tokenizer file's normalizer and pre-tokenizer. Its merges are
compiled into the automaton from `token_automaton`, whose tables are serialized with the tasks. No
shuffle is needed. As in `tokenization`, ids are stored as little-endian uint32 in a binary column.
"""

from __future__ import annotations

import itertools
import json
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from billflow.llm.frames import restore_columns, add_working_columns
from billflow.llm.text_arrays import (
    CHUNK_BYTES,
    iter_chunk_slices,
    to_list_array,
    to_utf8_bytes,
)
from billflow.llm.token_automaton import Merge, compile_merges

TOKEN_ID_DTYPE = np.dtype("<u4")

# Chunk size for encoding. Duplicate words within a chunk are encoded only once.
_SHARED_BYTES = 8 << 20

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

# Upper bound on the code points to probe; covers Latin, Greek and Cyrillic letters.
_PROBED_CODE_POINTS = 0x530

# A byte-level vocabulary maps printable bytes to themselves and the rest sequentially from U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_BYTE_TO_CODE_POINT = dict(zip(_UNPRINTABLE_BYTES, itertools.count(0x100)))

_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_FLAGS = ("single_word", "lstrip", "rstrip")


class Codec:
    """A byte-level BPE tokenizer compiled from a `tokenizers` JSON file.

    Output matches the library's with truncation, padding and special token insertion disabled.
    Raises `ValueError` if the file uses features that would make the output differ.
    """

    def __init__(self, tokenizer_path: str) -> None:
        tokenizer = Tokenizer.from_str(Path(tokenizer_path).read_text(encoding="utf-8"))
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        added_tokens = config["added_tokens"]
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._decoder = tokenizer.decoder
        self._check_support(model, added_tokens)

        vocab = model["vocab"] | {
            token["content"]: token["id"] for token in added_tokens
        }
        id_to_token = {token_id: token for token, token_id in vocab.items()}
        self._labels = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 2)), pa.string()
        )
        merges = [Merge(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]]
        self.automaton = compile_merges(merges, len(self._labels))

        # Represent each added token as a one-symbol word, using a code point outside the alphabet.
        alphabet = ByteLevel.alphabet()
        suffix = model["end_of_word_suffix"] or ""
        unused_chars = map(chr, itertools.count(ord(max(alphabet)) + 1))
        self._added = dict(
            zip((token["content"] for token in added_tokens), unused_chars)
        )
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._symbols = np.zeros((ord(next(unused_chars)), 2), np.int64)
        for char in alphabet:
            self._symbols[ord(char)] = vocab[char], vocab[char + suffix]
        for content, char in self._added.items():
            self._symbols[ord(char)] = vocab[content]

        # Fast path: most segments are a space followed by lowercase letters. Probe for the letters
        # that the tokenizer neither normalizes nor splits on.
        self._space = self._plain_words(" a")[-1].removesuffix("a")
        lowercase_chars = filter(str.islower, map(chr, range(_PROBED_CODE_POINTS)))
        probes = {char: f" a{char * 40}a" for char in lowercase_chars}
        safe_chars = [
            c
            for c, word in probes.items()
            if self._plain_words(word) == self._one_word(word)
        ]
        self._inert_word = re.compile(
            f" [{''.join(safe_chars)}]{{1,40}}" if safe_chars else "(?!)"
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        segments, text_offsets = _split_at_word_boundaries(to_utf8_bytes(texts))
        dict_encoded = segments.dictionary_encode()
        words, word_offsets = [], [0]
        for segment in dict_encoded.dictionary.to_pylist():
            words += self._words(segment.decode(errors="replace"))
            word_offsets.append(len(words))

        char_offsets = np.cumsum([0, *map(len, words)])
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        is_word_end = np.zeros(len(code_points), np.uint8)
        is_word_end[char_offsets[1:] - 1] = 1
        ids, id_offsets = self.automaton.encode(
            self._symbols[code_points, is_word_end], char_offsets
        )

        segment_tokens = to_list_array(
            ids.astype(np.uint32), id_offsets[word_offsets]
        ).take(dict_encoded.indices)
        offsets = (
            segment_tokens.offsets.to_numpy()[text_offsets].astype(np.int64)
            * TOKEN_ID_DTYPE.itemsize
        )
        return _build_binary_array(
            segment_tokens.values.to_numpy().astype(TOKEN_ID_DTYPE, copy=False), offsets
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each row of ids by looking up its tokens and joining them with the file's decoder."""
        rows = [
            raw[: len(raw) - len(raw) % TOKEN_ID_DTYPE.itemsize]
            for raw in to_utf8_bytes(encoded)
        ]
        ids = np.minimum(
            np.frombuffer(b"".join(rows), TOKEN_ID_DTYPE), len(self._labels) - 1
        )
        tokens = self._labels.take(ids)
        unknown_indices = np.flatnonzero(
            tokens.is_null().to_numpy(zero_copy_only=False)
        )
        offsets = np.cumsum([0, *map(len, rows)]) // TOKEN_ID_DTYPE.itemsize
        token_lists = to_list_array(
            tokens.drop_null(), offsets - unknown_indices.searchsorted(offsets)
        )
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(map(self._decoder.decode, token_lists.to_pylist()), pa.string())

    def _words(self, text: str) -> list[str]:
        if not self._added_pattern.search(text):
            use_fast_path = self._inert_word.fullmatch(text)
            return self._one_word(text) if use_fast_path else self._plain_words(text)
        words = []
        for index, part in enumerate(self._added_pattern.split(text)):
            words += self._added[part] if index % 2 else self._plain_words(part)
        return words

    def _one_word(self, text: str) -> list[str]:
        word = text[1:]
        byte_level = (
            word
            if word.isascii()
            else word.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
        )
        return [self._space + byte_level]

    def _plain_words(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return (
            [word for word, _ in self._splitter.pre_tokenize_str(text)] if text else []
        )

    def _check_support(self, model: dict, added_tokens: list[dict]) -> None:
        if model["type"] != "BPE" or any(map(model.get, _UNSUPPORTED_OPTIONS)):
            raise ValueError(
                f"the model must be BPE without {', '.join(_UNSUPPORTED_OPTIONS)}"
            )
        flags = _UNSUPPORTED_FLAGS + (
            () if self._normalizer is None else ("normalized",)
        )
        if any(
            " " in token["content"] or any(map(token.get, flags))
            for token in added_tokens
        ):
            raise ValueError(
                f"added tokens must have no space and none of {', '.join(flags)}"
            )
        probes = ["it's", " 汉字,\n ", " 12", " ends"]
        probe_words = (
            [] if self._splitter is None else sum(map(self._plain_words, probes), [])
        )
        if (
            not probe_words
            or "汉" in "".join(probe_words)
            or probe_words != self._plain_words("".join(probes))
        ):
            raise ValueError(
                "the pre-tokenizer must spell bytes, and end words before spaces"
            )


def encode_texts(docs_df: DataFrame, codec: Codec) -> DataFrame:
    """Add `ids`, the token ids of the full `text`, and `n_tokens`.

    Null or empty text yields no ids. Special token strings are encoded as those tokens, and invalid
    UTF-8 is treated as U+FFFD. Time and memory are linear in the text length, even for a single
    very long word. Rows are processed independently, so duplicate rows and null document ids are
    preserved and empty input yields empty output. Existing output columns are overwritten.
    """
    encoded_df = _add_converted_column(
        docs_df, "text", "ids", "binary", codec.encode, _SHARED_BYTES
    )
    counted_df = encoded_df.withColumn(
        "n_tokens", F.expr(f"length(ids) DIV {TOKEN_ID_DTYPE.itemsize}")
    )
    return restore_columns(counted_df, "ids", "n_tokens")


def decode_ids(df: DataFrame, codec: Codec) -> DataFrame:
    """Add `decoded`, the text decoded from `ids`, including special tokens.

    Null ids decode to an empty string. Unknown ids and bytes after the last complete id are
    skipped. Normalization is not reversed, and tokens are joined with spaces if the tokenizer file
    has no decoder. Rows and columns are otherwise handled as in `encode_texts`.
    """
    return restore_columns(
        _add_converted_column(
            df, "ids", "decoded", "string", codec.decode, CHUNK_BYTES
        ),
        "decoded",
    )


def _add_converted_column(
    df: DataFrame,
    input_col: str,
    output_col: str,
    sql_type: str,
    convert: Callable[[pa.Array], pa.Array],
    chunk_bytes: int,
) -> DataFrame:
    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                convert(batch[chunk_slice])
                for chunk_slice in iter_chunk_slices(batch, chunk_bytes)
            )

    # Mark the UDF nondeterministic so Spark does not inline it into a downstream UDF and run it twice.
    convert_udf = F.arrow_udf(convert_batches, sql_type).asNondeterministic()
    return add_working_columns(df, **{output_col: convert_udf(input_col)})


def _split_at_word_boundaries(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space not followed by whitespace, which is always a word boundary.

    Returns the segments and the offsets that delimit each text's segments.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_starts = np.cumsum([0, *map(len, texts)])
    is_start = np.zeros(len(data) + 1, bool)
    is_start[text_starts] = True
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    is_start[
        space_indices[
            ~_MAY_START_SPACE[data[space_indices + 1]] & ~is_start[space_indices + 1]
        ]
    ] = True
    offsets = np.flatnonzero(is_start)
    return _build_binary_array(data, offsets), offsets.searchsorted(text_starts)


def _build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
