"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from billflow.llm.text_arrays import iter_chunked_batches, to_utf8_bytes

# The regex that the byte-level pre-tokenizer uses to split text before BPE merges are applied.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class TextEncoder:
    """Encode text to the same IDs as the `tokenizers` library, without adding special tokens.

    Plain byte-level BPE tokenizers use tiktoken, which returns the same IDs four times as fast.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._faster = _as_tiktoken(json.loads(tokenizer_json))

    def encode(self, text: str) -> np.ndarray:
        if self._faster is not None:
            try:
                return self._faster.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                # tiktoken's regex engine fails on about a million consecutive whitespace
                # characters, so fall back to `tokenizers`.
                pass
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize documents into one row per piece: `doc_id`, `piece`, `start`, `length` and `ids`.

    Each document is encoded in full and followed by `eos_id`. It is split only if it exceeds
    `max_tokens`, in which case every piece except the first is full. `start` is the piece's token
    offset in the document, and `ids` holds its token IDs as little-endian unsigned 32-bit integers.

    A null or empty text yields only `eos_id`. Each row is a separate document, even if its
    `doc_id` is null or duplicated. `tokenizer_path` only needs to exist on the driver.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    eos_bytes = eos_id.to_bytes(4, "little")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in iter_chunked_batches(batches):
            encoder = encoder or TextEncoder(tokenizer_broadcast.value)
            pieces = []
            for row_index, raw in enumerate(to_utf8_bytes(batch["text"])):
                ids = (
                    encoder.encode(raw.decode(errors="replace")).astype("<u4").tobytes()
                    + eos_bytes
                )
                for piece_index, stop in enumerate(
                    range(len(ids) // 4, 0, -max_tokens)[::-1]
                ):
                    start = max(stop - max_tokens, 0)
                    pieces.append(
                        (
                            row_index,
                            piece_index,
                            start,
                            stop - start,
                            ids[4 * start : 4 * stop],
                        )
                    )
            row_indices, piece_indices, starts, lengths, token_bytes = zip(*pieces)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(pa.array(row_indices)),
                    "piece": pa.array(piece_indices, pa.int32()),
                    "start": pa.array(starts),
                    "length": pa.array(lengths),
                    "ids": pa.array(token_bytes),
                }
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(tokenize_partition, schema)


def _as_tiktoken(config: dict) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE with IDs in merge order to tiktoken; otherwise return None."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        return None
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    vocabulary = {
        token: id_
        for token, id_ in model["vocab"].items()
        if token not in special_tokens
    }
    merged_ids = [
        vocabulary.get("".join(pair).replace(" ", ""), -1) for pair in model["merges"]
    ]
    if merged_ids != list(range(256, len(vocabulary))):
        return None

    # The vocabulary maps printable bytes to themselves, and the rest to consecutive code points
    # starting at U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(
        enumerate(sorted(set(range(0x100)) - set(printable)), start=0x100)
    )
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): id_
        for token, id_ in vocabulary.items()
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
