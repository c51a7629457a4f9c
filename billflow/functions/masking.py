"""Pseudonymization of identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.schemas import COLUMN_WIDTHS

_MASK_BYTES = COLUMN_WIDTHS["trans_hash"] // 2

# Flag and string columns have low cardinality. When adjacent, they compress as one repeated run.
_LEADING_TYPE_ORDER = {"binary": -3, "int": -2, "string": -1}


def mask_identifier(identifier: str) -> str:
    """Return SQL for the first 32 hex digits of the untrimmed identifier's SHA-256; null if empty.

    The hash is unsalted, so an identifier has the same hash in every statement and can serve as a
    key. This is only pseudonymization: anyone who knows an identifier can find its row.
    """
    return (
        f"IF({identifier} != '', {transaction_key(f'sha2({identifier}, 256)')}, NULL)"
    )


def transaction_key(masked_id: str) -> str:
    """Return SQL for the prefix of a masked identifier that is stored as `trans_hash`."""
    return f"substring({masked_id}, 1, {COLUMN_WIDTHS['trans_hash']})"


def pack_hashes(df: DataFrame) -> DataFrame:
    """Convert `trans_hash` from hex, which compresses poorly in a shuffle, to half-size binary.

    Any other value is prefixed with padding longer than a packed hash, so packing is lossless.
    Columns are also reordered for better compression.
    """
    if "trans_hash" not in df.columns:
        return df
    is_hex_hash = rf"trans_hash RLIKE r'\A[0-9a-f]{{{2 * _MASK_BYTES}}}\z'"
    padded = f"concat(X'{'00' * (_MASK_BYTES + 1)}', binary(trans_hash))"
    packed_df = df.withColumn(
        "trans_hash", F.expr(f"IF({is_hex_hash}, unhex(trans_hash), {padded})")
    )
    dtypes = dict(packed_df.dtypes)
    return packed_df.select(
        *sorted(dtypes, key=lambda name: _LEADING_TYPE_ORDER.get(dtypes[name], 0))
    )


def unpack_hashes(df: DataFrame) -> DataFrame:
    """Reverse `pack_hashes`, without restoring the column order."""
    if "trans_hash" not in df.columns:
        return df
    hex_hash = "lower(hex(trans_hash))"
    unpadded = f"string(substring(trans_hash, {_MASK_BYTES + 2}))"
    unpacked = f"IF(length(trans_hash) = {_MASK_BYTES}, {hex_hash}, {unpadded})"
    return df.withColumn("trans_hash", F.expr(unpacked))
