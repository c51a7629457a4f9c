"""Encryption for values that pass through a shuffle or a temporary table before being masked."""

from __future__ import annotations

import secrets

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def generate_key(spark: SparkSession) -> Column:
    """Generate a random in-memory key. A literal would leak into query plans and event logs."""
    return spark.createDataFrame(pa.table({"key": [secrets.token_bytes(16)]})).scalar()


def encrypt(value: Column | str, key: Column) -> Column:
    return F.aes_encrypt(value, key)


def decrypt(ciphertext: Column | str, key: Column) -> Column:
    return F.aes_decrypt(ciphertext, key).cast("string")
