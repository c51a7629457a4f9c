"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.functions.masking import pack_hashes, unpack_hashes
from billflow.session import KEYS_PER_FILTER
from billflow.workspace import estimate_bytes, id_columns, materialize

# With 16 / share counters, the sketch error is below share / 5. Spark allows a million counters.
_COUNTERS_PER_SHARE = 16
MIN_SKETCH_SHARE = _COUNTERS_PER_SHARE / 1_000_000

# Maximum number of keys inlined in a scan filter. Parquet tests each against every row group.
MAX_INLINE_KEYS = 2000

# A partition is many times larger as a hash table than it is in Parquet files.
_MAX_HASH_JOIN_PARTITION_BYTES = 4 * 2**20


class KeyCounts(NamedTuple):
    """A `table` of keys with their `records` counts, and the `total` record count."""

    table: DataFrame
    total: int

    def frequent(self, key: str, share: float) -> Column | None:
        """Like `frequent_keys`, but use the precomputed counts instead of scanning the records."""
        hot_keys = self.table.where(f"records >= {math.ceil(share * self.total)}")
        return _key_hash_in(
            key, (value for (value,) in hot_keys.select(F.xxhash64(key)).collect())
        )


class KeySketch:
    """Alternative to `KeyCounts` that caches one scan of `rows` for joins on similar data."""

    def __init__(self, rows: DataFrame) -> None:
        self.frequent = cache(partial(frequent_keys, rows))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(table: DataFrame) -> bool:
    return estimate_bytes(table) <= get_broadcast_threshold(table.sparkSession)


def materialize_if_small(table: DataFrame) -> DataFrame:
    """Collect a broadcastable table once for reuse across joins. Larger tables are unchanged."""
    if not fits_broadcast(table):
        return table
    return table.sparkSession.createDataFrame(table.toArrow(), table.schema).coalesce(1)


def choose_join_strategy(table: DataFrame) -> str:
    """Return the cheapest join strategy for the table's size. Only merge sorts the other side."""
    if fits_broadcast(table):
        return "broadcast"
    num_partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fits_hash_join = (
        estimate_bytes(table) <= num_partitions * _MAX_HASH_JOIN_PARTITION_BYTES
    )
    return "shuffle_hash" if fits_hash_join else "merge"


def frequent_keys(rows: DataFrame, key: str, share: float) -> Column | None:
    """Return a predicate for `key` values in about `share` or more of the rows, or None if none are.

    Key hashes are counted in a single pass with a frequent-items sketch sized by `share`, which
    must be at least `MIN_SKETCH_SHARE`. At most 2 / share hashes are collected to the driver.
    """
    num_counters = round(_COUNTERS_PER_SHARE / share)
    sketch = f"approx_top_k(xxhash64({key}), {math.ceil(2 / share)}, {num_counters})"
    top_k, row_count = rows.selectExpr(sketch, "count(*)").first()
    return _key_hash_in(
        key, (value for value, estimate in top_k if estimate >= share * row_count)
    )


def _key_hash_in(key: str, values: Iterable[int]) -> Column | None:
    hashes = ", ".join(f"{value}L" for value in values)
    return F.expr(f"xxhash64({key}) IN ({hashes})") if hashes else None


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    method: str = "merge",
    counts: KeyCounts | KeySketch | None = None,
) -> DataFrame:
    """Join `rows` to a lookup `table` that has at most a few rows per `key`.

    `how` is left, inner, semi or anti. A table within the broadcast threshold is broadcast.
    Otherwise both sides are shuffled and joined using `method`, with hot keys salted across all
    partitions and only their lookup rows replicated. Detecting hot keys takes an extra pass over
    the key column, so `rows` should be a scan or a materialized table unless its key `counts` are
    provided.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), key, how)

    # A key is hot if it alone would fill a quarter of a partition.
    num_salts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = max(1 / num_salts, MIN_SKETCH_SHARE)
    is_hot = counts.frequent(key, share) if counts else frequent_keys(rows, key, share)
    if is_hot is None:
        return rows.join(table.hint(method), key, how)

    # The salt must be deterministic so that a retried task partitions its rows the same way.
    # Hashing the partition id helps spread exact duplicate rows.
    salt = F.pmod(F.hash(F.spark_partition_id(), *id_columns(rows)), F.lit(num_salts))
    salted = rows.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    replicated = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))
    return salted.join(replicated.hint(method), [key, "_salt"], how).drop("_salt")


def lookup_packed(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    counts: KeyCounts | KeySketch | None = None,
) -> DataFrame:
    """Run `lookup_join` on large inputs, shuffling packed hashes and avoiding a sort if possible."""
    if (method := choose_join_strategy(table)) == "broadcast":
        return lookup_join(rows, table, key, how)
    joined = lookup_join(
        pack_hashes(rows), pack_hashes(table), key, how, method, counts
    )
    return unpack_hashes(joined).select(*rows.join(table, key, how).columns)


def lookup_by_id(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Like `lookup_packed`, but skip hot key detection because `key` is unique in `rows`."""
    if (method := choose_join_strategy(table)) == "broadcast":
        return lookup_join(rows, table, key, how)
    joined = pack_hashes(rows).join(pack_hashes(table).hint(method), key, how)
    return unpack_hashes(joined).select(*rows.join(table, key, how).columns)


def lookup_join_materialized(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Run `lookup_join`, first materializing expensive `rows` if they would be computed twice."""
    return lookup_join(
        rows if fits_broadcast(table) else materialize(rows), table, key, how
    )


def lookup_join_single_pass(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Like `lookup_join`, but skip hot key detection and rely on Spark's skew join handling."""
    # Spark estimates the size of exploded rows from their input, and might wrongly broadcast them.
    return rows.join(
        table.hint("broadcast" if fits_broadcast(table) else "merge"), key, how
    )


def prefilter_scan(scan: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter a large `scan` for a join with `keys`, the distinct values of one of its columns.

    A small key set is pushed down as a filter, so Parquet can skip non-matching row groups and
    pages. With a small scan or many keys, the scan is unchanged. Matching rows are never dropped.
    """
    if fits_broadcast(scan):
        return scan
    (key,) = keys.columns
    key_values = [value for (value,) in keys.dropna().take(MAX_INLINE_KEYS + 1)]
    return (
        scan
        if len(key_values) > MAX_INLINE_KEYS
        else scan.where(build_in_predicate(key, key_values))
    )


def build_in_predicate(key: str, values: Iterable[str | int]) -> str:
    """Build SQL for `key IN values`, in lists short enough for per-value Parquet pushdown."""
    literals = [_sql_literal(value) for value in sorted(values)]
    chunks = (
        literals[n : n + KEYS_PER_FILTER]
        for n in range(0, len(literals), KEYS_PER_FILTER)
    )
    return " OR ".join(f"{key} IN ({', '.join(chunk)})" for chunk in chunks) or "false"


def _sql_literal(value: str | int) -> str:
    if isinstance(value, int):
        return f"{value}L"
    return f"'{value}'" if value.isalnum() else f"string(X'{value.encode().hex()}')"
