"""Physical Parquet layout of store tables, optimized for lookups and updates.

A table with a `bucketed_by` column is hash-bucketed on that column and sorted within each bucket.
Joins on the column avoid shuffling the stored rows, and filters on it read only the matching
buckets. If the column is a string key, the files also use small row groups with Bloom filters, so
looking up a missing key reads no rows and looking up an existing key reads one page.

Spark only gets bucketing metadata from its catalog, so directories are registered as a temporary
external table just long enough to resolve a read or perform a write.
"""

from __future__ import annotations

import itertools
import math
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from billflow.functions.calendar import UNDATED, month_of
from billflow.functions.masking import pack_hashes, unpack_hashes
from billflow.functions.text import NAME_KEY, with_name_key
from billflow.operators.joins import MAX_INLINE_KEYS, build_in_predicate
from billflow.schemas import Table
from billflow.sources.filesystem import Location, escape_glob
from billflow.workspace import COMPACT_PARQUET_OPTIONS, create_scratch_folder

# Placeholder partition value for tables that are not partitioned by month.
UNPARTITIONED = ""

_BASE_ROWS_PER_BUCKET = 2**16
_MAX_BUCKETS = 2**16

_MAX_SCANS = 16
_MIN_ROWS_PER_LOOKUP_KEY = 100

# Parquet's default page row limit. Without Bloom filters, each key lookup may read a full page.
_ROWS_PER_PAGE = 20_000

# At 64 bits per key, a row group's Bloom filter has a false positive rate of one in a million.
_KEYED_PARQUET_OPTIONS = {
    "parquet.block.row.count.limit": 4096,
    "parquet.page.row.count.limit": 256,
    "parquet.bloom.filter.enabled#{}": True,
    "parquet.bloom.filter.fpp#{}": 1e-6,
    "parquet.bloom.filter.max.bytes": 32_768,
    "parquet.bloom.filter.adaptive.enabled": True,
}
_MONTHLY_PARQUET_OPTIONS = {"parquet.page.row.count.limit": 2048}

# The sketch has capacity for every month in the years 1 to 9999, so the counts are exact.
_ROWS_BY_MONTH_SQL = "map_from_entries(approx_top_k(trade_month, 120000, 120000))"


class WriteStats(NamedTuple):
    """Write metrics: row counts by month (`rows`) and the maximum of each ID column (`highest`)."""

    rows: dict[str, int]
    highest: dict[str, int | None]


class LookupKeys(NamedTuple):
    """Lookup `values` for the bucket column `key`, with one list per bucket group."""

    key: str
    values: Sequence[Sequence[str | int]]

    def among(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the lookup values, or return it as is if there are too many to inline."""
        if sum(map(len, self.values)) > MAX_INLINE_KEYS:
            return df
        return df.where(build_in_predicate(self.key, itertools.chain(*self.values)))

    def in_buckets(self, scan_df: DataFrame) -> DataFrame:
        """Filter a scan of bucket files, checking each file only for its bucket group's values.

        Spark's bucket pruning would check every value against every file that is not pruned.
        """
        bucket_group_sql = rf"int(regexp_extract(_metadata.file_name, r'_(\d+)\.c\d')) % {len(self.values)}"
        group_scans = [
            scan_df.where(
                f"{bucket_group_sql} = {group_id} AND ({build_in_predicate(self.key, group_values)})"
            )
            for group_id, group_values in enumerate(self.values)
            if group_values
        ]
        return reduce(DataFrame.union, group_scans or [scan_df.where("false")])


def choose_bucket_count(row_count: int) -> int:
    """Return a power-of-two bucket count that grows faster than the bucket size.

    For example, 3 million rows get 16 buckets and 10^9 rows get 1,024.
    """
    target_buckets = max(row_count / _BASE_ROWS_PER_BUCKET, 1) ** (2 / 3)
    return min(1 << math.ceil(math.log2(target_buckets)), _MAX_BUCKETS)


def partition_month(table: Table) -> Column:
    """Return the expression for a row's month partition."""
    return (
        F.coalesce(month_of("trade_time"), F.lit(UNDATED))
        if table.by_month
        else F.lit(UNPARTITIONED)
    )


def to_storage_table(table: Table) -> Table:
    """Return `table` with its storage schema, adding the name key if it is the bucket column."""
    if table.bucketed_by == NAME_KEY:
        return replace(table, columns={**table.columns, NAME_KEY: "STRING"})
    return table


def to_storage_rows(table: Table, df: DataFrame) -> DataFrame:
    """Cast `df` to the schema from `to_storage_table`, filling missing columns with nulls."""
    if table.bucketed_by == NAME_KEY:
        df = with_name_key(df, "original_name")
    input_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({name if name in input_columns else 'NULL'} AS {sql_type}) AS {name}"
            for name, sql_type in to_storage_table(table).columns.items()
        )
    )


def write_folder(
    table: Table,
    df: DataFrame,
    path: str,
    buckets: int,
    id_columns: Sequence[str] = (),
    num_partitions: int | None = None,
) -> WriteStats:
    """Write `df` to a new table directory, observing row counts and the maxima of `id_columns`.

    Bucketed or partitioned output is rebalanced by size, or repartitioned into `num_partitions`
    if that is given.
    """
    df = to_storage_rows(table, df)
    partition_exprs = {}
    if table.by_month:
        partition_exprs["trade_month"] = partition_month(table)
    if table.bucketed_by:
        partition_exprs["_bucket"] = F.expr(_bucket_id_sql(table.bucketed_by, buckets))
    if partition_exprs:
        # Rebalancing coalesces a small bucket or month into one file and splits a large one.
        df = df.withColumns(partition_exprs)
        packed_df = pack_hashes(df)
        if num_partitions:
            repartitioned_df = packed_df.repartition(num_partitions, *partition_exprs)
        else:
            repartitioned_df = packed_df.hint("rebalance", *partition_exprs)
        df = unpack_hashes(repartitioned_df).select(*df.columns).drop("_bucket")

    observation = Observation()
    row_counts_sql = (
        _ROWS_BY_MONTH_SQL if table.by_month else f"map('{UNPARTITIONED}', count(*))"
    )
    metric_exprs = (
        f"{row_counts_sql} AS rows",
        *(f"max({column}) AS {column}" for column in id_columns),
    )
    writer = df.observe(observation, *map(F.expr, metric_exprs)).write
    if table.bucketed_by:
        options = _MONTHLY_PARQUET_OPTIONS if table.by_month else _KEYED_PARQUET_OPTIONS
        options = {
            option.format(table.bucketed_by): value for option, value in options.items()
        }
        partition_clause = (
            "PARTITIONED BY (trade_month STRING)" if table.by_month else ""
        )
        with _temp_external_table(
            df.sparkSession, table, path, buckets, options, partition_clause
        ) as table_name:
            writer.insertInto(table_name)
    else:
        writer.options(**COMPACT_PARQUET_OPTIONS).parquet(
            path, partitionBy=list(partition_exprs)
        )
    metrics = observation.get
    return WriteStats(
        {month: n for month, n in metrics.pop("rows").items() if n}, metrics
    )


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Materialize `df` bucketed by `key`, so that later joins on `key` avoid another shuffle.

    Expects `df` to have just been grouped by `key`. There is one bucket per shuffle partition, so
    each task writes a disjoint set of buckets.
    """
    spark = df.sparkSession
    table = Table("scratch", dict(df.dtypes), bucketed_by=key)
    buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_BUCKETS)
    scratch_dir = Location(spark, create_scratch_folder(spark)).absolute
    with _temp_external_table(spark, table, scratch_dir, buckets, {}) as table_name:
        df.write.insertInto(table_name)
    with _temp_external_table(
        spark, table, escape_glob(scratch_dir), buckets, {}
    ) as table_name:
        return spark.table(table_name)


def scan_folders(
    spark: SparkSession,
    table: Table,
    root: str,
    folders: Sequence[str],
    buckets: int | None,
) -> DataFrame:
    """Read `folders` under `root` as one table, with bucketing metadata if `buckets` is given."""
    root = escape_glob(root)
    if buckets is None:
        reader = spark.read.schema(to_storage_table(table).ddl).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(f"{root}/{folder}" for folder in folders))
    glob_pattern = f"{root}/{{{','.join(folders)}}}"
    with _temp_external_table(
        spark, table, glob_pattern, buckets, {"recursiveFileLookup": True}
    ) as table_name:
        return spark.table(table_name)


def collect_lookup_keys(
    keys_df: DataFrame,
    buckets: int,
    stored_row_count: int,
    has_bloom_filters: bool,
    key_count: int = 0,
) -> LookupKeys | None:
    """Collect the bucket column values in `keys_df` to the driver.

    Returns `None` if there are too many keys to inline or too many relative to the stored row
    count. `keys_df` is not read if a known `key_count` already exceeds the limit.
    """
    (key,), num_groups = keys_df.columns, min(buckets, _MAX_SCANS)
    rows_per_key = _MIN_ROWS_PER_LOOKUP_KEY if has_bloom_filters else _ROWS_PER_PAGE
    max_keys = min(num_groups * MAX_INLINE_KEYS, stored_row_count // rows_per_key)
    if key_count > max_keys:
        return None
    collected_keys = (
        keys_df.dropna()
        .selectExpr(key, _bucket_id_sql(key, num_groups))
        .limit(max_keys + 1)
        .toArrow()
    )
    values_by_group: list[list] = [[] for _ in range(num_groups)]
    for value, group_id in zip(*collected_keys.to_pydict().values()):
        values_by_group[group_id].append(value)
    return LookupKeys(key, values_by_group) if len(collected_keys) <= max_keys else None


def _bucket_id_sql(key: str, buckets: int) -> str:
    return f"pmod(hash({key}), {buckets:d})"


@contextmanager
def _temp_external_table(
    spark: SparkSession,
    table: Table,
    path: str,
    buckets: int,
    options: dict,
    clause: str = "",
) -> Iterator[str]:
    table_name = f"billflow_{uuid.uuid4().hex}"
    key = table.bucketed_by
    options_sql = ", ".join(
        f"'{option}' '{value}'"
        for option, value in (COMPACT_PARQUET_OPTIONS | options).items()
    )
    escaped_path = re.sub(r"['\\]", r"\\\g<0>", path)
    spark.sql(f"""
        CREATE TABLE {table_name} ({to_storage_table(table).ddl}) USING parquet OPTIONS ({options_sql}) {clause}
        CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets:d} BUCKETS LOCATION '{escaped_path}'
        """)
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE {table_name}")
