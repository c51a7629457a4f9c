"""Partitioning of an ordered corpus into contiguous shards that minimizes the largest shard size.

Rows are processed only with DataFrame functions. The capacity search collects a few group
boundaries around each cut point on demand, and its result is exact.
"""

from __future__ import annotations

import bisect
import itertools
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billflow.llm.frames import array_literal, restore_columns, add_working_columns
from billflow.operators.ordering import add_row_numbers, add_running_totals
from billflow.workspace import materialize


class Boundary(NamedTuple):
    """A boundary between sorted groups, as the cumulative group count, size and row count."""

    groups: int
    size: int
    rows: int


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size_col: Column,
    group_col: Column,
    order_col: Column,
    fetch_rows: int = 32_768,
) -> DataFrame:
    """Add a 0-based `shard` and `slot`, the row's consecutive 0-based position within its shard.

    Rows with the same `group_col` go to the same shard. Shards are contiguous ranges of
    `group_col`, and slots are ordered by `group_col` and then `order_col`. Among all such
    partitionings, this one minimizes the largest per-shard sum of `size_col`. A group that exceeds
    the shard capacity gets its own shard, and the shards on each side of it are balanced in the
    same way. A shard is empty only if there are fewer groups than shards. Each search iteration
    collects about `fetch_rows` boundaries, regardless of table size.

    A null or negative size counts as 0. Null group keys form one group, which sorts first. Rows
    that tie on `order_col`, such as duplicates, get adjacent slots. Empty input gives empty output,
    there is no row size limit, and existing `shard` and `slot` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    keyed_df = add_working_columns(
        df,
        group=group_col,
        within=order_col,
        size=F.greatest(size_col.cast("long"), F.lit(0)),
    )
    group_stats = keyed_df.groupBy("group").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("members")
    )
    increments = {"groups": F.lit(1), "size": F.col("bytes"), "rows": F.col("members")}
    boundaries = materialize(
        add_running_totals(group_stats, ["group"], increments).select(*Boundary._fields)
    )
    cuts = find_minimax_cuts(boundaries, num_shards, fetch_rows)

    shard_offsets = array_literal([0, *(cut.rows for cut in cuts)], "array<bigint>")
    strides = array_literal(
        [1 << power for power in range(num_shards.bit_length())][::-1], "array<int>"
    )

    def bisect_step(shard: Column, stride: Column) -> Column:
        can_advance = F.get(shard_offsets, shard + stride) <= F.col("place")
        return F.when(can_advance, shard + stride).otherwise(shard)

    sharded_df = (
        add_row_numbers(keyed_df, ["group", "within"], "place", after=-1)
        .withColumn("shard", F.aggregate(strides, F.lit(0), bisect_step))
        .withColumn("slot", F.col("place") - shard_offsets[F.col("shard")])
    )
    return restore_columns(sharded_df, "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in name order gives slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def find_minimax_cuts(
    boundaries: DataFrame, num_shards: int, fetch_rows: int
) -> list[Boundary]:
    """Return the start of each shard except the first, given the `Boundary` after every group."""
    totals = boundaries.agg(
        *(F.coalesce(F.max(name), F.lit(0)) for name in Boundary._fields)
    ).first()
    return _find_shard_boundaries(
        boundaries, Boundary(0, 0, 0), Boundary(*totals), num_shards, fetch_rows
    )[1:-1]


def _find_shard_boundaries(
    boundaries: DataFrame,
    first: Boundary,
    last: Boundary,
    num_shards: int,
    fetch_rows: int,
) -> list[Boundary]:
    """Return a range's shard boundaries, endpoints included, recursing around oversized groups."""
    capacity, cuts = _search_min_capacity(
        boundaries, first, last, num_shards, fetch_rows
    )
    shard_bounds = [first, *cuts, last]
    sizes = (end.size - start.size for start, end in itertools.pairwise(shard_bounds))
    oversized = [shard for shard, size in enumerate(sizes) if size > capacity]
    for left, right in itertools.pairwise([-1, *oversized, len(cuts) + 1]):
        if oversized and right - left > 2:
            subproblem = shard_bounds[left + 1], shard_bounds[right], right - left - 1
            shard_bounds[left + 1 : right + 1] = _find_shard_boundaries(
                boundaries, *subproblem, fetch_rows
            )
    return shard_bounds


def _search_min_capacity(
    boundaries: DataFrame,
    first: Boundary,
    last: Boundary,
    num_shards: int,
    fetch_rows: int,
) -> tuple[int, list[Boundary]]:
    """Return the minimum feasible capacity and its cuts, giving oversized groups their own shards.

    The greedy feasibility check is a relaxation: it may cut anywhere between two known boundaries
    that are not adjacent. The minimum feasible capacity is optimal once none of its cuts relies on
    that relaxation. Until then, more boundaries are fetched around the cuts that do.
    """
    known_bounds, total_size = [first, last], last.size - first.size
    num_shards = min(num_shards, last.groups - first.groups)
    probes_per_gap = max(2, fetch_rows // max(2 * num_shards, 1))

    keys_to_fetch = set(range(last.groups - num_shards + 1, last.groups))
    capacity, cut_indices = total_size, []
    while keys_to_fetch:
        keys_df = boundaries.sparkSession.tvf.explode(
            array_literal(sorted(keys_to_fetch), "array<bigint>")
        )
        fetched_df = boundaries.join(F.broadcast(keys_df.toDF("groups")), "groups")
        known_bounds = sorted(
            {*known_bounds, *(Boundary(*row) for row in fetched_df.collect())}
        )
        capacity = bisect.bisect_left(
            range(total_size),
            True,
            key=lambda c: _fill_shards_greedily(known_bounds, num_shards, c)[-1]
            == len(known_bounds) - 1,
        )
        cut_indices = _fill_shards_greedily(known_bounds, num_shards, capacity)[:-1]
        keys_to_fetch = set()
        for index in cut_indices:
            if _has_unknown_boundaries_after(known_bounds, index):
                low = known_bounds[index].groups
                high = known_bounds[index + 1].groups
                stride = -((low - high) // probes_per_gap)
                probe_keys = range(
                    low - probes_per_gap // 2 * stride,
                    high + probes_per_gap // 2 * stride,
                    stride,
                )
                keys_to_fetch.update(
                    key for key in probe_keys if first.groups < key < last.groups
                )

    # Reserve one group for each later shard; this still keeps every shard within the capacity.
    max_cuts = known_bounds[len(known_bounds) - num_shards : -1]
    return capacity, [
        min(known_bounds[index], max_cut)
        for index, max_cut in zip(cut_indices, max_cuts)
    ]


def _fill_shards_greedily(
    known_bounds: list[Boundary], num_shards: int, capacity: int
) -> list[int]:
    """Fill shards greedily and return the index of the last known boundary that each reaches."""
    end_indices = []
    cumulative_size = known_bounds[0].size
    for _ in range(num_shards):
        index = (
            bisect.bisect_right(
                known_bounds, cumulative_size + capacity, key=lambda b: b.size
            )
            - 1
        )
        if _has_unknown_boundaries_after(known_bounds, index):
            cumulative_size += capacity
        else:
            index += known_bounds[index].size == cumulative_size and index + 1 < len(
                known_bounds
            )
            cumulative_size = known_bounds[index].size
        end_indices.append(index)
    return end_indices


def _has_unknown_boundaries_after(known_bounds: list[Boundary], index: int) -> bool:
    """Return whether unfetched boundaries lie between `known_bounds[index]` and the next one."""
    return (
        index + 1 < len(known_bounds)
        and known_bounds[index + 1].groups > known_bounds[index].groups + 1
    )
