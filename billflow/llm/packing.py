"""Bulk-synchronous best-fit bin packing of document pieces into training sequences.

Best-fit packing never splits a document that fits in one sequence (Ding et al., "Fewer truncations
improve language modeling", 2024). This implementation runs in rounds over the whole corpus. Each
round range-sorts the pending pieces together with the gaps (remaining capacity) of open sequences,
matches each piece to the smallest fitting gap not taken by a higher-ranked piece, and shrinks the
gaps. Packing typically finishes in about 15 rounds.
"""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billflow.llm.frames import array_literal, restore_columns, add_working_columns
from billflow.operators.ordering import add_row_numbers
from billflow.workspace import materialize


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each piece (`doc_id`, `piece`, `length`).

    Pieces in a sequence are contiguous from offset 0, ordered longest first, and total at most
    `capacity` tokens. Ties on length are broken by a hash of `doc_id` and `piece`, so the result
    does not depend on partitioning. Every row is assigned, including duplicates and rows with null
    IDs. Empty input returns an empty result. Existing `sequence_id` and `offset` columns are
    overwritten. Raises `ValueError` if a length is null or not between 1 and `capacity`;
    `tokenize_pieces` never produces such lengths, even for very long texts.
    """
    spark = pieces.sparkSession
    ranked = add_working_columns(
        pieces, rank=F.xxhash64("doc_id", "piece"), size=F.col("length").cast("long")
    )
    with_ids = materialize(ranked.withColumn("id", F.monotonically_increasing_id()))
    if not with_ids.where(
        f"size IS NULL OR size NOT BETWEEN 1 AND {capacity:d}"
    ).isEmpty():
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    # Each state row is either a pending piece or the gap at the end of sequence `id`.
    state = with_ids.selectExpr("false AS is_gap", "id", "rank", "size")
    assigned_dfs = [state.withColumn("sequence_id", F.lit(None).cast("long")).limit(0)]
    num_sequences = 0
    while (size_counts := _count_by_size(state, capacity))[0].any():
        piece_counts, gap_counts = size_counts
        num_new = _min_new_sequences(piece_counts, gap_counts)
        new_gaps = spark.range(num_sequences, num_sequences + num_new).selectExpr(
            "true AS is_gap", "id", "id AS rank", f"{capacity:d}L AS size"
        )
        num_sequences += num_new
        gap_counts[capacity] += num_new
        min_piece_size = int(np.flatnonzero(piece_counts)[0])
        entries = state.where(F.col("size") >= min_piece_size).union(new_gaps)
        round_result = materialize(
            _run_packing_round(entries, piece_counts, gap_counts)
        )
        assigned_dfs.append(round_result.where("sequence_id IS NOT NULL"))
        state = round_result.where("sequence_id IS NULL").drop("sequence_id")

    offset_window = (
        Window.partitionBy("sequence_id")
        .orderBy(F.desc("size"), "rank", "id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    assignments = functools.reduce(DataFrame.unionByName, assigned_dfs).select(
        "id",
        "sequence_id",
        (F.sum("size").over(offset_window) - F.col("size")).alias("offset"),
    )
    return restore_columns(with_ids.join(assignments, "id"), "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its token `ids` and per-piece `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _run_packing_round(
    entries: DataFrame, piece_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Run one round: give each matched piece its gap's `sequence_id` and shrink the gap.

    Conceptually, entries are scanned in descending size order. Each gap is pushed onto a stack and
    each piece pops the top one, which is the smallest free gap that fits it. An entry's stack depth
    can be computed from its row number and the counts by size, and a piece matches the preceding
    gap at the same depth, so no task has to scan the full ordering. Each depth is crossed at most
    twice per size, which bounds the window partitions even when many pieces have the same size.

    A gap that fits several of the longest pieces is replicated, since it cannot overflow. Sizes
    with no possible match in this round bypass the shuffle.
    """
    max_piece_size = np.flatnonzero(piece_counts)[-1]
    replicas = (np.arange(len(gap_counts)) // max_piece_size).clip(
        1, -(-piece_counts.sum() // gap_counts[max_piece_size:].sum())
    )
    pops, pushes = _filter_matchable_counts(piece_counts, gap_counts * replicas)
    is_matchable = _lookup_by_size(pops, pushes) > 0

    replica_index = F.explode(F.sequence(F.lit(1), _lookup_by_size(replicas, replicas)))
    candidates = (
        entries.where(is_matchable).withColumn("turn", replica_index).drop("turn")
    )
    numbered = add_row_numbers(
        candidates, [F.desc("size"), F.desc("is_gap"), "rank", "id"], "place"
    )

    # Stack depth is cumulative pushes minus cumulative pops; the row number `place` is their sum.
    depth_offset = _lookup_by_size(
        2 * _suffix_sums(pushes) + 1, -2 * (_suffix_sums(pops) - pops)
    )
    depth_window = Window.partitionBy(
        depth_offset + F.expr("if(is_gap, place, -place)")
    ).orderBy("place")
    match_value = F.when(
        F.col("is_gap"), F.lead("size", 1, 0).over(depth_window)
    ).otherwise(F.lag("id").over(depth_window))
    matched = numbered.withColumn("partner", match_value)
    if (pushes > gap_counts).any():
        matched = matched.groupBy(*entries.columns).agg(
            F.sum("partner").alias("partner")
        )
    return matched.selectExpr(
        "is_gap",
        "id",
        "rank",
        "if(is_gap, size - partner, size) AS size",
        "if(is_gap, NULL, partner) AS sequence_id",
    ).unionByName(entries.where(~is_matchable), allowMissingColumns=True)


def _filter_matchable_counts(
    pops: np.ndarray, pushes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Zero the counts for sizes whose pieces all hit an empty stack or whose gaps are never popped."""
    depth_after_pops = _suffix_sums(pushes - pops)
    depth_before_pops = depth_after_pops + pops
    min_depth_before = np.minimum.accumulate(np.append(depth_after_pops[1:], 0)[::-1])[
        ::-1
    ]
    min_depth_after = np.minimum.accumulate(depth_after_pops)
    return pops * (depth_before_pops > min_depth_before), pushes * (
        depth_before_pops > min_depth_after
    )


def _lookup_by_size(piece_values: np.ndarray, gap_values: np.ndarray) -> Column:
    """Return a column that indexes `piece_values` or `gap_values` by `size`, based on `is_gap`."""
    lookup_table = array_literal(
        [piece_values.tolist(), gap_values.tolist()], "array<array<bigint>>"
    )
    return lookup_table[F.col("is_gap").cast("int")][F.col("size").cast("int")]


def _suffix_sums(amounts: np.ndarray) -> np.ndarray:
    """Return, for each size, the sum of `amounts` over that size and all larger sizes."""
    return amounts[::-1].cumsum()[::-1]


def _count_by_size(state: DataFrame, capacity: int) -> np.ndarray:
    """Count the pending pieces (row 0) and gaps (row 1) of each size."""
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_gap, size, count in state.groupBy("is_gap", "size").count().collect():
        counts[int(is_gap), size] = count
    return counts


def _min_new_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed for the longest pieces.

    Pieces of a given size or larger need both enough token capacity and enough slots in gaps at
    least that large. Only the size class of the longest piece is considered, which leaves shorter
    pieces to fill small gaps. Size classes are defined by how many pieces fit in a sequence: one,
    two, three, and then progressively wider ranges.
    """
    capacity = len(piece_counts) - 1
    sizes = np.arange(len(piece_counts))
    cum_pieces, cum_tokens, cum_gaps, cum_free = map(
        _suffix_sums,
        (piece_counts, piece_counts * sizes, gap_counts, gap_counts * sizes),
    )
    pending_sizes = np.flatnonzero(piece_counts)
    pieces_per_sequence = capacity // pending_sizes
    lower_bound = 0
    for size in pending_sizes[
        pieces_per_sequence
        < max(pieces_per_sequence[-1] + 1, 2 * pieces_per_sequence[-1] - 2)
    ]:
        token_bound = -((cum_free[size] - cum_tokens[size]) // capacity)
        count_bound = -(
            (cum_gaps[size::size].sum() - cum_pieces[size]) // (capacity // size)
        )
        lower_bound = max(lower_bound, token_bound, count_bound)
    return int(lower_bound)
