"""Order-dependent operations that avoid a window over an entire table or group."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billflow.workspace import materialize

# `monotonically_increasing_id` stores the row offset in these low bits and the partition id above.
_ROW_OFFSET_BITS = 33

BLOCK_ROWS = 65_536


def get_max_id(table: DataFrame, column: str) -> int:
    """Return the maximum value of an id column, or 0 for an empty table."""
    return table.selectExpr(f"coalesce(max({column}), 0)").first()[0]


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers from `after + 1` as `output_col`. `order_by` must have no ties.

    The rows are range-partitioned and counted per partition. Only those counts are collected to
    the driver, to convert offsets within a partition into global row numbers.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = f"CAST(shiftright({output_col}, {_ROW_OFFSET_BITS}) AS INT)"
    partition_sizes = {}
    if len(sorted_df.inputFiles()) > 1:
        partition_sizes = dict(
            sorted_df.groupBy(F.expr(partition_id)).count().collect()
        )
    preceding_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = ", ".join(
        f"{n}L" for n in itertools.accumulate(preceding_sizes, initial=after + 1)
    )
    row_offset = f"({output_col} & {(1 << _ROW_OFFSET_BITS) - 1}L)"
    return sorted_df.withColumn(
        output_col, F.expr(f"array({offsets})[{partition_id}] + {row_offset}")
    )


def add_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a running total, including the current row, for each of the integer `amounts`.

    The rows are range-partitioned, and each partition is summed independently and offset by the
    total of the preceding ones. Only those totals, one row per partition, are collected to the
    driver. Also adds a `position` column that increases in the given order.
    """
    sorted_df = df.orderBy(*order_by).withColumn(
        "position", F.monotonically_increasing_id()
    )
    partition_id = F.shiftright("position", _ROW_OFFSET_BITS).cast("int")
    sorted_df = materialize(sorted_df).withColumn("_range", partition_id)
    sums = sorted_df.groupBy("_range").agg(
        *(F.sum(c).alias(name) for name, c in amounts.items())
    )
    totals = {row["_range"]: row for row in sums.collect()}
    partition_window = Window.partitionBy("_range").orderBy("position")
    running_window = partition_window.rowsBetween(Window.unboundedPreceding, 0)

    def partition_offset(name: str) -> Column:
        preceding = (
            totals[n][name] if n in totals else 0 for n in range(max(totals, default=0))
        )
        offsets = ", ".join(f"{n}L" for n in itertools.accumulate(preceding, initial=0))
        return F.expr(f"array({offsets})[_range]")

    running_totals = {
        name: partition_offset(name) + F.sum(c).over(running_window)
        for name, c in amounts.items()
    }
    return sorted_df.withColumns(running_totals).drop("_range")


def with_previous_row(
    df: DataFrame, order_by: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add the struct `previous`: the preceding row, or null. `order_by` must have no ties.

    The rows are numbered and split into blocks, and each block's last row is copied into the next
    block, so windows stay small even if all rows share the same leading sort column values.
    """
    row_block = f"_place DIV {block_rows:d}"
    next_row_block = f"(_place + 1) DIV {block_rows:d}"
    previous = f"lag(struct({', '.join(df.columns)})) OVER (PARTITION BY _block ORDER BY _place)"
    return (
        add_row_numbers(df, order_by, "_place")
        .selectExpr("*", f"explode(sequence({row_block}, {next_row_block})) AS _block")
        .selectExpr("*", f"{previous} AS previous")
        .where(f"_block = {row_block}")
        .drop("_place", "_block")
    )


def forward_fill(
    df: DataFrame,
    column: str,
    position_col: str,
    group_cols: Sequence[str] = (),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Fill nulls in `column` with the last non-null value in the group, ordered by `position_col`.

    Each group is split into blocks of consecutive positions, and each block is seeded with the
    last value before it. A window covers at most one block, or one row per block.
    """
    blocked = df.withColumn("_block", F.expr(f"{position_col} DIV {block_rows:d}"))
    block_keys = [*group_cols, "_block"]
    last_in_block = F.max_by(
        column, F.when(F.col(column).isNotNull(), F.col(position_col))
    )
    preceding_blocks = (
        Window.partitionBy(*group_cols)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = (
        blocked.groupBy(*block_keys)
        .agg(last_in_block.alias(column))
        .withColumn(column, F.last(column, ignorenulls=True).over(preceding_blocks))
        .where(f"{column} IS NOT NULL")
    )
    # A seed row has a null position, so it sorts first in its block.
    fill_window = (
        Window.partitionBy(*block_keys)
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocked.unionByName(seeds, allowMissingColumns=True)
        .withColumn(column, F.last(column, ignorenulls=True).over(fill_window))
        .where(f"{position_col} IS NOT NULL")
        .drop("_block")
    )
