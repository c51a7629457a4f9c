"""Spending totals updated incrementally with each micro-batch.

Statements overlap and can arrive months late, so no watermark could safely evict a transaction.
The record streams therefore track transactions in a ledger table in the store instead of in
streaming state, and apply each batch's delta to their totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from billflow.functions.calendar import day_of, night_start_date
from billflow.functions.money import IS_EXPENSE, MONEY, total
from billflow.operators.classify import Classifier, label_records
from billflow.operators.records import (
    INPUT_ORDER,
    deduplicate_transactions,
    first_per_transaction,
    extract_valid_records,
)
from billflow.operators.reports import filter_hours, with_month
from billflow.schemas import Table
from billflow.sources.store import Transaction
from billflow.streaming.sink import SinkConfig, start_store_sink
from billflow.workspace import materialize

_AGGREGATE_COLUMNS = {"total": MONEY, "transaction_count": "BIGINT"}

DAILY_TOTALS = Table("daily_totals", {"trade_date": "DATE", **_AGGREGATE_COLUMNS})
CATEGORY_TOTALS = Table(
    "category_totals",
    {"trade_month": "STRING", "main_cat": "STRING", **_AGGREGATE_COLUMNS},
)
NIGHT_TOTALS = Table(
    "night_totals",
    {"night_date": "DATE", **_AGGREGATE_COLUMNS, "largest": "DECIMAL(10,2)"},
)

_SEEN_TRANSACTIONS = Table(
    "seen_transactions", {"trans_hash": "STRING"}, bucketed_by="trans_hash"
)

# Append-only: each label change adds a row with a higher version for that transaction.
_LABELLED_TRANSACTIONS = Table(
    "labelled_transactions",
    {
        "trans_hash": "STRING",
        "version": "BIGINT",
        "trade_month": "STRING",
        "amount": "DECIMAL(10,2)",
        "direction": "INT",
        "main_cat": "STRING",
    },
    bucketed_by="trans_hash",
)


def track_daily_expense(bill: DataFrame, destination: SinkConfig) -> StreamingQuery:
    """Incrementally update `DAILY_TOTALS`, counting only the first record of each transaction."""
    value_columns = ("trade_time", "amount", "direction")

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        deduped_df = materialize(first_per_transaction(batch_df, *value_columns))
        new_df = materialize(
            deduped_df.join(
                _lookup_ledger_rows(txn, _SEEN_TRANSACTIONS, deduped_df),
                "trans_hash",
                "anti",
            )
        )
        txn.append(_SEEN_TRANSACTIONS, new_df)
        deltas_df = new_df.withColumns(
            {"trade_date": day_of("trade_time"), "sign": F.lit(1)}
        )
        _update_totals(txn, DAILY_TOTALS, deltas_df)

    records_df = extract_valid_records(bill).select(
        *INPUT_ORDER, "trans_hash", *value_columns
    )
    return start_store_sink(records_df, destination, process_batch)


def track_category_totals(
    bill: DataFrame, destination: SinkConfig, classifier: Classifier
) -> StreamingQuery:
    """Incrementally update `CATEGORY_TOTALS`, moving relabelled transactions between categories."""
    value_columns = ("trade_month", "amount", "direction")

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        incoming_df = materialize(
            deduplicate_transactions(label_records(batch_df, classifier), value_columns)
        )
        previous_df = (
            _lookup_ledger_rows(txn, _LABELLED_TRANSACTIONS, incoming_df)
            .groupBy("trans_hash")
            .agg(
                F.expr(
                    f"max(struct(version, main_cat, {', '.join(value_columns)})) AS before"
                )
            )
        )
        changed_df = materialize(
            incoming_df.join(previous_df, "trans_hash", "left")
            .where(
                "before IS NULL OR main_cat IS NOT NULL AND NOT main_cat <=> before.main_cat"
            )
            .selectExpr(
                "trans_hash",
                "coalesce(before.version + 1, 1) AS version",
                *(
                    f"IF(before IS NULL, {column}, before.{column}) AS {column}"
                    for column in value_columns
                ),
                "main_cat",
                "before.main_cat AS former_cat",
            )
        )
        txn.append(_LABELLED_TRANSACTIONS, changed_df)
        signed_categories_expr = (
            "stack(2, main_cat, 1, former_cat, -1) AS (main_cat, sign)"
        )
        deltas_df = changed_df.selectExpr(*value_columns, signed_categories_expr)
        _update_totals(txn, CATEGORY_TOTALS, deltas_df.where("main_cat IS NOT NULL"))

    records_df = with_month(extract_valid_records(bill))
    projected_df = records_df.select(
        *INPUT_ORDER, "trans_hash", "counterparty", *value_columns
    )
    return start_store_sink(projected_df, destination, process_batch)


def track_night_spending(facts: DataFrame, destination: SinkConfig) -> StreamingQuery:
    """Incrementally update `NIGHT_TOTALS` by merging in each micro-batch of facts."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        grouped_by_night = (
            txn.store.read(NIGHT_TOTALS).union(batch_df).groupBy("night_date")
        )
        count_expr = "sum(transaction_count) AS transaction_count"
        max_expr = "max(largest) AS largest"
        totals_df = grouped_by_night.agg(
            total("total").alias("total"), F.expr(count_expr), F.expr(max_expr)
        )
        txn.replace(NIGHT_TOTALS, totals_df)

    expenses_df = filter_hours(facts.where(IS_EXPENSE))
    payments_df = expenses_df.select(
        night_start_date("trade_time"), "amount", F.lit(1), "amount"
    )
    return start_store_sink(
        payments_df.toDF(*NIGHT_TOTALS.columns), destination, process_batch
    )


def _lookup_ledger_rows(
    txn: Transaction, ledger: Table, transactions_df: DataFrame
) -> DataFrame:
    """Return the ledger rows for a batch's transactions without shuffling the ledger."""
    return txn.store.find(ledger, transactions_df.select("trans_hash"))


def _update_totals(txn: Transaction, totals_table: Table, deltas_df: DataFrame) -> None:
    """Apply expense deltas to a totals table: `sign` 1 adds a row and -1 retracts it."""
    group_columns = [
        column for column in totals_table.columns if column not in _AGGREGATE_COLUMNS
    ]
    updated_df = (
        txn.store.read(totals_table)
        .union(
            deltas_df.where(IS_EXPENSE).selectExpr(
                *group_columns, "amount * sign", "sign"
            )
        )
        .groupBy(*group_columns)
        .agg(
            total("total").alias("total"),
            F.expr("sum(transaction_count) AS transaction_count"),
        )
    )
    txn.replace(totals_table, updated_df.where("transaction_count > 0"))
