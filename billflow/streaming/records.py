"""Streaming jobs that validate raw statement records and detect new merchants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from billflow.functions.money import MONEY
from billflow.functions.text import name_key
from billflow.operators.joins import prefilter_scan
from billflow.operators.records import (
    INPUT_ORDER,
    IS_REJECTED,
    IS_VALID,
    conform_transactions,
    get_first_records,
    drop_free_text_fields,
    extract_valid_records,
)
from billflow.operators.rules import uncovered_merchants
from billflow.schemas import CLEAN_RECORDS, QUARANTINE, Table
from billflow.sources.store import Transaction, Store
from billflow.streaming.sink import SinkConfig, start_store_sink
from billflow.workspace import materialize

_BLANK_RECORDS = Table(
    "blank_records",
    {"file_id": "BIGINT", "row_no": "BIGINT", "folder": "STRING", "verdict": "STRING"},
)

_VERDICT_ROUTES = [
    (CLEAN_RECORDS, IS_VALID),
    (QUARANTINE, IS_REJECTED),
    (_BLANK_RECORDS, "verdict = 'blank'"),
]

MERCHANT_QUEUE = Table(
    "merchant_queue",
    {
        "counterparty": "STRING",
        "file_id": "BIGINT",
        "row_no": "BIGINT",
        "arrived_at": "TIMESTAMP_NTZ",
    },
)


def mask_and_validate(bill: DataFrame, destination: SinkConfig) -> StreamingQuery:
    """Mask records, then append valid ones to the clean table and rejected ones to quarantine.

    Duplicates are dropped no matter how late they arrive. Deduplication uses the output tables, so
    there is no streaming state to grow, and duplicate-heavy batches are reduced before any shuffle.
    """
    join_keys = ["file_id", "row_no"]

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        records_df = materialize(batch_df.distinct())
        existing_df = prefilter_scan(
            _read_received_records(txn.store), records_df.select("file_id").distinct()
        )
        duplicate_keys_df = materialize(
            existing_df.select(*join_keys).join(records_df, join_keys, "semi")
        )
        for table, condition in _VERDICT_ROUTES:
            txn.append(
                table,
                records_df.where(condition).join(duplicate_keys_df, join_keys, "anti"),
            )

    return start_store_sink(
        conform_transactions(drop_free_text_fields(bill)), destination, process_batch
    )


def count_verdicts(store: Store) -> DataFrame:
    """Return record counts and amounts ingested by `mask_and_validate`, per folder and verdict."""
    total_amount = F.expr(f"CAST(sum(amount) AS {MONEY}) AS amount")
    return (
        _read_received_records(store)
        .groupBy("folder", "verdict")
        .agg(F.expr("count(*) AS records"), total_amount)
    )


def _read_received_records(store: Store) -> DataFrame:
    clean_df = store.read(CLEAN_RECORDS).selectExpr("*", "'valid' AS verdict")
    return clean_df.unionByName(store.read(QUARANTINE), True).unionByName(
        store.read(_BLANK_RECORDS), True
    )


def queue_new_merchants(
    bill: DataFrame, destination: SinkConfig, merchants: DataFrame, rules: DataFrame
) -> StreamingQuery:
    """Enqueue each counterparty that matches no keyword rule or stored merchant, exactly once."""
    stored_keys_df = merchants.select(name_key("original_name").alias("name_key"))

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        uncovered_df = uncovered_merchants(
            get_first_records(batch_df, ["original_name"], []), rules
        )
        keyed_df = uncovered_df.withColumn("name_key", name_key("original_name"))
        candidates_df = materialize(
            get_first_records(keyed_df, ["name_key"], ["original_name"])
        )
        queued_keys_df = txn.store.read(MERCHANT_QUEUE).select(name_key("counterparty"))
        known_keys_df = stored_keys_df.union(queued_keys_df).join(
            candidates_df.select("name_key"), "name_key", "semi"
        )
        new_merchants_df = candidates_df.join(
            known_keys_df.distinct(), "name_key", "anti"
        )
        txn.append(
            MERCHANT_QUEUE,
            new_merchants_df.withColumnRenamed("original_name", "counterparty"),
        )

    records_df = extract_valid_records(bill).where("counterparty != ''")
    counterparties_df = records_df.selectExpr(
        *INPUT_ORDER, "counterparty AS original_name"
    )
    return start_store_sink(counterparties_df, destination, process_batch)
