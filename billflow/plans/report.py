"""Publish reports. These jobs never modify the store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from billflow.operators.classify import Classifier, label_records
from billflow.operators.records import (
    INPUT_ORDER,
    deduplicate_transactions,
    mask_transaction_numbers,
    drop_free_text_fields,
    extract_valid_records,
)
from billflow.operators.reports import owner_monthly_reports
from billflow.operators.spending_report import build_report_dataset, build_report_rows
from billflow.schemas import CATEGORIES, FACTS
from billflow.sources.editions import publish_lines
from billflow.sources.store import open_existing_store
from billflow.workspace import materialize, repartition_if_small


def publish_report(
    spark: SparkSession,
    store_location: str,
    report_location: str,
    months: Sequence[str] | None = None,
    as_of: int | None = None,
) -> DataFrame:
    """Publish the spending report as a JSON document, replacing the previous one.

    Covers all history unless `months` (yyyy-MM) is given. Reads the latest version of the store,
    or the snapshot at commit number `as_of`. Returns the report rows.
    """
    store = open_existing_store(spark, store_location, as_of)
    report_df = materialize(
        build_report_rows(store.read(FACTS, months), store.read(CATEGORIES))
    )
    json_expr = "to_json(struct(*), map('ignoreNullFields', 'false'))"
    publish_lines(
        build_report_dataset(report_df).selectExpr(json_expr), report_location
    )
    return report_df


def publish_owner_reports(
    bill: DataFrame, classifier: Classifier, location: str
) -> DataFrame:
    """Write monthly aggregates per folder to a new table at `location`, and return the table.

    Each folder is treated as an independent store. The table is sorted by folder, so filtering on
    one folder reads a single row group without needing a partition for each of millions of owners.
    """
    value_fields = ("trade_time", "amount", "direction")
    valid_df = extract_valid_records(
        repartition_if_small(mask_transaction_numbers(drop_free_text_fields(bill))),
        masked=True,
    )
    records = valid_df.select(
        *INPUT_ORDER, *value_fields, "folder", "trans_hash", "counterparty"
    )
    transactions = deduplicate_transactions(
        label_records(records, classifier), value_fields, ["folder"]
    )
    reports = owner_monthly_reports(transactions)
    reports.orderBy("folder", "trade_month").write.parquet(location)
    return bill.sparkSession.read.schema(reports.schema).parquet(location)
