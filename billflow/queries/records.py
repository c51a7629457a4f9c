"""Queries that clean, audit and profile a backlog of statement records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.functions.parsing import encode_direction
from billflow.operators import families, profiles, records, statement_audits
from billflow.queries.inputs import QueryInputs
from billflow.schemas import CLEAN_RECORDS, QUARANTINE
from billflow.workspace import materialize, new_folder


def mask_bill_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records with both identifier columns masked and return the resulting hashes."""
    masked = records.mask_bill(QueryInputs(spark, data_dir).bill).distinct()
    output_dir = new_folder(spark, "masked-records")
    masked.write.parquet(output_dir)
    written = spark.read.schema(masked.schema).parquet(output_dir)
    return written.select(
        "file_id", "row_no", "trans_hash", "order_hash", "counterparty", "amount_raw"
    )


def validate_bill_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid records to a typed table, quarantine rejected ones, and return all verdicts."""
    inputs = QueryInputs(spark, data_dir)
    masked = records.mask_transaction_numbers(
        records.drop_free_text_fields(inputs.bill)
    ).distinct()
    validated = materialize(records.conform_transactions(masked, masked=True))
    txn = inputs.empty_store().begin()
    txn.append(CLEAN_RECORDS, validated.where(records.IS_VALID))
    txn.append(QUARANTINE, validated.where(records.IS_REJECTED))
    store = txn.commit()

    key_cols = ("file_id", "row_no")
    typed_cols = ("trade_time", "amount", "direction", "trans_hash")
    valid = store.read(CLEAN_RECORDS).selectExpr(
        *key_cols, "'valid' AS verdict", *typed_cols
    )
    rejected = store.read(QUARANTINE).select(*key_cols, "verdict")
    blank = validated.where("verdict = 'blank'").select(*key_cols, "verdict")
    return valid.unionByName(rejected.union(blank), allowMissingColumns=True)


def carry_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's direction, forward-filled from the previous record when missing."""
    bill = records.drop_blank_rows(QueryInputs(spark, data_dir).bill)
    with_direction = bill.withColumn(
        "direction", encode_direction(F.col("direction_raw"))
    )
    return records.carry_direction(
        records.deduplicate_records(with_direction, "direction")
    )


def first_per_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record to arrive for each transaction, with its occurrence count."""
    value_cols = (
        "folder",
        "trade_time",
        "counterparty",
        "amount",
        "direction",
        "status",
    )
    valid_records = QueryInputs(spark, data_dir).valid
    deduplicated = records.deduplicate_records(
        valid_records, "arrived_at", "trans_hash", *value_cols
    )
    first_records = records.get_first_records(
        deduplicated, ["trans_hash"], value_cols, F.expr("count(*) AS occurrences")
    )
    return first_records.select(
        "trans_hash", "file_id", "row_no", *value_cols, "occurrences"
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each statement's blank, rejected, known and new records without loading them."""
    inputs = QueryInputs(spark, data_dir)
    return statement_audits.ingest_counts(
        records.conform_transactions(inputs.bill), inputs.facts
    )


def reexport_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored facts that differ from their latest re-export, for example after a refund."""
    inputs = QueryInputs(spark, data_dir)
    return statement_audits.reexport_conflicts(inputs.valid, inputs.facts)


def statement_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps between the periods covered by each owner's statements."""
    return statement_audits.find_coverage_gaps(QueryInputs(spark, data_dir).valid)


def masking_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields that still contain a plaintext transaction number after masking."""
    return statement_audits.find_masking_leaks(QueryInputs(spark, data_dir).bill)


def repeated_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicate charges: same amount and merchant within one minute."""
    return statement_audits.repeated_charges(QueryInputs(spark, data_dir).valid)


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscriptions: same amount and merchant in three or more consecutive months."""
    return statement_audits.recurring_payments(QueryInputs(spark, data_dir).valid)


def statement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group statements that share transactions and must therefore be reloaded together."""
    return families.statement_chains(QueryInputs(spark, data_dir).bill)


def approx_monthly_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct transaction and name counts, per arrival month and overall."""
    return profiles.monthly_distinct_counts(QueryInputs(spark, data_dir).bill)


def frequent_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent counterparties, where a single rule saves the most model calls."""
    return profiles.frequent_counterparties(QueryInputs(spark, data_dir).bill)
