"""Audits of a statement backlog, including changes that a load would ignore or overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.functions.calendar import day_of, month_of
from billflow.functions.masking import mask_identifier
from billflow.functions.money import IS_EXPENSE
from billflow.functions.text import strip
from billflow.operators.dimensions import join_categories
from billflow.operators.facts import match_existing_facts
from billflow.operators.joins import lookup_join, lookup_join_materialized
from billflow.operators.ordering import with_previous_row
from billflow.operators.records import (
    IS_REJECTED,
    IS_VALID,
    deduplicate_records,
    first_per_transaction,
    last_label,
    get_last_records,
)
from billflow.workspace import materialize

_FREE_TEXT_FIELDS = ("product_desc", "merchant_order_no", "raw_note")
_DUPLICATE_CHARGE_KEY = ("folder", "counterparty", "amount")


def ingest_counts(records: DataFrame, facts: DataFrame) -> DataFrame:
    """Count each file's conformed records as blank, rejected, already stored, repeated or new."""
    deduplicated = materialize(
        deduplicate_records(records, "arrived_at", "verdict", "trans_hash")
    )
    first_records = materialize(
        first_per_transaction(deduplicated.where(IS_VALID))
        .join(
            facts.selectExpr("trans_hash", "true AS stored").distinct(),
            "trans_hash",
            "left",
        )
        .select("trans_hash", "file_id", "stored")
    )
    # To count new transactions, union in their first records as extra rows with a null verdict.
    return (
        lookup_join(
            deduplicated, first_records.where("stored").drop("file_id"), "trans_hash"
        )
        .unionByName(first_records.where("stored IS NULL"), allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            F.expr("count(verdict) AS processed"),
            F.expr("count_if(verdict = 'blank') AS blank"),
            F.expr(f"count_if({IS_REJECTED}) AS rejected"),
            F.expr(f"count_if({IS_VALID} AND stored) AS already_stored"),
            F.expr("count_if(verdict IS NULL) AS new_facts"),
        )
        .selectExpr(
            "* EXCEPT (new_facts)",
            "processed - blank - rejected - already_stored - new_facts AS repeated",
            "new_facts",
        )
    )


def reexport_conflicts(valid_records: DataFrame, facts: DataFrame) -> DataFrame:
    """Find stored facts that differ from their latest re-export. A load ignores these changes."""
    compare_columns = ("amount", "direction", "status", "trade_time")
    latest_exports = get_last_records(
        valid_records, ["trans_hash"], compare_columns
    ).selectExpr(
        "trans_hash",
        "file_id",
        "row_no",
        *(f"{name} AS export_{name}" for name in compare_columns),
    )
    stored_facts = facts.select("trans_id", "trans_hash", *compare_columns).fillna(
        "", ["status"]
    )
    diff_exprs = ", ".join(
        f"IF({name} <=> export_{name}, NULL, '{name}')" for name in compare_columns
    )
    return (
        match_existing_facts(stored_facts, latest_exports)
        .selectExpr(
            "trans_id",
            "file_id",
            "row_no",
            f"array_compact(array({diff_exprs})) AS fields",
            "amount AS stored_amount",
            "export_amount",
            "export_status",
        )
        .where("size(fields) > 0")
    )


def find_overwritten_corrections(
    corrected: DataFrame, labelled: DataFrame, categories: DataFrame
) -> DataFrame:
    """Find corrected facts whose label would be overwritten by loading the `labelled` records."""
    corrections = join_categories(
        corrected.where("fix_id IS NOT NULL"), categories, "corrected_main_cat", "left"
    )
    return (
        corrections.join(labelled.groupBy("trans_hash").agg(last_label()), "trans_hash")
        .where("main_cat IS NOT NULL AND NOT main_cat <=> corrected_main_cat")
        .selectExpr(
            "trans_id", "fix_id", "corrected_main_cat", "main_cat AS loaded_main_cat"
        )
    )


def find_coverage_gaps(valid_records: DataFrame) -> DataFrame:
    """Find the date ranges between a folder's statements that no statement covers."""
    day = day_of("trade_time")
    # Merge statements with the same start date, so a window partition has at most one row per day.
    periods = (
        valid_records.groupBy("folder", "file_id")
        .agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))
        .groupBy("folder", "first_day")
        .agg(F.expr("max(last_day) AS last_day"))
    )
    covered_until = """
        max(last_day) OVER (
            PARTITION BY folder ORDER BY first_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
    """
    return (
        periods.withColumn("gap_start", F.expr(f"{covered_until} + 1"))
        .selectExpr("folder", "gap_start", "first_day - 1 AS gap_end")
        .where("gap_start <= gap_end")
        .selectExpr("*", "datediff(gap_end, gap_start) + 1 AS days")
    )


def find_masking_leaks(bill: DataFrame) -> DataFrame:
    """Find free-text fields containing a transaction number, which masking leaves in plaintext.

    Numbers are masked before the join, so no plaintext value is written to the result, a shuffle
    or a scratch table.
    """
    records = bill.withColumn("own", strip("trans_no"))
    known_numbers = records.selectExpr("own AS number").where(
        r"number RLIKE r'\A[0-9]++\z'"
    )
    # Prefilter by length, which rules out most digit sequences (dates and order numbers).
    known_lengths = known_numbers.selectExpr("collect_set(length(number))").scalar()
    mask_expr = f"{mask_identifier('number')} AS number"
    candidates = (
        records.unpivot(
            ["file_id", "row_no", "own"], list(_FREE_TEXT_FIELDS), "field", "text"
        )
        .selectExpr(
            "* EXCEPT (text)",
            "explode(regexp_extract_all(text, '[0-9]++', 0)) AS number",
        )
        .where(F.array_contains(known_lengths, F.length("number")))
        .selectExpr("file_id", "row_no", "field", mask_expr, "number <=> own AS is_own")
    )
    return (
        lookup_join_materialized(
            candidates,
            known_numbers.selectExpr(mask_expr).distinct(),
            "number",
            "inner",
        )
        .groupBy("file_id", "row_no", "field")
        .agg(
            F.expr("CAST(size(collect_set(number)) AS BIGINT) AS leaks"),
            F.expr("bool_or(is_own) AS own_number"),
        )
    )


def _select_charges(valid_records: DataFrame) -> DataFrame:
    transactions = first_per_transaction(
        valid_records, *_DUPLICATE_CHARGE_KEY, "trade_time", "direction"
    )
    charges = transactions.where(f"{IS_EXPENSE} AND amount > 0")
    return charges.select(*_DUPLICATE_CHARGE_KEY, "trade_time", "trans_hash")


def repeated_charges(valid_records: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Find expenses at most `within_seconds` after one with the same owner, merchant and amount."""
    charges = _select_charges(valid_records)
    matches_previous = " AND ".join(
        f"{column} = previous.{column}" for column in _DUPLICATE_CHARGE_KEY
    )
    return (
        with_previous_row(charges, charges.columns)
        .where(matches_previous)
        .selectExpr(
            "trans_hash",
            "previous.trans_hash AS previous_hash",
            *_DUPLICATE_CHARGE_KEY,
            "CAST(trade_time - previous.trade_time AS BIGINT) AS gap_seconds",
        )
        .where(f"gap_seconds <= {within_seconds:d}")
    )


def recurring_payments(valid_records: DataFrame, min_months: int = 3) -> DataFrame:
    """Find runs of consecutive months in which an owner paid a merchant the same amount."""
    monthly_payments = (
        _select_charges(valid_records)
        .where("counterparty != ''")
        .groupBy(*_DUPLICATE_CHARGE_KEY, month_of("trade_time").alias("paid_in"))
        .agg(F.expr("count(*) AS payments"))
    )
    # Gaps and islands: with one row per month, month index minus row number is constant in a run.
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(_DUPLICATE_CHARGE_KEY)} ORDER BY paid_in)"
    return (
        monthly_payments.withColumn(
            "run", F.expr(f"year(paid_in) * 12 + month(paid_in) - {row_number_expr}")
        )
        .groupBy(*_DUPLICATE_CHARGE_KEY, "run")
        .agg(
            F.expr("min(paid_in) AS first_month"),
            F.expr("max(paid_in) AS last_month"),
            F.expr("CAST(count(*) AS INT) AS months"),
            F.expr("sum(payments) AS payments"),
        )
        .where(f"months >= {min_months:d}")
        .drop("run")
    )
