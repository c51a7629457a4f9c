"""Data quality checks on the star schema, since Parquet enforces no constraints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.functions.money import total
from billflow.functions.text import name_key
from billflow.operators.facts import HAS_MISSING_VALUE, flag_unknown_keys
from billflow.operators.joins import lookup_join
from billflow.operators.reports import with_month
from billflow.schemas import CATEGORIES, CURATED, FACTS, MERCHANTS, Table


def check_integrity(
    facts: DataFrame,
    merchants: DataFrame,
    categories: DataFrame,
    pending_facts: DataFrame | None = None,
) -> DataFrame:
    """Return one row of `table_name`, `row_id` and `problem` per constraint violation.

    `pending_facts` (manually entered, not yet loaded) are checked together with the stored facts.
    Duplicate merchant names and labels are also reported, because they make lookups ambiguous.
    """
    transactions = _with_row_identity(facts, FACTS)
    if pending_facts is not None:
        transactions = transactions.unionByName(
            _with_row_identity(pending_facts, CURATED), allowMissingColumns=True
        )
    names = _with_row_identity(merchants, MERCHANTS).withColumn(
        "name_key", name_key("original_name")
    )
    checks = [
        ("missing_value", transactions.where(HAS_MISSING_VALUE)),
        ("duplicate_hash", _find_duplicates(transactions, "trans_hash")),
        ("unknown_merchant", _find_orphans(transactions, merchants, "peer_id")),
        ("unknown_category", _find_orphans(transactions, categories, "category_id")),
        ("unknown_category", _find_orphans(names, categories, "category_id")),
        ("duplicate_name", _find_duplicates(names, "name_key")),
        (
            "duplicate_label",
            _find_duplicates(_with_row_identity(categories, CATEGORIES), "main_cat"),
        ),
    ]
    violations = (
        df.selectExpr("table_name", "row_id", f"'{problem}' AS problem")
        for problem, df in checks
    )
    return reduce(DataFrame.union, violations)


def monthly_control_totals(
    facts: DataFrame, merchants: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute monthly control totals over all three tables, to verify that a copy is complete."""
    by_merchant = (
        with_month(flag_unknown_keys(facts, categories, "category_id", "orphaned"))
        .groupBy("trade_month", "peer_id")
        .agg(
            F.expr("count(*) AS facts"),
            total().alias("amount"),
            F.expr("count_if(category_id IS NOT NULL AND NOT orphaned) AS categorised"),
            F.expr("min(trade_time) AS first_time"),
            F.expr("max(trade_time) AS last_time"),
        )
    )
    return (
        by_merchant.join(
            merchants.selectExpr("peer_id", "true AS known"), "peer_id", "left"
        )
        .groupBy("trade_month")
        .agg(
            F.expr("sum(facts) AS facts"),
            total().alias("total_amount"),
            F.expr("count(known) AS merchants"),
            F.expr("sum(categorised) AS categorised"),
            F.expr("min(first_time) AS first_time"),
            F.expr("max(last_time) AS last_time"),
        )
    )


def _with_row_identity(df: DataFrame, table: Table) -> DataFrame:
    return df.selectExpr("*", f"'{table.name}' AS table_name", f"{table.key} AS row_id")


def _select_non_null(df: DataFrame, column: str) -> DataFrame:
    return df.select("table_name", "row_id", column).where(f"{column} IS NOT NULL")


def _find_duplicates(df: DataFrame, column: str) -> DataFrame:
    non_null = _select_non_null(df, column)
    duplicate_values = (
        non_null.groupBy(column).count().where("count > 1").select(column)
    )
    return lookup_join(non_null, duplicate_values, column, "semi")


def _find_orphans(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    return lookup_join(_select_non_null(df, key), dimension.select(key), key, "anti")
