"""Merge incoming transactions with the stored facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.functions.masking import pack_hashes, unpack_hashes
from billflow.functions.money import IS_EXPENSE, IS_INCOME, total
from billflow.operators.classify import match_rules
from billflow.operators.dimensions import join_categories
from billflow.operators.joins import KeySketch, lookup_join, lookup_packed
from billflow.operators.ordering import add_row_numbers
from billflow.operators.records import INPUT_ORDER, too_long
from billflow.workspace import materialize, repartition_if_small

HAS_MISSING_VALUE = "trade_time IS NULL OR amount IS NULL OR trans_hash IS NULL"

_FACT_TEXT_COLUMNS = (
    "trans_hash",
    "trade_type",
    "payment_method",
    "status",
    "product_desc",
    "raw_note",
)


def match_existing_facts(facts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Inner-join the stored facts to `transactions`, which must have one row per `trans_hash`.

    The fact table is the streamed side of the join, so a load that is small enough to broadcast
    is matched against any amount of history without a shuffle.
    """
    return facts.join(transactions, "trans_hash")


def assign_transaction_category(facts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the stored facts that match an incoming transaction, with its `main_cat`."""
    return match_existing_facts(facts, transactions.select("trans_hash", "main_cat"))


def append_new_transactions(
    transactions: DataFrame, stored: DataFrame, max_id: int
) -> DataFrame:
    """Return transactions not in `stored`, assigning `trans_id` in input order after `max_id`."""
    new_rows = transactions.join(stored.select("trans_hash"), "trans_hash", "anti")
    numbered = add_row_numbers(pack_hashes(new_rows), INPUT_ORDER, "trans_id", max_id)
    return unpack_hashes(numbered).select(
        *dict.fromkeys([*new_rows.columns, "trans_id"])
    )


def aggregate_merchant_activity(facts: DataFrame) -> DataFrame:
    """Compute the `facts` count and total `expense` for each `peer_id`."""
    return facts.groupBy("peer_id").agg(
        F.expr("count(*) AS facts"), total(where=IS_EXPENSE).alias("expense")
    )


def build_merchant_directory(
    facts: DataFrame, merchants: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return every merchant with its label, fact count, totals and latest transaction hash."""
    activity = facts.groupBy("peer_id").agg(
        F.expr("count(*) AS facts"),
        total(where=IS_EXPENSE).alias("expense"),
        total(where=IS_INCOME).alias("income"),
        F.expr("max(struct(trade_time, trans_hash)).trans_hash AS last_trans_hash"),
    )
    return (
        join_categories(merchants, categories, how="left")
        .join(activity, "peer_id", "left")
        .fillna(0, ["facts", "expense", "income"])
        .select("original_name", "peer_id", "main_cat", *activity.columns[1:])
    )


def flag_unknown_keys(
    df: DataFrame, dimension: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add `flag_col`, which is true where `key` is non-null and missing from the dimension."""
    joined = lookup_join(df, dimension.selectExpr(key, f"false AS {flag_col}"), key)
    return joined.withColumn(
        flag_col, F.expr(f"coalesce({flag_col}, {key} IS NOT NULL)")
    )


def validate_entries(
    entries: DataFrame, facts: DataFrame, merchants: DataFrame, categories: DataFrame
) -> DataFrame:
    """Validate manually entered facts against the store's constraints and add an `outcome`.

    The outcome is the first that applies: missing_value, too_long, unknown_merchant,
    unknown_category, duplicate or loaded. Rejected entries do not make later ones duplicates.
    """
    flagged = flag_unknown_keys(entries, merchants, "peer_id", "unknown_merchant")
    flagged = flag_unknown_keys(flagged, categories, "category_id", "unknown_category")
    error_expr = f"""
        CASE
            WHEN {HAS_MISSING_VALUE} THEN 'missing_value'
            WHEN {too_long(_FACT_TEXT_COLUMNS)} THEN 'too_long'
            WHEN unknown_merchant THEN 'unknown_merchant'
            WHEN unknown_category THEN 'unknown_category'
        END AS fault
    """
    validated = materialize(flagged.selectExpr(*entries.columns, error_expr))

    first_entries = (
        validated.where("fault IS NULL")
        .groupBy("trans_hash")
        .agg(F.expr("min(entry_id) AS entry_id"))
    )
    stored = (
        match_existing_facts(facts.select("trans_hash"), first_entries)
        .select("trans_hash")
        .distinct()
    )
    loaded = first_entries.join(stored, "trans_hash", "anti").selectExpr(
        "entry_id", "'loaded' AS loaded"
    )
    return validated.join(loaded, "entry_id", "left").selectExpr(
        *entries.columns, "coalesce(fault, loaded, 'duplicate') AS outcome"
    )


def find_reclassified_facts(
    facts: DataFrame, merchants: DataFrame, categories: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the facts whose `old_main_cat` differs from the `main_cat` under the current rules."""
    names = repartition_if_small(merchants.select("peer_id", "original_name"))
    matched = match_rules(names, "original_name", rules)
    labels = matched.where("rule IS NOT NULL").select(
        "peer_id", "rule.main_cat", "rule.rule_rank"
    )
    stored = facts.select("trans_id", "trade_time", "peer_id", "category_id")
    relabelled = lookup_join(stored, materialize(labels), "peer_id", "inner")
    joined = join_categories(relabelled, categories, "old_main_cat", "left")
    return joined.where("NOT main_cat <=> old_main_cat")


def denormalize_facts(
    facts: DataFrame,
    merchants: DataFrame,
    categories: DataFrame,
    sketch: KeySketch | None = None,
) -> DataFrame:
    """Replace the merchant and category ids of each fact with the merchant name and label.

    Pass a `sketch` of these facts, or of similar ones, to avoid scanning them for hot keys.
    """
    names = merchants.selectExpr("peer_id", "original_name AS merchant_name")
    joined = lookup_packed(facts, names, "peer_id", counts=sketch)
    return join_categories(joined, categories, how="left").select(
        "trans_hash",
        "trans_id",
        "trade_time",
        "trade_type",
        "amount",
        "direction",
        "payment_method",
        "status",
        "merchant_name",
        "main_cat",
        "first_file_id",
    )
