"""Manual category corrections.

A fix of kind `merchant` sets the category of merchants by name, `merchant_facts` sets it for all
facts of one merchant, and `transaction` sets it for one fact by label. If several fixes match a
row, the highest `fix_id` takes precedence, even if it clears the category.

Each `correct_` function returns all input rows, with the stored value as `old_category_id`, the
corrected value as `category_id`, and the applied `fix_id`, which is null if no fix matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.functions.text import NAME_KEY, with_name_key
from billflow.operators.dimensions import resolve_category
from billflow.operators.joins import lookup_join

CATEGORY_CHANGED = "fix_id IS NOT NULL AND NOT category_id <=> old_category_id"


def refused_fixes(fixes: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the fixes that reference an unknown `category_id`."""
    id_fixes = fixes.where(
        "fix_kind IN ('merchant', 'merchant_facts') AND category_id IS NOT NULL"
    )
    return lookup_join(
        id_fixes, categories.select("category_id"), "category_id", "anti"
    )


def correct_merchants(
    merchants: DataFrame, fixes: DataFrame, categories: DataFrame
) -> DataFrame:
    """Apply the `merchant` fixes. Name matching ignores case and accents."""
    valid_fixes = _filter_valid_fixes(
        fixes.where("original_name IS NOT NULL"), "merchant", categories
    )
    latest_fixes = _deduplicate_fixes(
        with_name_key(valid_fixes, "original_name"), NAME_KEY, "fix"
    )
    joined = lookup_join(
        with_name_key(merchants, "original_name"), latest_fixes, NAME_KEY
    )
    return _apply_fix(joined, merchants, "fix")


def correct_merchant_facts(
    facts: DataFrame, fixes: DataFrame, categories: DataFrame
) -> DataFrame:
    """Apply the `merchant_facts` fixes."""
    return _apply_fix(
        _with_merchant_fix(facts, fixes, categories), facts, "merchant_fix"
    )


def correct_transactions(
    facts: DataFrame, fixes: DataFrame, categories: DataFrame
) -> DataFrame:
    """Apply the `transaction` fixes. An unknown label clears the category."""
    return _apply_fix(_with_fact_fix(facts, fixes, categories), facts, "own_fix")


def correct_facts(
    facts: DataFrame, fixes: DataFrame, categories: DataFrame
) -> DataFrame:
    """Apply the latest `merchant_facts` or `transaction` fix to each fact, regardless of kind."""
    joined = _with_fact_fix(
        _with_merchant_fix(facts, fixes, categories), fixes, categories
    )
    return _apply_fix(joined, facts, "greatest(merchant_fix, own_fix)")


def _filter_valid_fixes(
    fixes: DataFrame, kind: str, categories: DataFrame
) -> DataFrame:
    candidates = fixes.where(f"fix_kind = '{kind}'")
    matched = lookup_join(
        candidates, categories.select("category_id"), "category_id", "semi"
    )
    return matched.unionByName(candidates.where("category_id IS NULL"))


def _deduplicate_fixes(
    fixes: DataFrame, key: str, alias: str, value_col: str = "category_id"
) -> DataFrame:
    """Keep the latest fix per key, so that repeated fixes cannot cause join fan-out."""
    latest_fix = f"struct(max(fix_id) AS fix_id, max_by({value_col}, fix_id) AS {value_col}) AS {alias}"
    return fixes.groupBy(key).agg(F.expr(latest_fix))


def _with_merchant_fix(
    facts: DataFrame, fixes: DataFrame, categories: DataFrame
) -> DataFrame:
    valid_fixes = _filter_valid_fixes(fixes, "merchant_facts", categories)
    return lookup_join(
        facts, _deduplicate_fixes(valid_fixes, "peer_id", "merchant_fix"), "peer_id"
    )


def _with_fact_fix(
    facts: DataFrame, fixes: DataFrame, categories: DataFrame
) -> DataFrame:
    latest_fixes = _deduplicate_fixes(
        fixes.where("fix_kind = 'transaction'"), "trans_id", "fix", "main_cat"
    )
    joined = facts.withColumnRenamed("category_id", "stored_id").join(
        latest_fixes.select("trans_id", "fix.*"), "trans_id", "left"
    )
    return (
        resolve_category(joined, categories)
        .withColumn(
            "own_fix", F.expr("IF(fix_id IS NULL, NULL, struct(fix_id, category_id))")
        )
        .drop("fix_id", "main_cat", "category_id")
        .withColumnRenamed("stored_id", "category_id")
    )


def _apply_fix(joined: DataFrame, original: DataFrame, fix_expr: str) -> DataFrame:
    return joined.withColumn("fix", F.expr(fix_expr)).selectExpr(
        *(column for column in original.columns if column != "category_id"),
        "category_id AS old_category_id",
        "IF(fix IS NULL, category_id, fix.category_id) AS category_id",
        "fix.fix_id",
    )
