"""Lookups and upserts for the merchant and category dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.functions.text import NAME_KEY, with_name_key
from billflow.operators.joins import lookup_join, lookup_packed
from billflow.operators.ordering import get_max_id, add_row_numbers
from billflow.operators.records import ARRIVAL_KEY, last_label
from billflow.workspace import materialize


def aggregate_counterparties(
    records: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Compute the `records` count, `first_seen` and `last_seen` for each exact `counterparty`.

    All name-level processing runs on this table, which is far smaller than the records and
    has no hot keys.
    """
    return records.groupBy(*within, "counterparty").agg(
        F.expr("count(*) AS records"),
        F.expr(f"min({ARRIVAL_KEY}) AS first_seen"),
        F.expr(f"max({ARRIVAL_KEY}) AS last_seen"),
    )


def join_categories(
    df: DataFrame,
    categories: DataFrame,
    label_col: str = "main_cat",
    how: str = "inner",
) -> DataFrame:
    """Add the label of each row's `category_id`. Unmatched rows are dropped by default."""
    labels = categories.selectExpr("category_id", f"main_cat AS {label_col}")
    return lookup_join(df, labels, "category_id", how)


def resolve_category(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the lowest `category_id` matching each row's `main_cat`, as labels are not unique."""
    ids = categories.groupBy("main_cat").agg(F.expr("min(category_id) AS category_id"))
    return lookup_packed(df, ids, "main_cat")


def resolve_merchant(df: DataFrame, name_col: str, merchants: DataFrame) -> DataFrame:
    """Add the lowest `peer_id` whose name matches `name_col`, ignoring case and accents."""
    keyed = with_name_key(merchants, "original_name")
    ids = keyed.groupBy(NAME_KEY).agg(F.expr("min(peer_id) AS peer_id"))
    return (
        with_name_key(df, name_col)
        .join(ids, NAME_KEY, "left")
        .select(*df.columns, "peer_id")
    )


def find_category_changes(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the rows whose `main_cat` resolves to a different `category_id`, with the new id."""
    resolved = resolve_category(
        df.withColumnRenamed("category_id", "stored_id"), categories
    )
    return resolved.where("category_id IS NOT NULL AND NOT category_id <=> stored_id")


def upsert_categories(
    categories: DataFrame, labelled: DataFrame, max_id: int | None = None
) -> DataFrame:
    """Return the categories plus a row for each new `main_cat`, flagged by `is_new`.

    New ids are assigned in `first_seen` order after `max_id` (default: the highest stored id).
    New categories use `main_cat` as `sub_cat` and are non-essential, regardless of the rules.
    """
    max_id = get_max_id(categories, "category_id") if max_id is None else max_id
    # The unpartitioned window processes only one row per new label.
    new_categories = (
        labelled.where("main_cat IS NOT NULL")
        .groupBy("main_cat")
        .agg(F.expr("min(first_seen) AS first_seen"))
        .join(categories, "main_cat", "anti")
        .selectExpr(
            f"{max_id:d}L + row_number() OVER (ORDER BY first_seen, main_cat) AS category_id",
            "main_cat",
            "main_cat AS sub_cat",
            "0 AS is_essential",
            "localtimestamp() AS created_at",
        )
    )
    return _union_stored_and_new(categories, materialize(new_categories))


def upsert_merchants(
    merchants: DataFrame, names: DataFrame, max_id: int | None = None
) -> DataFrame:
    """Return the merchants plus a row for each new name, flagged by `is_new`.

    `names` is the output of `aggregate_counterparties`. Names that differ only in case or accents
    are deduplicated, keeping the first spelling seen. New ids are assigned in `first_seen` order
    after `max_id` (default: the highest stored id).
    """
    max_id = get_max_id(merchants, "peer_id") if max_id is None else max_id
    stored_keys = with_name_key(merchants, "original_name").select(NAME_KEY).distinct()
    new_names = (
        with_name_key(names, "counterparty")
        .groupBy(NAME_KEY)
        .agg(F.expr("min(struct(first_seen, counterparty AS original_name)) AS first"))
        .join(stored_keys, NAME_KEY, "anti")
        .select(NAME_KEY, "first.*")
    )
    new_merchants = add_row_numbers(new_names, ["first_seen"], "peer_id", max_id)
    return _union_stored_and_new(merchants, new_merchants).select(
        *merchants.columns, "is_new"
    )


def _union_stored_and_new(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    return stored.selectExpr("*", "false AS is_new").unionByName(
        new_rows.selectExpr("*", "true AS is_new"), allowMissingColumns=True
    )


def assign_merchant_category(
    merchants: DataFrame, labelled_names: DataFrame
) -> DataFrame:
    """Add each merchant's `main_cat`: the latest label across all spellings of its name."""
    keyed_names = with_name_key(labelled_names, "counterparty")
    labels = keyed_names.groupBy(NAME_KEY).agg(last_label("last_seen"))
    keyed_merchants = with_name_key(merchants, "original_name")
    return keyed_merchants.join(labels, NAME_KEY, "left").select(
        *merchants.columns, "main_cat"
    )


def count_merchants_by_name(merchants: DataFrame) -> DataFrame:
    """Count the `merchants` for each exact `original_name`."""
    return merchants.groupBy("original_name").agg(F.expr("count(*) AS merchants"))


def resolve_surviving_merchants(merchants: DataFrame) -> DataFrame:
    """Map each `peer_id` to `survivor_id`, the merchant that a load would resolve its name to."""
    names = merchants.selectExpr("peer_id AS merged_id", "original_name")
    resolved = resolve_merchant(names, "original_name", merchants)
    return resolved.selectExpr("merged_id AS peer_id", "peer_id AS survivor_id")
