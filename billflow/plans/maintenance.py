"""Manually triggered maintenance jobs: bulk entry, corrections and cleanup."""

from __future__ import annotations

from pyspark.sql import DataFrame

from billflow.operators.corrections import (
    CATEGORY_CHANGED,
    correct_facts,
    correct_merchants,
    refused_fixes,
)
from billflow.operators.dimensions import (
    find_category_changes,
    resolve_surviving_merchants,
    upsert_categories,
)
from billflow.operators.facts import validate_entries, find_reclassified_facts
from billflow.operators.joins import lookup_join
from billflow.operators.ordering import add_row_numbers
from billflow.schemas import (
    CATEGORIES,
    FACTS,
    MERCHANTS,
    REFUSED_ENTRIES,
    REFUSED_FIXES,
    Table,
)
from billflow.sources.store import Transaction, Store
from billflow.workspace import materialize, scratch_scope


def load_curated(entries: DataFrame, store: Store) -> Store:
    """Append manually entered facts as is, and record constraint violations as rejected entries."""
    star = store.star()
    with scratch_scope():
        validated_df = materialize(validate_entries(entries, *star))
        accepted_df = validated_df.where("outcome = 'loaded'")
        max_trans_id = store.highest_ids().trans_id
        txn = store.begin()
        txn.append(
            FACTS, add_row_numbers(accepted_df, ["entry_id"], "trans_id", max_trans_id)
        )
        txn.append(REFUSED_ENTRIES, validated_df.where("outcome != 'loaded'"))
        return txn.commit()


def apply_fixes(fixes: DataFrame, store: Store) -> Store:
    """Apply manual corrections of all types, and record the rejected ones in the store.

    A load relabels re-exported transactions, so keep the fixes and reapply them afterwards.
    Applying fixes is idempotent.
    """
    txn = store.begin()
    stage_fixes(txn, fixes)
    return txn.commit()


def stage_fixes(txn: Transaction, fixes: DataFrame) -> None:
    """Stage in `txn` all writes needed to apply `fixes`."""
    facts, merchants, categories = txn.store.star()
    facts = facts.select("trans_id", "trade_time", "peer_id", "category_id")
    stage_corrected(txn, MERCHANTS, correct_merchants(merchants, fixes, categories))
    stage_corrected(txn, FACTS, correct_facts(facts, fixes, categories))
    stage_rejected_fixes(txn, fixes)


def stage_corrected(txn: Transaction, table: Table, corrected_df: DataFrame) -> None:
    """Stage the output of a `correct_*` operator. Unchanged rows are not written."""
    txn.update(table, "category_id", corrected_df.where(CATEGORY_CHANGED))


def stage_rejected_fixes(txn: Transaction, fixes: DataFrame) -> None:
    """Append the rejected `fixes` that are not already recorded."""
    rejected_df = refused_fixes(fixes, txn.store.read(CATEGORIES))
    txn.append(
        REFUSED_FIXES, rejected_df.join(txn.store.read(REFUSED_FIXES), "fix_id", "anti")
    )


def merge_duplicate_merchants(store: Store) -> tuple[Store, DataFrame]:
    """Deduplicate merchants by name, keeping the lowest id and reassigning facts to it.

    Returns the updated store and a mapping from each original `peer_id` to its `survivor_id`.
    """
    facts, merchants, _ = store.star()
    id_mapping = materialize(resolve_surviving_merchants(merchants))
    duplicates = id_mapping.where("peer_id != survivor_id")
    affected_facts = lookup_join(
        facts.select("trans_id", "trade_time", "peer_id"),
        duplicates,
        "peer_id",
        "inner",
    )
    txn = store.begin()
    txn.replace(MERCHANTS, merchants.join(duplicates, "peer_id", "anti"))
    txn.update(
        FACTS,
        "peer_id",
        affected_facts.withColumn("peer_id", affected_facts.survivor_id),
    )
    return txn.commit(), id_mapping


def reclassify_history(store: Store, rules: DataFrame) -> tuple[Store, DataFrame]:
    """Relabel every stored fact whose merchant matches one of the `rules`.

    Returns the updated store and the changed facts with their old and new labels.
    """
    star = store.star()
    changed_df = materialize(find_reclassified_facts(*star, rules))
    required_categories = changed_df.selectExpr("main_cat", "rule_rank AS first_seen")
    categories = upsert_categories(
        star.categories, required_categories, store.highest_ids().category_id
    )
    txn = store.begin()
    txn.append(CATEGORIES, categories.where("is_new"))
    txn.update(FACTS, "category_id", find_category_changes(changed_df, categories))
    return txn.commit(), changed_df
