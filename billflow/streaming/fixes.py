"""Apply a stream of manual corrections that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from billflow.functions.text import NAME_KEY, with_name_key
from billflow.operators.corrections import correct_facts, correct_merchants
from billflow.operators.joins import (
    lookup_join,
    lookup_join_single_pass,
    prefilter_scan,
)
from billflow.plans.maintenance import stage_corrected, stage_rejected_fixes
from billflow.schemas import CATEGORIES, FACTS, FIXES, MERCHANTS
from billflow.sources.store import Transaction, Store
from billflow.streaming.sink import SinkConfig, start_store_sink
from billflow.workspace import materialize


def follow_fixes(fixes: DataFrame, destination: SinkConfig) -> StreamingQuery:
    """Start a query that applies each micro-batch of fixes to the store.

    The store keeps all fixes received so far. A row is updated only if a fix in the batch takes
    precedence over all of those, so a late-arriving fix with a lower id reverts nothing. Only the
    rows the batch targets and the competing fixes for those rows are joined.
    """

    def stage_batch(txn: Transaction, batch_df: DataFrame) -> None:
        store, arrived = txn.store, materialize(batch_df)
        received = store.read(FIXES).unionByName(arrived)
        for table, find_affected, apply_fixes in [
            (MERCHANTS, _find_affected_merchants, correct_merchants),
            (FACTS, _find_affected_facts, correct_facts),
        ]:
            corrected = apply_fixes(
                *find_affected(store, arrived, received), store.read(CATEGORIES)
            )
            corrected_by_batch = lookup_join_single_pass(
                corrected, arrived.select("fix_id"), "fix_id", "semi"
            )
            stage_corrected(txn, table, corrected_by_batch)
        txn.append(FIXES, arrived)
        stage_rejected_fixes(txn, arrived)

    return start_store_sink(fixes, destination, stage_batch)


def _find_affected_merchants(
    store: Store, arrived: DataFrame, received: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the merchants targeted by the `arrived` fixes, and all `received` fixes for them."""
    batch_fixes, candidate_fixes = (
        with_name_key(fixes.where("fix_kind = 'merchant'"), "original_name")
        for fixes in (arrived, received)
    )
    name_keys = batch_fixes.select(NAME_KEY).distinct()
    return store.find(MERCHANTS, name_keys), candidate_fixes.join(
        name_keys, NAME_KEY, "semi"
    )


def _find_affected_facts(
    store: Store, arrived: DataFrame, received: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the facts targeted by the `arrived` fixes, and all `received` fixes for them."""

    def semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
        keys = right.select(key).distinct()
        return lookup_join(prefilter_scan(left, keys), keys, key, "semi").select(
            *left.columns
        )

    stored_facts = store.read(FACTS).select(
        "trans_id", "trade_time", "peer_id", "category_id"
    )
    is_merchant_fix = "fix_kind = 'merchant_facts'"
    is_transaction_fix = "fix_kind = 'transaction'"
    matched_by_merchant = semi_join(
        stored_facts, arrived.where(is_merchant_fix), "peer_id"
    )
    matched_by_id = semi_join(
        stored_facts, arrived.where(is_transaction_fix), "trans_id"
    )
    facts = materialize(matched_by_merchant.union(matched_by_id).distinct())
    merchant_fixes = semi_join(received.where(is_merchant_fix), facts, "peer_id")
    return facts, materialize(
        merchant_fixes.union(
            semi_join(received.where(is_transaction_fix), facts, "trans_id")
        )
    )
