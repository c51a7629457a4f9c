"""Audit trail of fact categories, and recovery of corrections overwritten by later loads.

When the trail is enabled, any job that inserts, deletes or recategorises a fact appends to it in
the same commit. Its cost therefore scales with the number of changes, not the size of the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billflow.functions.calendar import month_of
from billflow.functions.text import NAME_KEY, with_name_key
from billflow.operators.corrections import correct_facts, correct_merchants
from billflow.operators.versions import build_label_periods
from billflow.schemas import CATEGORIES, CATEGORY_TRAIL, FACTS, MERCHANTS
from billflow.sources.store import Store, open_existing_store
from billflow.workspace import materialize, materialize_with_metrics, scratch_scope

_FIX_COLUMNS = ("category_id AS fixed_id", "fix_id")


def enable_category_trail(spark: SparkSession, store_location: str) -> Store:
    """Initialize the audit trail with each fact's current category, unless it already exists."""
    txn = open_existing_store(spark, store_location).begin()
    txn.start_trail()
    return txn.commit()


def category_history(spark: SparkSession, store_location: str) -> DataFrame:
    """Return every fact's label history by store commit number. See `build_label_periods`."""
    store = _open_store_with_trail(spark, store_location)
    return build_label_periods(store.read(CATEGORY_TRAIL), store.read(CATEGORIES))


def restore_corrections(
    spark: SparkSession, store_location: str, fixes: DataFrame, correction_version: int
) -> Store:
    """Restore the categories that `fixes` assigned in commit `correction_version`.

    Reapplying the fixes to the current store would also match facts and merchants added later,
    and resolve categories that did not exist at the time. They are therefore evaluated against
    the snapshot before that commit, and only for facts that the trail shows have changed since.
    """
    store = _open_store_with_trail(spark, store_location)
    if CATEGORY_TRAIL.name not in store.as_of(correction_version).parts:
        raise FileNotFoundError(
            f"the trail of categories starts after commit {correction_version}"
        )
    snapshot = store.as_of(correction_version - 1)
    with scratch_scope():
        txn = store.begin()
        txn.update(
            FACTS,
            "category_id",
            _reapply_overwritten_fixes(_find_corrected_facts(store, snapshot, fixes)),
        )
        txn.update(
            MERCHANTS,
            "category_id",
            _reapply_overwritten_fixes(
                _find_corrected_merchants(store, snapshot, fixes)
            ),
        )
        return txn.commit()


def _find_corrected_facts(store: Store, snapshot: Store, fixes: DataFrame) -> DataFrame:
    changed_since_fix = f"commit_no > {snapshot.version + 1} AND trans_id <= {snapshot.highest_ids().trans_id}"
    changes = store.read(CATEGORY_TRAIL).where(changed_since_fix)
    changed_keys, metrics = materialize_with_metrics(
        changes.select("trans_id", month_of("trade_time").alias("trade_month")),
        months="collect_set(trade_month)",
    )
    snapshot_facts = snapshot.find(
        FACTS, changed_keys.select("trans_id").distinct(), metrics["months"]
    )
    snapshot_facts = materialize(
        snapshot_facts.select("trans_id", "peer_id", "category_id")
    )
    corrected_df = correct_facts(
        snapshot_facts, fixes, snapshot.read(CATEGORIES)
    ).where("fix_id IS NOT NULL")
    return store.find(
        FACTS,
        materialize(corrected_df.selectExpr("trans_id", *_FIX_COLUMNS)),
        metrics["months"],
    )


def _find_corrected_merchants(
    store: Store, snapshot: Store, fixes: DataFrame
) -> DataFrame:
    merchant_fixes = with_name_key(
        fixes.where("fix_kind = 'merchant'"), "original_name"
    )
    name_keys = materialize(merchant_fixes.select(NAME_KEY).distinct())
    snapshot_merchants = materialize(snapshot.find(MERCHANTS, name_keys))
    corrected_df = correct_merchants(
        snapshot_merchants, fixes, snapshot.read(CATEGORIES)
    ).where("fix_id IS NOT NULL")
    return store.find(MERCHANTS, name_keys).join(
        corrected_df.selectExpr("peer_id", *_FIX_COLUMNS), "peer_id"
    )


def _reapply_overwritten_fixes(df: DataFrame) -> DataFrame:
    return df.where("NOT category_id <=> fixed_id").withColumn(
        "category_id", df.fixed_id
    )


def _open_store_with_trail(spark: SparkSession, location: str) -> Store:
    store = open_existing_store(spark, location)
    if CATEGORY_TRAIL.name not in store.parts:
        raise FileNotFoundError(f"the store at {location} keeps no trail of categories")
    return store
