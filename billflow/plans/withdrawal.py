"""Withdraw previously loaded statements by rolling back their effects on a store."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.functions.masking import pack_hashes, unpack_hashes
from billflow.functions.text import NAME_KEY, with_name_key
from billflow.operators.dimensions import resolve_category, resolve_merchant
from billflow.operators.joins import get_broadcast_threshold, lookup_join
from billflow.operators.records import INPUT_ORDER, NOTE_FIELDS
from billflow.plans.load import FACT_FIELDS, find_transactions
from billflow.schemas import (
    CATEGORIES,
    CATEGORY_TRAIL,
    FACTS,
    LOAD_LOG,
    LOADED_RECORDS,
    MERCHANTS,
    QUARANTINE,
    UNDO_LOG,
    Table,
)
from billflow.sources.store import Transaction, Store, open_existing_store
from billflow.workspace import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
    scratch_scope,
)

_LOAD_ORDER = ", ".join(["load_no", *INPUT_ORDER])
_SOURCE_FIELDS = ("counterparty", *FACT_FIELDS, *NOTE_FIELDS)
_TYPICAL_KEY_BYTES = 16

# A row keeps its category, even a manually set one, unless its latest label is withdrawn.
_RESTORED_CATEGORY_EXPR = """
    CASE
        WHEN NOT label_withdrawn THEN category_id
        WHEN label_id IS NOT NULL OR made_by_load THEN label_id
        WHEN original IS NOT NULL THEN original.category_id
        ELSE category_id
    END
"""


def withdraw_statements(
    spark: SparkSession, store_location: str, statements: DataFrame
) -> Store:
    """Roll back the statements with the given `file_id` values in a single commit.

    These statements, and all later ones, must have been loaded with `keep_history`. Facts and
    merchants sourced only from them are deleted. Those that also appear in other records take
    their values from the first remaining record and their label from the last, falling back to
    their previous category. Ids are preserved, and the operation is idempotent.

    Only partitions containing rows to delete are rewritten. All other changes are updates.
    """
    store = open_store_with_history(spark, store_location)
    with scratch_scope():
        withdrawn_files = materialize(
            statements.selectExpr("file_id", "true AS withdrawn").distinct()
        )
        history = lookup_join(
            store.read(LOADED_RECORDS), withdrawn_files, "file_id"
        ).fillna(False, ["withdrawn"])
        txn = store.begin()
        can_broadcast = txn.remove(
            LOADED_RECORDS, withdrawn_files
        ) * _TYPICAL_KEY_BYTES <= get_broadcast_threshold(spark)
        facts, merchants = run_concurrently(
            spark,
            lambda: _find_affected_facts(store, history, can_broadcast),
            lambda: _find_affected_merchants(store, history, can_broadcast),
        )
        facts_after = _restore_facts(txn, facts)
        merchants_after = _restore_merchants(txn, merchants, facts_after)
        remaining_records = history.where("NOT withdrawn")
        _drop_orphaned_categories(txn, remaining_records, facts_after, merchants_after)

        log_entries = (
            store.read(LOAD_LOG)
            .where("outcome != 'withdrawn'")
            .join(withdrawn_files, "file_id", "semi")
        )
        txn.update(
            LOAD_LOG, "outcome", log_entries.withColumn("outcome", F.lit("withdrawn"))
        )
        txn.remove(QUARANTINE, withdrawn_files)
        return txn.commit()


def open_store_with_history(spark: SparkSession, location: str) -> Store:
    """Open a store, raising if it has no load history so that the job is not a silent no-op."""
    store = open_existing_store(spark, location)
    if LOADED_RECORDS.name not in store.parts:
        raise FileNotFoundError(
            f"the store at {location} keeps no history of its loads"
        )
    return store


def _find_affected_keys(
    store: Store,
    history: DataFrame,
    key: str,
    value_fields: Sequence[str],
    can_broadcast: bool,
) -> tuple[DataFrame, int]:
    """Summarize the history of each `key` with a withdrawn record, and return the key count too.

    `opener` is the key's first record, `heir` its first remaining record, and `label_id` the
    category of its last remaining label. The history is prefiltered with a semi join only when the
    keys are small enough to broadcast, because otherwise the join would add another shuffle.
    """
    if can_broadcast:
        withdrawn_df = history.where("withdrawn")
        history = lookup_join(
            history, materialize(withdrawn_df.select(key).distinct()), key, "semi"
        )
    label_order_expr = f"IF(main_cat IS NULL, NULL, struct({_LOAD_ORDER}))"
    summary_df = (
        pack_hashes(history)
        .groupBy(key)
        .agg(
            F.expr("bool_or(withdrawn) AS is_touched"),
            F.expr(f"min(struct({_LOAD_ORDER}, withdrawn)) AS opener"),
            F.expr(
                f"min(IF(withdrawn, NULL, struct({_LOAD_ORDER}, {', '.join(value_fields)}))) AS heir"
            ),
            F.expr(
                f"coalesce(max_by(withdrawn, {label_order_expr}), false) AS label_withdrawn"
            ),
            F.expr(
                f"max_by(main_cat, IF(withdrawn, NULL, {label_order_expr})) AS main_cat"
            ),
        )
        .where("is_touched")
        .drop("is_touched")
    )
    resolved_df = resolve_category(unpack_hashes(summary_df), store.read(CATEGORIES))
    affected_df, metrics = materialize_with_metrics(
        resolved_df.withColumnRenamed("category_id", "label_id"), keys="count(*)"
    )
    return affected_df, metrics["keys"]


def _get_original_states(store: Store, table: Table) -> DataFrame:
    """Return each row's `original` state, from before a load first inserted or relabelled it."""
    return (
        store.read(UNDO_LOG)
        .where(F.col("table_name") == table.name)
        .groupBy(F.col("row_id").alias(table.key))
        .agg(F.expr("min(struct(load_no, existed, category_id)) AS original"))
    )


def _find_affected_facts(
    store: Store, history: DataFrame, can_broadcast: bool
) -> DataFrame:
    transactions, key_count = _find_affected_keys(
        store, history, "trans_hash", _SOURCE_FIELDS, can_broadcast
    )
    existing_df, metrics = find_transactions(store, transactions, key_count)
    facts = store.find(
        FACTS, existing_df.drop("trans_hash"), metrics["months"], key_count
    )
    made_by_load_expr = (
        "first_file_id <=> opener.file_id AND first_row_no <=> opener.row_no"
    )
    return _with_restored_category(store, FACTS, facts, made_by_load_expr)


def _find_affected_merchants(
    store: Store, history: DataFrame, can_broadcast: bool
) -> DataFrame:
    keyed_df = with_name_key(history, "counterparty")
    names, key_count = _find_affected_keys(
        store, keyed_df, NAME_KEY, ["counterparty"], can_broadcast
    )
    merchants = store.find(MERCHANTS, names, count=key_count)
    return _with_restored_category(
        store, MERCHANTS, merchants, "original.existed <=> false"
    )


def _with_restored_category(
    store: Store, table: Table, df: DataFrame, made_by_load_expr: str
) -> DataFrame:
    return materialize(
        df.join(_get_original_states(store, table), table.key, "left")
        .selectExpr(
            "*", f"{made_by_load_expr} AS made_by_load", "category_id AS stored_id"
        )
        .withColumn("category_id", F.expr(_RESTORED_CATEGORY_EXPR))
    )


def _restore_facts(txn: Transaction, affected_df: DataFrame) -> DataFrame:
    """Delete, replace or relabel the affected facts, and return the resulting fact table."""
    is_orphaned = "made_by_load AND opener.withdrawn"
    value_columns = {name: F.col(f"heir.{name}") for name in _SOURCE_FIELDS}
    lineage_columns = {
        "first_file_id": F.col("heir.file_id"),
        "first_row_no": F.col("heir.row_no"),
    }
    replacements = affected_df.where(f"{is_orphaned} AND heir IS NOT NULL").withColumns(
        value_columns | lineage_columns
    )
    replacements = with_name_key(replacements.drop("peer_id"), "counterparty")
    merchants = txn.store.find(MERCHANTS, replacements.select(NAME_KEY).distinct())
    resolved_df = resolve_merchant(replacements, "counterparty", merchants)
    return _restore_rows(txn, FACTS, affected_df, is_orphaned, resolved_df)


def _restore_merchants(
    txn: Transaction, affected_df: DataFrame, facts: DataFrame
) -> DataFrame:
    """Delete, rename or relabel the affected merchants, and return the resulting merchant table.

    A merchant that is still referenced by a fact is never deleted.
    """
    is_orphaned = "made_by_load AND heir IS NULL"
    # Facts that predate these merchants have lower peer ids, so predicate pushdown skips their files.
    (min_peer_id,) = affected_df.where(is_orphaned).selectExpr("min(peer_id)").first()
    referenced_ids = (
        facts.where(F.col("peer_id") >= min_peer_id)
        .selectExpr("peer_id", "true AS used")
        .distinct()
    )
    flagged_df = materialize(affected_df.join(referenced_ids, "peer_id", "left"))
    is_renamed = "(made_by_load AND heir.counterparty != original_name) IS TRUE"
    renamed_df = flagged_df.where(is_renamed).withColumn(
        "original_name", F.col("heir.counterparty")
    )
    delete_condition = f"({is_orphaned} AND used IS NULL) OR {is_renamed}"
    return _restore_rows(txn, MERCHANTS, flagged_df, delete_condition, renamed_df)


def _restore_rows(
    txn: Transaction,
    table: Table,
    affected_df: DataFrame,
    delete_condition: str,
    replacements: DataFrame,
) -> DataFrame:
    """Delete affected rows matching `delete_condition`, append `replacements`, relabel the rest."""
    retained_df, replacements = affected_df.where(
        f"NOT ({delete_condition})"
    ), materialize(replacements)
    txn.remove(table, affected_df.where(delete_condition))
    txn.append(table, replacements)
    txn.update(table, "category_id", retained_df.where("NOT category_id <=> stored_id"))
    unaffected_df = txn.store.read(table).join(
        affected_df.select(table.key), table.key, "anti"
    )
    result_dfs = (
        df.select(*table.columns) for df in (unaffected_df, retained_df, replacements)
    )
    return reduce(DataFrame.union, result_dfs)


def _drop_orphaned_categories(
    txn: Transaction, records: DataFrame, facts: DataFrame, merchants: DataFrame
) -> None:
    """Delete categories that were created by a load and are no longer referenced.

    Facts and records are scanned only if at least one such category is unused by merchants.
    """
    created_categories = _get_original_states(txn.store, CATEGORIES)
    candidates, metrics = materialize_with_metrics(
        txn.store.read(CATEGORIES)
        .join(created_categories, "category_id", "semi")
        .join(merchants.select("category_id").distinct(), "category_id", "anti"),
        count="count(*)",
    )
    if not metrics["count"]:
        return
    referencing_dfs = (facts, txn.store.read(CATEGORY_TRAIL))
    referenced_ids = reduce(
        DataFrame.union, (df.select("category_id") for df in referencing_dfs)
    ).distinct()
    labels = records.select("main_cat").distinct()
    orphaned_df = candidates.join(labels, "main_cat", "anti").join(
        referenced_ids, "category_id", "anti"
    )
    txn.remove(CATEGORIES, orphaned_df)
