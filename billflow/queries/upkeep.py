"""Maintenance queries that initialise, correct and validate the store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.operators import corrections, integrity, reports, statement_audits
from billflow.operators.classify import label_records
from billflow.operators.facts import aggregate_merchant_activity
from billflow.operators.records import INPUT_ORDER
from billflow.plans import category_trail, load, maintenance
from billflow.queries.inputs import QueryInputs
from billflow.schemas import CATEGORIES, FACTS, MERCHANTS, REFUSED_ENTRIES, Table
from billflow.sources.store import StarSchema, Store, write_star_schema
from billflow.workspace import new_folder


def publish_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema to a new store and return monthly control totals read back from it."""
    return integrity.monthly_control_totals(
        *_copy_star_schema(QueryInputs(spark, data_dir)).star()
    )


def load_curated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store, bulk-load the manually entered facts, and return each entry's outcome."""
    inputs = QueryInputs(spark, data_dir)
    store = maintenance.load_curated(inputs.curated, _copy_star_schema(inputs))
    rejected = store.read(REFUSED_ENTRIES).select("entry_id", "outcome")
    loaded = (
        inputs.curated.select("entry_id", "trans_hash")
        .join(rejected, "entry_id", "anti")
        .join(store.read(FACTS), "trans_hash")
        .selectExpr(
            "entry_id",
            "'loaded' outcome",
            "trans_id",
            "trans_hash",
            "amount",
            "raw_note",
        )
    )
    return loaded.unionByName(rejected, allowMissingColumns=True)


def correct_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply merchant corrections and return every merchant's old and new category."""
    return _apply_corrections(
        spark, data_dir, MERCHANTS, "merchant", corrections.correct_merchants
    )


def correct_merchant_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply per-merchant fact corrections and return every fact's old and new category."""
    return _apply_corrections(
        spark, data_dir, FACTS, "merchant_facts", corrections.correct_merchant_facts
    )


def correct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply single-transaction corrections and return every fact's old and new category."""
    return _apply_corrections(
        spark, data_dir, FACTS, "transaction", corrections.correct_transactions
    )


def correct_and_summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all corrections, then sum and count the expenses by category."""
    inputs = QueryInputs(spark, data_dir)
    store = maintenance.apply_fixes(inputs.fixes, inputs.new_store())
    return reports.category_summary(store.read(FACTS), store.read(CATEGORIES))


def corrections_undone_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the manual corrections that loading the pending records would overwrite."""
    inputs = QueryInputs(spark, data_dir)
    stored_facts = inputs.facts.select(
        "trans_id", "trans_hash", "peer_id", "category_id"
    )
    pending_records = inputs.valid.select(*INPUT_ORDER, "trans_hash", "counterparty")
    return statement_audits.find_overwritten_corrections(
        corrections.correct_facts(stored_facts, inputs.fixes, inputs.categories),
        label_records(pending_records, inputs.classifier),
        inputs.categories,
    )


def category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections, run a load, restore the corrections, and return each fact's label history.

    These steps are versions 1 to 3, relative to the commit that holds the initial tables.
    """
    inputs = QueryInputs(spark, data_dir)
    initial_store = inputs.new_store(trail=True)
    corrected_store = maintenance.apply_fixes(inputs.fixes, initial_store)
    load.ingest_bills(inputs.bill, corrected_store, inputs.classifier)
    category_trail.restore_corrections(
        spark, initial_store.location, inputs.fixes, corrected_store.version
    )
    history = category_trail.category_history(spark, initial_store.location)
    version_cols = ("valid_from", "valid_to")
    return history.withColumns(
        {col_name: F.col(col_name) - initial_store.version for col_name in version_cols}
    )


def check_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored and pending rows that violate a constraint or make a lookup ambiguous."""
    inputs = QueryInputs(spark, data_dir)
    return integrity.check_integrity(
        inputs.facts, inputs.merchants, inputs.categories, inputs.curated
    )


def merge_duplicate_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate merchants by name and return each one's fact count before and after."""
    inputs = QueryInputs(spark, data_dir)
    store, merge_summary = maintenance.merge_duplicate_merchants(inputs.new_store())
    for count_col, facts in {
        "facts_before": inputs.facts,
        "facts_after": store.read(FACTS),
    }.items():
        counts = aggregate_merchant_activity(facts).selectExpr(
            "peer_id", f"facts AS {count_col}"
        )
        merge_summary = merge_summary.join(counts, "peer_id", "left").fillna(
            0, [count_col]
        )
    return merge_summary


def reclassify_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the current rules to all stored facts and return those whose label changed."""
    inputs = QueryInputs(spark, data_dir)
    _, changed_facts = maintenance.reclassify_history(inputs.new_store(), inputs.rules)
    return changed_facts.selectExpr(
        "trans_id", "old_main_cat", "main_cat AS new_main_cat", "rule_rank"
    )


def _copy_star_schema(inputs: QueryInputs) -> Store:
    facts = inputs.facts.drop("first_file_id", "first_row_no")
    star = StarSchema(facts, inputs.merchants, inputs.categories)
    return write_star_schema(star, new_folder(inputs.spark, "store"))


def _apply_corrections(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    fix_kind: str,
    correction_fn: Callable[..., DataFrame],
) -> DataFrame:
    inputs = QueryInputs(spark, data_dir)
    fixes = inputs.fixes.where(F.col("fix_kind") == fix_kind)
    txn = inputs.new_store().begin()
    corrected = correction_fn(txn.store.read(table), fixes, inputs.categories)
    maintenance.stage_corrected(txn, table, corrected)
    maintenance.stage_rejected_fixes(txn, fixes)
    txn.commit()
    return corrected.select(table.key, "old_category_id", "category_id", "fix_id")
