"""End-to-end loads, plus their individual steps for running or inspecting in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.functions.masking import pack_hashes, unpack_hashes
from billflow.operators import dimensions, facts
from billflow.operators.classify import classify_merchants
from billflow.operators.joins import KeySketch, lookup_join
from billflow.operators.ordering import get_max_id
from billflow.operators.records import (
    ARRIVAL_KEY,
    INPUT_ORDER,
    deduplicate_records,
    first_per_transaction,
    last_label,
)
from billflow.operators.versions import diff_facts
from billflow.plans import dictionary, exports, load, quarantine, withdrawal
from billflow.queries.inputs import QueryInputs
from billflow.schemas import (
    BILL_ROWS,
    CATEGORIES,
    CHANGE_LOG,
    FACTS,
    LOAD_LOG,
    LOADED_RECORDS,
    MERCHANTS,
    QUARANTINE,
    Table,
)
from billflow.sources.export_files import BatchLimits, open_inbox
from billflow.sources.store import Store
from billflow.sources.tables import table_path
from billflow.workspace import materialize, new_folder, run_concurrently, scratch_scope

_KEEP_HISTORY_OPTIONS = load.LoadOptions(keep_history=True)


def ingest_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the backlog of records into the star schema and return all facts after the load."""
    inputs = QueryInputs(spark, data_dir)
    store = load.ingest_bills(inputs.bill, inputs.new_store(), inputs.classifier)
    return facts.denormalize_facts(*store.star())


def ingest_carrying_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `ingest_bills`, forward-filling the direction of neutral records."""
    inputs = QueryInputs(spark, data_dir)
    options = load.LoadOptions(carry_direction=True)
    store = load.ingest_bills(
        inputs.bill, inputs.new_store(), inputs.classifier, options
    )
    return facts.denormalize_facts(*store.star())


def successive_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the backlog in batches by arrival quarter, compact, and return the change log."""
    inputs = QueryInputs(spark, data_dir)
    store, classifier = run_concurrently(
        spark, inputs.new_store, inputs.indexed_classifier
    )
    quarter_expr = "4 * year(arrived_at) + quarter(arrived_at) - 1"
    with scratch_scope():
        batches = load.split_backlog(inputs.bill, quarter_expr, classifier, store=store)
        for quarter_index, batch in batches.items():
            options = load.LoadOptions(
                name=f"{quarter_index // 4:04d}-Q{quarter_index % 4 + 1}"
            )
            store = load.ingest_bills(batch, store, classifier, options)
    return (
        store.compact().read(CHANGE_LOG).withColumnRenamed("load_name", "load_quarter")
    )


def refresh_rules_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a new dictionary, load the backlog with it, and return each label and its source."""
    inputs = QueryInputs(spark, data_dir)
    locations = (
        table_path(data_dir, BILL_ROWS),
        inputs.new_store().location,
        new_folder(spark, "dictionary"),
    )
    store = dictionary.refresh_and_load(
        spark,
        *locations,
        inputs.proposals,
        inputs.pins,
        inputs.classifier,
        _KEEP_HISTORY_OPTIONS,
    )
    source_expr = f"coalesce(max_by(source, IF(main_cat IS NULL, NULL, {ARRIVAL_KEY})), 'none') AS source"
    label_sources = (
        pack_hashes(store.read(LOADED_RECORDS))
        .groupBy("trans_hash")
        .agg(F.expr(source_expr))
    )
    before = dimensions.join_categories(
        inputs.facts, inputs.categories, "old_main_cat", "left"
    )
    after = dimensions.join_categories(
        store.read(FACTS), store.read(CATEGORIES), how="left"
    )
    before = pack_hashes(before)
    after = pack_hashes(after)
    return unpack_hashes(
        label_sources.join(after.select("trans_hash", "main_cat"), "trans_hash")
        .join(
            before.select("trans_hash", "trans_id", "old_main_cat"),
            "trans_hash",
            "left",
        )
        .selectExpr(
            "trans_hash",
            "isnull(trans_id) is_new",
            "old_main_cat",
            "main_cat",
            "source",
        )
    )


def withdraw_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the backlog, roll back statements with an invalid amount, and return changed facts."""
    inputs = QueryInputs(spark, data_dir)
    loaded_store = load.ingest_bills(
        inputs.bill, inputs.new_store(), inputs.classifier, _KEEP_HISTORY_OPTIONS
    )
    bad_amount_records = loaded_store.read(QUARANTINE).where("verdict = 'bad_amount'")
    restored_store = withdrawal.withdraw_statements(
        spark, loaded_store.location, bad_amount_records
    )
    before = loaded_store.star()
    after = restored_store.star()
    sketch = KeySketch(before.facts)
    return diff_facts(
        *(facts.denormalize_facts(*star, sketch) for star in (before, after))
    )


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the backlog, repair and replay its quarantined records, and return their outcomes."""
    inputs = QueryInputs(spark, data_dir)
    loaded_store = load.ingest_bills(inputs.bill, inputs.new_store(), inputs.classifier)
    store, replayed = quarantine.replay_quarantine(
        spark, loaded_store.location, inputs.classifier
    )
    replayed = materialize(replayed)
    matches, match_stats = load.find_transactions(
        store, replayed.select("trans_hash").distinct()
    )
    matched_facts = materialize(
        store.find(FACTS, matches.select("trans_id"), match_stats["months"])
    )
    denormalized = facts.denormalize_facts(
        matched_facts, store.read(MERCHANTS), store.read(CATEGORIES)
    )
    fact_cols = ("trade_time", "amount", "merchant_name", "main_cat")
    fact_lookup = materialize(denormalized.select("trans_hash", *fact_cols))
    return lookup_join(replayed, fact_lookup, "trans_hash").select(
        *replayed.columns, *fact_cols
    )


def ingest_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each CSV statement atomically and return all facts after the load."""
    inputs = QueryInputs(spark, data_dir)
    location = inputs.new_store().location
    store = exports.load_exports(spark, inputs.inbox, location, inputs.classifier)
    return facts.denormalize_facts(*store.star())


def rebuild_from_masked_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the CSV statements, build a store from only those copies, and return its merchants."""
    inputs = QueryInputs(spark, data_dir)
    masked_dir = new_folder(spark, "masked")
    exports.mask_exports(spark, inputs.inbox, masked_dir)
    store = exports.rebuild_store(
        spark, masked_dir, new_folder(spark, "store"), inputs.classifier
    )
    return facts.build_merchant_directory(*store.star())


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted load of the CSV statements, resume it, and return the load log.

    The first half of the files is committed. The second half is written but never committed,
    reproducing the state after a crash.
    """
    inputs = QueryInputs(spark, data_dir)
    store = inputs.new_store()
    inbox = open_inbox(spark, inputs.inbox)
    pending_files = exports.find_unprocessed_files(inbox.listing, store)
    batch_limits = BatchLimits(files=max((pending_files.count() + 1) // 2, 1))
    for batch_index, batch in enumerate(inbox.waves(pending_files, batch_limits)):
        with scratch_scope():
            txn = store.begin()
            exports.stage_files(txn, batch, inputs.classifier)
            txn.write()
            if batch_index == 0:
                store = txn.commit()
    resumed_store = exports.load_exports(
        spark, inputs.inbox, store.location, inputs.classifier
    )
    return resumed_store.read(LOAD_LOG).drop(
        "folder", "file_name", "arrived_at", "problem"
    )


def workbook_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each folder's latest workbook, then publish and return the spending report."""
    inputs = QueryInputs(spark, data_dir)
    store_dir = inputs.new_store().location
    report_dir = new_folder(spark, "report")
    return exports.workbook_to_report(
        spark, inputs.inbox, store_dir, report_dir, inputs.classifier
    )


def upsert_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing counterparties into the merchant dimension and return all merchants."""
    inputs = QueryInputs(spark, data_dir)
    merchants = dimensions.upsert_merchants(
        inputs.merchants, dimensions.aggregate_counterparties(inputs.valid)
    )
    txn = inputs.new_store().begin()
    txn.append(MERCHANTS, merchants.where("is_new"))
    txn.commit()
    return merchants


def upsert_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing labels into the category dimension and return it with record counts."""
    inputs = QueryInputs(spark, data_dir)
    classified_names = _classify_names(
        deduplicate_records(inputs.valid, "arrived_at", "counterparty"), inputs
    )
    categories = dimensions.upsert_categories(inputs.categories, classified_names)
    txn = inputs.new_store().begin()
    txn.append(CATEGORIES, categories.where("is_new"))
    txn.commit()

    label_counts = classified_names.groupBy("main_cat").agg(
        F.expr("sum(records) AS records")
    )
    category_counts = dimensions.resolve_category(label_counts, categories).drop(
        "main_cat"
    )
    return (
        categories.drop("created_at")
        .join(category_counts, "category_id", "left")
        .fillna(0, ["records"])
    )


def append_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new transactions without a category and return them with their assigned IDs."""
    inputs = QueryInputs(spark, data_dir)
    record_cols = ("counterparty", *load.FACT_FIELDS)
    valid_records = materialize(
        inputs.valid.select(*INPUT_ORDER, "trans_hash", *record_cols)
    )
    first_records = first_per_transaction(valid_records, *record_cols)
    max_trans_id = get_max_id(inputs.facts, "trans_id")
    merchants, new_transactions = run_concurrently(
        spark,
        lambda: dimensions.upsert_merchants(
            inputs.merchants, dimensions.aggregate_counterparties(valid_records)
        ),
        lambda: facts.append_new_transactions(
            first_records, inputs.facts, max_trans_id
        ),
    )
    new_facts = dimensions.resolve_merchant(new_transactions, "counterparty", merchants)
    txn = inputs.new_store().begin()
    txn.append(MERCHANTS, merchants.where("is_new"))
    txn.append(FACTS, load.with_origin(new_facts))
    txn.commit()
    value_cols = ("trade_time", "amount", "direction", "peer_id")
    return new_facts.select("trans_hash", "trans_id", "file_id", "row_no", *value_cols)


def assign_merchant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each stored merchant with the latest label from the records matching its name."""
    inputs = QueryInputs(spark, data_dir)
    classified_names = _classify_names(inputs.valid, inputs)
    labelled_merchants = dimensions.assign_merchant_category(
        inputs.merchants, classified_names
    )
    return _relabel(
        inputs.new_store(), MERCHANTS, labelled_merchants, classified_names, "peer_id"
    )


def assign_transaction_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each stored fact that has matching input records with their latest label."""
    inputs = QueryInputs(spark, data_dir)
    valid_records = materialize(
        inputs.valid.select(*INPUT_ORDER, "trans_hash", "counterparty")
    )
    classified_names = _classify_names(valid_records, inputs)
    labelled_records = lookup_join(
        valid_records,
        classified_names.select("counterparty", "main_cat"),
        "counterparty",
    )
    output_cols = ("trans_id", "amount", "peer_id")
    labelled_facts = facts.assign_transaction_category(
        inputs.facts, labelled_records.groupBy("trans_hash").agg(last_label())
    ).select(*output_cols, "trade_time", "category_id", "main_cat")
    return _relabel(
        inputs.new_store(),
        FACTS,
        materialize(labelled_facts),
        classified_names,
        *output_cols,
    )


def _classify_names(valid_records: DataFrame, inputs: QueryInputs) -> DataFrame:
    return materialize(
        classify_merchants(
            dimensions.aggregate_counterparties(valid_records), inputs.classifier
        )
    )


def _relabel(
    store: Store,
    table: Table,
    labelled_rows: DataFrame,
    classified_names: DataFrame,
    *output_cols: str,
) -> DataFrame:
    """Update `table` from the `main_cat` of `labelled_rows` and return the old and new labels."""
    existing_categories = store.read(CATEGORIES)
    categories = dimensions.upsert_categories(
        existing_categories, classified_names, store.highest_ids().category_id
    )
    txn = store.begin()
    txn.append(CATEGORIES, categories.where("is_new"))
    txn.update(
        table,
        "category_id",
        dimensions.find_category_changes(labelled_rows, categories),
    )
    txn.commit()
    return dimensions.join_categories(
        labelled_rows, existing_categories, "old_main_cat", "left"
    ).selectExpr(
        *output_cols,
        "old_main_cat",
        "coalesce(main_cat, old_main_cat) AS main_cat",
        "main_cat IS NOT NULL AS assigned",
    )
