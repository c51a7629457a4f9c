"""Load statement records into the star schema."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from billflow.functions.calendar import month_of
from billflow.functions.masking import pack_hashes, unpack_hashes
from billflow.functions.text import NAME_KEY, with_name_key
from billflow.operators.classify import Classifier, classify_merchants
from billflow.operators.dimensions import (
    assign_merchant_category,
    find_category_changes,
    join_categories,
    resolve_category,
    resolve_merchant,
    aggregate_counterparties,
    upsert_categories,
    upsert_merchants,
)
from billflow.operators.facts import append_new_transactions
from billflow.operators.joins import (
    KeyCounts,
    fits_broadcast,
    materialize_if_small,
    choose_join_strategy,
    lookup_packed,
    prefilter_scan,
)
from billflow.operators.records import (
    INPUT_ORDER,
    IS_REJECTED,
    IS_VALID,
    NOTE_FIELDS,
    carry_direction,
    deduplicate_transactions,
    conform_transactions,
    drop_blank_rows,
    mask_transaction_numbers,
    drop_free_text_fields,
)
from billflow.schemas import (
    CATEGORIES,
    CHANGE_LOG,
    FACT_KEYS,
    FACTS,
    LOADED_RECORDS,
    MERCHANTS,
    QUARANTINE,
    UNDO_LOG,
    Table,
)
from billflow.sources.layout import materialize_bucketed
from billflow.sources.store import Transaction, AttachedSubset, Store
from billflow.sources.tables import read_parquet
from billflow.workspace import (
    materialize,
    materialize_partitions,
    materialize_with_metrics,
    run_concurrently,
    scratch_scope,
    repartition_if_small,
)

FACT_FIELDS = (
    "trade_time",
    "trade_type",
    "amount",
    "direction",
    "payment_method",
    "status",
)

# Columns needed to relabel an existing fact.
_STORED_FIELDS = ("trans_id", "trade_time", "category_id")

_MERCHANT_COUNT_EXPR = f"approx_count_distinct({NAME_KEY})"


@dataclass(frozen=True)
class LoadOptions:
    """Options that override the default load behavior.

    carry_direction: forward-fill the direction of records that are neither income nor expense,
        instead of excluding them from both totals.
    keep_notes: load product descriptions and notes, which may contain unmasked numbers.
    strict: fail without loading anything if a record is rejected, instead of quarantining it.
    keep_history: also store the masked valid records and the categories they overwrite, so that
        statements can be withdrawn and their versions compared.
    name: record the months affected by the load in the store's change log under this name.
    """

    carry_direction: bool = False
    keep_notes: bool = False
    strict: bool = False
    keep_history: bool = False
    name: str | None = None


DEFAULT_OPTIONS = LoadOptions()


class RejectedInputError(ValueError):
    """Raised when a strict load encounters input that would otherwise be quarantined."""


class Batch(NamedTuple):
    """One backlog batch: its validated `records` and the labelled `names` from the valid ones.

    `merchant_count` is the approximate number of distinct merchants in `names`. `excerpts` holds
    the attached keys and facts that match the batch's records.
    """

    records: DataFrame
    names: DataFrame
    merchant_count: int = 0
    excerpts: Sequence[AttachedSubset] = ()


def ingest_bills(
    bill: DataFrame | Batch,
    store: Store,
    classifier: Classifier,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> Store:
    """Mask, validate, classify and load raw records in a single commit.

    A `Batch` is already preprocessed, so it is only loaded. Numbers are masked before anything is
    written, including intermediate tables and shuffle files.
    """
    with scratch_scope():
        if isinstance(bill, Batch):
            txn = store.with_excerpts(bill.excerpts).begin()
            merge_records(txn, bill.records, classifier, options, bill)
        else:
            txn = store.begin()
            records, _ = materialize_partitions(
                _flag_rejected(_validate_bill(bill, options)), "is_rejected"
            )
            merge_records(txn, records, classifier, options)
        return txn.commit()


def split_backlog(
    bill: DataFrame,
    batch_no_expr: str,
    classifier: Classifier,
    options: LoadOptions = DEFAULT_OPTIONS,
    store: Store | None = None,
) -> dict[int, Batch]:
    """Split raw records into batches to load in order of the SQL expression `batch_no_expr`.

    Work that does not depend on the store is shared across batches: records are read, masked and
    validated in one pass, and each distinct name is classified once. Loads never modify a store's
    attached files, so those of the given `store` are also searched only once.
    """
    batched_df = _flag_rejected(_validate_bill(bill, options)).withColumn(
        "batch_no", F.expr(batch_no_expr)
    )
    validated_df, records_by_batch = materialize_partitions(
        batched_df, "batch_no", "is_rejected"
    )
    valid_df = _filter_valid(validated_df)
    counterparties = aggregate_counterparties(valid_df, within=["batch_no"])
    counterparties = materialize(with_name_key(counterparties, "counterparty"))
    labels = classify_merchants(
        counterparties.select("counterparty").distinct(), classifier
    )
    labelled_df, names_by_batch = materialize_partitions(
        counterparties.join(labels, "counterparty"), "batch_no"
    )
    empty_names = labelled_df.drop("batch_no").where("false")
    merchant_counts = dict(
        counterparties.groupBy("batch_no").agg(F.expr(_MERCHANT_COUNT_EXPR)).collect()
    )
    subsets_by_batch = _excerpts(store, valid_df, records_by_batch) if store else {}
    return {
        n: Batch(
            df,
            names_by_batch.get(n, empty_names),
            merchant_counts.get(n, 0),
            subsets_by_batch.get(n, ()),
        )
        for n, df in records_by_batch.items()
    }


def merge_records(
    txn: Transaction,
    records: DataFrame,
    classifier: Classifier,
    options: LoadOptions = DEFAULT_OPTIONS,
    batch: Batch | None = None,
) -> DataFrame:
    """Stage the merge of validated `records` in `txn` and return the new facts.

    Existing transactions keep their values, and new ones take the values of their first record.
    Both take the last label assigned to their records, as does each referenced merchant, so the
    merge is idempotent. If the records come from a `batch`, its labelled names are reused instead
    of calling the classifier.
    """
    store = txn.store
    records = _flag_rejected(records)
    rejected_df = (
        records.where("is_rejected = 1").select(*QUARANTINE.columns).distinct()
    )
    if options.strict and (rejected_count := rejected_df.count()):
        raise RejectedInputError(f"{rejected_count} records cannot be loaded")
    if options.carry_direction:
        records = _forward_fill_directions(records)
        if options.keep_history:
            records = materialize(records.distinct())
    valid_df = _filter_valid(records)

    (names, merchants, key_counts), _ = run_concurrently(
        store.spark,
        lambda: _resolve_names(valid_df, store, classifier, batch),
        lambda: _quarantine_records(txn, rejected_df),
    )
    name_lookup = names.select("counterparty", "peer_id", "main_cat", "source")
    labelled_df = lookup_packed(
        valid_df, name_lookup, "counterparty", counts=key_counts
    )
    load_no = F.lit(store.version + 1)
    if options.keep_history:
        # Continue from the written history so that the name lookup join runs only once.
        history = txn.append_now(
            LOADED_RECORDS, labelled_df.withColumn("load_no", load_no)
        )
        labelled_df = history.select(
            *(name for name in labelled_df.columns if name in history.columns)
        )
    (categories, relabelled_merchants), (existing_df, new_df) = run_concurrently(
        store.spark,
        lambda: _write_dimensions(txn, names, merchants, options.keep_history),
        lambda: _split_transactions(labelled_df, store, fits_broadcast(valid_df)),
    )

    new_facts = with_origin(resolve_category(new_df, categories))
    relabelled_facts = find_category_changes(existing_df, categories)
    added_totals = txn.append_facts(new_facts)
    txn.update(FACTS, "category_id", relabelled_facts)
    if options.name is not None:
        change_log = _build_monthly_change_log(
            store, added_totals, relabelled_facts, categories
        )
        txn.append(CHANGE_LOG, change_log.withColumn("load_name", F.lit(options.name)))
    if options.keep_history:
        undo_entries = [
            _build_undo_entries(FACTS, relabelled_facts, existed=True),
            _build_undo_entries(MERCHANTS, relabelled_merchants, existed=True),
            _build_undo_entries(MERCHANTS, merchants.where("is_new"), existed=False),
            _build_undo_entries(CATEGORIES, categories.where("is_new"), existed=False),
        ]
        txn.append(
            UNDO_LOG,
            reduce(DataFrame.union, undo_entries).withColumn("load_no", load_no),
        )
    return new_facts


def find_transactions(
    store: Store, transactions: DataFrame, count: int = 0, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Look up distinct `transactions` and return those already stored, with their `trans_id`.

    Also returns metrics over the matches: their `months` and any additional `aggregates`. `count`
    is passed to `Store.find`.
    """
    keys = store.find(FACT_KEYS, transactions, count=count)
    keys = keys.withColumn("trade_month", month_of("trade_time"))
    existing_df, metrics = materialize_with_metrics(
        keys, months="collect_set(trade_month)", **aggregates
    )
    return existing_df.select("trans_id", *transactions.columns), metrics


def with_origin(new_facts: DataFrame) -> DataFrame:
    """Rename the source record's lineage columns to match the fact table schema."""
    return new_facts.withColumnsRenamed(
        {"file_id": "first_file_id", "row_no": "first_row_no"}
    )


def _validate_bill(bill: DataFrame, options: LoadOptions) -> DataFrame:
    masked_df = repartition_if_small(
        mask_transaction_numbers(drop_free_text_fields(bill, options.keep_notes))
    )
    return conform_transactions(masked_df, masked=True)


def _flag_rejected(records: DataFrame) -> DataFrame:
    """Add an `is_rejected` flag (1 or 0), unless the records are already partitioned by it."""
    if "is_rejected" in records.columns:
        return records
    return records.withColumn("is_rejected", F.expr(f"IF({IS_REJECTED}, 1, 0)"))


def _filter_valid(flagged_df: DataFrame) -> DataFrame:
    return flagged_df.where(f"is_rejected = 0 AND {IS_VALID}").drop("is_rejected")


def _excerpts(
    store: Store, valid_df: DataFrame, batch_numbers: Collection[int]
) -> dict[int, list[AttachedSubset]]:
    """Return the attached keys and facts that match each batch's valid records."""
    path = store.attached_path(FACT_KEYS)
    if path is None or len(batch_numbers) < 2:
        return {}
    batches_by_hash = (
        pack_hashes(valid_df.select("trans_hash", "batch_no"))
        .groupBy("trans_hash")
        .agg(F.expr("collect_set(batch_no) AS batches"))
    )
    matched_df = pack_hashes(read_parquet(store.spark, path, FACT_KEYS)).join(
        batches_by_hash, "trans_hash"
    )
    keys = unpack_hashes(matched_df).selectExpr(
        *FACT_KEYS.columns, "explode(batches) AS batch_no"
    )
    keys, keys_by_batch = materialize_partitions(keys, "batch_no")

    facts = read_parquet(store.spark, path, FACTS).select(*_STORED_FIELDS)
    ids = keys.select("trans_id", "batch_no").distinct()
    facts, facts_by_batch = materialize_partitions(
        facts.join(ids, "trans_id"), "batch_no"
    )
    return {
        batch_no: [
            AttachedSubset(
                FACT_KEYS, path, keys_by_batch.get(batch_no, keys.where("false"))
            ),
            AttachedSubset(
                FACTS, path, facts_by_batch.get(batch_no, facts.where("false"))
            ),
        ]
        for batch_no in batch_numbers
    }


def _forward_fill_directions(records: DataFrame) -> DataFrame:
    """Drop blank records and forward-fill missing directions.

    Only records without a direction are shuffled in full. The others contribute just their
    position and direction.
    """
    numbered_df = drop_blank_rows(records).where("row_no IS NOT NULL")
    directed_df = numbered_df.where("direction IS NOT NULL")
    neutral_df = numbered_df.where("direction IS NULL")
    directions = directed_df.select("file_id", "row_no", "direction").distinct()
    filled_df = carry_direction(
        neutral_df.distinct().unionByName(directions, allowMissingColumns=True)
    )
    return directed_df.unionByName(
        materialize(filled_df.where("verdict IS NOT NULL").drop("carried"))
    )


def _quarantine_records(txn: Transaction, rejected_df: DataFrame) -> None:
    """Append the rejected records that are not already quarantined."""
    if QUARANTINE.name in txn.store.parts:
        quarantined_df = prefilter_scan(
            txn.store.read(QUARANTINE), rejected_df.select("file_id").distinct()
        )
        rejected_df = rejected_df.join(quarantined_df, ["folder", *INPUT_ORDER], "anti")
    txn.append(QUARANTINE, rejected_df)
    txn.write()


def _resolve_names(
    valid_df: DataFrame, store: Store, classifier: Classifier, batch: Batch | None
) -> tuple[DataFrame, DataFrame, KeyCounts]:
    """Resolve each distinct counterparty name to its `main_cat` and `peer_id`.

    Returns the resolved names, the referenced merchants and the record counts per name.
    """
    if batch:
        names, merchant_count = batch.names, batch.merchant_count
    else:
        counterparties = with_name_key(
            aggregate_counterparties(valid_df), "counterparty"
        )
        names, metrics = materialize_with_metrics(
            counterparties, merchants=_MERCHANT_COUNT_EXPR
        )
        merchant_count = metrics["merchants"]

    def upsert_referenced_merchants() -> DataFrame:
        existing_df = materialize(
            store.find(
                MERCHANTS, names.select(NAME_KEY).distinct(), count=merchant_count
            )
        )
        return upsert_merchants(existing_df, names, store.highest_ids().peer_id)

    def classify_names() -> DataFrame:
        return names if batch else classify_merchants(names, classifier)

    classified_df, merchants = run_concurrently(
        store.spark, classify_names, upsert_referenced_merchants
    )
    resolved_df = resolve_merchant(classified_df, "counterparty", merchants)
    resolved_df, metrics = materialize_with_metrics(
        resolved_df, total="coalesce(sum(records), 0)"
    )
    return resolved_df, merchants, KeyCounts(resolved_df, metrics["total"])


def _write_dimensions(
    txn: Transaction, names: DataFrame, merchants: DataFrame, keep_history: bool
) -> tuple[DataFrame, DataFrame]:
    """Upsert categories and merchants; return all categories and the relabelled merchants."""
    store = txn.store
    categories = upsert_categories(
        store.read(CATEGORIES), names, store.highest_ids().category_id
    )
    categories = materialize_if_small(categories)
    relabelled_df = find_category_changes(
        assign_merchant_category(merchants, names), categories
    )
    if keep_history:
        relabelled_df = materialize(
            relabelled_df.select("peer_id", NAME_KEY, "category_id", "stored_id")
        )
    txn.append(CATEGORIES, categories.where("is_new"))
    txn.append(MERCHANTS, merchants.where("is_new"))
    txn.update(MERCHANTS, "category_id", relabelled_df)
    txn.write()
    return categories, relabelled_df


def _split_transactions(
    labelled_df: DataFrame, store: Store, is_small: bool
) -> list[DataFrame]:
    """Return the existing facts that receive a label, and the new transactions with their ids.

    The key table identifies existing transactions along with their ids and months, so only those
    are looked up in the fact table. Large inputs are bucketed to reuse the deduplication's
    partitioning, both to join the attached keys and to filter out existing transactions.
    """
    note_fields = [field for field in NOTE_FIELDS if field in labelled_df.columns]
    deduped_df = deduplicate_transactions(
        labelled_df, ["peer_id", *FACT_FIELDS, *note_fields]
    )
    observation = Observation()
    deduped_df = deduped_df.observe(observation, F.expr("count(*) AS rows"))
    transactions = (
        materialize(deduped_df)
        if is_small
        else materialize_bucketed(deduped_df, "trans_hash")
    )
    label_fields = ("main_cat", "label_file_id")
    lookup_keys = transactions.select("trans_hash", *label_fields)
    existing_df, metrics = find_transactions(
        store, lookup_keys, observation.get["rows"], labelled="count(main_cat)"
    )

    def find_existing_facts() -> DataFrame:
        labels = existing_df.where("main_cat IS NOT NULL").select(
            "trans_id", *label_fields
        )
        facts = store.find(FACTS, labels, metrics["months"], metrics["labelled"])
        return materialize(facts.select(*_STORED_FIELDS, *label_fields))

    def find_new_transactions() -> DataFrame:
        hinted_df = existing_df.hint(choose_join_strategy(existing_df))
        return append_new_transactions(
            transactions, hinted_df, store.highest_ids().trans_id
        )

    return run_concurrently(store.spark, find_existing_facts, find_new_transactions)


def _build_monthly_change_log(
    store: Store,
    added_totals: DataFrame,
    relabelled_facts: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Summarize a load's added and relabelled facts by month, with the resulting totals."""
    before_df = relabelled_facts.selectExpr(
        "trade_time", "main_cat", "stored_id AS category_id"
    )
    compared_df = join_categories(before_df, categories, "old_main_cat", "left")
    changed_df = compared_df.where("NOT main_cat <=> old_main_cat")
    events = added_totals.unionByName(
        changed_df.select(month_of("trade_time").alias("trade_month")),
        allowMissingColumns=True,
    )
    return (
        events.groupBy("trade_month")
        .agg(
            F.expr("coalesce(sum(facts), 0) AS new_facts"),
            F.expr("coalesce(sum(expense), 0) AS new_expense"),
            F.expr("count_if(facts IS NULL) AS relabelled"),
        )
        .join(store.monthly_totals(), "trade_month", "left")
        .withColumn("facts_after", F.expr("coalesce(facts, 0) + new_facts"))
        .withColumn("expense_after", F.expr("coalesce(expense, 0) + new_expense"))
    )


def _build_undo_entries(table: Table, df: DataFrame, existed: bool) -> DataFrame:
    return df.select(
        F.lit(table.name).alias("table_name"),
        F.col(table.key).alias("row_id"),
        F.lit(existed).alias("existed"),
        F.expr("stored_id" if existed else "bigint(NULL)").alias("category_id"),
    )
