"""Batch jobs for exported statement files: masking, loading and one-shot reporting."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.functions.money import total
from billflow.operators.classify import Classifier
from billflow.operators.joins import lookup_join
from billflow.operators.records import conform_transactions, drop_free_text_fields
from billflow.plans.load import (
    DEFAULT_OPTIONS,
    LoadOptions,
    RejectedInputError,
    merge_records,
)
from billflow.plans.report import publish_report
from billflow.schemas import BILL_FIELDS, LOAD_LOG, Table
from billflow.sources.csv_output import open_copies, write_csv_blocks, write_csv_files
from billflow.sources.csv_statements import (
    IS_DATA_ROW,
    explode_blocks,
    read_csv_blocks,
    mask_blocks,
    mask_records,
    with_bill_fields,
)
from billflow.sources.export_files import (
    FAILURES,
    FILE_COLUMNS,
    FileListing,
    BatchLimits,
    is_archived,
    latest_export,
    open_inbox,
    read_exports,
    filter_by_extension,
)
from billflow.sources.store import Transaction, Store, create_store
from billflow.sources.workbooks import workbook_records
from billflow.workspace import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
    scratch_scope,
    repartition_if_small,
)

log = logging.getLogger(__name__)

EMPTY_FOLDERS = Table("folders_without_workbook", {"folder": "STRING"})

# Reject the whole file if a record is truncated before `trans_no` or has an invalid amount.
_REJECTION_REASON_EXPR = f"""
    CASE
        WHEN NOT {IS_DATA_ROW} OR row_no IS NULL OR verdict = 'blank' THEN NULL
        WHEN field_count <= {BILL_FIELDS.index("trans_no")} THEN 'short_record'
        WHEN verdict = 'bad_amount' THEN 'bad_amount'
    END
"""


def convert_workbooks(spark: SparkSession, inbox: str, output_dir: str) -> DataFrame:
    """Write the active sheet of each workbook in `inbox` as CSV, laid out as in `mask_exports`."""
    with scratch_scope():
        return write_csv_files(
            workbook_records(read_exports(spark, inbox, ".xlsx")), output_dir
        )


def mask_exports(spark: SparkSession, inbox: str, output_dir: str) -> DataFrame:
    """Write a masked copy of each readable CSV statement in `inbox` to a new `output_dir`.

    Returns the index written alongside the copies, which maps each file to its copy or its error.
    """
    with scratch_scope():
        return write_csv_blocks(
            _read_masked_blocks(read_exports(spark, inbox, ".csv")), output_dir
        )


def load_exports(
    spark: SparkSession,
    inbox: str,
    store_location: str,
    classifier: Classifier,
    options: LoadOptions = DEFAULT_OPTIONS,
    wave_size: BatchLimits = BatchLimits(),
) -> Store:
    """Incrementally load the CSV statements in `inbox` that are not yet in the store's load log.

    Files are committed in batches, in arrival order, together with their load log entries.
    Rerunning after a crash skips the committed batches and produces the same final result.
    """
    store = Store(spark, store_location)
    with scratch_scope():
        return load_files(
            open_inbox(spark, inbox), store, classifier, options, wave_size
        )


def clear_failed_files(store: Store) -> Store:
    """Delete `failed` entries from the load log so that later loads retry those files."""
    with scratch_scope():
        txn = store.begin()
        txn.remove(LOAD_LOG, store.read(LOAD_LOG).where("outcome = 'failed'"))
        return txn.commit()


def rebuild_store(
    spark: SparkSession,
    copies_dir: str,
    store_location: str,
    classifier: Classifier,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> Store:
    """Build a new store using only the masked copies that `mask_exports` wrote to `copies_dir`."""
    inbox = open_copies(spark, copies_dir)
    return load_files(
        inbox, create_store(spark, store_location), classifier, options, masked=True
    )


def workbook_to_report(
    spark: SparkSession,
    inbox: str,
    store_location: str,
    report_location: str,
    classifier: Classifier,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Convert, mask and load each folder's latest workbook, then publish the spending report.

    A workbook that cannot be loaded is logged, with no fallback to an older one. Folders without
    a workbook are recorded in the store. The report is published regardless of load outcomes.
    """
    store = Store(spark, store_location)
    files = open_inbox(spark, inbox)
    with scratch_scope():
        latest_per_folder = materialize(latest_export(files.listing))
        latest_files = files.listing.join(latest_per_folder, "file_id", "semi")
        for batch in files.waves(find_unprocessed_files(latest_files, store, ".xlsx")):
            store = _load_workbooks(batch, store, classifier, options)
        txn = store.begin()
        txn.replace(EMPTY_FOLDERS, latest_per_folder.where("file_id IS NULL"))
        txn.commit()
    return publish_report(spark, store_location, report_location)


def _load_workbooks(
    files: DataFrame, store: Store, classifier: Classifier, options: LoadOptions
) -> Store:
    with scratch_scope():
        records = materialize(workbook_records(files))
        txn = store.begin()
        masked_df = mask_records(records)
        run_concurrently(
            store.spark,
            lambda: write_csv_files(records, txn.new_folder("converted")),
            lambda: _stage_with_copies(
                txn, masked_df, partial(write_csv_files, masked_df), classifier, options
            ),
        )
        return txn.commit()


def find_unprocessed_files(
    listing: DataFrame, store: Store, extension: str = ".csv"
) -> DataFrame:
    """Return the files in `listing` that have `extension` and are not in the load log."""
    return filter_by_extension(listing, extension).join(
        store.read(LOAD_LOG), "file_id", "anti"
    )


def load_files(
    inbox: FileListing,
    store: Store,
    classifier: Classifier,
    options: LoadOptions = DEFAULT_OPTIONS,
    wave_size: BatchLimits = BatchLimits(),
    masked: bool = False,
) -> Store:
    """Load an open inbox as `load_exports` does. Set `masked` if its files are already masked."""
    with scratch_scope():
        for batch in inbox.waves(
            find_unprocessed_files(inbox.listing, store), wave_size
        ):
            with scratch_scope():
                txn = store.begin()
                stage_files(txn, batch, classifier, options, masked)
                store = txn.commit()
    return store


def stage_files(
    txn: Transaction,
    files: DataFrame,
    classifier: Classifier,
    options: LoadOptions = DEFAULT_OPTIONS,
    masked: bool = False,
) -> None:
    """Mask CSV files, write their copies, and stage their records and load log entries in `txn`.

    A failed, unreadable or refused file only gets a load log entry. Invalid records in the
    remaining files are quarantined.
    """
    try:
        blocks = materialize(_read_masked_blocks(files, masked))
    except (Py4JJavaError, PySparkException):
        # If a large file was deleted or modified mid-read, the retry records that in the load log.
        log.warning(
            "reading the statements failed, and is tried once more", exc_info=True
        )
        blocks = materialize(_read_masked_blocks(files, masked))
    _stage_with_copies(
        txn,
        explode_blocks(blocks),
        partial(write_csv_blocks, blocks),
        classifier,
        options,
    )


def _read_masked_blocks(files: DataFrame, masked: bool = False) -> DataFrame:
    """Read CSV files as masked blocks.

    Standalone files are already read in parallel. A small archive is repartitioned after masking.
    """
    blocks = read_csv_blocks(files) if masked else mask_blocks(read_csv_blocks(files))
    return repartition_if_small(blocks) if is_archived(files) else blocks


def _stage_with_copies(
    txn: Transaction,
    records: DataFrame,
    write_copies: Callable[[str], DataFrame],
    classifier: Classifier,
    options: LoadOptions,
) -> None:
    """Write the masked copies and stage the records concurrently. Both finish before the commit."""
    run_concurrently(
        txn.store.spark,
        lambda: write_copies(txn.new_folder("masked")),
        lambda: _stage_records(txn, records, classifier, options),
    )


def _stage_records(
    txn: Transaction, records: DataFrame, classifier: Classifier, options: LoadOptions
) -> None:
    bill_df = drop_free_text_fields(with_bill_fields(records), options.keep_notes).drop(
        "record"
    )
    conformed_df = materialize(conform_transactions(bill_df, masked=True))
    outcomes = _validate_files(conformed_df, options)
    accepted_file_ids = outcomes.where("outcome = 'committed'").select("file_id")
    accepted_df = lookup_join(
        conformed_df.where(IS_DATA_ROW), accepted_file_ids, "file_id", "semi"
    )
    new_fact_totals = (
        merge_records(txn, accepted_df, classifier, options)
        .groupBy(F.expr("first_file_id AS file_id"))
        .agg(F.expr("count(*) AS new_facts"), total().alias("new_amount"))
    )
    txn.append(LOAD_LOG, outcomes.join(new_fact_totals, "file_id", "left").fillna(0))


def _validate_files(conformed_df: DataFrame, options: LoadOptions) -> DataFrame:
    """Return each file's `outcome`, failure reason (`problem`) and record count (`processed`)."""
    outcome_expr = f"""
        CASE
            WHEN max(problem) IN {FAILURES} THEN 'failed'
            WHEN max(problem) IS NOT NULL THEN 'unreadable'
            WHEN max(refusal) IS NOT NULL THEN 'refused'
            ELSE 'committed'
        END AS outcome
    """
    outcomes, metrics = materialize_with_metrics(
        conformed_df.withColumn("refusal", F.expr(_REJECTION_REASON_EXPR))
        .groupBy(*FILE_COLUMNS)
        .agg(
            F.expr(outcome_expr),
            F.expr("coalesce(max(problem), max(refusal)) AS problem"),
            F.expr(f"count_if({IS_DATA_ROW}) AS processed"),
        ),
        left_out="count_if(outcome != 'committed')",
    )
    if rejected_count := metrics["left_out"]:
        if options.strict:
            raise RejectedInputError(f"{rejected_count} files cannot be loaded")
        log.warning(
            "%d files cannot be loaded; the load log lists them", rejected_count
        )
    return outcomes
