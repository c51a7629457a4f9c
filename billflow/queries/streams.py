"""Queries that replay stored tables through the streaming jobs, restarting after each batch."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from billflow.operators.corrections import correct_facts
from billflow.operators.records import ARRIVAL_KEY, mask_bill, drop_free_text_fields
from billflow.queries.inputs import QueryInputs
from billflow.schemas import FACTS, FIXES
from billflow.streaming import records, totals
from billflow.streaming.backfill import backfill
from billflow.streaming.fixes import follow_fixes


def stream_mask_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask and validate records as they arrive, and count them by folder and verdict."""
    inputs = QueryInputs(spark, data_dir)
    job = records.mask_and_validate
    raw_records = drop_free_text_fields(inputs.bill)
    store = backfill(
        raw_records, ARRIVAL_KEY, inputs.empty_store(), job, sealed=["trans_no"]
    )
    return records.count_verdicts(store)


def stream_daily_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily spending totals as overlapping statements arrive."""
    inputs = QueryInputs(spark, data_dir)
    job = totals.track_daily_expense
    store = backfill(
        _prepare_masked_bill(inputs), ARRIVAL_KEY, inputs.empty_store(), job
    )
    return store.read(totals.DAILY_TOTALS)


def stream_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly category totals as later exports relabel transactions."""
    inputs = QueryInputs(spark, data_dir)
    job = partial(totals.track_category_totals, classifier=inputs.classifier)
    store = backfill(
        _prepare_masked_bill(inputs), ARRIVAL_KEY, inputs.empty_store(), job
    )
    return store.read(totals.CATEGORY_TOTALS)


def stream_new_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queue of incoming merchants that match no stored merchant and no rule."""
    inputs = QueryInputs(spark, data_dir)
    job = partial(
        records.queue_new_merchants, merchants=inputs.merchants, rules=inputs.rules
    )
    store = backfill(
        _prepare_masked_bill(inputs), ARRIVAL_KEY, inputs.empty_store(), job
    )
    return store.read(records.MERCHANT_QUEUE)


def stream_night_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update nightly spending totals as facts are loaded."""
    inputs = QueryInputs(spark, data_dir)
    job = totals.track_night_spending
    store = backfill(inputs.facts, "trans_id", inputs.empty_store(), job)
    return store.read(totals.NIGHT_TOTALS)


def stream_category_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections that arrive out of order and return the affected facts."""
    inputs = QueryInputs(spark, data_dir)
    store = backfill(inputs.fixes, "hash(fix_id)", inputs.new_store(), follow_fixes)
    corrected_facts = correct_facts(inputs.facts, store.read(FIXES), inputs.categories)
    affected_facts = corrected_facts.where("fix_id IS NOT NULL").select(
        "trans_id", "fix_id", "old_category_id"
    )
    return affected_facts.join(
        store.read(FACTS).select("trans_id", "category_id"), "trans_id"
    )


def _prepare_masked_bill(inputs: QueryInputs) -> DataFrame:
    return drop_free_text_fields(mask_bill(inputs.bill)).drop("order_hash")
