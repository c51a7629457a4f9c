"""Repair and replay quarantined records without rereading the raw statements."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.functions.parsing import complete_time, without_currency
from billflow.operators.classify import Classifier
from billflow.operators.records import IS_VALID, conform_transactions
from billflow.plans.load import DEFAULT_OPTIONS, LoadOptions, merge_records
from billflow.schemas import BILL_FIELDS, QUARANTINE
from billflow.sources.store import Store, open_existing_store
from billflow.workspace import materialize_with_metrics

# Maps a text field's name to the function that repairs its value.
Repairs = Mapping[str, Callable[[Column], Column]]

DEFAULT_REPAIRS: Repairs = {
    "amount_raw": without_currency,
    "trade_time_raw": complete_time,
}

REPAIRABLE_FIELDS = tuple(field for field in BILL_FIELDS if field in QUARANTINE.columns)


def replay_quarantine(
    spark: SparkSession,
    store_location: str,
    classifier: Classifier,
    repairs: Repairs = DEFAULT_REPAIRS,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> tuple[Store, DataFrame]:
    """Repair all quarantined records and load those that become valid in a single commit.

    Valid records are merged like any other load, so they can relabel existing transactions. The
    rest stay quarantined with their new verdict but their original text, so repairs never compound
    and a second replay commits nothing. Directions are not forward-filled, because the surrounding
    statement rows are no longer available.

    Returns the updated store and one row per record with its `old_verdict`, `verdict`,
    `trans_hash` (if valid) and `outcome`: added, duplicate or rejected.
    """
    if unknown_fields := repairs.keys() - set(REPAIRABLE_FIELDS):
        raise ValueError(
            f"cannot repair {sorted(unknown_fields)}, only {', '.join(REPAIRABLE_FIELDS)}"
        )
    store = open_existing_store(spark, store_location)
    quarantined_df = store.read(QUARANTINE).withColumn("original", F.struct("*"))
    repaired_df = quarantined_df.withColumns(
        {field: repair(F.col(field)) for field, repair in repairs.items()}
    )
    validated_df, metrics = materialize_with_metrics(
        conform_transactions(repaired_df),
        changed="count_if(verdict != original.verdict)",
    )

    inserted_keys = validated_df.select("file_id", "row_no").limit(0)
    if metrics["changed"]:
        txn = store.begin()
        options = replace(options, carry_direction=False)
        new_facts = merge_records(
            txn, validated_df.where(IS_VALID), classifier, options
        )
        inserted_keys = new_facts.selectExpr(
            "first_file_id AS file_id", "first_row_no AS row_no"
        )
        columns = (
            name if name == "verdict" else f"original.{name}"
            for name in QUARANTINE.columns
        )
        txn.replace(QUARANTINE, validated_df.where(f"NOT {IS_VALID}").select(*columns))
        store = txn.commit()

    added_df = inserted_keys.withColumn("outcome", F.lit("added"))
    return store, validated_df.join(added_df, ["file_id", "row_no"], "left").selectExpr(
        "file_id",
        "row_no",
        "original.verdict AS old_verdict",
        "verdict",
        f"coalesce(outcome, IF({IS_VALID}, 'duplicate', 'rejected')) AS outcome",
        f"IF({IS_VALID}, trans_hash, NULL) AS trans_hash",
    )
