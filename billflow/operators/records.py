"""Masking, validating and deduplicating statement records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billflow.functions.masking import mask_identifier, transaction_key
from billflow.functions.parsing import encode_direction, parse_amount, parse_time
from billflow.operators.ordering import forward_fill
from billflow.schemas import COLUMN_WIDTHS

# Sort order that determines a transaction's first record and latest label.
INPUT_ORDER = ("arrived_at", "file_id", "row_no")
ARRIVAL_KEY = f"struct({', '.join(INPUT_ORDER)})"

IS_BLANK = "trade_time_raw IS NULL OR trade_time_raw = ''"
IS_VALID = "verdict = 'valid'"
IS_REJECTED = "verdict NOT IN ('valid', 'blank')"

NOTE_FIELDS = ("product_desc", "raw_note")
_STORED_TEXT_FIELDS = ("trade_type", "counterparty", "payment_method", "status")


def too_long(columns: Sequence[str]) -> str:
    """Return a SQL predicate that is true if any column exceeds its maximum length in the store."""
    return " OR ".join(
        f"length({column}) > {COLUMN_WIDTHS[column]}" for column in columns
    )


def deduplicate_records(records: DataFrame, *columns: str) -> DataFrame:
    """Select the record key and `columns`, deduplicated. Rows sharing a key must be identical."""
    return records.select("file_id", "row_no", *columns).distinct()


def drop_blank_rows(bill: DataFrame) -> DataFrame:
    return bill.where(f"NOT ({IS_BLANK})")


def mask_bill(bill: DataFrame) -> DataFrame:
    """Replace `trans_no` with `trans_hash` and `merchant_order_no` with `order_hash`."""
    column_mapping = {"trans_no": "trans_hash", "merchant_order_no": "order_hash"}
    masked = bill.withColumns(
        {column: F.expr(mask_identifier(column)) for column in column_mapping}
    )
    return masked.withColumnsRenamed(column_mapping)


def mask_transaction_numbers(bill: DataFrame) -> DataFrame:
    """Mask `trans_no` in place, before a shuffle can write plaintext values to local disk."""
    return bill.withColumn("trans_no", F.expr(mask_identifier("trans_no")))


def drop_free_text_fields(bill: DataFrame, keep_notes: bool = False) -> DataFrame:
    """Drop the free-text fields, which are not loaded and may contain plaintext identifiers."""
    return bill.drop("merchant_order_no", *(() if keep_notes else NOTE_FIELDS))


def conform_transactions(bill: DataFrame, masked: bool = False) -> DataFrame:
    """Parse each record and validate it against the store's schema.

    Adds `trade_time`, `amount` and `direction`, replaces `trans_no` with `trans_hash`, and fills
    null text with empty strings. `verdict` is the first match among blank, bad_amount, bad_time,
    no_number, too_long and valid. Set `masked` if `trans_no` is already masked. Records that
    have `trans_hash` instead, such as the output of `mask_bill`, are never masked again.
    """
    if "trans_no" not in bill.columns:
        bill = bill.withColumnRenamed("trans_hash", "trans_no")
        masked = True
    hash_expr = (
        transaction_key("nullif(trans_no, '')")
        if masked
        else mask_identifier("trans_no")
    )
    parsed = bill.withColumns(
        {
            **{
                column: F.expr(f"coalesce({column}, '')")
                for column in _STORED_TEXT_FIELDS
            },
            "trade_time": parse_time(F.col("trade_time_raw")),
            "amount": parse_amount(F.col("amount_raw")),
            "direction": encode_direction(F.col("direction_raw")),
            "trans_hash": F.expr(hash_expr),
        }
    )
    verdict_expr = f"""
        CASE
            WHEN {IS_BLANK} THEN 'blank'
            WHEN amount IS NULL THEN 'bad_amount'
            WHEN trade_time IS NULL THEN 'bad_time'
            WHEN coalesce(trans_no, '') = '' THEN 'no_number'
            WHEN {too_long(_STORED_TEXT_FIELDS)} THEN 'too_long'
            ELSE 'valid'
        END
    """
    return parsed.withColumn("verdict", F.expr(verdict_expr)).drop("trans_no")


def filter_valid(conformed: DataFrame) -> DataFrame:
    """Filter the output of `conform_transactions` to valid rows.

    The `explode` blocks predicate pushdown. A plain filter would be pushed below the parsing
    projection, causing every field to be parsed twice.
    """
    return conformed.withColumn("verdict", F.expr("explode(array(verdict))")).where(
        IS_VALID
    )


def extract_valid_records(bill: DataFrame, masked: bool = False) -> DataFrame:
    """Return the valid records of a raw bill, masked and parsed for loading."""
    return filter_valid(conform_transactions(drop_free_text_fields(bill), masked))


def carry_direction(records: DataFrame) -> DataFrame:
    """Forward-fill null `direction` values in row order within each file.

    `carried` flags the rows that were filled. Blank records must be dropped first.
    """
    flagged = records.withColumn("carried", F.expr("direction IS NULL"))
    filled = forward_fill(flagged, "direction", "row_no", ["file_id"])
    return filled.withColumn("carried", F.expr("carried AND direction IS NOT NULL"))


def get_first_records(
    records: DataFrame, keys: Sequence[str], columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return `INPUT_ORDER` and `columns` from each key's first record, plus any aggregates.

    Uses an aggregate rather than a window to handle skew: partial aggregation reduces even a
    key covering a third of the input to one row per task before the shuffle.
    """
    return _select_record_per_key("min", records, keys, columns, aggregates)


def get_last_records(
    records: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return `INPUT_ORDER` and `columns` from each key's last record."""
    return _select_record_per_key("max", records, keys, columns, ())


def _select_record_per_key(
    agg_func: str,
    records: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    record_agg = F.expr(
        f"{agg_func}(struct({', '.join([*INPUT_ORDER, *columns])})) AS _record"
    )
    return (
        records.groupBy(*keys)
        .agg(record_agg, *aggregates)
        .select("*", "_record.*")
        .drop("_record")
    )


def first_per_transaction(records: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by `trans_hash`, keeping `columns` from the record that arrived first."""
    return get_first_records(records, ["trans_hash"], columns)


def last_label(order_by: str = ARRIVAL_KEY) -> Column:
    """Return an aggregate for the group's latest non-null label, aliased as `main_cat`."""
    return F.expr(
        f"max_by(main_cat, IF(main_cat IS NULL, NULL, {order_by})) AS main_cat"
    )


def deduplicate_transactions(
    labelled: DataFrame, columns: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate transactions, keeping the first record's values and the latest non-null label.

    `label_file_id` identifies the statement that the label came from.
    """
    # Spark shares one aggregation buffer between both uses of this expression.
    latest_expr = (
        f"max(IF(main_cat IS NULL, NULL, struct({', '.join(INPUT_ORDER)}, main_cat)))"
    )
    label_aggs = map(
        F.expr,
        (
            f"{latest_expr}.main_cat AS main_cat",
            f"{latest_expr}.file_id AS label_file_id",
        ),
    )
    return get_first_records(
        labelled, [*partition_by, "trans_hash"], columns, *label_aggs
    )
