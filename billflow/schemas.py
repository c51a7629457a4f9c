"""Explicit table schemas and value constraints. Schemas are never inferred from data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table definition: its name, columns and SQL types.

    If `by_month` is set, the store partitions the table by the month of `trade_time`. Setting
    `bucketed_by` allows lookups on that column without a full scan or a shuffle.
    """

    name: str
    columns: Mapping[str, str]
    by_month: bool = False
    bucketed_by: str | None = None

    @property
    def key(self) -> str:
        """Return the first column, which is the primary key of updatable tables."""
        return next(iter(self.columns))

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.columns.items()
        )


INCOME = 0
EXPENSE = 1

# A statement starts with 17 preamble records and one header record.
HEADER_RECORD_COUNT = 18

# The text fields of a statement record, in export order.
BILL_FIELDS = (
    "trade_time_raw",
    "trade_type",
    "counterparty",
    "product_desc",
    "direction_raw",
    "amount_raw",
    "payment_method",
    "status",
    "trans_no",
    "merchant_order_no",
    "raw_note",
)

# Maximum length, in code points, that the store accepts for each text column.
COLUMN_WIDTHS = {
    "trade_type": 32,
    "counterparty": 128,
    "payment_method": 32,
    "status": 16,
    "trans_hash": 32,
    "product_desc": 256,
    "raw_note": 256,
}

_RECORD_ORIGIN_COLUMNS = {
    "file_id": "BIGINT",
    "row_no": "BIGINT",
    "folder": "STRING",
    "arrived_at": "TIMESTAMP_NTZ",
}

_FACT_VALUE_COLUMNS = {
    "trade_time": "TIMESTAMP_NTZ",
    "trade_type": "STRING",
    "amount": "DECIMAL(10,2)",
    "direction": "INT",
    "payment_method": "STRING",
    "status": "STRING",
    "trans_hash": "STRING",
    "peer_id": "BIGINT",
    "category_id": "BIGINT",
    "product_desc": "STRING",
    "raw_note": "STRING",
}

# Star schema. Facts inserted by a load also reference their source record for lineage.

FACTS = Table(
    "fact_transactions",
    {
        "trans_id": "BIGINT",
        **_FACT_VALUE_COLUMNS,
        "first_file_id": "BIGINT",
        "first_row_no": "BIGINT",
    },
    by_month=True,
    bucketed_by="trans_id",
)

# Key index that loads use to find existing transactions. The store keeps it in sync with the facts.
FACT_KEYS = Table(
    "fact_keys",
    {"trans_hash": "STRING", "trans_id": "BIGINT", "trade_time": "TIMESTAMP_NTZ"},
    bucketed_by="trans_hash",
)

# Loads look up merchants by name, ignoring case and accents, so the store persists that join key.
MERCHANTS = Table(
    "dim_merchants",
    {
        "peer_id": "BIGINT",
        "original_name": "STRING",
        "refined_name": "STRING",
        "category_id": "BIGINT",
    },
    bucketed_by="name_key",
)

CATEGORIES = Table(
    "dim_categories",
    {
        "category_id": "BIGINT",
        "main_cat": "STRING",
        "sub_cat": "STRING",
        "is_essential": "INT",
        "created_at": "TIMESTAMP_NTZ",
    },
)

# Input tables.

BILL_ROWS = Table(
    "bill_rows", {**_RECORD_ORIGIN_COLUMNS, **dict.fromkeys(BILL_FIELDS, "STRING")}
)

EXPORT_FILES = Table(
    "export_files",
    {
        "file_id": "BIGINT",
        "folder": "STRING",
        "file_name": "STRING",
        "arrived_at": "TIMESTAMP_NTZ",
        "content": "BINARY",
    },
)

CURATED = Table("curated_transactions", {"entry_id": "BIGINT", **_FACT_VALUE_COLUMNS})

FIXES = Table(
    "category_fixes",
    {
        "fix_id": "BIGINT",
        "fix_kind": "STRING",
        "original_name": "STRING",
        "peer_id": "BIGINT",
        "trans_id": "BIGINT",
        "category_id": "BIGINT",
        "main_cat": "STRING",
    },
)

RULES = Table(
    "keyword_rules",
    {
        "rule_rank": "BIGINT",
        "keyword": "STRING",
        "main_cat": "STRING",
        "sub_cat": "STRING",
        "is_essential": "INT",
    },
)

MODEL_REPLIES = Table(
    "model_replies", {"call_id": "BIGINT", "merchant_name": "STRING", "reply": "STRING"}
)

PROPOSALS = Table(
    "rule_proposals",
    {
        "proposal_id": "BIGINT",
        "batch_id": "BIGINT",
        "stage": "STRING",
        "reply": "STRING",
    },
)

TAXONOMY = Table(
    "taxonomy",
    {
        "main_cat": "STRING",
        "match_rank": "INT",
        "conflict_rank": "INT",
        "pattern_rank": "INT",
        "patterns": "ARRAY<STRING>",
    },
)

PINS = Table(
    "keyword_pins", {"pin_id": "BIGINT", "keyword": "STRING", "main_cat": "STRING"}
)

# Quarantine, audit and other auxiliary tables that jobs write alongside the star schema.

QUARANTINE = Table(
    "quarantine",
    {
        **_RECORD_ORIGIN_COLUMNS,
        "verdict": "STRING",
        "trade_time_raw": "STRING",
        "trade_type": "STRING",
        "counterparty": "STRING",
        "direction_raw": "STRING",
        "amount_raw": "STRING",
        "payment_method": "STRING",
        "status": "STRING",
        "trans_hash": "STRING",
    },
)

CLEAN_RECORDS = Table(
    "clean_records",
    {
        **_RECORD_ORIGIN_COLUMNS,
        "trade_time": "TIMESTAMP_NTZ",
        "trade_type": "STRING",
        "counterparty": "STRING",
        "direction": "INT",
        "amount": "DECIMAL(10,2)",
        "payment_method": "STRING",
        "status": "STRING",
        "trans_hash": "STRING",
    },
)

LOAD_LOG = Table(
    "load_log",
    {
        "file_id": "BIGINT",
        "folder": "STRING",
        "file_name": "STRING",
        "arrived_at": "TIMESTAMP_NTZ",
        "outcome": "STRING",
        "problem": "STRING",
        "processed": "BIGINT",
        "new_facts": "BIGINT",
        "new_amount": "DECIMAL(20,2)",
    },
)

CHANGE_LOG = Table(
    "change_log",
    {
        "load_name": "STRING",
        "trade_month": "STRING",
        "new_facts": "BIGINT",
        "new_expense": "DECIMAL(20,2)",
        "relabelled": "BIGINT",
        "facts_after": "BIGINT",
        "expense_after": "DECIMAL(20,2)",
    },
)

# Optional load history. `load_no` is the load's commit number.

LOADED_RECORDS = Table(
    "loaded_records",
    {
        **CLEAN_RECORDS.columns,
        **dict.fromkeys(["product_desc", "raw_note", "main_cat", "source"], "STRING"),
        "peer_id": "BIGINT",
        "load_no": "BIGINT",
    },
)

# Every star schema row that a load inserted or relabelled, with its previous category.
UNDO_LOG = Table(
    "undo_log",
    {
        "table_name": "STRING",
        "row_id": "BIGINT",
        "existed": "BOOLEAN",
        "category_id": "BIGINT",
        "load_no": "BIGINT",
    },
)

# Audit trail of the commits that inserted, deleted or recategorised a fact, with the fix or
# statement responsible. `trans_hash` is only guaranteed to be set on the insert row.
CATEGORY_TRAIL = Table(
    "category_trail",
    {
        "trans_id": "BIGINT",
        "trans_hash": "STRING",
        "trade_time": "TIMESTAMP_NTZ",
        "commit_no": "INT",
        "category_id": "BIGINT",
        "fix_id": "BIGINT",
        "label_file_id": "BIGINT",
        "is_removed": "BOOLEAN",
    },
)

REFUSED_ENTRIES = Table("refused_entries", {**CURATED.columns, "outcome": "STRING"})

REFUSED_FIXES = Table("refused_fixes", FIXES.columns)
