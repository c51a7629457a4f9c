"""Change detection between versions of a statement file and between snapshots of the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.functions.masking import pack_hashes, unpack_hashes
from billflow.operators.dimensions import join_categories
from billflow.operators.joins import lookup_join
from billflow.operators.ordering import add_row_numbers, with_previous_row
from billflow.workspace import materialize

_DIFF_COUNT_CONDITIONS = {
    "transactions": "saved IS NOT NULL",
    "added": "earlier IS NULL",
    "dropped": "saved IS NULL",
    "altered": "saved != earlier",
}


def statement_versions(load_log: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per load log entry, with a `version` number within its file path.

    Committed versions also get the number of `transactions` they have in the loaded `records`,
    and how many were `added`, `dropped` or `altered` (in amount or status) since the previous
    committed version of the same path.
    """
    versions = load_log.selectExpr(
        "struct(folder, file_name) AS path", "arrived_at", "file_id", "outcome"
    )
    versions = add_row_numbers(versions, ["path", "arrived_at", "file_id"], "place")
    path_offsets = materialize(
        versions.groupBy("path").agg(F.expr("min(place) AS start"))
    )
    successors = materialize(
        with_previous_row(versions.where("outcome = 'committed'"), ["place"])
        .where("previous.path = path")
        .selectExpr("previous.file_id", "file_id AS successor_id")
    )

    # Emit each record twice: for its own version, and as the baseline for the next version.
    stack_expr = "stack(2, file_id, true, successor_id, false) AS (file_id, is_own)"
    first_state_template = "min_by(struct(amount, status), IF({}, row_no, NULL))"
    diff_counts = (
        lookup_join(records, successors, "file_id")
        .selectExpr("trans_hash", "row_no", "amount", "status", stack_expr)
        .where("file_id IS NOT NULL")
        .groupBy("file_id", "trans_hash")
        .agg(
            F.expr(first_state_template.format("is_own")).alias("saved"),
            F.expr(first_state_template.format("NOT is_own")).alias("earlier"),
        )
        .groupBy("file_id")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _DIFF_COUNT_CONDITIONS.items()
            )
        )
    )
    count_exprs = (
        f"IF(outcome = 'committed', coalesce({n}, 0), NULL) AS {n}"
        for n in _DIFF_COUNT_CONDITIONS
    )
    return (
        lookup_join(versions, path_offsets, "path")
        .join(diff_counts, "file_id", "left")
        .selectExpr(
            "path.*", "int(place - start + 1) AS version", "outcome", *count_exprs
        )
    )


def diff_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the facts that were removed or changed between two `denormalize_facts` snapshots.

    `change` is the first matching type out of `removed`, `resupplied` (the source file changed),
    `relabelled` and `renamed`.
    """
    change_expr = """
        CASE
            WHEN trans_id IS NULL THEN 'removed'
            WHEN NOT first_file_id <=> old.first_file_id THEN 'resupplied'
            WHEN NOT main_cat <=> old.main_cat THEN 'relabelled'
            WHEN NOT merchant_name <=> old.merchant_name THEN 'renamed'
        END AS change
    """
    value_cols = ("amount", "merchant_name", "main_cat", "first_file_id")
    old_value_exprs = ("old.amount AS old_amount", "old.main_cat AS old_main_cat")
    return unpack_hashes(
        pack_hashes(before.select("trans_hash", F.struct(*value_cols).alias("old")))
        .join(pack_hashes(after), "trans_hash", "left")
        .selectExpr("trans_hash", change_expr, *old_value_exprs, *value_cols)
        .where("change IS NOT NULL")
    )


def build_label_periods(trail: DataFrame, categories: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each fact's `main_cat`, which may be null.

    Each row covers a maximal range of commits with the same label, from `valid_from` (inclusive)
    to `valid_to` (exclusive, or null if still current). `fix_id` and `file_id` identify the
    correction or the statement label that started the period. Moving between categories with the
    same label does not start a new period. Window partitions hold at most one row per commit.
    """
    window_clause = "OVER (PARTITION BY trans_id ORDER BY commit_no, is_removed DESC)"
    # A fact that is deleted and reinserted in the same commit counts as continuously present.
    states = join_categories(pack_hashes(trail), categories, how="left").selectExpr(
        *("trans_id", "commit_no", "is_removed", "main_cat", "fix_id", "label_file_id"),
        f"max(trans_hash) {window_clause} AS trans_hash",
        f"lead(commit_no) {window_clause} <=> commit_no AS is_superseded",
    )
    state_expr = "struct(is_removed, main_cat)"
    return unpack_hashes(
        states.where("NOT is_superseded")
        .withColumn(
            "is_change",
            F.expr(f"NOT {state_expr} <=> lag({state_expr}) {window_clause}"),
        )
        .where("is_change")
        .withColumn("valid_to", F.expr(f"lead(commit_no) {window_clause}"))
        .where("is_removed IS NOT TRUE")
        .withColumnsRenamed({"commit_no": "valid_from", "label_file_id": "file_id"})
        .select("trans_hash", "valid_from", "valid_to", "main_cat", "fix_id", "file_id")
    )
