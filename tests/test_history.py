"""Test incremental loads, withdrawals and rule refreshes against full loads in reference SQL."""

from collections import Counter

import pytest

from billflow.operators.classify import Classifier
from billflow.operators.facts import denormalize_facts, build_merchant_directory
from billflow.plans.load import LoadOptions, ingest_bills
from billflow.plans.withdrawal import withdraw_statements
from billflow.queries.sql import render_sql
from billflow.schemas import BILL_ROWS, CATEGORIES, QUARANTINE, RULES, UNDO_LOG
from billflow.sources.store import Store
from tests.brute_force import ProposalSummary
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    bill_rows,
    connect_duckdb,
    make_df,
    read_rows,
    record,
    make_rules,
    to_tuples,
)


def run_reference_sql(data_dir, query, **overrides):
    return (
        connect_duckdb(data_dir, **overrides)
        .sql(render_sql(query))
        .to_arrow_table()
        .to_pylist()
    )


def facts_after(data_dir, records, **overrides):
    facts = run_reference_sql(
        data_dir,
        "ingest_bills",
        bill_rows=make_arrow_table(BILL_ROWS, records),
        **overrides,
    )
    return {fact["trans_hash"]: fact for fact in facts}


@pytest.mark.query("successive_loads")
def test_change_log_lists_months_restated_by_each_quarterly_load(result, data_dir):
    def get_quarter(row):
        return f"{row['arrived_at'].year}-Q{(row['arrived_at'].month + 2) // 3}"

    records = read_rows(data_dir, BILL_ROWS)
    before = facts_after(data_dir, [])
    expected = []
    for quarter in sorted(set(map(get_quarter, records))):
        after, totals = (
            facts_after(data_dir, [r for r in records if get_quarter(r) <= quarter]),
            Counter(),
        )
        for trans_hash, fact in after.items():
            is_new = trans_hash not in before
            expense = fact["amount"] * (fact["direction"] == 1)
            is_recategorized = (
                not is_new and before[trans_hash]["main_cat"] != fact["main_cat"]
            )
            for column, value in enumerate(
                [is_new, is_new * expense, is_recategorized, 1, expense]
            ):
                totals[f"{fact['trade_time']:%Y-%m}", column] += value
        changed_months = {
            month for month, _ in totals if totals[month, 0] or totals[month, 2]
        }
        expected += [
            (quarter, month, *(totals[month, n] for n in range(5)))
            for month in changed_months
        ]
        before = after
    assert_same_rows(result, expected)


@pytest.mark.query("withdraw_statements")
def test_withdrawal_matches_full_load_without_withdrawn_statements(result, data_dir):
    verdicts = run_reference_sql(data_dir, "validate_bill_rows")
    records = read_rows(data_dir, BILL_ROWS)
    bad_file_ids = {
        row["file_id"] for row in verdicts if row["verdict"] == "bad_amount"
    }
    after = facts_after(
        data_dir, [row for row in records if row["file_id"] not in bad_file_ids]
    )
    change_types = {
        "trans_hash": "removed",
        "first_file_id": "resupplied",
        "main_cat": "relabelled",
    }
    change_types["merchant_name"] = "renamed"
    expected = []
    for trans_hash, old in facts_after(data_dir, records).items():
        new = after.get(trans_hash, {})
        if changes := [
            change_type
            for column, change_type in change_types.items()
            if old[column] != new.get(column)
        ]:
            new_values = map(
                new.get, ["amount", "merchant_name", "main_cat", "first_file_id"]
            )
            expected.append(
                (trans_hash, changes[0], old["amount"], old["main_cat"], *new_values)
            )
    assert len({row[1] for row in expected}) >= 3
    assert_same_rows(result, expected)


@pytest.mark.query("refresh_rules_and_load")
def test_load_after_refresh_uses_published_rules(result, data_dir):
    proposals = ProposalSummary(data_dir)
    overrides = {}
    if len(proposals.final) == len(proposals.batches):
        entries = [
            (keyword, label) for keyword, (label, _) in proposals.dictionary().items()
        ]
        entries.sort(key=lambda entry: proposals.taxonomy[entry[1]]["match_rank"])
        overrides["keyword_rules"] = make_arrow_table(
            RULES, [(n, *e) for n, e in enumerate(entries)]
        )
    records = read_rows(data_dir, BILL_ROWS)
    before = facts_after(data_dir, [])
    after = facts_after(data_dir, records, **overrides)
    merchants = run_reference_sql(data_dir, "classify_merchants", **overrides)
    source_by_name = {
        merchant["counterparty"]: merchant["source"] for merchant in merchants
    }
    valid_rows = (
        row
        for row in run_reference_sql(data_dir, "validate_bill_rows")
        if row["trans_hash"]
    )
    hashes = {(row["file_id"], row["row_no"]): row["trans_hash"] for row in valid_rows}

    source_by_hash = dict.fromkeys(hashes.values(), "none")
    for row in sorted(
        records, key=lambda r: (r["arrived_at"], r["file_id"], r["row_no"])
    ):
        trans_hash = hashes.get((row["file_id"], row["row_no"]))
        if trans_hash and source_by_name[row["counterparty"] or ""] != "none":
            source_by_hash[trans_hash] = source_by_name[row["counterparty"] or ""]
    expected = [
        (
            key,
            key not in before,
            before.get(key, {}).get("main_cat"),
            after[key]["main_cat"],
            source,
        )
        for key, source in source_by_hash.items()
    ]
    assert_same_rows(result, expected)


def test_withdrawal_restores_facts_merchants_and_categories(spark, tmp_path):
    classifier = Classifier(
        make_rules(spark, ("面馆", "餐饮"), ("CAFÉ", "娱乐"), ("Café", "餐饮"))
    )

    def load(file_id, records, keep_history=True):
        bill_df = make_df(spark, BILL_ROWS, bill_rows(file_id, records))
        store = Store(spark, location)
        return ingest_bills(
            bill_df, store, classifier, LoadOptions(keep_history=keep_history)
        )

    location = str(tmp_path)
    withdrawn_ids_df = make_df(spark, "file_id BIGINT", [(2,)])
    load(1, [record("1", "Café")], keep_history=False)
    with pytest.raises(FileNotFoundError, match="no history"):
        withdraw_statements(spark, location, withdrawn_ids_df)
    load(
        2,
        [
            record("1", "CAFÉ"),
            record("2", "ŁÓDŹ", "2"),
            record("3", "新店"),
            record(""),
        ],
    )
    load(3, [record("2", "Lodz", "3", "2025-01-01 00:00:00")])

    for _ in range(2):
        store = withdraw_statements(spark, location, withdrawn_ids_df)
        facts = denormalize_facts(*store.star())
        actual_df = facts.select(
            "trans_id", "amount", "merchant_name", "main_cat", "first_file_id"
        )
        assert_same_rows(
            actual_df, [(1, 10, "Café", "餐饮", 1), (2, 3, "Lodz", None, 3)]
        )
    merchants = build_merchant_directory(*store.star()).select(
        "original_name", "main_cat"
    )
    assert_same_rows(merchants, [("Café", "餐饮"), ("Lodz", None)])
    assert to_tuples(store.read(CATEGORIES), "main_cat") == [("餐饮",)]
    assert store.read(QUARANTINE).isEmpty()

    reloaded = load(4, [record("2"), record("3")])
    assert sorted(to_tuples(reloaded.star().facts, "trans_id")) == [(1,), (2,), (4,)]


def test_withdrawal_does_not_rewrite_folders_of_other_loads(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    options = LoadOptions(keep_history=True)
    for file_id in (1, 2):
        records = [
            record(f"{file_id}", f"面馆{file_id}"),
            record(f"bad {file_id}", amount=""),
        ]
        bill_df = make_df(spark, BILL_ROWS, bill_rows(file_id, records))
        store = ingest_bills(
            bill_df, store, Classifier(make_rules(spark, ("面馆", "餐饮"))), options
        )
    withdrawn = withdraw_statements(
        spark, store.location, make_df(spark, "file_id BIGINT", [(2,)])
    )
    for name, parts in store.as_of(1).parts.items():
        assert withdrawn.parts[name].folders == parts.folders or name == UNDO_LOG.name
