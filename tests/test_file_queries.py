"""Test the export file queries against a reference that reads and loads files sequentially."""

from collections import defaultdict
from decimal import Decimal

import pyarrow as pa
import pytest

from billflow.operators.facts import denormalize_facts
from billflow.plans.exports import load_exports
from billflow.queries.inputs import QueryInputs
from billflow.queries.sql import render_sql
from billflow.schemas import EXPORT_FILES, LOAD_LOG
from billflow.sources.export_files import latest_export, read_exports
from billflow.sources.store import STAR_TABLES
from tests import brute_force
from tests.awkward_tables import masked
from tests.helpers import (
    assert_same_rows,
    drop_files,
    connect_duckdb,
    read_rows,
    to_tuples,
)


@pytest.fixture(scope="session")
def csv_load(data_dir):
    return brute_force.load_files(
        data_dir, brute_force.read_statements(data_dir, ".csv")
    )


@pytest.mark.query("scan_csv_exports")
def test_scan_csv_exports(result, data_dir):
    expected = [
        (
            file["file_id"],
            row_no,
            len(fields),
            *brute_force.pad_to_eleven_fields(fields),
        )
        for file, records in brute_force.read_statements(data_dir, ".csv")
        for row_no, fields in (records or {}).items()
    ]
    assert_same_rows(result, expected)


@pytest.mark.query("scan_workbooks")
def test_scan_workbooks(result, data_dir):
    expected = [
        (file["file_id"], row_no, *fields)
        for file, records in brute_force.read_statements(data_dir, ".xlsx")
        for row_no, fields in (records or {}).items()
        if any(fields)
    ]
    assert_same_rows(result, expected)


@pytest.mark.query("mask_csv_exports")
def test_mask_csv_exports(result, data_dir):
    expected = []
    for file in read_rows(data_dir, EXPORT_FILES):
        records = file["file_name"].endswith(".csv") and brute_force.csv_records(
            file["content"]
        )
        for row_no, fields in enumerate(records or [], start=1):
            if row_no > 18 and any(fields[8:9]):
                fields[8] = masked(fields[8])
            expected.append((file["file_id"], row_no, fields))
    assert_same_rows(result, expected)


@pytest.mark.query("ingest_csv_exports")
def test_ingest_csv_exports(result, csv_load):
    facts, outcomes = csv_load
    assert set(outcomes.values()) == {"committed", "refused", "unreadable"}
    assert_same_rows(result, to_tuples(facts))


def test_drop_folder_load_matches_archive_load(spark, data_dir, csv_load, tmp_path):
    files = sorted(
        read_rows(data_dir, EXPORT_FILES), key=lambda f: (f["arrived_at"], f["file_id"])
    )
    unpacked = {
        "{folder}/{file_id}/{file_name}".format(**f): f["content"] or b"" for f in files
    }
    inbox = drop_files(tmp_path / "inbox", unpacked)
    inputs = QueryInputs(spark, data_dir)
    store = load_exports(spark, inbox, inputs.new_store().location, inputs.classifier)
    expected = csv_load[0].drop_columns("first_file_id")
    assert_same_rows(
        denormalize_facts(*store.star()).drop("first_file_id"), to_tuples(expected)
    )

    # Null content cannot exist on disk, so those files were written empty and get committed.
    outcome_overrides = {
        f["file_id"]: "committed" for f in files if f["content"] is None
    }
    log = to_tuples(store.read(LOAD_LOG), "folder", "outcome")
    assert {int(folder.rpartition("/")[2]): outcome for folder, outcome in log} == {
        file_id: outcome_overrides.get(file_id, outcome)
        for file_id, outcome in csv_load[1].items()
    }

    overwritten = {
        "{folder}/{file_name}".format(**f): f["content"] or b"" for f in files
    }
    root_dir = drop_files(tmp_path / "overwritten", overwritten)
    latest_files = to_tuples(latest_export(inputs.files), "folder", "file_name")
    assert_same_rows(
        latest_export(read_exports(spark, root_dir)).select("folder", "file_name"),
        [(f"file:{root_dir}/{folder}", name) for folder, name in latest_files],
    )


@pytest.mark.query("rebuild_from_masked_copies")
def test_rebuild_from_masked_copies_matches_original_load(result, data_dir, tmp_path):
    empty_star_dir = brute_force.copy_with_replaced_tables(
        data_dir, tmp_path, {table.name: [] for table in STAR_TABLES}
    )
    facts, _ = brute_force.load_files(
        empty_star_dir, brute_force.read_statements(data_dir, ".csv")
    )
    facts_by_merchant = defaultdict(list)
    for fact in sorted(
        facts.to_pylist(), key=lambda f: (f["trade_time"], f["trans_hash"])
    ):
        facts_by_merchant[fact["merchant_name"]].append(fact)

    directory = {row["original_name"]: row for row in result.to_pylist()}
    assert len({row["peer_id"] for row in directory.values()} - {None}) == len(result)
    assert directory.keys() >= facts_by_merchant.keys()
    for name, row in directory.items():
        merchant_facts = facts_by_merchant[name]
        totals = [
            sum(f["amount"] for f in merchant_facts if f["direction"] == direction)
            for direction in (1, 0)
        ]
        assert [row["facts"], row["expense"], row["income"]] == [
            len(merchant_facts),
            *totals,
        ]
        assert row["last_trans_hash"] == (
            merchant_facts[-1]["trans_hash"] if merchant_facts else None
        )


@pytest.mark.query("resume_interrupted_load")
def test_resumed_load_logs_every_file_once(result, data_dir, csv_load):
    facts, outcomes = csv_load
    file_amounts = to_tuples(facts.select(["first_file_id", "amount"]))
    expected = []
    for file, records in brute_force.read_statements(data_dir, ".csv"):
        file_id = file["file_id"]
        amounts = [
            amount for first_file_id, amount in file_amounts if first_file_id == file_id
        ]
        metrics = (len(records or {}), len(amounts), sum(amounts, Decimal(0)))
        expected.append((file_id, outcomes[file_id], *metrics))
    assert_same_rows(result, expected)


@pytest.mark.query("workbook_to_report")
def test_workbook_to_report(result, data_dir):
    latest_file_ids = {
        row[1]
        for row in connect_duckdb(data_dir)
        .execute(render_sql("latest_export"))
        .fetchall()
    }
    workbooks = brute_force.read_statements(data_dir, ".xlsx")
    facts, _ = brute_force.load_files(
        data_dir, [w for w in workbooks if w[0]["file_id"] in latest_file_ids]
    )
    # The loaded facts have labels rather than category ids, so use the label as the id.
    labels = facts["main_cat"].unique().drop_null()
    conn = connect_duckdb(
        data_dir,
        fact_transactions=facts.rename_columns({"main_cat": "category_id"}),
        dim_categories=pa.table(
            dict.fromkeys(["category_id", "main_cat", "is_essential"], labels)
        ),
    )
    expected = conn.execute(render_sql("spending_report")).fetchall()
    assert_same_rows(result, expected)
