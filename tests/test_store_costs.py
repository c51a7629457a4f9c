"""Tests for the scan and shuffle cost of relatively small lookups, loads and updates on a large store."""

import re
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from billflow.operators.classify import Classifier
from billflow.operators.reports import expense_by_category
from billflow.plans.load import LoadOptions, ingest_bills
from billflow.schemas import (
    BILL_ROWS,
    CATEGORIES,
    CHANGE_LOG,
    FACT_KEYS,
    FACTS,
    MERCHANTS,
    QUARANTINE,
)
from billflow.session import settings
from billflow.sources.filesystem import Location
from billflow.sources.layout import materialize_bucketed
from billflow.sources.store import AttachedSubset, StarSchema, Store, write_star_schema
from billflow.workspace import materialize
from tests.helpers import (
    bill_rows,
    make_df,
    passes_over,
    physical_plan,
    plan_nodes,
    record,
    make_rules,
    to_tuples,
)

STORED_ROW_COUNT = 3_000_000
MERCHANT_COUNT = 300_000


def hashes(spark, *id_range):
    return materialize(
        spark.range(*id_range).selectExpr("left(sha2(string(id), 256), 32) trans_hash")
    )


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    """Write a store with three months of facts, using each ID as the transaction number."""
    facts_df = spark.range(0, STORED_ROW_COUNT, 1, 8).selectExpr(
        "id AS trans_id",
        "left(sha2(string(id), 256), 32) AS trans_hash",
        "make_timestamp_ntz(2026, 1 + id DIV 1000000, 1, 0, 0, 0) AS trade_time",
        *("1 AS amount", "1 AS direction", "1 AS category_id"),
    )
    merchants_df = spark.range(MERCHANT_COUNT).selectExpr(
        "id peer_id", "'Café ' || id original_name"
    )
    star = StarSchema(
        facts_df, merchants_df, make_df(spark, CATEGORIES, [(1, "餐饮"), (2, "交通")])
    )
    return write_star_schema(star, str(tmp_path_factory.mktemp("large"))).location


@pytest.fixture
def store(spark, location):
    return Store(spark, location)


def find_store_scans(df, location):
    """Yield each store scan in the plan with its ancestor operator names up to the nearest join."""
    for node, ancestors in plan_nodes(df):
        if node.nodeName().startswith("Scan parquet"):
            if location in node.relation().location().rootPaths().head().toString():
                yield node, re.split(r"\w*Join", " ".join(reversed(ancestors)))[0]


def count_rows_read(df, location):
    scans = find_store_scans(df, location)
    return sum(scan.metrics().apply("numOutputRows").value() for scan, _ in scans)


def is_shuffled(df, location):
    return any(
        "Exchange" in operators for _, operators in find_store_scans(df, location)
    )


def list_data_files(location, table):
    return set(Path(location, table.name).rglob("*.parquet"))


@contextmanager
def written_frames(monkeypatch):
    """Capture every DataFrame written inside the `with` block."""
    written_dfs = []
    original_init = DataFrameWriter.__init__
    with monkeypatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "__init__",
            lambda writer, df: original_init(writer, df) or written_dfs.append(df),
        )
        yield written_dfs


@pytest.mark.parametrize(
    "ids, known",
    [
        ((STORED_ROW_COUNT, STORED_ROW_COUNT + 300), 0),
        ((0, STORED_ROW_COUNT, 10_000), 300),
        ((STORED_ROW_COUNT - 5, STORED_ROW_COUNT + 19_995), 5),
    ],
)
def test_lookup_scans_under_ten_percent_of_keys(spark, store, ids, known):
    matched_df = store.find(FACT_KEYS, hashes(spark, *ids))
    assert (
        sorted(row.trans_id for row in matched_df.collect())
        == list(range(*ids))[:known]
    )
    assert known <= count_rows_read(matched_df, store.location) < STORED_ROW_COUNT / 10


def test_large_lookup_does_not_shuffle_stored_keys(spark, store, as_if_large):
    matched_df = store.find(
        FACT_KEYS, hashes(spark, STORED_ROW_COUNT - 1000, STORED_ROW_COUNT + 99_000)
    )
    assert len(matched_df.collect()) == 1000
    assert count_rows_read(matched_df, store.location) and not is_shuffled(
        matched_df, store.location
    )


def test_lookup_with_more_buckets_does_not_shuffle_stored_keys(
    spark, store, as_if_large
):
    with settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        lookup_df = hashes(
            spark, STORED_ROW_COUNT - 1000, STORED_ROW_COUNT + 99_000
        ).distinct()
        matched_df = store.find(
            FACT_KEYS, materialize_bucketed(lookup_df, "trans_hash")
        )
        assert len(matched_df.collect()) == 1000
    assert count_rows_read(matched_df, store.location) and not is_shuffled(
        matched_df, store.location
    )


def test_large_count_hint_skips_collecting_lookup_keys(spark, store, monkeypatch):
    lookup_df = hashes(spark, STORED_ROW_COUNT - 1000, STORED_ROW_COUNT + 99_000)
    with passes_over(spark, monkeypatch) as count_scans:
        assert store.find(FACT_KEYS, lookup_df, count=100_000).count() == 1000
    assert count_scans(lookup_df.inputFiles()[0]) == 1


def test_lookup_with_attached_subset_does_not_shuffle_stored_keys(
    spark, tmp_path, as_if_large
):
    keys_df = spark.range(200_000).selectExpr(
        "string(id) AS trans_hash", "id AS trans_id"
    )
    keys_df.where("id >= 1000").write.parquet(
        attached_path := str(tmp_path / "attached")
    )
    txn = Store(spark, str(tmp_path / "store")).begin()
    txn.attach(FACT_KEYS, attached_path)
    store = txn.commit()
    subset = AttachedSubset(
        FACT_KEYS, store.attached_path(FACT_KEYS), keys_df.where("id DIV 1000 = 1")
    )
    txn = store.with_excerpts([subset]).begin()
    txn.append(FACT_KEYS, keys_df.where("id < 1000"))
    store = txn.commit()
    lookup_df = materialize(keys_df.where("id < 2000").select("trans_hash"))

    matched_df = store.with_excerpts([subset]).find(FACT_KEYS, lookup_df)
    assert sorted(row.trans_id for row in matched_df.collect()) == list(range(2000))
    assert count_rows_read(matched_df, store.location) and not is_shuffled(
        matched_df, store.location
    )
    assert not count_rows_read(matched_df, attached_path)
    unrelated_subset = AttachedSubset(FACT_KEYS, "elsewhere", keys_df.where("false"))
    assert (
        store.with_excerpts([unrelated_subset]).find(FACT_KEYS, lookup_df).count()
        == 2000
    )


def test_one_percent_update_does_not_rewrite_or_shuffle_facts(store, as_if_large):
    files_before = list_data_files(store.location, FACTS)
    txn = store.begin()
    target_df = store.read(FACTS).where("trans_id % 100 = 7")
    txn.update(
        FACTS,
        "category_id",
        target_df.selectExpr("trans_id", "trade_time", "2 category_id"),
    )
    facts_df, _, categories_df = txn.commit().star()
    assert list_data_files(store.location, FACTS) == files_before

    report_df = expense_by_category(facts_df, categories_df)
    assert {row.main_cat: row.total for row in report_df.collect()}[
        "交通"
    ] == STORED_ROW_COUNT // 100
    assert "hashpartitioning(trans_id" not in physical_plan(report_df)


def test_quarantine_write_scans_only_rejected_records(spark, tmp_path, monkeypatch):
    # Synthetic test records.
    records = [
        *map(record, "123456"),
        record(None),
        record("7", time=None),
        record("8", None, ""),
    ]
    bill_df = make_df(spark, BILL_ROWS, 2 * bill_rows(1, records))
    monkeypatch.setattr(Location, "remove", Location.remove_at_exit)
    with written_frames(monkeypatch) as written_dfs:
        store = ingest_bills(
            bill_df, Store(spark, str(tmp_path)), Classifier(make_rules(spark))
        )
    (rejected_df,) = (
        df for df in written_dfs if df.columns == list(QUARANTINE.columns)
    )
    assert sorted(row.verdict for row in rejected_df.collect()) == [
        "bad_amount",
        "no_number",
    ]
    assert count_rows_read(rejected_df, "scratch") == 4
    assert store.row_count(FACTS) == 6


def test_load_does_not_normalize_stored_names_or_scan_facts_for_change_log(
    spark, store, monkeypatch, as_if_large
):
    records = [
        record("new", "CAFE 77", "2.50", "2026-02-03 10:00:00"),
        record("other", "新店"),
    ]
    bill_df = make_df(spark, BILL_ROWS, bill_rows(1, records))
    options = LoadOptions(name="small")
    monkeypatch.setattr(Location, "remove", Location.remove_at_exit)
    with written_frames(monkeypatch) as written_dfs:
        loaded_store = ingest_bills(
            bill_df, store, Classifier(make_rules(spark)), options
        )

    def reads_table(df, table):
        return any(f"/{table.name}/" in path for path in df.inputFiles())

    assert not any(reads_table(df, FACTS) for df in written_dfs)
    (merchants_df,) = (df for df in written_dfs if reads_table(df, MERCHANTS))
    assert [row.peer_id for row in merchants_df.collect()] == [77]
    assert count_rows_read(merchants_df, store.location) < MERCHANT_COUNT / 100
    assert "translate" not in physical_plan(merchants_df)
    assert not is_shuffled(merchants_df, store.location)
    assert sorted(to_tuples(loaded_store.read(CHANGE_LOG).drop("load_name"))) == [
        ("2026-02", 1, Decimal("2.50"), 0, 1_000_001, Decimal("1000002.50")),
        ("2026-04", 1, 10, 0, 1, 10),
    ]
