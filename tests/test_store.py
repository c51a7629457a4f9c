"""Tests for store commits, updates and monthly partitions."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from billflow.operators.reports import expense_by_category
from billflow.schemas import CATEGORIES, FACT_KEYS, FACTS, MERCHANTS, Table
from billflow.session import settings
from billflow.sources import store as store_module
from billflow.sources.store import (
    STAR_TABLES,
    StarSchema,
    Store,
    attach_star_schema,
    open_existing_store,
    write_star_schema,
)
from billflow.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    make_df,
    physical_plan,
    plan_nodes,
    to_tuples,
)


@pytest.fixture
def store(spark, tmp_path):
    fact_rows = [
        {
            "trans_id": n,
            "trade_time": datetime(2026, n, 1),
            "amount": Decimal(n),
            "category_id": 1,
        }
        for n in (1, 2, 3)
    ]
    table_rows = (fact_rows, [(1, "北门面馆")], [(1, "餐饮")])
    star = StarSchema(
        *(make_df(spark, table, rows) for table, rows in zip(STAR_TABLES, table_rows))
    )
    return write_star_schema(star, str(tmp_path / "store"))


def recategorize(store, *updates):
    txn = store.begin()
    updates_df = make_df(store.spark, "trans_id BIGINT, category_id BIGINT", updates)
    trade_time = F.expr("make_timestamp_ntz(2026, trans_id, 1, 0, 0, 0)")
    txn.update(FACTS, "category_id", updates_df.withColumn("trade_time", trade_time))
    return txn.commit()


def corrupt(files):
    """Overwrite files with invalid Parquet so that any attempt to read them fails."""
    for file in files:
        file.write_bytes(b"not parquet")


def test_star_schema_round_trips(spark, awkward_dir, tmp_path):
    star = StarSchema(*(read_table(spark, awkward_dir, table) for table in STAR_TABLES))
    for _ in range(2):
        stored_star = write_star_schema(star, str(tmp_path)).star()
    for expected_df, actual_df in zip(star, stored_star):
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(actual_df, to_tuples(expected_df))


def test_writes_become_visible_atomically_on_commit(spark, store):
    def get_row_counts():
        return [df.count() for df in Store(spark, store.location).star()]

    txn = store.begin()
    txn.append(MERCHANTS, make_df(spark, MERCHANTS, [(2, "晨光超市")]))
    txn.append(CATEGORIES, make_df(spark, CATEGORIES, [(2, "购物")]))
    txn.write()
    assert get_row_counts() == [3, 1, 1]
    txn.commit()
    assert get_row_counts() == [3, 2, 2]
    assert store.read(MERCHANTS).count() == 1


def test_second_concurrent_commit_fails(store):
    first_txn = store.begin()
    second_txn = store.begin()
    first_txn.commit()
    with pytest.raises(FileExistsError):
        second_txn.commit()


def test_resolves_latest_version_in_long_commit_history(spark, tmp_path):
    for version in range(1, 12):
        assert Store(spark, str(tmp_path)).begin().commit().version == version


def test_last_update_wins_including_null_and_survives_compaction(store):
    updated_store = recategorize(recategorize(store, (1, 5), (2, 5)), (2, None))
    for snapshot in (updated_store, updated_store.compact(FACTS)):
        assert dict(to_tuples(snapshot.read(FACTS), "trans_id", "category_id")) == {
            1: 5,
            2: None,
            3: 1,
        }


def test_update_files_are_skipped_when_column_is_not_selected(store):
    ids_df = recategorize(store, (1, 5)).read(FACTS).select("trans_id", "trans_hash")
    assert not [path for path in ids_df.inputFiles() if "category_id" in path]


def test_month_filter_prunes_data_and_update_partitions(store, tmp_path):
    updated_store = recategorize(store, (1, 5), (2, 6))
    corrupt(tmp_path.glob("store/*/*/trade_month=2026-0[13]/*.parquet"))
    assert to_tuples(
        updated_store.read(FACTS, ["2026-02"]), "trans_id", "category_id"
    ) == [(2, 6)]


def test_rewrites_only_heavily_updated_partitions(store, tmp_path, as_if_large):
    updated_store = recategorize(recategorize(store, (1, 5), (2, 5)), (2, None))
    facts_df = updated_store.read(FACTS).select("trans_id", "category_id")
    assert_same_rows(facts_df, [(1, 5), (2, None), (3, 1)])
    assert (
        len(list(tmp_path.glob("store/fact_transactions/*/trade_month=2026-03"))) == 1
    )
    report_df = expense_by_category(
        updated_store.read(FACTS), updated_store.read(CATEGORIES)
    )
    assert "hashpartitioning(trans_id" not in physical_plan(report_df)


def test_small_folder_compaction_preserves_rows(spark, store, monkeypatch, any_size):
    monkeypatch.setattr(store_module, "MOST_FOLDERS", 2)
    ledger = Table("ledger", {"id": "BIGINT"}, bucketed_by="id")
    for n in range(4):
        txn = recategorize(store, (1 + n % 2, n)).begin()
        txn.append(ledger, spark.range(n, n + 1))
        store = txn.commit()
    for snapshot, max_folders in [(store, 2), (store.compact(), 1)]:
        assert (
            max(len(parts.folders) for parts in snapshot.parts.values()) == max_folders
        )
        assert_same_rows(snapshot.read(ledger), zip(range(4)))
        facts_df = snapshot.read(FACTS).select("trans_id", "category_id")
        assert_same_rows(facts_df, [(1, 2), (2, 3), (3, 1)])


def test_highest_ids_are_read_from_commit_metadata(spark, store, tmp_path):
    txn = store.begin()
    txn.append(MERCHANTS, make_df(spark, MERCHANTS, [(8, "晨光超市", None, 4)]))
    txn.commit()
    corrupt(tmp_path.rglob("*.parquet"))
    assert Store(spark, store.location).highest_ids() == (3, 8, 4)


def test_small_lookup_scans_small_fraction_of_keys(spark, store, as_if_large):
    def make_transactions(*id_range):
        columns = (
            "id trans_id",
            "md5(string(id)) trans_hash",
            "TIMESTAMP_NTZ '2026' trade_time",
        )
        return spark.range(*id_range).selectExpr(*columns)

    txn = store.begin()
    txn.append(FACTS, make_transactions(10, 400_010))
    large_store = txn.commit()
    assert (
        store.parts[FACT_KEYS.name].buckets,
        large_store.parts[FACT_KEYS.name].buckets,
    ) == (1, 4)
    matched_df = large_store.find(
        FACT_KEYS, make_transactions(8, 12).select("trans_hash")
    )
    assert sorted(row.trans_id for row in matched_df.collect()) == [10, 11]
    scans = (
        node for node, _ in plan_nodes(matched_df) if node.nodeName().startswith("Scan")
    )
    assert (
        0
        < sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
        <= 400_000 / 100
    )


def test_find_returns_latest_values(spark, store, any_size):
    txn = recategorize(store, (1, 5)).begin()
    txn.append(
        MERCHANTS,
        make_df(spark, MERCHANTS, [(n, f"Café {n % 9}") for n in range(2, 12)]),
    )
    txn.update(
        MERCHANTS, "category_id", make_df(spark, MERCHANTS, [(11, "Café 2", None, 7)])
    )
    updated_store = txn.commit()
    names_df = make_df(
        spark, "name_key STRING, note STRING", [("cafe 2", "a"), ("it's\\",), (None,)]
    )
    merchants_df = updated_store.find(MERCHANTS, names_df).select(
        "peer_id", "category_id", "note"
    )
    assert_same_rows(merchants_df, [(2, None, "a"), (11, 7, "a")])
    ids_df = make_df(spark, "trans_id BIGINT", zip([1, 2, 3, 4]))
    facts_df = updated_store.find(FACTS, ids_df, ["2026-01", "2026-03"]).select(
        "trans_id", "category_id"
    )
    assert_same_rows(facts_df, [(1, 5), (3, 1)])


def test_fact_removal_cascades_to_keys_updates_and_totals(
    spark, store, tmp_path, any_size
):
    expense = {
        "trans_id": 4,
        "trans_hash": "d",
        "amount": Decimal("2.25"),
        "direction": 1,
    }
    april_df = make_df(spark, FACTS, [{**expense, "trade_time": datetime(2026, 4, 1)}])
    txn = store.begin()
    txn.append(FACTS, april_df)
    store_before = recategorize(txn.commit(), (4, 9), (1, 9))
    assert ("2026-04", 1, Decimal("2.25")) in to_tuples(store_before.monthly_totals())

    txn = store_before.begin()
    txn.remove(FACTS, april_df)
    txn.append(
        FACTS, make_df(spark, FACTS, [{**expense, "trade_time": datetime(2026, 3, 1)}])
    )
    store_after = txn.commit()
    categories = dict(to_tuples(store_after.read(FACTS), "trans_id", "category_id"))
    assert categories == {1: 9, 2: 1, 3: 1, 4: None}
    assert to_tuples(store_after.read(FACT_KEYS).dropna()) == [
        ("d", 4, datetime(2026, 3, 1))
    ]
    expected_totals = [
        ("2026-01", 1, 0),
        ("2026-02", 1, 0),
        ("2026-03", 2, Decimal("2.25")),
    ]
    assert_same_rows(store_after.monthly_totals(), expected_totals)
    assert (
        len(list(tmp_path.glob("store/fact_transactions/*/trade_month=2026-02"))) == 1
    )
    assert_same_rows(store_after.compact().monthly_totals(), expected_totals)


def test_monthly_totals_match_attached_facts(spark, awkward_dir, tmp_path):
    store = attach_star_schema(spark, awkward_dir, str(tmp_path / "it's 100% a store"))
    month_expr = "substr(string(trade_time), 1, 7)"
    aggregations = F.count("*"), F.expr("sum(IF(direction = 1, amount, 0))")
    expected = to_tuples(
        store.read(FACTS).groupBy(F.expr(month_expr)).agg(*aggregations)
    )
    assert_same_rows(store.monthly_totals(), expected)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        keys_df = store.compact(FACT_KEYS).find(
            FACT_KEYS, store.read(FACTS).select("trans_hash")
        )
        assert keys_df.count() == sum(fact_count for _, fact_count, _ in expected)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_time_travel_snapshot_is_read_only(store):
    snapshot = recategorize(store, (1, 5)).as_of(1)
    assert set(to_tuples(snapshot.read(FACTS), "category_id")) == {(1,)}
    with pytest.raises(FileExistsError):
        snapshot.begin().commit()
    with pytest.raises(FileNotFoundError, match="no commit 3"):
        store.as_of(3)


def test_star_schema_is_queryable_through_sql_views(spark, store):
    store.create_views()
    joined_df = spark.sql(
        "FROM fact_transactions JOIN dim_categories USING (category_id)"
    )
    assert to_tuples(joined_df.groupBy("main_cat").agg(F.sum("amount"))) == [
        ("餐饮", 6)
    ]


def test_rejects_invalid_store_locations(spark, store, awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_existing_store(spark, str(tmp_path / "elsewhere"))
    with pytest.raises(FileExistsError):
        attach_star_schema(spark, awkward_dir, store.location)
