"""Tests for streaming jobs across restarts, replays and micro-batch boundary edge cases."""

import os
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from billflow import workspace
from billflow.operators.classify import Classifier
from billflow.operators.records import ARRIVAL_KEY
from billflow.operators.versions import statement_versions
from billflow.plans.load import LoadOptions
from billflow.schemas import (
    BILL_ROWS,
    CATEGORIES,
    CLEAN_RECORDS,
    FACTS,
    FIXES,
    LOAD_LOG,
    LOADED_RECORDS,
    MERCHANTS,
    REFUSED_FIXES,
)
from billflow.sources.store import Transaction, StarSchema, Store, write_star_schema
from billflow.streaming import records, totals
from billflow.streaming.backfill import backfill
from billflow.streaming.fixes import follow_fixes
from billflow.streaming.sink import SinkConfig
from billflow.streaming.watch import watch_exports
from tests.awkward_tables import masked
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    bill_rows,
    make_csv_statement,
    make_df,
    record,
    make_rules,
    to_tuples,
)


@pytest.fixture
def destination(tmp_path):
    (tmp_path / "feed").mkdir()
    return SinkConfig(
        str(tmp_path / "store"), str(tmp_path / "checkpoint"), until_idle=True
    )


@pytest.fixture
def deliver(spark, destination, tmp_path):
    """Return a helper that appends source rows, runs a job until idle and returns its store."""

    def run_job(job, table, rows):
        source_dir = tmp_path / "feed"
        if rows:
            pq.write_table(
                make_arrow_table(table, rows),
                source_dir / f"{len(os.listdir(source_dir))}.parquet",
            )
        job(
            spark.readStream.schema(table.ddl).parquet(str(source_dir)), destination
        ).awaitTermination()
        return Store(spark, destination.store)

    return run_job


def test_replayed_batch_and_late_duplicates_are_counted_once(deliver, monkeypatch):
    def commit_and_crash(txn):
        original_commit(txn)
        raise OSError("made-up crash before Spark notes the batch as done")

    original_commit = Transaction.commit
    job = records.mask_and_validate
    first_batch = bill_rows(
        1, [record("1"), record("2", amount="x"), record("3", time="")]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "commit", commit_and_crash)
        deliver(job, BILL_ROWS, first_batch)
    assert deliver(job, BILL_ROWS, []).version == 1

    store = deliver(job, BILL_ROWS, first_batch + bill_rows(2, [record("1")]))
    expected = [("valid", 2, 20), ("bad_amount", 1, None), ("blank", 1, None)]
    assert_same_rows(records.count_verdicts(store).drop("folder"), expected)


def test_daily_totals_include_late_data_and_ignore_duplicates(deliver):
    job = totals.track_daily_expense
    store = deliver(
        job, BILL_ROWS, bill_rows(1, [record("1"), record("2", direction_raw="收入")])
    )
    assert to_tuples(store.read(totals.DAILY_TOTALS)) == [(date(2026, 4, 10), 10, 1)]

    second_batch = [
        record("1", amount="99"),
        record("2"),
        record("3", time="2001-01-01 00:00:00"),
    ]
    store = deliver(job, BILL_ROWS, bill_rows(2, second_batch))
    expected = [(date(2026, 4, 10), 10, 1), (date(2001, 1, 1), 10, 1)]
    assert_same_rows(store.read(totals.DAILY_TOTALS), expected)


def test_recategorized_transaction_moves_original_amount_to_new_category(
    spark, deliver
):
    classifier = Classifier(make_rules(spark, ("面馆", "餐饮"), ("单车", "交通")))
    job = partial(totals.track_category_totals, classifier=classifier)
    steps = [("北门面馆", "餐饮"), ("飞驰单车", "交通"), ("无名小铺", "交通")]
    for file_id, (merchant, category) in enumerate(steps, start=1):
        store = deliver(
            job, BILL_ROWS, bill_rows(file_id, [record("1", merchant, str(file_id))])
        )
        assert to_tuples(store.read(totals.CATEGORY_TOTALS)) == [
            ("2026-04", category, 1, 1)
        ]


def test_out_of_order_fix_does_not_overwrite_newer_fix(spark, destination, deliver):
    base_fact = {"trade_time": datetime(2026, 1, 1), "amount": Decimal(1), "peer_id": 7}
    facts_df = make_df(spark, FACTS, [{"trans_id": n, **base_fact} for n in (1, 2)])
    categories_df = make_df(spark, CATEGORIES, [(1, "餐饮"), (2, "交通")])
    write_star_schema(
        StarSchema(facts_df, make_df(spark, MERCHANTS, [(7, "Café")]), categories_df),
        destination.store,
    )

    deliver(follow_fixes, FIXES, [(5, "transaction", None, None, 1, None, "交通")])
    late_fixes = [
        (3, "merchant_facts", None, 7, None, 1),
        (4, "merchant", "CAFE", None, None, 2),
        (9, "merchant_facts", None, 7, None, 99),
    ]
    store = deliver(follow_fixes, FIXES, late_fixes)
    assert dict(to_tuples(store.read(FACTS), "trans_id", "category_id")) == {1: 2, 2: 1}
    assert to_tuples(store.read(MERCHANTS), "category_id") == [(2,)]
    assert to_tuples(store.read(REFUSED_FIXES), "fix_id") == [(9,)]


def test_backfill_splits_records_with_same_arrival_time_into_batches(
    spark, destination
):
    bill_df = make_df(
        spark, BILL_ROWS, bill_rows(1, [record(str(n)) for n in range(9)])
    )
    store = backfill(
        bill_df,
        ARRIVAL_KEY,
        Store(spark, destination.store),
        totals.track_daily_expense,
    )
    assert store.version == 3
    assert to_tuples(store.read(totals.DAILY_TOTALS)) == [(date(2026, 4, 10), 90, 9)]


def test_backfill_encrypts_staged_columns_and_decrypts_for_job(
    spark, destination, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "shared_root", lambda _: str(tmp_path / "shared"))
    trans_no = "4200000000000000000000000777"
    store = Store(spark, destination.store)
    bill_df = make_df(spark, BILL_ROWS, bill_rows(1, [record(trans_no)]))
    store = backfill(
        bill_df, ARRIVAL_KEY, store, records.mask_and_validate, sealed=["trans_no"]
    )
    assert to_tuples(store.read(CLEAN_RECORDS), "trans_hash") == [(masked(trans_no),)]
    (staged_file,) = tmp_path.glob("shared/**/feed/*/*.parquet")
    assert trans_no not in str(pq.read_table(staged_file).to_pydict())


def test_each_file_version_is_loaded_and_diffed_against_last_committed_version(
    spark, destination, tmp_path
):
    original = make_csv_statement(
        [record("1"), record("2"), record("3"), record("1", amount="7")]
    )
    revised = make_csv_statement(
        [record("1", amount="10"), record("2", status="已退款"), record("4")]
    )
    job_args = (
        spark,
        str(tmp_path / "feed"),
        destination,
        Classifier(make_rules(spark)),
    )
    for content in [original, b'"made-up damage', revised, revised, b""]:
        (tmp_path / "feed" / "_latest.csv").write_bytes(content)
        watch_exports(
            *job_args, LoadOptions(keep_history=True), settle_seconds=0
        ).awaitTermination()

    store = Store(spark, destination.store)
    versions_df = statement_versions(store.read(LOAD_LOG), store.read(LOADED_RECORDS))
    expected = [
        (1, "committed", 3, 3, 0, 0),
        (2, "unreadable", None, None, None, None),
        (3, "committed", 3, 1, 1, 1),
        (4, "committed", 3, 0, 0, 0),
        (5, "committed", 0, 0, 3, 0),
    ]
    assert_same_rows(versions_df.drop("folder", "file_name"), expected)
    assert store.read(FACTS).count() == 4


@pytest.mark.parametrize("second_name", ["new.csv", "a.csv"])
def test_watch_exports_handles_corrupt_files_and_restarts(
    spark, destination, tmp_path, second_name
):
    file_batches = [
        {
            "a.csv": make_csv_statement([record("1")]),
            "b.csv": b'"made-up damage',
            "c.txt": b"other",
        },
        {
            second_name: make_csv_statement(
                [record("1", amount="99"), record("2", amount="5")]
            )
        },
    ]
    for batch_index, files in enumerate(file_batches):
        for name, content in files.items():
            (tmp_path / "feed" / name).write_bytes(content)
            os.utime(tmp_path / "feed" / name, (0, 1_700_000_000 - batch_index * 10**8))
        job_args = (
            spark,
            str(tmp_path / "feed"),
            destination,
            Classifier(make_rules(spark)),
        )
        watch_exports(*job_args).awaitTermination()

    store = Store(spark, destination.store)
    assert dict(to_tuples(store.read(FACTS), "trans_id", "amount")) == {1: 10, 2: 5}
    expected_outcomes = [("committed",), ("unreadable",), ("committed",)]
    assert_same_rows(store.read(LOAD_LOG).select("outcome"), expected_outcomes)
