"""Tests for load output, idempotency and failure recovery."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from billflow import workspace
from billflow.operators.classify import Classifier
from billflow.operators.facts import denormalize_facts, build_merchant_directory
from billflow.operators.integrity import check_integrity
from billflow.plans.exports import (
    EMPTY_FOLDERS,
    load_exports,
    mask_exports,
    rebuild_store,
    workbook_to_report,
)
from billflow.plans.load import LoadOptions, RejectedInputError, ingest_bills
from billflow.schemas import (
    BILL_ROWS,
    CATEGORIES,
    FACTS,
    LOAD_LOG,
    MERCHANTS,
    QUARANTINE,
)
from billflow.sources import store as store_module
from billflow.sources.export_files import BatchLimits
from billflow.sources.filesystem import Location
from billflow.sources.store import Store
from tests.awkward_tables import masked
from tests.helpers import (
    assert_same_rows,
    bill_rows,
    list_copy_files,
    make_csv_statement,
    drop_files,
    make_df,
    record,
    make_rules,
    to_tuples,
    make_xlsx_statement,
)


@pytest.fixture
def classifier(spark):
    return Classifier(
        make_rules(spark, ("面馆", "餐饮"), ("单车", "交通"), ("Café", "餐饮"))
    )


@pytest.fixture
def load(spark, classifier, tmp_path):
    """Return a function that loads records into the test store as a single statement."""

    def load_records(file_id, records, **options):
        bill_df = make_df(spark, BILL_ROWS, bill_rows(file_id, records))
        return ingest_bills(
            bill_df, Store(spark, str(tmp_path)), classifier, LoadOptions(**options)
        )

    return load_records


def read_store_contents(store):
    tables = (FACTS, MERCHANTS, CATEGORIES, QUARANTINE, LOAD_LOG)
    return [sorted(to_tuples(store.read(table).drop("created_at"))) for table in tables]


def test_deduplication_keeps_first_values_and_last_category(load):
    records = [
        record("1", "北门面馆", "5.00"),
        record("1", "飞驰单车", "9.00"),
        record("1", "无名小铺", "7.00"),
        record("2", "Café"),
        record("3", "cafe"),
        record("4", amount="¥1"),
    ]
    store = load(1, records)
    facts_df = denormalize_facts(*store.star()).select(
        "trans_id", "amount", "merchant_name", "main_cat"
    )
    expected = [
        (1, 5, "北门面馆", "交通"),
        (2, 10, "Café", "餐饮"),
        (3, 10, "Café", None),
    ]
    assert_same_rows(facts_df, expected)
    merchants = [
        (1, "北门面馆", 1),
        (2, "飞驰单车", 2),
        (3, "无名小铺", None),
        (4, "Café", 1),
    ]
    assert_same_rows(store.read(MERCHANTS).drop("refined_name"), merchants)
    categories = [(1, "餐饮", "餐饮", 0), (2, "交通", "交通", 0)]
    assert_same_rows(store.read(CATEGORIES).drop("created_at"), categories)
    assert to_tuples(store.read(QUARANTINE), "verdict", "trans_hash") == [
        ("bad_amount", masked("4"))
    ]
    assert check_integrity(*store.star()).isEmpty()

    assert read_store_contents(load(1, records)) == read_store_contents(store)


def test_updates_only_facts_with_changed_category(load, tmp_path):
    def count_update_rows():
        files = tmp_path.glob("fact_transactions.category_id/**/*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    load(1, [record("1"), record("2")])
    load(2, [record("1"), record("2")])
    assert count_update_rows() == 0
    load(3, [record("1"), record("2", "飞驰单车")])
    assert count_update_rows() == 1


def test_merchant_deduplication_normalizes_stroked_letters_and_sharp_s(load):
    names = [
        "Łódź",
        "Lodz",
        "Straße",
        "STRASSE",
        "Smørrebrød",
        "Smorrebrod",
        "Đà Nẵng",
        "Da Nang",
    ]
    store = load(
        1, [record(str(n), name) for n, name in enumerate([*names, "Da  Nang"])]
    )
    assert_same_rows(
        store.read(MERCHANTS).select("original_name"), zip([*names[::2], "Da  Nang"])
    )


def test_options_forward_fill_direction_and_keep_notes(load):
    directions = ["/", "支出", "/", "收入", "/"]
    records = [
        record(str(n), direction_raw=d, raw_note="note")
        for n, d in enumerate(directions)
    ]
    records.insert(2, record("blank", time="", direction_raw="收入"))
    facts_df = (
        load(1, records, carry_direction=True, keep_notes=True)
        .read(FACTS)
        .orderBy("trans_id")
    )
    assert to_tuples(facts_df, "direction", "raw_note") == [
        (d, "note") for d in (None, 1, 1, 0, 0)
    ]


def test_strict_load_fails_without_committing(spark, load, tmp_path):
    with pytest.raises(RejectedInputError, match="1 records"):
        load(1, [record("1"), record("")], strict=True)
    assert Store(spark, str(tmp_path)).version == 0


def test_plaintext_transaction_number_is_never_written(
    spark, load, tmp_path, monkeypatch
):
    monkeypatch.setattr(Location, "remove", Location.remove_at_exit)
    monkeypatch.setattr(workspace, "shared_root", lambda _: str(tmp_path / "shared"))
    trans_no = "4200000000000000000000000777"
    text_fields = dict.fromkeys(
        ["product_desc", "merchant_order_no", "raw_note"], trans_no
    )
    load(
        1,
        [
            record(trans_no, **text_fields),
            record(trans_no, time="never", **text_fields),
        ],
    )

    written = str(
        [
            pq.ParquetFile(file).read().to_pylist()
            for file in tmp_path.rglob("*.parquet")
        ]
    )
    assert any(tmp_path.glob("shared/billflow/scratch-*/*.parquet"))
    assert masked(trans_no) in written
    assert trans_no not in written


STATEMENTS = {
    "a/1.csv": make_csv_statement([record("1"), [], record("2", time="never")]),
    "b/1.csv": make_csv_statement([record("3", "别家"), record("4", amount="¥4")]),
    "b/2.csv": b"\xff made-up damage",
    "b/3.CSV": make_csv_statement([record("5")]),
    "a/2.csv": make_csv_statement([record("6"), record("7")[:8]]),
    "a/3.csv": make_csv_statement(
        [record("1", "飞驰单车"), record("8", "新店", "2.50")[:9]]
    ),
}


def test_load_resumed_after_crash_matches_uninterrupted_load(
    spark, classifier, tmp_path, monkeypatch
):
    inbox = drop_files(tmp_path / "inbox", STATEMENTS)
    baseline_store = load_exports(spark, inbox, str(tmp_path / "whole"), classifier)
    assert_same_rows(
        baseline_store.read(LOAD_LOG).drop("file_id", "folder", "arrived_at"),
        [
            ("1.csv", "committed", None, 3, 1, 10),
            ("1.csv", "refused", "bad_amount", 2, 0, 0),
            ("2.csv", "unreadable", "not_utf8", 0, 0, 0),
            ("2.csv", "refused", "short_record", 2, 0, 0),
            ("3.csv", "committed", None, 2, 1, Decimal("2.50")),
        ],
    )
    assert to_tuples(baseline_store.read(QUARANTINE), "verdict") == [("bad_time",)]
    assert len(list_copy_files(tmp_path / "whole" / "masked")) == 4

    def crash_at_second_commit(spark, text, location, version):
        if version == 2:
            raise OSError("made-up crash")
        original_publish(spark, text, location, version)

    location = str(tmp_path / "resumed")
    original_publish = store_module.publish_text
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(store_module, "publish_text", crash_at_second_commit)
        load_exports(spark, inbox, location, classifier, wave_size=BatchLimits(files=3))
    assert to_tuples(Store(spark, location).read(FACTS), "trans_hash") == [
        (masked("1"),)
    ]

    resumed_store = load_exports(spark, inbox, location, classifier)
    assert read_store_contents(resumed_store) == read_store_contents(baseline_store)
    assert (
        load_exports(spark, inbox, location, classifier).version
        == resumed_store.version
    )


def test_loads_empty_and_hidden_files(spark, classifier, tmp_path):
    names = ["bob/a.csv", "_amy/a.csv", "bob/_b.csv", "bob/.c.csv", "_x=1/[d].csv"]
    files = {name: make_csv_statement([record(name)]) for name in names}
    inbox = drop_files(
        tmp_path / "_in [1]", files | {"bob/empty.csv": b"", "bob/.other": b"x"}
    )
    for _ in range(2):
        store = load_exports(spark, inbox, str(tmp_path / "store"), classifier)
    expected_log = [(name.rpartition("/")[2], "committed", 1) for name in names]
    log_df = store.read(LOAD_LOG).select("file_name", "outcome", "new_facts")
    assert_same_rows(log_df, [*expected_log, ("empty.csv", "committed", 0)])
    facts_df = store.read(FACTS).select("trans_id", "trans_hash")
    assert_same_rows(facts_df, enumerate(map(masked, names), start=1))
    assert store.version == 1


def test_store_rebuilt_from_masked_copies_matches_original(spark, classifier, tmp_path):
    inbox = drop_files(tmp_path / "inbox", STATEMENTS)
    loaded_store = load_exports(spark, inbox, str(tmp_path / "loaded"), classifier)
    mask_exports(spark, inbox, str(tmp_path / "copies"))
    rebuild_args = (
        spark,
        str(tmp_path / "copies"),
        str(tmp_path / "rebuilt"),
        classifier,
    )
    rebuilt_store = rebuild_store(*rebuild_args)
    assert (
        read_store_contents(rebuilt_store)[:-1]
        == read_store_contents(loaded_store)[:-1]
    )
    assert_same_rows(
        build_merchant_directory(*rebuilt_store.star()),
        [
            ("北门面馆", 1, "餐饮", 1, 10, 0, masked("1")),
            ("飞驰单车", 2, "交通", 0, 0, 0, None),
            ("新店", 3, None, 1, Decimal("2.50"), 0, masked("8")),
        ],
    )
    with pytest.raises(FileExistsError):
        rebuild_store(*rebuild_args)


def test_loads_only_latest_workbook_per_folder(spark, classifier, tmp_path):
    files = {
        "a/微信支付账单(2).xlsx": make_xlsx_statement([record("1", amount="3")]),
        "a/微信支付账单(1).xlsx": make_xlsx_statement([record("2")]),
        "b/微信支付账单(1).xlsx": make_xlsx_statement([record("3")]),
        "b/微信支付账单(2).xlsx": make_xlsx_statement(
            [record("4"), record("5", amount="x")]
        ),
        "c/预算表.xlsx": make_xlsx_statement([record("6")]),
        "d/微信支付账单(1).xlsx": make_xlsx_statement([record("7")]),
        "d/微信支付账单(2).xlsx": b"",
    }
    inbox = drop_files(tmp_path / "inbox", files)
    location = str(tmp_path / "store")
    for _ in range(2):
        report_df = workbook_to_report(
            spark, inbox, location, str(tmp_path / "report"), classifier
        )
        assert to_tuples(report_df.where("item = 'total_expense'"), "total") == [(3,)]

    store = Store(spark, location)
    outcomes = [("committed",), ("refused",), ("unreadable",)]
    assert_same_rows(store.read(LOAD_LOG).select("outcome"), outcomes)
    assert to_tuples(store.read(EMPTY_FOLDERS)) == [(f"file:{inbox}/c",)]
    for subdir in ("converted", "masked"):
        assert len(list_copy_files(tmp_path / "store" / subdir)) == 2
