"""Tests for quarantine replay, using synthetic invalid records and hand-computed results."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from billflow.operators.classify import Classifier
from billflow.operators.facts import denormalize_facts
from billflow.operators.integrity import check_integrity
from billflow.plans.load import ingest_bills
from billflow.plans.quarantine import replay_quarantine
from billflow.schemas import BILL_ROWS, QUARANTINE
from billflow.sources.store import Store
from tests.awkward_tables import masked
from tests.helpers import (
    assert_same_rows,
    bill_rows,
    make_df,
    record,
    make_rules,
    to_tuples,
)

NOON = datetime(2026, 4, 10, 12)

QUARANTINE_CASES = [
    (record("1", "飞驰单车", " ¥7元\t"), "bad_amount", "valid", "duplicate"),
    (
        record("2", "新店", "1,200.50元", "2026/03/01 08:30"),
        "bad_amount",
        "valid",
        "added",
    ),
    (
        record("2", "北门面馆", time="2026/03/02 09:00"),
        "bad_time",
        "valid",
        "duplicate",
    ),
    (record("3", amount="¥¥5"), "bad_amount", "bad_amount", "rejected"),
    (
        record("4", amount="¥5", time="2026/02/30 10:00"),
        "bad_amount",
        "bad_time",
        "rejected",
    ),
    (record("5", time="2026/3/1 08:30"), "bad_time", "bad_time", "rejected"),
    (record("", amount="¥5"), "bad_amount", "no_number", "rejected"),
    (record("6", status="x" * 17), "too_long", "too_long", "rejected"),
]


def test_replay_loads_repaired_records_once_and_keeps_invalid_quarantined(
    spark, tmp_path
):
    classifier = Classifier(make_rules(spark, ("面馆", "餐饮"), ("单车", "交通")))
    location = str(tmp_path)
    rows = bill_rows(
        1,
        [
            *(fields for fields, *_ in QUARANTINE_CASES),
            record("1"),
            record("7", time=""),
        ],
    )
    ingest_bills(
        make_df(spark, BILL_ROWS, rows + rows[:2]), Store(spark, location), classifier
    )

    store, replayed_df = replay_quarantine(spark, location, classifier)
    expected = [
        (row_no, *result)
        for row_no, (_, *result) in enumerate(QUARANTINE_CASES, start=19)
    ]
    assert_same_rows(
        replayed_df.select("row_no", "old_verdict", "verdict", "outcome"), expected
    )
    columns = ("trans_hash", "trade_time", "amount", "merchant_name", "main_cat")
    assert_same_rows(
        denormalize_facts(*store.star()).select(*columns),
        [
            (masked("1"), NOON, 10, "北门面馆", "交通"),
            (
                masked("2"),
                datetime(2026, 3, 1, 8, 30),
                Decimal("1200.50"),
                "新店",
                "餐饮",
            ),
        ],
    )
    rejected_rows = [
        (row_no, verdict)
        for row_no, _, verdict, outcome in expected
        if outcome == "rejected"
    ]
    assert_same_rows(store.read(QUARANTINE).select("row_no", "verdict"), rejected_rows)
    assert store.version == 2 and check_integrity(*store.star()).isEmpty()

    rerun_store, replayed_df = replay_quarantine(spark, location, classifier)
    assert rerun_store.version == 2 and set(to_tuples(replayed_df, "outcome")) == {
        ("rejected",)
    }

    custom_repairs = {"status": lambda status: F.left(status, F.lit(16))}
    _, replayed_df = replay_quarantine(spark, location, classifier, custom_repairs)
    assert to_tuples(replayed_df.where("outcome = 'added'"), "trans_hash") == [
        (masked("6"),)
    ]


def test_replay_rejects_repair_of_trans_hash(spark, tmp_path):
    with pytest.raises(ValueError, match="trans_hash"):
        replay_quarantine(
            spark, str(tmp_path), Classifier(make_rules(spark)), {"trans_hash": F.trim}
        )
