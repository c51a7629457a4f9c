"""Test category history across corrections, loads and withdrawals against hand-computed results."""

from datetime import datetime
from decimal import Decimal

import pytest

from billflow.operators.classify import Classifier
from billflow.plans.category_trail import (
    category_history,
    enable_category_trail,
    restore_corrections,
)
from billflow.plans.load import LoadOptions, ingest_bills
from billflow.plans.maintenance import apply_fixes
from billflow.plans.report import publish_report
from billflow.plans.withdrawal import withdraw_statements
from billflow.schemas import (
    BILL_ROWS,
    CATEGORIES,
    CATEGORY_TRAIL,
    FACTS,
    FIXES,
    MERCHANTS,
)
from billflow.sources.store import StarSchema, write_star_schema
from tests.awkward_tables import masked
from tests.helpers import (
    assert_same_rows,
    bill_rows,
    make_df,
    record,
    make_rules,
    to_tuples,
)


@pytest.fixture
def store(spark, tmp_path):
    """Create a store with facts 1-4, using ids as transaction numbers. Facts 1-3 are dining."""
    defaults = {
        "trade_time": datetime(2026, 1, 1),
        "amount": Decimal(1),
        "direction": 1,
    }
    facts = [
        {
            "trans_id": n,
            "trans_hash": masked(str(n)),
            "peer_id": peer_id,
            "category_id": category_id,
            **defaults,
        }
        for n, peer_id, category_id in [(1, 7, 1), (2, 8, 1), (3, 8, 1), (4, 8, 4)]
    ]
    merchants = make_df(spark, MERCHANTS, [(7, "北门面馆", None, 1), (8, "无名小铺")])
    categories = make_df(spark, CATEGORIES, [(1, "餐饮"), (2, "交通"), (3, "餐饮")])
    return write_star_schema(
        StarSchema(make_df(spark, FACTS, facts), merchants, categories),
        f"{tmp_path}/store",
    )


def load(store, file_id, records):
    classifier = Classifier(make_rules(store.spark, ("面馆", "餐饮"), ("超市", "购物")))
    bill_df = make_df(store.spark, BILL_ROWS, bill_rows(file_id, records))
    return ingest_bills(bill_df, store, classifier, LoadOptions(keep_history=True))


def assert_history(store, periods):
    expected = [(masked(str(number)), *rest) for number, *rest in periods]
    assert_same_rows(category_history(store.spark, store.location), expected)


def test_restores_corrections_overwritten_by_load(spark, store, tmp_path, any_size):
    with pytest.raises(FileNotFoundError, match="no trail"):
        category_history(spark, store.location)
    fixes = [
        (1, "merchant_facts", None, 7, None, 2),
        (2, "transaction", None, None, 2, None, "购物"),
        (3, "merchant", "北门面馆", None, None, None),
        (4, "transaction", None, None, 3, None, "餐饮"),
    ]
    fixes = make_df(spark, FIXES, fixes)
    corrected = apply_fixes(fixes, enable_category_trail(spark, store.location))
    load(corrected, 9, [record("1"), record("2"), record("3", "晨光超市"), record("5")])
    for _ in range(2):
        restored = restore_corrections(spark, store.location, fixes, corrected.version)

    assert_history(
        restored,
        [
            (1, 2, 3, "餐饮", None, None),
            (1, 3, 4, "交通", 1, None),
            (1, 4, 5, "餐饮", None, 9),
            (1, 5, None, "交通", 1, None),
            (2, 2, 3, "餐饮", None, None),
            (2, 3, 4, None, 2, None),
            (2, 4, 5, "餐饮", None, 9),
            (2, 5, None, None, 2, None),
            (3, 2, 4, "餐饮", None, None),
            (3, 4, 5, "购物", None, 9),
            (3, 5, None, "餐饮", 4, None),
            (4, 2, None, None, None, None),
            (5, 4, None, "餐饮", None, 9),
        ],
    )
    assert restored.read(CATEGORY_TRAIL).count() == 13
    assert to_tuples(restored.read(MERCHANTS).where("peer_id = 7"), "category_id") == [
        (None,)
    ]
    for version, dining_total in [(1, 3), (3, 1), (4, 12), (5, 11)]:
        report = publish_report(
            spark, store.location, f"{tmp_path}/report", as_of=version
        )
        assert to_tuples(report.where("item = '餐饮'"), "total") == [(dining_total,)]


def test_withdrawal_closes_period_unless_another_file_supplies_fact(spark, store):
    after_first_load = load(
        enable_category_trail(spark, store.location),
        1,
        [record("5", "超市"), record("6")],
    )
    load(after_first_load, 2, [record("6")])
    withdrawn = withdraw_statements(
        spark, store.location, make_df(spark, "file_id BIGINT", [(1,)])
    )
    initial_periods = [
        (n, 2, None, "餐饮" if n < 4 else None, None, None) for n in range(1, 5)
    ]
    assert_history(
        withdrawn,
        [*initial_periods, (5, 3, 5, "购物", None, 1), (6, 3, None, "餐饮", None, 1)],
    )
