"""Test query results against hand-computed values, using synthetic rows that cover edge cases."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from billflow import schemas
from billflow.operators.integrity import check_integrity
from billflow.queries import get_named_queries
from billflow.queries.inputs import QueryInputs
from billflow.schemas import (
    BILL_ROWS,
    CATEGORIES,
    FACTS,
    FIXES,
    MERCHANTS,
    MODEL_REPLIES,
    RULES,
)
from billflow.sources.store import STAR_TABLES, Store, attach_star_schema
from billflow.taxonomy import DEFAULT_TAXONOMY
from tests.awkward_tables import masked
from tests.helpers import (
    assert_same_rows,
    bill_rows,
    make_df,
    record,
    to_tuples,
    write_table,
)

LABELS = [
    (1, "餐饮", "", 1),
    (2, "交通", "", 1),
    (3, "娱乐", "", 0),
    (4, "教育", "", 1),
]
KEYWORDS = [(1, "面馆", "餐饮"), (2, "单车", "交通"), (3, "酒店", "住宿")]


def fact(trans_id, time, amount, peer_id=None, category_id=None, direction=1):
    values = (
        datetime.fromisoformat(time),
        None,
        Decimal(amount),
        direction,
        None,
        "支付成功",
    )
    return (trans_id, *values, masked(str(trans_id)), peer_id, category_id)


FOUR_EXPENSES = [
    fact(1, "2026-04-11 12:25:28", "10.00", 1, 4),
    fact(2, "2026-04-11 12:17:49", "1.45", 2, 2),
    fact(3, "2026-04-10 20:07:09", "1.45", 3, 3),
    fact(4, "2026-04-10 17:24:04", "14.80", 4, 4),
]

MIXED_FACTS = [
    fact(1, "2026-01-31 22:00:00", "1", 1, 1),
    fact(2, "2026-01-31 21:59:59", "2", 1, 3),
    fact(3, "2026-02-01 03:59:59", "4", 2, None),
    fact(4, "2026-02-01 04:00:00", "8", 2, 99),
    fact(5, "2026-02-07 00:00:00", "-12", 9, 1),
    fact(6, "2026-02-06 23:00:00", "32", 1, 3, direction=0),
    fact(7, "2026-02-09 23:00:00", "64", 1, 1, direction=None),
]


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Run a named query on the given rows. Any store it creates is under `tmp_path / "store"`."""
    store_path = str(tmp_path / "store")
    monkeypatch.setattr(
        QueryInputs,
        "new_store",
        lambda _: attach_star_schema(spark, str(tmp_path), store_path),
    )

    def run_query(
        name, bill=(), facts=(), merchants=(), rules=KEYWORDS, fixes=(), replies=()
    ):
        tables = [BILL_ROWS, FACTS, MERCHANTS, RULES, FIXES, MODEL_REPLIES, CATEGORIES]
        for table, rows in zip(
            tables, [bill, facts, merchants, rules, fixes, replies, LABELS]
        ):
            write_table(tmp_path, table, rows)
        write_table(tmp_path, schemas.TAXONOMY, DEFAULT_TAXONOMY.categories)
        return get_named_queries()[name](spark, str(tmp_path)).toArrow()

    return run_query


@pytest.fixture
def stored(spark, tmp_path):
    """Read selected columns from a table that the query wrote to the store."""
    return (
        lambda table, *columns: Store(spark, str(tmp_path / "store"))
        .read(table)
        .select(*columns)
    )


def test_report_values_and_sort_order_for_four_expenses(run, as_if_large):
    small_amount = Decimal("1.45")
    large_amount = Decimal("24.80")
    total = Decimal("27.70")
    summary = [
        ("教育", large_amount, 2),
        ("交通", small_amount, 1),
        ("娱乐", small_amount, 1),
    ]
    assert_same_rows(run("category_summary", facts=FOUR_EXPENSES), summary)
    ranking = to_tuples(
        run("expense_by_category", facts=FOUR_EXPENSES), "main_cat", "position"
    )
    assert ranking == [("教育", 1), ("交通", 2), ("娱乐", 2)]
    daily_totals = [
        (date(2026, 4, 10), Decimal("16.25"), 2),
        (date(2026, 4, 11), Decimal("11.45"), 2),
    ]
    assert to_tuples(run("daily_expense", facts=FOUR_EXPENSES)) == daily_totals
    balance = (0, total, -total, "-27.70", date(2026, 4, 10), date(2026, 4, 11))
    assert to_tuples(run("net_balance", facts=FOUR_EXPENSES)) == [balance]
    for query_name in ("income_by_category", "night_expense"):
        assert to_tuples(run(query_name, facts=FOUR_EXPENSES)) == []

    fixes = [(1, "merchant_facts", None, 3, None, 2)]
    corrected = run("correct_and_summarize", facts=FOUR_EXPENSES, fixes=fixes)
    assert_same_rows(
        corrected, [("教育", large_amount, 2), ("交通", 2 * small_amount, 2)]
    )


def test_daily_and_night_expenses_are_sorted_ascending(run, as_if_large):
    facts = [
        fact(n, f"2026-03-{28 - n:02d} {(7 * n) % 24:02d}:00:00", "1")
        for n in range(24)
    ]
    assert run("night_expense", facts=facts)["trade_hour"].to_pylist() == [
        0,
        1,
        2,
        3,
        22,
        23,
    ]
    assert [
        day.day for day, *_ in to_tuples(run("daily_expense", facts=facts))
    ] == list(range(5, 29))


@pytest.mark.parametrize(
    "name, expected",
    {
        "night_expense": [(0, -12, 1), (3, 4, 1), (22, 1, 1)],
        "essential_spending": [
            ("2026-01", 1, 2, 0, 1 / 3),
            ("2026-02", -12, 0, 12, None),
        ],
        "report_reconciliation": [
            ("2026-01", "expense", 2, 3, 3, 0, 0),
            ("2026-02", "expense", 3, 0, -12, 4, 8),
            ("2026-02", "income", 1, 32, 32, 0, 0),
            ("2026-02", "neither", 1, 64, 64, 0, 0),
        ],
        "daily_balance_trend": [
            (date(2026, 1, 31), 0, 3, 3, -3),
            (date(2026, 2, 1), 0, 12, 15, -15),
            *((date(2026, 2, day), 0, 0, 15, -15) for day in range(2, 6)),
            (date(2026, 2, 6), 32, 0, 15, 17),
            (date(2026, 2, 7), 0, -12, 0, 29),
        ],
        "monthly_category_summary": [
            ("2026-01", "餐饮", 1, 1, 0, 1),
            ("2026-01", "娱乐", 2, 1, 0, 2),
            ("2026-02", "餐饮", -12, 1, 1, -13),
        ],
        "top_merchants_by_category": [
            ("餐饮", 1, 1, "北门", 1, 1),
            ("娱乐", 1, 1, "北门", 2, 1),
        ],
        "category_drift": [("餐饮", "娱乐", 2, 1, 2), ("交通", "none", 2, 1, 12)],
        "rule_usage": [
            (1, "面馆", 2, 2, 6),
            (2, "单车", 1, 0, 0),
            (3, "酒店", 0, 0, 0),
        ],
    }.items(),
)
def test_reports_on_mixed_facts(run, name, expected):
    merchants = [(1, "北门面馆", "北门", 1), (2, "单车面馆面馆", None, 2)]
    assert_same_rows(run(name, facts=MIXED_FACTS, merchants=merchants), expected)


def test_ingest_counts(run):
    first_file_rows = bill_rows(
        1, [record("1"), record("5"), record("5"), record(""), record("6", time="")]
    )
    bill = (
        first_file_rows
        + first_file_rows[1:2]
        + bill_rows(2, [record("5"), record("6")])
    )
    expected = [(1, 5, 1, 1, 1, 1, 1), (2, 2, 0, 0, 0, 1, 1)]
    assert_same_rows(run("ingest_counts", bill, FOUR_EXPENSES), expected)


def test_reexport_conflicts_checks_only_latest_export(run):
    facts = [fact(n, "2026-04-10 12:00:00", "10") for n in (1, 2)]
    bill = bill_rows(1, [record("1", amount="99"), record("2")])
    bill += bill_rows(
        2, [record("1", amount="10"), record("2", amount="9", status=None)]
    )
    expected = [(2, 2, 20, ["amount", "status"], 10, 9, "")]
    assert_same_rows(run("reexport_conflicts", bill, facts), expected)


def test_nested_and_adjacent_statements_have_no_coverage_gap(run):
    periods = enumerate([(1, 10), (2, 3), (11, 12), (15, 15)], start=1)
    bill = [
        row
        for file_id, days in periods
        for row in bill_rows(
            file_id, [record("1", time=f"2026-01-{d:02d} 23:59:59") for d in days]
        )
    ]
    bill += bill_rows(5, [record("", time="2026-01-13 00:00:00")])
    expected = [("inbox/a", date(2026, 1, 13), date(2026, 1, 14), 2)]
    assert_same_rows(run("statement_coverage_gaps", bill), expected)


def test_leak_audit_matches_only_complete_digit_sequences(run):
    leaking_record = record(
        "11\t", product_desc="a11,22,22", merchant_order_no="112", raw_note="22"
    )
    expected = [(1, 19, "product_desc", 2, True), (1, 19, "raw_note", 1, False)]
    assert_same_rows(
        run("masking_leak_audit", bill_rows(1, [leaking_record, record("22")]) * 2),
        expected,
    )


def test_repeated_charge_window_is_sixty_seconds_inclusive(run):
    times = enumerate(["12:00:00", "12:01:00", "12:02:01"], start=1)
    charges = [record(str(n), time=f"2026-04-10 {time}") for n, time in times]
    bill = bill_rows(1, [*charges, charges[0], record("4", amount="10.01")])
    expected = [(masked("2"), masked("1"), "inbox/a", "北门面馆", 10, 60)]
    assert_same_rows(run("repeated_charges", bill), expected)


def test_recurring_payment_requires_three_consecutive_months(run):
    months = ["2025-11", "2025-12", "2025-12", "2026-01", "2026-03", "2026-04"]
    bill = bill_rows(
        1, [record(str(n), time=f"{m}-01 00:00:00") for n, m in enumerate(months)]
    )
    expected = [("inbox/a", "北门面馆", 10, "2025-11", "2026-01", 3, 4)]
    assert_same_rows(run("recurring_payments", bill), expected)


def test_load_overwrites_corrections_with_conflicting_labels(run):
    labels = ["交通", "餐饮", "no such label", "交通"]
    fixes = [
        (10 + n, "transaction", None, None, n, None, label)
        for n, label in enumerate(labels, start=1)
    ]
    bill = bill_rows(
        1, [record("1"), record("2"), record("3"), record("4", "无名小铺")]
    )
    result = run("corrections_undone_by_load", bill, FOUR_EXPENSES, fixes=fixes)
    assert_same_rows(result, [(1, 11, "交通", "餐饮"), (3, 13, None, "餐饮")])


def test_rule_is_shadowed_by_first_earlier_substring_keyword(run):
    rules = [(1, "北门面馆", "餐饮"), (2, "面馆", "餐饮"), (3, "面馆", "其他")]
    rules += [(4, "北门面馆二", "餐饮"), (5, "Inn", "住宿"), (6, "inn", "住宿")]
    expected = [(3, "面馆", 2, "面馆", True), (4, "北门面馆二", 1, "北门面馆", False)]
    assert_same_rows(run("shadowed_rules", rules=rules), expected)


def test_monthly_reports_are_computed_independently_per_folder(run):
    night_record = record("2", "飞驰单车", time="2026-04-30 23:00:00")
    bill = bill_rows(
        1, [record("1"), night_record, record("3", amount="25", direction_raw="收入")]
    )
    bill += bill_rows(
        2, [record("1", "无名小铺", "7"), record("1", "无名小铺", "8")], "inbox/b"
    )
    expected = [
        ("inbox/a", "2026-04", 3, 25, 20, 5, 10, "交通"),
        ("inbox/b", "2026-04", 1, 0, 7, -7, 0, None),
    ]
    assert_same_rows(run("folder_monthly_reports", bill), expected)


def test_classification_falls_back_to_latest_model_reply(run):
    replies = [
        (1, "北门面馆", "交通"),
        (2, "书屋", "娱乐"),
        (3, "书屋", "教育"),
        (4, "小铺", None),
    ]
    agreement = [("餐饮", "交通", 1, 0), ("none", "教育", 1, 1), ("none", "none", 1, 0)]
    assert_same_rows(run("rule_model_agreement", replies=replies), agreement)

    names = enumerate(["北门面馆", "北门面馆", "书屋", "小铺"])
    bill = bill_rows(1, [record(str(n), name) for n, name in names])
    shares = [
        ("rule", 2, 1, 20, 0.5),
        ("model", 1, 1, 10, 0.25),
        ("none", 1, 1, 10, 0.25),
    ]
    coverage = run("classification_coverage", bill, replies=replies)
    assert_same_rows(coverage, [("2026-04", *share) for share in shares])


@pytest.mark.parametrize(
    "name, table, column, expected",
    [
        (
            "upsert_merchants",
            MERCHANTS,
            "original_name",
            {1: "北门面馆", 2: "云海酒店", 3: "新店"},
        ),
        (
            "upsert_categories",
            CATEGORIES,
            "is_essential",
            {1: 1, 2: 1, 3: 0, 4: 1, 5: 0},
        ),
        ("append_new_transactions", FACTS, "peer_id", {1: 1, 2: 2, 3: 3}),
        # The new category must skip id 5, which a stored fact holds as a dangling foreign key.
        ("assign_merchant_category", MERCHANTS, "category_id", {1: 3, 2: 6}),
        ("assign_transaction_category", FACTS, "category_id", {1: 6, 2: 5}),
        ("correct_merchants", MERCHANTS, "category_id", {1: 1, 2: None}),
        ("correct_merchant_facts", FACTS, "category_id", {1: 4, 2: 2}),
        ("correct_transactions", FACTS, "category_id", {1: None, 2: 5}),
    ],
)
def test_individual_steps_write_results_to_store(
    run, stored, name, table, column, expected
):
    run(
        name,
        bill=bill_rows(1, [record("1", "云海酒店"), record("7", "新店")]),
        facts=[fact(1, "2026-01-01", "1", 1, 4), fact(2, "2026-02-01", "2", 2, 5)],
        merchants=[(1, "北门面馆", None, 3), (2, "云海酒店")],
        fixes=[
            (1, "merchant", "北门面馆", None, None, 1),
            (2, "merchant_facts", None, 2, None, 2),
            (3, "transaction", None, None, 1, None, "no such label"),
        ],
    )
    assert_same_rows(stored(table, table.key, column), expected.items())


def test_statement_chains_link_on_exact_transaction_number_match(run):
    numbers_by_file = {
        1: ["a", "b"],
        2: ["c", "c"],
        3: ["b", "c"],
        4: ["a\t", ""],
        5: ["", None],
    }
    bill = [
        row
        for file_id, numbers in numbers_by_file.items()
        for row in bill_rows(file_id, map(record, numbers))
    ]
    expected = [(1, 1, 3, 3), (2, 1, 3, 3), (3, 1, 3, 3), (4, 4, 1, 1), (5, 5, 1, 0)]
    assert_same_rows(run("statement_chains", bill), expected)


def test_merchant_families_merge_on_compound_names_but_not_short_names(run):
    names = [
        "北门面馆",
        "晨光超市",
        "北门面馆&晨光超市",
        "晨光超市二店",
        "面馆",
        "面馆",
        "abc",
        "ABC",
    ]
    families = run("merchant_families", merchants=list(enumerate(names, start=1)))
    assert_same_rows(families, [(n, 1, 4) if n < 5 else (n, n, 1) for n in range(1, 9)])


def test_keyword_fragment_requires_four_merchants_and_80_percent_agreement(run):
    categories_by_stem = {
        "面馆": [1, 1, 1, 1, 2],
        "单车": [2, 2, 2, 1],
        "书屋": [4, 4, 4, None, 99],
    }
    labeled_stems = [
        (stem, category)
        for stem, category_ids in categories_by_stem.items()
        for category in category_ids
    ]
    merchants = [
        (n, f"{stem}{chr(97 + n)}{stem}", None, c)
        for n, (stem, c) in enumerate(labeled_stems)
    ]
    assert to_tuples(run("mine_keyword_fragments", merchants=merchants)) == [
        ("面馆", "餐饮", 5, 4, 0.8)
    ]


def test_new_merchants_are_deduplicated_keeping_first_spelling(run):
    first_records = [
        record("1", "Ôrvel", amount="x"),
        record("2", "北门面馆"),
        record("3", "CAFE"),
    ]
    later_records = [
        record("4", ""),
        record("5", "ORVEL"),
        record("6", "orvel"),
        record("7", "orvel "),
    ]
    bill = (
        bill_rows(1, first_records)
        + bill_rows(2, later_records)
        + bill_rows(3, later_records)
    )
    queue = run("stream_new_merchants", bill, merchants=[(1, "Café")])
    arrival_time = datetime(2026, 5, 2)
    assert_same_rows(
        queue, [("ORVEL", 2, 20, arrival_time), ("orvel ", 2, 22, arrival_time)]
    )


def test_night_window_spans_10pm_to_4am(run):
    expected = [(date(2026, 1, 31), 5, 2, 4), (date(2026, 2, 6), -12, 1, -12)]
    assert_same_rows(run("stream_night_spending", facts=MIXED_FACTS), expected)


def entry(entry_id, trans_hash, **overrides):
    values = {
        "trade_time": datetime(2026, 1, 1),
        "amount": Decimal(1),
        "trans_hash": trans_hash,
    }
    return {"entry_id": entry_id, **values, **overrides}


def test_curated_load_reports_first_validation_failure_per_entry(run, tmp_path):
    cases = [
        (entry(1, "x" * 33, amount=None), "missing_value", None),
        (entry(2, "a", status="长" * 17, peer_id=9), "too_long", None),
        (entry(3, "a", peer_id=9, category_id=9), "unknown_merchant", None),
        (entry(4, "a", peer_id=1, category_id=9), "unknown_category", None),
        (entry(5, "a", status="长" * 16), "loaded", 5),
        (entry(6, "a"), "duplicate", None),
        (entry(7, masked("1")), "duplicate", None),
        (entry(8, "A", peer_id=1, category_id=1), "loaded", 6),
    ]
    write_table(tmp_path, schemas.CURATED, [row for row, *_ in cases])
    result = run(
        "load_curated_transactions", facts=FOUR_EXPENSES, merchants=[(1, "北门面馆")]
    )
    expected = [(row["entry_id"], *outcome) for row, *outcome in cases]
    assert_same_rows(result.select(["entry_id", "outcome", "trans_id"]), expected)


def test_integrity_check_reports_all_constraint_violation_types(spark):
    facts = [fact(1, "2026-01-01", "1", 1, 1), fact(2, "2026-01-01", "1", 9, 9)]
    merchants = [(1, "Café"), (2, "CAFE", None, 9), (3, "Café ", None, 1)]
    categories = [(1, "餐饮"), (2, "餐饮"), (3, "交通")]
    entries = [
        entry(1, masked("1")),
        entry(2, None, amount=None),
        entry(3, None, peer_id=9),
    ]
    tables = zip(
        [*STAR_TABLES, schemas.CURATED], [facts, merchants, categories, entries]
    )
    expected_violations = {
        FACTS.name: [
            (1, "duplicate_hash"),
            (2, "unknown_merchant"),
            (2, "unknown_category"),
        ],
        MERCHANTS.name: [
            (1, "duplicate_name"),
            (2, "duplicate_name"),
            (2, "unknown_category"),
        ],
        CATEGORIES.name: [(1, "duplicate_label"), (2, "duplicate_label")],
        schemas.CURATED.name: [
            (1, "duplicate_hash"),
            (2, "missing_value"),
            (3, "missing_value"),
            (3, "unknown_merchant"),
        ],
    }
    violations_df = check_integrity(
        *(make_df(spark, table, rows) for table, rows in tables)
    )
    assert_same_rows(
        violations_df,
        [(name, *row) for name, rows in expected_violations.items() for row in rows],
    )
