"""Tests that approximate aggregates stay within their stated error bounds."""

import bisect
from collections import defaultdict

import pytest

from billflow.operators.profiles import frequent_counterparties, monthly_distinct_counts
from billflow.queries import records, reports
from billflow.schemas import BILL_ROWS, CATEGORIES, FACTS
from tests.helpers import assert_same_rows, make_df, read_rows, to_tuples


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    rows_by_month = defaultdict(list)
    for row in read_rows(data_dir, BILL_ROWS):
        rows_by_month[f"{row['arrived_at']:%Y-%m}"].append(row)
        rows_by_month["all"].append(row)
    result = to_tuples(records.approx_monthly_distincts(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted(rows_by_month)
    for month, count, *estimates in result:
        assert count == len(rows_by_month[month])
        for column, estimate in zip(("trans_no", "counterparty"), estimates):
            exact = len({row[column] for row in rows_by_month[month]} - {None, ""})
            assert abs(estimate - exact) <= max(0.05 * exact, 3)


def test_empty_input_returns_grand_total_row(spark):
    assert_same_rows(
        monthly_distinct_counts(make_df(spark, BILL_ROWS, [])), [("all", 0, 0, 0)]
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    labels = {
        row["category_id"]: row["main_cat"] for row in read_rows(data_dir, CATEGORIES)
    }
    amounts = defaultdict(list)
    for fact in read_rows(data_dir, FACTS):
        if fact["direction"] == 1 and fact["category_id"] in labels:
            bisect.insort(amounts[labels[fact["category_id"]]], fact["amount"])
    result = to_tuples(reports.approx_expense_quantiles(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted(amounts)
    for label, count, *estimates in result:
        assert count == len(amounts[label])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                n
                for n, amount in enumerate(amounts[label], start=1)
                if amount == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_finds_counterparty_at_frequency_threshold_among_rare_values(spark):
    name_expr = "CASE WHEN id % 200 = 0 THEN 'just' WHEN id % 2 = 1 THEN 'hot' ELSE string(id) END"
    bill_df = spark.range(100_000, numPartitions=7).selectExpr(
        f"{name_expr} AS counterparty"
    )
    expected = [("hot", 50_000, 100_000), ("just", 500, 100_000)]
    assert_same_rows(frequent_counterparties(bill_df), expected)


@pytest.mark.parametrize("share", [0.0004, 0.000001])
def test_finds_all_frequent_counterparties_at_low_thresholds(spark, share):
    bill_df = spark.range(20_000).selectExpr("string(id % 2000) AS counterparty")
    assert frequent_counterparties(bill_df, share).count() == 2000
