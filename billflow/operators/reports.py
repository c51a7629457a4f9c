"""Income and spending reports.

Reports include every status and use the fact's own category, not its merchant's. Facts are
aggregated before any join, so joins and windows process one row per category, day or month
regardless of the size of the fact table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.functions.calendar import (
    NIGHT_END_HOUR,
    NIGHT_START_HOUR,
    day_of,
    month_of,
    within_hours,
)
from billflow.functions.money import (
    IS_EXPENSE,
    IS_INCOME,
    MONEY,
    format_money,
    safe_divide,
    total,
)
from billflow.operators.dimensions import join_categories
from billflow.operators.joins import lookup_join
from billflow.schemas import EXPENSE, INCOME

_COUNT_EXPR = "count(*) AS transaction_count"
_SUM_COUNTS_EXPR = "sum(transaction_count) AS transaction_count"
_BALANCE_EXPR = f"CAST(total_income - total_expense AS {MONEY})"


def filter_direction(facts: DataFrame, direction: int) -> DataFrame:
    return facts.where(f"direction = {direction:d}")


def filter_hours(
    facts: DataFrame, start: int = NIGHT_START_HOUR, end: int = NIGHT_END_HOUR
) -> DataFrame:
    """Filter facts to the hours from `start` up to `end`. Defaults to night hours."""
    return facts.where(within_hours("trade_time", start, end))


def with_month(facts: DataFrame) -> DataFrame:
    return facts.withColumn("trade_month", month_of("trade_time"))


def totals_by_label(
    facts: DataFrame, categories: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Sum and count facts per `main_cat` and `group_by`, excluding uncategorised facts."""
    category_totals = facts.groupBy(*group_by, "category_id").agg(
        total().alias("total"), F.expr(_COUNT_EXPR)
    )
    return (
        join_categories(category_totals, categories)
        .groupBy(*group_by, "main_cat")
        .agg(total("total").alias("total"), F.expr(_SUM_COUNTS_EXPR))
    )


def category_summary(
    facts: DataFrame, categories: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the `total_amount` and count of expenses per category and any `group_by` columns."""
    totals = totals_by_label(filter_direction(facts, EXPENSE), categories, group_by)
    return totals.withColumnRenamed("total", "total_amount")


def rank_by_total(totals: DataFrame) -> DataFrame:
    """Rank categories by descending total, adding `share` and `position`. Ties rank equally."""
    return totals.withColumns(
        {
            "share": safe_divide(F.col("total"), F.expr("sum(total) OVER ()")),
            "position": F.expr("rank() OVER (ORDER BY total DESC)"),
        }
    ).orderBy("position", "main_cat")


def expense_by_category(facts: DataFrame, categories: DataFrame) -> DataFrame:
    return rank_by_total(totals_by_label(filter_direction(facts, EXPENSE), categories))


def income_by_category(facts: DataFrame, categories: DataFrame) -> DataFrame:
    return rank_by_total(totals_by_label(filter_direction(facts, INCOME), categories))


def daily_expense(facts: DataFrame) -> DataFrame:
    """Return spending per calendar day, sorted by date. Days without expenses are omitted."""
    return (
        filter_direction(facts, EXPENSE)
        .groupBy(day_of("trade_time").alias("trade_date"))
        .agg(total().alias("total"), F.expr(_COUNT_EXPR))
        .orderBy("trade_date")
    )


def night_expense(facts: DataFrame) -> DataFrame:
    """Return late-night spending per hour of the day, sorted by hour (0 to 3, 22, 23)."""
    return (
        filter_hours(filter_direction(facts, EXPENSE))
        .groupBy(F.expr("hour(trade_time) AS trade_hour"))
        .agg(total().alias("total"), F.expr(_COUNT_EXPR))
        .orderBy("trade_hour")
    )


def net_balance(facts: DataFrame) -> DataFrame:
    """Return one row with total income, total expense, net balance and the expense date range."""
    expense_day = F.when(F.expr(IS_EXPENSE), day_of("trade_time"))
    totals = facts.agg(
        total(where=IS_INCOME).alias("total_income"),
        total(where=IS_EXPENSE).alias("total_expense"),
        F.min(expense_day).alias("start_date"),
        F.max(expense_day).alias("end_date"),
    )
    return totals.select(
        "total_income",
        "total_expense",
        F.expr(_BALANCE_EXPR).alias("balance"),
        format_money(F.expr(_BALANCE_EXPR)).alias("balance_text"),
        "start_date",
        "end_date",
    )


def monthly_category_summary(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Return expenses per month and category, with the change from the previous calendar month."""
    previous_amount_expr = """
        sum(total_amount) OVER (
            PARTITION BY main_cat
            ORDER BY year(trade_month) * 12 + month(trade_month)
            RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING
        )
    """
    return (
        category_summary(with_month(facts), categories, ["trade_month"])
        .withColumn(
            "previous_amount",
            F.expr(f"CAST(coalesce({previous_amount_expr}, 0) AS {MONEY})"),
        )
        .withColumn(
            "change", F.expr(f"CAST(total_amount - previous_amount AS {MONEY})")
        )
    )


def essential_spending(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Split each month's expenses into essential, discretionary and uncategorised."""
    category_totals = (
        with_month(filter_direction(facts, EXPENSE))
        .groupBy("trade_month", "category_id")
        .agg(total().alias("amount"))
    )
    essential_total = total(where="is_essential != 0")
    return (
        lookup_join(
            category_totals,
            categories.select("category_id", "is_essential"),
            "category_id",
        )
        .groupBy("trade_month")
        .agg(
            essential_total.alias("essential"),
            total(where="is_essential = 0").alias("discretionary"),
            total(where="is_essential IS NULL").alias("uncategorised"),
            safe_divide(essential_total, total()).alias("essential_share"),
        )
    )


def report_reconciliation(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Total all facts by month and flow, split into categorised, uncategorised and orphaned."""
    flow_expr = (
        f"CASE WHEN {IS_INCOME} THEN 'income' WHEN {IS_EXPENSE} THEN 'expense' END"
    )
    category_totals = (
        with_month(facts)
        .groupBy(
            "trade_month",
            F.expr(f"coalesce({flow_expr}, 'neither') AS flow"),
            "category_id",
        )
        .agg(F.expr("count(*) AS facts"), total().alias("amount"))
    )
    return (
        join_categories(category_totals, categories, how="left")
        .groupBy("trade_month", "flow")
        .agg(
            F.expr("sum(facts) AS facts"),
            total().alias("total"),
            total(where="main_cat IS NOT NULL").alias("categorised"),
            total(where="category_id IS NULL").alias("uncategorised"),
            total(where="category_id IS NOT NULL AND main_cat IS NULL").alias(
                "orphaned"
            ),
        )
    )


def top_merchants_by_category(
    facts: DataFrame, merchants: DataFrame, categories: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` merchants by total expense in each category.

    Spark applies the limit within each task before it shuffles by category.
    """
    totals = totals_by_label(filter_direction(facts, EXPENSE), categories, ["peer_id"])
    return (
        totals.join(merchants, "peer_id")
        .selectExpr(
            "main_cat",
            "row_number() OVER (PARTITION BY main_cat ORDER BY total DESC, peer_id) AS position",
            "peer_id",
            "coalesce(refined_name, original_name) AS display_name",
            "total",
            "transaction_count",
        )
        .where(f"position <= {top_n:d}")
    )


def daily_balance_trend(facts: DataFrame) -> DataFrame:
    """Return a gap-filled daily series of income, expense, 7-day expense and running balance."""
    active_days = (
        facts.where(f"{IS_INCOME} OR {IS_EXPENSE}")
        .groupBy(day_of("trade_time").alias("day"))
        .agg(
            total(where=IS_INCOME).alias("income"),
            total(where=IS_EXPENSE).alias("expense"),
        )
    )
    # Fill date gaps with zero-amount rows between each active day and the next.
    all_days = (
        active_days.selectExpr(
            "*", "coalesce(lead(day) OVER (ORDER BY day) - 1, day) AS until"
        )
        .selectExpr("*", "explode(sequence(0, datediff(until, day))) AS later")
        .selectExpr(
            "day + later AS trade_date",
            "IF(later = 0, income, 0) AS income",
            "IF(later = 0, expense, 0) AS expense",
        )
    )
    rolling_7d_window = "ORDER BY trade_date ROWS 6 PRECEDING"
    cumulative_window = "ORDER BY trade_date ROWS UNBOUNDED PRECEDING"
    return all_days.selectExpr(
        "*",
        f"CAST(sum(expense) OVER ({rolling_7d_window}) AS {MONEY}) AS expense_7d",
        f"CAST(sum(income - expense) OVER ({cumulative_window}) AS {MONEY}) AS running_balance",
    )


def owner_monthly_reports(transactions: DataFrame) -> DataFrame:
    """Aggregate labelled transactions into summary metrics per `folder` and month."""
    flagged = with_month(transactions).withColumn(
        "at_night", within_hours("trade_time")
    )
    label_totals = flagged.groupBy("folder", "trade_month", "main_cat").agg(
        F.expr("count(*) AS transactions"),
        F.expr(f"bool_or({IS_EXPENSE}) AS has_expense"),
        total(where=IS_INCOME).alias("income"),
        total(where=IS_EXPENSE).alias("expense"),
        total(where=f"{IS_EXPENSE} AND at_night").alias("night"),
    )
    category_sort_key = (
        "IF(has_expense AND main_cat IS NOT NULL, struct(-expense, main_cat), NULL)"
    )
    return label_totals.groupBy("folder", "trade_month").agg(
        F.expr("sum(transactions) AS transactions"),
        total("income").alias("total_income"),
        total("expense").alias("total_expense"),
        total("income - expense").alias("balance"),
        total("night").alias("night_expense"),
        F.expr(f"min({category_sort_key}).main_cat AS top_category"),
    )
