"""Forecast daily spending per category and backtest it on a holdout period."""

from __future__ import annotations

from pyspark.sql import DataFrame

from billflow.functions.calendar import day_of
from billflow.functions.money import MONEY
from billflow.operators.reports import category_summary

# Exponential decay: an observation's weight halves every this many days.
_HALF_LIFE_DAYS = 120

# Daily totals above this quantile are treated as one-off purchases and capped at it.
_OUTLIER_QUANTILE = 0.95

# Weight, in days, of the prior that shrinks each weekday's mean towards the category mean.
_PRIOR_DAYS = 2


def backtest_daily_expense(
    facts: DataFrame, categories: DataFrame, horizon: int = 28
) -> DataFrame:
    """Return `actual` spending for the last `horizon` days, with two predictions from earlier days.

    `baseline` is the unweighted mean for the same weekday. `forecast` weights recent days more,
    caps outliers and shrinks each weekday towards the category mean. The result is empty if the
    history is shorter than twice the horizon. All windows process one row per category and day.
    """
    dated_facts = facts.withColumn("day", day_of("trade_time"))
    day_window = "OVER (PARTITION BY main_cat ORDER BY day)"
    # Zero-fill the gap after each day with expenses, and before each category's first such day.
    series = (
        category_summary(dated_facts, categories, ["day"])
        .selectExpr(
            "*", "min(day) OVER () AS first_day", "max(day) OVER () AS last_day"
        )
        .where(f"datediff(last_day, first_day) + 1 >= {2 * horizon:d}")
        .selectExpr(
            "*",
            f"datediff(IF(lag(day) {day_window} IS NULL, first_day, day), day) AS since",
            f"datediff(coalesce(lead(day) {day_window} - 1, last_day), day) AS until",
        )
        .selectExpr("*", "explode(sequence(since, until)) AS later")
        .selectExpr(
            "main_cat",
            "day + later AS trade_date",
            f"CAST(IF(later = 0, total_amount, 0) AS {MONEY}) AS actual",
            f"datediff(last_day, day + later) - {horizon:d} AS age",
        )
    )

    category_window = "OVER (PARTITION BY main_cat)"
    weekday_window = "OVER (PARTITION BY main_cat, weekday(trade_date))"
    clipped = f"greatest(least(past, percentile(past, {_OUTLIER_QUANTILE}) {category_window}), 0)"
    category_mean = f"sum(weighted) {category_window} / sum(weight) {category_window}"
    return (
        series.selectExpr(
            "*",
            "IF(age >= 0, double(actual), NULL) AS past",
            f"IF(age >= 0, pow(0.5, age / {_HALF_LIFE_DAYS}), 0) AS weight",
        )
        .selectExpr("*", f"weight * {clipped} AS weighted")
        .selectExpr(
            "*",
            f"avg(past) {weekday_window} AS baseline",
            f"(sum(weighted) {weekday_window} + {_PRIOR_DAYS} * {category_mean})"
            f" / (sum(weight) {weekday_window} + {_PRIOR_DAYS}) AS forecast",
        )
        .where("age < 0")
        .select("main_cat", "trade_date", "actual", "baseline", "forecast")
    )
