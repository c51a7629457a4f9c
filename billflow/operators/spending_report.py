"""The full spending report, computed in one pass over the facts, as rows or a single document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billflow.functions.calendar import day_of, within_hours
from billflow.functions.money import IS_EXPENSE, IS_INCOME, format_money, total
from billflow.operators.dimensions import join_categories

# Maps each report series to the field name of its items in the output document.
SERIES = {
    "expense_by_category": "main_cat",
    "income_by_category": "main_cat",
    "daily_expense": "trade_date",
    "night_expense": "trade_hour",
}
SUMMARY_FIELDS = ("total_income", "total_expense", "balance")

# How aggregated facts map to report items: (condition, section, item, sort key, amount).
_CONTRIBUTIONS = [
    (IS_EXPENSE, "expense_by_category", "main_cat", "0", "amount"),
    (IS_INCOME, "income_by_category", "main_cat", "0", "amount"),
    (IS_EXPENSE, "daily_expense", "CAST(day AS STRING)", "unix_date(day)", "amount"),
    (IS_EXPENSE, "night_expense", "CAST(night_hour AS STRING)", "night_hour", "amount"),
    (IS_INCOME, "summary", "'total_income'", "1", "amount"),
    (IS_EXPENSE, "summary", "'total_expense'", "2", "amount"),
    (IS_INCOME, "summary", "'balance'", "3", "amount"),
    (IS_EXPENSE, "summary", "'balance'", "3", "-amount"),
]


def build_report_rows(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Return one row per `section` and `item`, with its `position`, `total` and the report period.

    Categories are ranked by total, days and hours chronologically. The summary is always present
    and includes the uncategorised facts that the category breakdowns exclude. Window functions
    run only on the aggregated report rows, about one per day.
    """
    night_hour = F.when(within_hours("trade_time"), F.hour("trade_time")).alias(
        "night_hour"
    )
    fact_totals = (
        facts.where(f"{IS_INCOME} OR {IS_EXPENSE}")
        .groupBy(
            "direction", "category_id", day_of("trade_time").alias("day"), night_hour
        )
        .agg(total().alias("amount"))
    )
    contributions = ", ".join(
        f"struct('{section}' AS section, IF({condition}, {item}, NULL) AS item, "
        f"{sort_key} AS place, {amount} AS amount)"
        for condition, section, item, sort_key, amount in _CONTRIBUTIONS
    )
    summary_defaults = ", ".join(
        f"('summary', '{item}', {n}, 0)"
        for n, item in enumerate(SUMMARY_FIELDS, start=1)
    )
    item_totals = (
        join_categories(fact_totals, categories, how="left")
        .selectExpr(f"inline(array({contributions}))")
        .where("item IS NOT NULL")
        .union(facts.sparkSession.sql(f"VALUES {summary_defaults}"))
        .groupBy("section", "item", "place")
        .agg(total().alias("total"))
    )
    expense_day = "IF(section = 'daily_expense', date_from_unix_date(place), NULL)"
    return item_totals.selectExpr(
        "*",
        f"min({expense_day}) OVER () AS start_date",
        f"max({expense_day}) OVER () AS end_date",
    ).selectExpr(
        "section",
        "item",
        "rank() OVER (PARTITION BY section ORDER BY place, total DESC) AS position",
        "total",
        "start_date",
        "end_date",
    )


def build_report_dataset(report_rows: DataFrame) -> DataFrame:
    """Pivot `build_report_rows` output into one row: period, summary and four sorted series.

    Amounts are formatted as strings.
    """
    formatted_total = format_money(F.col("total"))

    def collect_series(section: str, item_field: str) -> Column:
        entry = F.struct(
            F.col("item").alias(item_field), formatted_total.alias("total")
        ).alias("entry")
        entries = F.collect_list(
            F.when(F.col("section") == section, F.struct("position", entry))
        )
        return F.sort_array(entries)["entry"].alias(section)

    def get_summary_value(item: str) -> Column:
        return F.max(
            F.when(F.expr(f"section = 'summary' AND item = '{item}'"), formatted_total)
        ).alias(item)

    return report_rows.agg(
        F.expr("min(start_date) AS start_date"),
        F.expr("max(end_date) AS end_date"),
        *(get_summary_value(item) for item in SUMMARY_FIELDS),
        *(
            collect_series(section, item_field)
            for section, item_field in SERIES.items()
        ),
    )
