"""Income and spending reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billflow.operators import forecast, profiles, reports
from billflow.plans.report import publish_owner_reports, publish_report
from billflow.queries.inputs import QueryInputs
from billflow.workspace import new_folder


def spending_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the spending report and return its breakdowns, time series and totals as rows."""
    store = QueryInputs(spark, data_dir).new_store()
    return publish_report(spark, store.location, new_folder(spark, "report"))


def folder_monthly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each owner's monthly report, computed directly from their statements."""
    inputs = QueryInputs(spark, data_dir)
    return publish_owner_reports(
        inputs.bill, inputs.classifier, new_folder(spark, "owner-reports")
    )


def expense_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by total spending."""
    inputs = QueryInputs(spark, data_dir)
    return reports.expense_by_category(inputs.facts, inputs.categories)


def income_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by total income."""
    inputs = QueryInputs(spark, data_dir)
    return reports.income_by_category(inputs.facts, inputs.categories)


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time sum and count of expenses per category."""
    inputs = QueryInputs(spark, data_dir)
    return reports.category_summary(inputs.facts, inputs.categories)


def daily_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spending by calendar day."""
    return reports.daily_expense(QueryInputs(spark, data_dir).facts)


def night_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spending between 22:00 and 04:00 by hour."""
    return reports.night_expense(QueryInputs(spark, data_dir).facts)


def net_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total income, total expense, the net balance and the period covered."""
    return reports.net_balance(QueryInputs(spark, data_dir).facts)


def monthly_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate expenses by month and category, with the month-over-month change."""
    inputs = QueryInputs(spark, data_dir)
    return reports.monthly_category_summary(inputs.facts, inputs.categories)


def essential_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each month's spending into essential, discretionary and uncategorised."""
    inputs = QueryInputs(spark, data_dir)
    return reports.essential_spending(inputs.facts, inputs.categories)


def top_merchants_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by spending in each category."""
    inputs = QueryInputs(spark, data_dir)
    return reports.top_merchants_by_category(
        inputs.facts, inputs.merchants, inputs.categories
    )


def daily_balance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series of income, spending, weekly spending and running balance."""
    return reports.daily_balance_trend(QueryInputs(spark, data_dir).facts)


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the report's totals with its breakdowns for each month."""
    inputs = QueryInputs(spark, data_dir)
    return reports.report_reconciliation(inputs.facts, inputs.categories)


def approx_expense_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles for typical and unusually large expenses per category."""
    inputs = QueryInputs(spark, data_dir)
    return profiles.expense_quantiles(inputs.facts, inputs.categories)


def forecast_daily_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast and actual daily spending per category over the last four weeks."""
    inputs = QueryInputs(spark, data_dir)
    return forecast.backtest_daily_expense(inputs.facts, inputs.categories)
