"""Exact decimal aggregation and formatting of monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billflow.schemas import EXPENSE, INCOME

MONEY = "DECIMAL(20,2)"

IS_INCOME = f"direction = {INCOME}"
IS_EXPENSE = f"direction = {EXPENSE}"


def total(amount: str = "amount", where: str | None = None) -> Column:
    """Sum `amount` over the rows matching the SQL predicate `where`; 0 if none match."""
    filtered_amount = (
        amount if where is None else f"CASE WHEN {where} THEN {amount} END"
    )
    return F.expr(f"CAST(coalesce(sum({filtered_amount}), 0) AS {MONEY})")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in full double precision, returning null if `denominator` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def format_money(amount: Column) -> Column:
    """Format an amount with two decimal places and no thousands separators."""
    return amount.cast(MONEY).cast("string")
