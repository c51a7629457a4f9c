"""Parse statement text fields into typed values. Invalid input yields null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billflow.functions.text import strip
from billflow.schemas import EXPENSE, INCOME

# Casting alone would also accept exponents, bare years, time zones and the year 0.
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_SLASH_TIMESTAMP_PATTERN = r"\A([0-9]{4})/([0-9]{2})/([0-9]{2} [0-9]{2}:[0-9]{2})\z"


def parse_amount(text: Column) -> Column:
    """Parse a yuan amount, rounding half away from zero to two decimal places.

    Commas are ignored, but currency symbols make the amount invalid.
    """

    def parse_decimal(value: Column) -> Column:
        return F.when(value.rlike(_DECIMAL_PATTERN), value.try_cast("decimal(10,2)"))

    # Try the raw value first: cleanup is rarely needed and costs more than parsing.
    return F.coalesce(
        parse_decimal(text), parse_decimal(strip(F.replace(text, F.lit(","))))
    )


def parse_time(text: Column) -> Column:
    """Parse a valid local timestamp formatted exactly as `yyyy-MM-dd HH:mm:ss`."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def without_currency(amount: Column) -> Column:
    """Repair an amount: strip it, then remove one leading ¥ and one trailing 元 (yuan)."""
    return F.regexp_replace(strip(amount), r"\A¥|元\z", "")


def complete_time(time: Column) -> Column:
    """Repair a timestamp formatted exactly as `yyyy/MM/dd HH:mm` to `yyyy-MM-dd HH:mm:00`."""
    return F.regexp_replace(time, _SLASH_TIMESTAMP_PATTERN, "$1-$2-$3:00")


def encode_direction(text: Column) -> Column:
    """Encode 收入 (income) as 0 and 支出 (expense) as 1."""
    return F.when(text == "收入", INCOME).when(text == "支出", EXPENSE)
