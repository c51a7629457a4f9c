"""Date and time expressions for local timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NIGHT_START_HOUR = 22
NIGHT_END_HOUR = 4

# Placeholder month for records without a valid timestamp.
UNDATED = "undated"


def day_of(timestamp: str) -> Column:
    return F.expr(f"CAST({timestamp} AS DATE)")


def month_of(timestamp: str) -> Column:
    """Return the month as `yyyy-MM`. Avoids `date_format`, which applies the session time zone."""
    return F.expr(f"substring(CAST(CAST({timestamp} AS DATE) AS STRING), 1, 7)")


def within_hours(
    timestamp: str, start: int = NIGHT_START_HOUR, end: int = NIGHT_END_HOUR
) -> Column:
    """Check whether the hour is in [`start`, `end`). The range may wrap around midnight."""
    logical_op = "OR" if start > end else "AND"
    return F.expr(
        f"hour({timestamp}) >= {start:d} {logical_op} hour({timestamp}) < {end:d}"
    )


def night_start_date(timestamp: str) -> Column:
    """Return the start date of the night containing the timestamp."""
    return day_of(f"{timestamp} - INTERVAL {NIGHT_END_HOUR} HOURS")
