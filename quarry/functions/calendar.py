"""Calendar parts of a date as integer column expressions.

Week numbers count whole weeks from the first day of the year or month;
they are not ISO weeks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Origin of the elapsed-period counters of the forecasting workload.
FORECAST_ORIGIN = "2010-01-01"


def _c(date: str | Column) -> Column:
    return F.col(date) if isinstance(date, str) else date


def week_of_year(date: str | Column) -> Column:
    """``(day of year - 1) div 7``: 0..52."""
    return F.floor((F.dayofyear(_c(date)) - 1) / 7).cast("int")


def week_of_month(date: str | Column) -> Column:
    """``(day of month - 1) div 7``: 0..4."""
    return F.floor((F.dayofmonth(_c(date)) - 1) / 7).cast("int")


def month0(date: str | Column) -> Column:
    """Month number from 0."""
    return (F.month(_c(date)) - 1).cast("int")


def days_since(date: str | Column, origin: str = FORECAST_ORIGIN) -> Column:
    return F.datediff(_c(date), F.to_date(F.lit(origin)))


def elapsed(date: str | Column, days: int, origin: str = FORECAST_ORIGIN) -> Column:
    """Whole periods of ``days`` days since ``origin`` (floor division)."""
    return F.floor(days_since(date, origin) / days).cast("int")


def calendar_parts(date: str | Column, origin: str = FORECAST_ORIGIN) -> dict[str, Column]:
    """Week of year and month, month, and elapsed weeks, months, seasons and years."""
    return {
        "week_year": week_of_year(date),
        "week_month": week_of_month(date),
        "month0": month0(date),
        "week_a": elapsed(date, 7, origin),
        "month_a": elapsed(date, 30, origin),
        "season_a": elapsed(date, 90, origin),
        "year_a": elapsed(date, 365, origin),
    }


def shifted_seasons(date: str | Column, window_length: int = 4, shift_length: int = 1,
                    shift_time: int = 4) -> Column:
    """Array of ``((week + k * shift) div length) mod ceil(52 / length)`` for k < shift_time."""
    w = week_of_year(date)
    n = -(-52 // window_length)
    return F.array(*[F.pmod(F.floor((w + k * shift_length) / window_length), F.lit(n)).cast("int")
                     for k in range(shift_time)])
