"""Date and time helpers, and the four KPI lookback periods relative to the run time."""

from __future__ import annotations

import calendar
from collections.abc import Mapping
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.functions.columns import ColumnOrName

# Each period's start and end, in months before the run time. The two most recent are open-ended.
PERIOD_MONTHS = {
    "last3": (3, None),
    "prior3": (6, 3),
    "last6": (6, None),
    "prior6": (12, 6),
}
VISIT_PERIODS = ("last3", "prior3")


def period_boundaries(run_time: datetime) -> dict[str, Column]:
    """Return the start dates of the 3-, 6- and 12-month lookback windows, keyed by ``since_<n>``.

    Subtracting months keeps the day of the month, clamped to the month end. Sales are dated at
    midnight, so the boundary day belongs to the older period unless the run time is also midnight.
    """
    run_date = F.lit(run_time.date())
    offset_days = int(run_time.time() != time.min)
    months = sorted({start for start, _ in PERIOD_MONTHS.values()})
    return {
        f"since_{n}": F.date_add(F.add_months(run_date, -n), offset_days)
        for n in months
    }


def period_conditions(
    boundaries: Mapping[str, Column], date_col: str = "calendar_date"
) -> dict[str, Column]:
    """Return a predicate for each period that checks whether ``date_col`` falls within it."""
    on_or_after = {
        name: F.col(date_col) >= start_date for name, start_date in boundaries.items()
    }
    conditions = {}
    for name, (start, end) in PERIOD_MONTHS.items():
        start_condition = on_or_after[f"since_{start}"]
        conditions[name] = (
            start_condition
            if end is None
            else start_condition & ~on_or_after[f"since_{end}"]
        )
    return conditions


def period_conditions_at(run_time: datetime) -> dict[str, Column]:
    """Return each period's ``calendar_date`` predicate for the given run time."""
    return period_conditions(period_boundaries(run_time))


def timestamp_ntz_literal(timestamp: datetime | str) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``F.lit`` would apply the system time zone."""
    return F.lit(str(timestamp)).cast("timestamp_ntz")


def month_index(date_col: ColumnOrName) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)


def month_end(day: date, offset_months: int = 0) -> date:
    """Return the last day of the month that is ``offset_months`` after the month of ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + offset_months, 12)
    return date(year, month + 1, calendar.monthrange(year, month + 1)[1])


def month_ends_through(day: date, count: int = 12) -> list[date]:
    """Return the latest ``count`` month ends on or before ``day``, oldest first."""
    latest_offset = 0 if day == month_end(day) else -1
    return [
        month_end(day, latest_offset - months_back)
        for months_back in reversed(range(count))
    ]
