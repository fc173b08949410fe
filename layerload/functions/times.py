"""Time windows, calendar months and timestamp formatting."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. ``F.lit`` alone would interpret the value in the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


@dataclass(frozen=True)
class TimeWindow:
    """A wall-clock time range with inclusive bounds, so adjacent windows overlap at their shared boundary."""

    start: datetime
    end: datetime

    def __post_init__(self):
        if self.end < self.start:
            raise ValueError(
                f"a window cannot end ({self.end}) before it starts ({self.start})"
            )

    @classmethod
    def month(cls, year: int, month: int) -> TimeWindow:
        """Return the window from midnight on the first of the month to midnight on the first of the next month."""
        return cls(
            datetime(year, month, 1), datetime(year + month // 12, month % 12 + 1, 1)
        )

    def contains(self, timestamp: Column) -> Column:
        return timestamp.between(time_literal(self.start), time_literal(self.end))

    def __str__(self) -> str:
        return f"{self.start.isoformat()}..{self.end.isoformat()}"


def month_starts(start: date, end: date) -> list[date]:
    """Return the first day of each month from the month of ``start`` through the month of ``end``."""
    month_indices = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [date(index // 12, index % 12 + 1, 1) for index in month_indices]


def month_of(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def in_months(timestamp: Column, months: Iterable[str]) -> Column:
    """Check whether a timestamp is in ``months`` (start dates), using range predicates for Parquet data skipping."""
    starts = {12 * day.year + day.month - 1 for day in map(date.fromisoformat, months)}
    ends = {index + 1 for index in starts}
    bounds = (
        [f"{n // 12:04d}-{n % 12 + 1:02d}-01" for n in sorted(edges)]
        for edges in (starts - ends, ends - starts)
    )
    predicates = (
        (timestamp >= low) & (timestamp < high)
        for low, high in zip(*bounds, strict=True)
    )
    return reduce(operator.or_, predicates, F.lit(False))


def monthly_windows_containing(timestamp: Column) -> Column:
    """Return the start dates of the monthly windows containing a timestamp: two on a month boundary, otherwise one."""
    month = month_of(timestamp)
    on_boundary = timestamp == month.cast("timestamp_ntz")
    return F.when(on_boundary, F.array(month, F.add_months(month, -1))).otherwise(
        F.array(month)
    )


def format_timestamp(timestamp: Column, fixed_fraction: bool = False) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` and the fraction: without trailing zeros or, if fixed, with all six digits.

    ``date_format`` is of no use here, as it moves times that fall in a daylight-saving gap of the session's zone.
    """
    text = timestamp.cast("string")
    if not fixed_fraction:
        return text
    fraction = F.rpad(F.split_part(text, F.lit("."), F.lit(2)), 6, "0")
    return F.concat(F.substring_index(text, ".", 1), F.lit("."), fraction)
