"""Date and wall-clock time arithmetic, independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(moment: date | str) -> Column:
    """Return a ``timestamp_ntz`` literal. ``F.lit(datetime)`` would shift with the process's time zone."""
    return F.lit(str(moment)).cast("timestamp_ntz")


def days_between(start: Column, end: Column) -> Column:
    """Return the signed number of calendar days from ``start`` to ``end``, or null if either is null."""
    return F.datediff(end, start).cast("bigint")


def month_boundaries(start: Column, end: Column) -> Column:
    """Return the signed number of month boundaries from ``start`` to ``end``: January 31 to February 1 is 1."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast(
        "bigint"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact wall-clock seconds between two ``timestamp_ntz`` values as a decimal."""
    return (end - start).cast("decimal(18,6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds between two ``timestamp_ntz`` values, rounded down."""
    return F.floor(seconds_between(start, end)).cast("bigint")


def truncate_to_day(moment: Column) -> Column:
    """Return the date part of a timestamp."""
    return moment.cast("date")


def truncate_to_month(moment: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(truncate_to_day(moment), "month")


def hour_of(moment: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would shift hours in a daylight-saving gap."""
    return truncate_to_day(moment).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(moment)
    )


@dataclass(frozen=True)
class MonthStarts:
    """A zero-indexed series of ``count`` consecutive month start dates, used as historical cutoff dates."""

    first: date
    count: int

    def __post_init__(self) -> None:
        if self.first.day != 1 or self.count < 1:
            raise ValueError(
                "month starts begin on the first of a month and hold at least one date"
            )

    def date_of(self, index: Column) -> Column:
        """Return the month start date at ``index``."""
        return F.add_months(F.lit(self.first), index.cast("int"))

    def last_until(self, moment: Column) -> Column:
        """Return the index of the last month start on or before ``moment``. The index may be out of range."""
        return month_boundaries(F.lit(self.first), moment)

    def first_after(self, moment: Column) -> Column:
        """Return the index of the first date in the series strictly after ``moment``, or null if there is none."""
        index = self.last_until(moment) + 1
        return F.when(index < self.count, F.greatest(index, F.lit(0)))

    def numbers_from(self, index: Column) -> Column:
        """Return an array of the indices from ``index`` to the end of the series."""
        return F.sequence(index, F.lit(self.count - 1))
