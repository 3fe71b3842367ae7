"""Date ranges, reporting periods and month arithmetic."""

from calendar import monthrange
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from enum import StrEnum
from typing import Self

ONE_DAY = timedelta(days=1)


class Grain(StrEnum):
    """The granularity of a reporting period."""

    DAY = "day"
    MONTH = "month"
    QUARTER = "quarter"
    YEAR = "year"

    @property
    def months(self) -> int:
        """The number of whole months in a period."""
        return {Grain.DAY: 0, Grain.MONTH: 1, Grain.QUARTER: 3, Grain.YEAR: 12}[self]

    def start(self, day: date) -> date:
        """Return the first day of the period containing ``day``."""
        if self is Grain.DAY:
            return day
        return date(day.year, day.month - (day.month - 1) % self.months, 1)

    def end(self, day: date) -> date:
        """Return the last day of the period containing ``day``."""
        if self is Grain.DAY:
            return day
        return add_months(self.start(day), self.months) - ONE_DAY


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range, empty if ``last`` is before ``first``."""

    first: date
    last: date

    @classmethod
    def year(cls, year: int, first_month: int = 1) -> Self:
        """Return the calendar or fiscal year starting in ``first_month`` and ending in ``year``."""
        start_date = date(year if first_month == 1 else year - 1, first_month, 1)
        return cls(start_date, add_months(start_date, 12) - ONE_DAY)

    def __and__(self, other: Self | None) -> Self:
        if other is None:
            return self
        return DateRange(max(self.first, other.first), min(self.last, other.last))

    @property
    def days(self) -> int:
        """The number of days in the range."""
        return max(0, (self.last - self.first).days + 1)

    @property
    def is_whole_months(self) -> bool:
        """Whether the range starts and ends on month boundaries."""
        return self.first.day == 1 and self.last == Grain.MONTH.end(self.last)

    @property
    def runs(self) -> tuple[Self]:
        """This range as a one-element tuple, for compatibility with ``DaySet.runs``."""
        return (self,)

    def split(self, grain: Grain) -> list[Self]:
        """Split the range into consecutive periods. The first and last may be partial."""
        periods, start_date = [], self.first
        while start_date <= self.last:
            periods.append(DateRange(start_date, min(grain.end(start_date), self.last)))
            start_date = periods[-1].last + ONE_DAY
        return periods

    def to_date(self, grain: Grain) -> Self:
        """Return the period-to-date range (such as MTD, QTD or YTD) ending on ``last``."""
        return DateRange(grain.start(self.last), self.last)

    def shifted(self, months: int) -> Self:
        """Shift the range by ``months``. Full months map to full months, regardless of length."""
        end_date = add_months(self.last, months)
        if (self.to_date(Grain.MONTH) & self).is_whole_months:
            end_date = Grain.MONTH.end(end_date)
        return DateRange(add_months(self.first, months), end_date)

    def trailing(self, months: int) -> Self:
        """Return the trailing months ending on ``last``, as full months if it is a month end."""
        exclusive_start = add_months(self.last, -months)
        if self.last == Grain.MONTH.end(self.last):
            exclusive_start = Grain.MONTH.end(exclusive_start)
        return DateRange(exclusive_start + ONE_DAY, self.last)


@dataclass(frozen=True)
class DaySet:
    """Possibly non-contiguous dates, such as all Mondays in a year, stored as sorted ranges."""

    runs: tuple[DateRange, ...]

    @classmethod
    def of(cls, days: Iterable[date]) -> Self:
        """Build a set from already sorted dates, merging consecutive days into ranges."""
        ranges = []
        for day in days:
            is_consecutive = ranges and ranges[-1].last + ONE_DAY == day
            ranges.append(DateRange(ranges.pop().first if is_consecutive else day, day))
        return cls(tuple(ranges))

    def to_date(self, grain: Grain) -> DateRange:
        """Return the period-to-date range (such as MTD, QTD or YTD) ending on the latest date."""
        return self.runs[-1].to_date(grain)

    def shifted(self, months: int) -> Self:
        """Shift every range by ``months``. Shifted ranges may overlap on a month's last day."""
        return DaySet(tuple(date_range.shifted(months) for date_range in self.runs))

    def trailing(self, months: int) -> DateRange:
        """Return the trailing months ending on the latest date."""
        return self.runs[-1].trailing(months)


def add_months(day: date, months: int) -> date:
    """Add months to a date, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))
