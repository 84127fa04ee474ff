"""Reporting periods, defined as ranges of service days."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"a period cannot end ({self.end}) before it starts ({self.start})"
            )

    @staticmethod
    def year(year: int) -> Period:
        """Return the period covering a calendar year."""
        return Period(date(year, 1, 1), date(year + 1, 1, 1))

    @property
    def days(self) -> int:
        """The period's length in days."""
        return (self.end - self.start).days

    def holds(self, column: str = "calendar_date") -> Column:
        """Return a filter for dates within the period that supports predicate pushdown."""
        return (col(column) >= lit(self.start)) & (col(column) < lit(self.end))

    def months(self) -> list[Month]:
        """Return the calendar months that overlap the period, in order."""
        months = []
        day = self.start
        while day < self.end:
            months.append(Month.containing(day))
            day = months[-1].end
        return months


class Month(Period):
    """A period that is exactly one calendar month."""

    @classmethod
    def containing(cls, day: date) -> Month:
        """Return the month containing ``day``."""
        start = date(day.year, day.month, 1)
        return cls(start, (start + timedelta(days=31)).replace(day=1))

    @classmethod
    def before(cls, run_date: date, months_back: int = 1) -> Month:
        """Return the reporting month ``months_back`` months before ``run_date``; 1 is last month."""
        return cls.containing(run_date).shifted(-months_back)

    @classmethod
    def parse(cls, stamp: str) -> Month:
        """Parse a month in ``yyyyMM`` format."""
        return cls.containing(datetime.strptime(stamp, "%Y%m"))

    @property
    def stamp(self) -> str:
        """The month as ``yyyyMM``, the format used in file names and ``month_stamp`` columns."""
        return f"{self.start.year:04d}{self.start.month:02d}"

    def __str__(self) -> str:
        return self.stamp

    def shifted(self, months: int) -> Month:
        """Return this month offset by ``months``; negative values go back in time."""
        year, month = divmod(self.start.year * 12 + self.start.month - 1 + months, 12)
        return Month.containing(date(year, month + 1, 1))

    def through(self, end_month: Month) -> Period:
        """Return the period from this month through ``end_month``, inclusive."""
        return Period(self.start, end_month.end)

    def with_prior(self) -> Period:
        """Return the period covering the previous month and this one."""
        return self.shifted(-1).through(self)
