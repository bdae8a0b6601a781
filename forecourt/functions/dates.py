"""Date ranges and calendar expressions that do not depend on the session time zone."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnOrName, as_column

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


@dataclass(frozen=True)
class Period:
    """An inclusive date range. A bound of None leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    @classmethod
    def looking_back(cls, today: date, days: int) -> Self:
        """Return the period covering today and the given number of days before it."""
        return cls(today - timedelta(days), today)

    @classmethod
    def following(cls, today: date, days: int) -> Self:
        """Return the period covering the given number of days, starting tomorrow."""
        return cls(today + timedelta(1), today + timedelta(days))

    @classmethod
    def years(cls, start_year: int, end_year: int) -> Self:
        return cls(date(start_year, 1, 1), date(end_year, 12, 31))

    @classmethod
    def months_around(cls, today: date, months: int) -> Self:
        """Return the period covering the current month and the given number of full months before and after it."""
        return cls(
            _shift_month_start(today, -months),
            _shift_month_start(today, months + 1) - timedelta(1),
        )

    def contains(self, day: ColumnOrName) -> Column:
        """Check whether a date falls within the period. Null dates evaluate to false."""
        day = as_column(day)
        in_range = day.isNotNull()
        if self.start:
            in_range &= day >= self.start
        if self.end:
            in_range &= day <= self.end
        return in_range

    def touches_year(self, year: ColumnOrName) -> Column:
        """Check whether a year overlaps the period. Used for marts stored at yearly grain."""
        year = as_column(year)
        overlaps = year.isNotNull()
        if self.start:
            overlaps &= year >= self.start.year
        if self.end:
            overlaps &= year <= self.end.year
        return overlaps


ALL_TIME = Period()


def _shift_month_start(day: date, month_offset: int) -> date:
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_label(day: ColumnOrName) -> Column:
    """Format a date as yyyy-MM."""
    return F.substring(as_column(day).cast("string"), 1, 7)


def year_start(year: ColumnOrName) -> Column:
    return F.make_date(as_column(year), F.lit(1), F.lit(1))


def year_end(year: ColumnOrName) -> Column:
    return F.make_date(as_column(year), F.lit(12), F.lit(31))


def inclusive_day_count(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Count the days in a date range, including both endpoints."""
    return F.datediff(end_date, start_date) + 1


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. A plain literal would be interpreted in the Python process's time zone."""
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
