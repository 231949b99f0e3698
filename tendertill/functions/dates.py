"""Calendar expressions on a line's business date, independent of locale and time zone."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
WEEKDAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()

# Sentinel end date for an open-ended validity period.
OPEN_END_DATE = date(9999, 12, 31)


@dataclass(frozen=True)
class Period:
    """A range of business dates from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    @classmethod
    def year(cls, year: int) -> "Period":
        return cls(date(year, 1, 1), date(year + 1, 1, 1))

    @classmethod
    def month(cls, year: int, month: int) -> "Period":
        start = date(year, month, 1)
        return cls(start, (start + timedelta(days=31)).replace(day=1))

    def months(self) -> list[tuple[int, int]]:
        """Return the ``(year, month)`` pairs that overlap the period."""
        first = 12 * self.start.year + self.start.month - 1
        stop = 12 * self.end.year + self.end.month - (self.end.day == 1)
        return [(index // 12, index % 12 + 1) for index in range(first, stop)]

    def of(self, lines: DataFrame) -> DataFrame:
        """Filter to lines whose business date falls within the period.

        Spark cannot prune partitions from the date, so partition columns are filtered explicitly.
        """
        business_date = F.col("business_date")
        if {"year", "month"} <= set(lines.columns):
            month = F.make_date("year", "month", F.lit(1))
            lines = lines.filter(
                (month >= self.start.replace(day=1)) & (month < self.end)
            )
        return lines.filter((business_date >= self.start) & (business_date < self.end))


def year_and_month() -> list[Column]:
    """Derive ``year`` and ``month`` columns from the business date."""
    return [
        F.year("business_date").alias("year"),
        F.month("business_date").alias("month"),
    ]


def date_key(date_col: str) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def month_name(month_col: str) -> Column:
    """Return the full English name for a month number (January = 1)."""
    return F.element_at(F.lit(MONTH_NAMES), F.col(month_col))


def month_number(name_col: str) -> Column:
    """Map a full English month name (case-insensitive) to 1-12, or null if unrecognized."""
    position = F.array_position(
        F.lit([month.lower() for month in MONTH_NAMES]), F.lower(name_col)
    )
    return F.nullif(position, F.lit(0)).cast("int")


def weekday_name(weekday_col: str) -> Column:
    """Return the full English name for a weekday number (Monday = 0)."""
    return F.get(F.lit(WEEKDAY_NAMES), F.col(weekday_col))
