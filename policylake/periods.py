"""Reporting periods and the defaults used by the jobs."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

from policylake.functions.utc import utc_midnight_literal


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month containing ``day``, shifted by ``month_offset`` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class Period:
    """A UTC date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"a period must end after it starts: {self.start} to {self.end}"
            )

    @property
    def last_day(self) -> date:
        return self.end - timedelta(days=1)

    @property
    def days(self) -> int:
        return (self.end - self.start).days

    @property
    def months(self) -> int:
        """The number of calendar months that overlap the period."""
        last_day = self.last_day
        return (
            (last_day.year - self.start.year) * 12
            + last_day.month
            - self.start.month
            + 1
        )

    def holds(self, timestamp_col: str = "event_timestamp") -> Column:
        return (col(timestamp_col) >= utc_midnight_literal(self.start)) & (
            col(timestamp_col) < utc_midnight_literal(self.end)
        )


YEAR_END = date(2025, 1, 1)
MID_YEAR = date(2024, 7, 1)
LAST_YEAR = Period(date(2024, 1, 1), YEAR_END)
LAST_TWO_YEARS = Period(date(2023, 1, 1), YEAR_END)
LAST_THREE_YEARS = Period(date(2022, 1, 1), YEAR_END)
