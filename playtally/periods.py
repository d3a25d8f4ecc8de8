"""Date ranges processed by a run, all derived from an explicit run time.

Jobs never read the system clock, so past runs are reproducible.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

DAILY_RUN_AT = time(9)
REFRESH_DAYS = 3
ACTIVITY_DAYS = 35
WEEK_DAYS = 7
MONTH_DAYS = 30

# Python API defaults: the start date of the source feeds and the logical run time.
HISTORY_START = date(2024, 1, 1)
DEFAULT_RUN_TIME = datetime(2024, 5, 1, 9)


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of calendar days."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"first day {self.first} lies after last day {self.last}")

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(days=offset) for offset in range(len(self)))

    @classmethod
    def ending(cls, last: date, length: int) -> DayRange:
        """Return the range of `length` days ending on `last`."""
        return cls(last - timedelta(days=length - 1), last)

    @classmethod
    def after(cls, day: date, length: int) -> DayRange:
        """Return the range of `length` days immediately after `day`."""
        return cls.ending(day + timedelta(days=length), length)

    def reaching_back(self, lookback_days: int) -> DayRange:
        """Return this range extended backward by `lookback_days`, clamped to `date.min`."""
        return DayRange(
            date.fromordinal(max(self.first.toordinal() - lookback_days, 1)), self.last
        )


def last_complete_day(run_time: datetime) -> date:
    """Return the day before the run date."""
    return run_time.date() - timedelta(days=1)


def refresh_days(run_time: datetime) -> DayRange:
    """Return the days a run recomputes to pick up data arriving up to three days late."""
    return DayRange.ending(last_complete_day(run_time), REFRESH_DAYS)


def activity_window(run_time: datetime) -> DayRange:
    """Return the days that start 1 to 35 days before the run: 35 days at midnight, otherwise 34."""
    length = ACTIVITY_DAYS if run_time.time() == time.min else ACTIVITY_DAYS - 1
    return DayRange.ending(last_complete_day(run_time), length)


def scheduled_run(run_day: date) -> datetime:
    """Return the daily job's scheduled run time on `run_day`."""
    return datetime.combine(run_day, DAILY_RUN_AT)
