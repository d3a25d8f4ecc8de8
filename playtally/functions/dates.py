"""Calendar arithmetic that never consults the session time zone.

Warehouse timestamps carry no zone. `date_trunc`, `timestampdiff` and `unix_timestamp` would
convert them to zoned ones, which moves the times that fall into a daylight-saving gap.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtally.periods import DayRange

_MICROSECOND = timedelta(microseconds=1)


def timestamp_ntz_literal(moment: datetime) -> Column:
    """`moment` as a literal without a time zone."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """`day` as a literal. `lit` fails on the years before 1000."""
    return F.expr(f"DATE '{day}'")


def date_of(name: str) -> Column:
    """The date of a timestamp column."""
    return F.col(name).cast("date")


def in_date_range(day: Column, days: DayRange | None) -> Column:
    """Whether `day` lies in `days`. Without a range every known day does."""
    if days is None:
        return day.isNotNull()
    return day.between(date_literal(days.first), date_literal(days.last))


def week_start(day: Column | str) -> Column:
    """The Monday on or before `day`."""
    return F.trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """The first day of the calendar month of `day`."""
    return F.trunc(day, "month")


def hour_start(name: str) -> Column:
    """The start of the clock hour of a timestamp column."""
    return date_of(name).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(name))


def to_micros(duration: timedelta) -> int:
    """A duration in microseconds, the resolution of timestamps."""
    return duration // _MICROSECOND


def micros_between(start: Column, end: Column) -> Column:
    """The microseconds from `start` to `end`."""
    return F.call_function("div", end - start, F.lit(_MICROSECOND))


def time_bucket(moment: Column, length: timedelta) -> Column:
    """The number of the slot that holds `moment` when time is cut into slots of `length`."""
    return F.call_function(
        "div", moment - timestamp_ntz_literal(datetime.min), F.lit(length)
    )
