from datetime import date, datetime

import pytest

from playtally.periods import MONTH_DAYS, DayRange, activity_window, refresh_days


def test_refresh_days_returns_three_days_before_run():
    days = refresh_days(datetime(2024, 3, 2, 9))
    assert list(days) == [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]


@pytest.mark.parametrize(
    ("run_time", "first"),
    [
        (datetime(2024, 5, 1), date(2024, 3, 27)),
        (datetime(2024, 5, 1, 0, 0, 0, 1), date(2024, 3, 28)),
        (datetime(2024, 5, 1, 23, 59), date(2024, 3, 28)),
    ],
)
def test_activity_window_includes_35th_day_only_at_midnight(run_time, first):
    assert activity_window(run_time) == DayRange(first, date(2024, 4, 30))


def test_activity_window_covers_month_lookback_for_every_refresh_day():
    run_time = datetime(2024, 5, 1, 9)
    required_days = refresh_days(run_time).reaching_back(MONTH_DAYS - 1)
    assert set(required_days) <= set(activity_window(run_time))


def test_day_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="lies after"):
        DayRange(date(2024, 1, 2), date(2024, 1, 1))
