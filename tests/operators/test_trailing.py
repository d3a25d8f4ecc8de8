import random
from datetime import date, timedelta

import pytest

from playtally.operators.trailing import trailing_counts
from playtally.periods import DayRange
from tests.support.comparing import sorted_rows

SCHEMA = "app string, user_id int, event_day date"
START = date(1969, 9, 1)
CALENDAR = DayRange(START, START + timedelta(days=400))


def brute_force_counts(activity, windows, days):
    for app in sorted({app for app, _, _ in activity}):
        user_days = [
            (u, d)
            for a, u, d in activity
            if a == app and u is not None and d is not None
        ]
        for day in days:
            counts = [
                len(
                    {
                        user
                        for user, active_day in user_days
                        if 0 <= (day - active_day).days < length
                    }
                )
                for length in windows.values()
            ]
            if any(counts):
                yield (app, day, *counts)


@pytest.mark.parametrize(
    ("windows", "length"),
    [
        ({"daily": 1}, None),
        ({"daily": 1}, 100),
        ({"daily": 1, "weekly": 7, "monthly": 30}, None),
        ({"longest": 64}, None),
        ({"daily": 1, "monthly": 30}, 1),
        ({"daily": 1, "monthly": 30}, 35),
        ({"daily": 1, "monthly": 30}, 36),
        ({"monthly": 30}, 150),
    ],
)
def test_trailing_counts_match_brute_force(frame, windows, length):
    rng = random.Random(0)
    activity = [
        (
            rng.choice("ab"),
            rng.choice([None, *range(25)]),
            START + timedelta(rng.randrange(260)),
        )
        for _ in range(500)
    ]
    activity += [*activity[:50], ("a", 1, None)]
    days = length and DayRange.after(START + timedelta(days=40), length)
    counts_df = trailing_counts(
        frame(SCHEMA, activity), ["app"], "user_id", windows, days
    )
    assert sorted_rows(counts_df) == list(
        brute_force_counts(activity, windows, days or CALENDAR)
    )


def test_activity_counts_toward_monthly_window_for_exactly_30_days(frame):
    counts_df = trailing_counts(
        frame(SCHEMA, [("a", 1, START)]), ["app"], "user_id", {"monthly": 30}
    )
    assert sorted_rows(counts_df) == [
        ("a", START + timedelta(days=n), 1) for n in range(30)
    ]


def test_rejects_window_longer_than_bitmask(frame):
    with pytest.raises(ValueError, match="1 to 64"):
        trailing_counts(
            frame(SCHEMA, [("a", 1, START)]), ["app"], "user_id", {"quarterly": 90}
        )
