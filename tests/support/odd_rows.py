"""Test data for a small warehouse with a high proportion of edge cases.

All IDs and malformed amounts are synthetic. Values are sampled from small pools, so ties,
duplicates, nulls and rows on a window or run boundary occur frequently.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from playtally.functions.ids import PLACEHOLDER_DEVICE_ID
from playtally.periods import DayRange
from tests.support.warehouses import Row

_LONG_ID = "é" * 79 + "😀"
_EDGE_CASE_IDS = [
    *(None, "", " ", "D1", "d1\u00a0", "\uffee", "😀", "7", "u:7"),
    *(_LONG_ID[:-1], _LONG_ID, _LONG_ID + "a", _LONG_ID + "b"),
    *(PLACEHOLDER_DEVICE_ID, PLACEHOLDER_DEVICE_ID, f"ios:{PLACEHOLDER_DEVICE_ID}"),
]
_MOBILE_APPS = [
    *["Casino"] * 6,
    "Solitaire",
    "PalaceApp",
    "SpinApp",
    "SpinApp",
    "Duels",
]
_EDGE_CASE_APPS = [None, "", "casino", "Casino ", "unknown"]
_PLATFORMS = [
    None,
    "",
    "web",
    "web",
    "canvas",
    "pc",
    "PC",
    "portal_pc",
    "tv",
    "ipad",
    "unknown",
]
_AMOUNTS = [
    None,
    *map(Decimal, ["0.00", "0.01", "0.99", "4.99", "4.99", "-4.99", "250.10"]),
]
_RAW_AMOUNTS = [
    *("4.99", "4.99", "0.99", "-4.99", "0", "-0", "007.5", "7.50", "999999999999.99"),
    *(
        None,
        "",
        "4,99",
        "1e2",
        "+1",
        " 1.99",
        "1.99\n",
        "1.",
        ".5",
        "0.999",
        "٤.٩٩",
        "1" * 13,
    ),
]
_EDGE_CASE_DAYS = [
    *(None, date(1969, 12, 31), date(1970, 1, 1), date(2023, 12, 31), date(2024, 1, 1)),
    *(date(2024, 3, 10), date(2024, 3, 27), date(2024, 3, 28), date(2031, 2, 28)),
]
# 02:30 on 2024-03-10 does not exist in the test session's time zone (daylight saving time gap).
_TIMES = [
    *(time(0), time(0, 0, 0, 1), time(1, 45), time(2, 30), time(3), time(3, 30, 0, 1)),
    *(time(9), time(9, 0, 0, 1), time(23, 30), time(23, 59, 59, 999_999)),
]
_LAST_DAY = date(2024, 5, 1)


class _RowGenerator(random.Random):
    def one_of(self, *values: object) -> object:
        return self.choice(values)

    def device(self) -> str | None:
        return (
            self.choice(_EDGE_CASE_IDS)
            if self.random() < 0.25
            else f"d{self.randrange(90)}"
        )

    def account(self) -> int | None:
        return self.choice([None, -1, *range(25)])

    def app(self, *extra_apps: str) -> str | None:
        return self.choice(
            _EDGE_CASE_APPS if self.random() < 0.1 else [*_MOBILE_APPS, *extra_apps]
        )

    def amount(self) -> Decimal | None:
        return self.choice(_AMOUNTS)

    def count(self) -> int | None:
        return self.choice([None, -1, 0, 0, 1, 2, 5])

    def day(self) -> date | None:
        if self.random() < 0.12:
            return self.choice(_EDGE_CASE_DAYS)
        return _LAST_DAY - timedelta(days=self.randrange(self.choice([5, 12, 40, 125])))

    def time_on(self, day: date | None) -> datetime | None:
        return day and datetime.combine(day, self.choice(_TIMES))

    def rows(self, num_rows: int, make_row: Callable[[date | None], Row]) -> list[Row]:
        """Generate `num_rows` early, on-time or late-arriving rows, plus 10% duplicates."""
        rows = []
        for _ in range(num_rows):
            day = self.day()
            load_day = min(max(day or _LAST_DAY, date(2024, 2, 27)), _LAST_DAY)
            delay = timedelta(days=self.choice([-1, 0, 0, 0, 1, 2, 3, 3, 4, 9]))
            rows.append({**make_row(day), "loaded_at": self.time_on(load_day + delay)})
        for row in self.sample(rows, num_rows // 10):
            rows.append(
                {**row, "loaded_at": row["loaded_at"] + timedelta(self.choice([0, 6]))}
            )
        self.shuffle(rows)
        return rows


def make_edge_case_tables(seed: int) -> dict[str, list[Row]]:
    """Generate rows for every table. The date dimension has gaps, including on a refresh day."""
    rng = _RowGenerator(seed)
    missing_days = {
        date(2024, 2, 14),
        date(2024, 4, 1),
        date(2024, 4, 21),
        date(2024, 4, 29),
    }
    calendar = DayRange(date(2023, 12, 20), date(2024, 5, 20))

    def mobile_activity(day: date | None) -> Row:
        return {
            "synthetic_id": rng.device(),
            "app": rng.app(),
            "event_day": day,
            "user_id": rng.randrange(70) if rng.random() < 0.03 else None,
            "platform": rng.one_of(None, "unknown", "iphone", "iphone", "kindle"),
            "country": rng.one_of(None, "NA", "US", "US", "US", "US"),
        }

    def web_events(day: date | None) -> Row:
        return {
            "event_id": rng.randrange(40),
            "event_day": rng.one_of(day, day, rng.day()),
            "event_time": rng.time_on(day),
            "event_name": rng.one_of(None, "PAGEVIEW", "checkout", *["pageview"] * 5),
            "attr1": rng.one_of(None, "", *["portal.example", "cash.example"] * 3),
            "attr2": rng.one_of(None, None, "", "/", "/store"),
            "attr4": rng.one_of("anonymous", rng.device(), rng.device()),
        }

    def player_logins(day: date | None) -> Row:
        return {
            "user_id": rng.one_of(rng.account(), rng.account(), rng.randrange(400)),
            "app": rng.one_of("Portal", "Canvas", "Slots", "Bingo", "Poker", "poker"),
            "login_time": rng.time_on(day),
            "platform": rng.choice(_PLATFORMS),
            "activity": rng.one_of(None, "casino", "casino", "lobby"),
        }

    def payments(day: date | None) -> Row:
        return {
            "payment_id": rng.randrange(60),
            "app": rng.app("Portal", "Canvas", "Canvas"),
            "event_day": day,
            "paid_at": rng.time_on(rng.one_of(day, day, day, rng.day())),
            "user_id": rng.account(),
            "synthetic_id": rng.one_of(None, rng.device(), rng.device(), rng.device()),
            "device": rng.one_of(None, "", "web", "Web", "ipad"),
            "payment_type_id": rng.one_of(None, 1, 8, 13),
            "amount_paid": rng.amount(),
        }

    def app_installs(day: date | None) -> Row:
        return {
            "synthetic_id": rng.one_of(None, rng.device(), rng.device(), rng.device()),
            "user_id": rng.account(),
            "app": rng.app("Canvas", "CashGames"),
            "first_seen": rng.time_on(day),
            "device": rng.one_of(None, "web", "ipad"),
            "channel": rng.one_of(None, "organic", "video_ads", "unattributed"),
        }

    def server_events(day: date | None) -> Row:
        return {
            "event_id": rng.randrange(20),
            "event_day": day,
            "event_type_id": rng.one_of(None, 1, 10, 10, 10, 10),
            "attr9": rng.choice(_RAW_AMOUNTS),
            "attr24": rng.one_of(None, "d1", rng.device(), rng.device()),
        }

    def tournament_entries(day: date | None) -> Row:
        return {
            "entry_id": rng.randrange(50),
            "tournament_id": rng.randrange(5),
            "device_id": rng.device(),
            "game_name": rng.one_of(None, "", "Words", "words"),
            "tourn_close_time": None if day == date(2024, 4, 28) else rng.time_on(day),
            "user_revenue": rng.amount(),
        }

    def ad_revenue(day: date | None) -> Row:
        return {
            "placement_id": rng.randrange(3),
            "event_date": rng.time_on(day),
            "vendor": rng.one_of(
                None, "", "OrvelAds", "orvelads", "OtherAds", "unknown"
            ),
            "app": rng.one_of(
                None, "Casino", "casino", "casino", "solitaire", "portal.example"
            ),
            "platform": rng.one_of(None, "", "facebook", "ios"),
            "impressions": rng.count(),
            "revenue": rng.amount(),
        }

    def studio_reports(day: date | None) -> Row:
        count_cols = (
            "new_users",
            "daily_active_users",
            "installs",
            "previous_day_installs",
        )
        booking_cols = ("nar", "gross_bookings", "transactional_bookings")
        return {
            "studio": rng.one_of(
                "cash", "bingo", "bingo", "bingo", "poker", "reels", "Reels"
            ),
            "event_day": day,
            "campaign_id": rng.one_of(None, 1, 2, 3),
            "app": rng.one_of(
                None, "", "SLOTS", " SLOTS", "BINGO", 'a,"b"\r\nc\\', "\\N"
            ),
            "platform": rng.choice(_PLATFORMS),
            "previous_day_ua_spend": rng.amount(),
            "advertising_revenue": rng.amount(),
            **{name: rng.count() for name in count_cols},
            **{name: rng.amount() for name in booking_cols},
        }

    def app_daily_metrics(day: date | None) -> Row:
        return {
            "event_day": day,
            "app_name": rng.one_of(
                None, "Portal", "Duels", "Poker", "poker", "Reels", "Mahjong"
            ),
            "transactional_bookings": rng.one_of(
                None, Decimal("-1.00"), Decimal("2.00")
            ),
            "installs": rng.one_of(None, 3),
            "user_acquisition_spend": rng.one_of(None, Decimal("9.00")),
        }

    row_counts = {
        mobile_activity: 4000,
        web_events: 1500,
        player_logins: 2500,
        payments: 2000,
        app_installs: 900,
        server_events: 600,
        tournament_entries: 200,
        ad_revenue: 600,
        studio_reports: 400,
        app_daily_metrics: 300,
    }
    return {
        **{
            make_row.__name__: rng.rows(num_rows, make_row)
            for make_row, num_rows in row_counts.items()
        },
        "blocklist": rng.rows(
            14, lambda _: {"hold_back_id": rng.device() or "unheard-of"}
        ),
        "dim_date": [{"thedate": day} for day in calendar if day not in missing_days],
    }
