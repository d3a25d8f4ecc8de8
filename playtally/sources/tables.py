"""The declared schema of every warehouse table."""

from __future__ import annotations

from dataclasses import dataclass, field

from playtally.functions.money import MONEY_TYPE

# The partition column of date-partitioned tables.
SOURCE_DAY = "source_day"


@dataclass(frozen=True)
class Table:
    """A table's name, its columns with their SQL types, and its event date column.

    In a date-partitioned table, that date is the partition value unless `stored_under` is set.
    """

    name: str
    columns: dict[str, str] = field(compare=False)
    day_column: str | None = None
    stored_under: str | None = None

    @property
    def source_day(self) -> str:
        """The SQL expression for a row's partition date."""
        return self.stored_under or f"date({self.day_column})"

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark's readers."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


MOBILE_ACTIVITY = Table(
    "mobile_activity",
    {
        "synthetic_id": "string",
        "app": "string",
        "event_day": "date",
        "user_id": "bigint",
        "platform": "string",
        "country": "string",
        "loaded_at": "timestamp_ntz",
    },
    day_column="event_day",
)

# attr1 is the site, attr2 the page and attr4 the visitor ID.
WEB_EVENTS = Table(
    "web_events",
    {
        "event_id": "bigint",
        "event_day": "date",
        "event_time": "timestamp_ntz",
        "event_name": "string",
        "attr1": "string",
        "attr2": "string",
        "attr4": "string",
        "loaded_at": "timestamp_ntz",
    },
    day_column="event_day",
    stored_under="if(attr1 = 'cash.example', date(event_time), event_day)",
)

PLAYER_LOGINS = Table(
    "player_logins",
    {
        "user_id": "bigint",
        "app": "string",
        "login_time": "timestamp_ntz",
        "platform": "string",
        "activity": "string",
        "loaded_at": "timestamp_ntz",
    },
    day_column="login_time",
)

PAYMENTS = Table(
    "payments",
    {
        "payment_id": "bigint",
        "app": "string",
        "event_day": "date",
        "paid_at": "timestamp_ntz",
        "user_id": "bigint",
        "synthetic_id": "string",
        "device": "string",
        "payment_type_id": "int",
        "amount_paid": MONEY_TYPE,
        "loaded_at": "timestamp_ntz",
    },
    day_column="event_day",
)

APP_INSTALLS = Table(
    "app_installs",
    {
        "synthetic_id": "string",
        "user_id": "bigint",
        "app": "string",
        "first_seen": "timestamp_ntz",
        "device": "string",
        "channel": "string",
        "country": "string",
        "loaded_at": "timestamp_ntz",
    },
    day_column="first_seen",
)

# attr9 is the purchase amount as a string and attr24 the device ID.
SERVER_EVENTS = Table(
    "server_events",
    {
        "event_id": "bigint",
        "event_day": "date",
        "event_type_id": "int",
        "attr9": "string",
        "attr24": "string",
        "loaded_at": "timestamp_ntz",
    },
    day_column="event_day",
)

TOURNAMENT_ENTRIES = Table(
    "tournament_entries",
    {
        "entry_id": "bigint",
        "tournament_id": "bigint",
        "device_id": "string",
        "game_name": "string",
        "tourn_close_time": "timestamp_ntz",
        "user_revenue": MONEY_TYPE,
        "loaded_at": "timestamp_ntz",
    },
    day_column="tourn_close_time",
)

AD_REVENUE = Table(
    "ad_revenue",
    {
        "placement_id": "bigint",
        "event_date": "timestamp_ntz",
        "vendor": "string",
        "app": "string",
        "platform": "string",
        "impressions": "bigint",
        "revenue": MONEY_TYPE,
        "loaded_at": "timestamp_ntz",
    },
    day_column="event_date",
)

STUDIO_REPORTS = Table(
    "studio_reports",
    {
        "studio": "string",
        "event_day": "date",
        "campaign_id": "bigint",
        "app": "string",
        "platform": "string",
        "nar": MONEY_TYPE,
        "gross_bookings": MONEY_TYPE,
        "new_users": "bigint",
        "transactional_bookings": MONEY_TYPE,
        "daily_active_users": "bigint",
        "installs": "bigint",
        "previous_day_installs": "bigint",
        "previous_day_ua_spend": MONEY_TYPE,
        "advertising_revenue": MONEY_TYPE,
        "loaded_at": "timestamp_ntz",
    },
    day_column="event_day",
)

BLOCKLIST = Table(
    "blocklist",
    {"hold_back_id": "string", "reason": "string", "loaded_at": "timestamp_ntz"},
)

DIM_DATE = Table("dim_date", {"thedate": "date"}, day_column="thedate")

APP_DAILY_METRICS = Table(
    "app_daily_metrics",
    {
        "event_day": "date",
        "app_name": "string",
        "transactional_bookings": MONEY_TYPE,
        "daily_active_users": "bigint",
        "monthly_active_users": "bigint",
        "installs": "bigint",
        "user_acquisition_spend": MONEY_TYPE,
        "advertising_revenue": MONEY_TYPE,
    },
    day_column="event_day",
)

DATED_FEEDS = (
    MOBILE_ACTIVITY,
    WEB_EVENTS,
    PLAYER_LOGINS,
    PAYMENTS,
    APP_INSTALLS,
    SERVER_EVENTS,
    TOURNAMENT_ENTRIES,
    AD_REVENUE,
    STUDIO_REPORTS,
)
TIMESTAMP_FEEDS = (
    WEB_EVENTS,
    PLAYER_LOGINS,
    APP_INSTALLS,
    TOURNAMENT_ENTRIES,
    AD_REVENUE,
)
CARD_SOURCES = (*DATED_FEEDS, BLOCKLIST, DIM_DATE)
