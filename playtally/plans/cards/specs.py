"""Business rules for every KPI card. To add an app or change a rule, edit this file only."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum, auto

from playtally.periods import MONTH_DAYS
from playtally.plans.cards.measures import (
    ActiveUsers,
    FirstLogins,
    Installs,
    Measure,
    ServerBookings,
    Total,
    Zero,
)
from playtally.sources.purchases import SERVER_APP
from playtally.sources.tables import (
    AD_REVENUE,
    PAYMENTS,
    STUDIO_REPORTS,
    TOURNAMENT_ENTRIES,
)


class RowPolicy(Enum):
    """Policy that determines which days have a row in a card."""

    EVERY_CALENDAR_DAY = auto()
    CALENDAR_DAYS_WITH_BOOKINGS = auto()
    ANY_DAY_WITH_BOOKINGS = auto()


@dataclass(frozen=True)
class Card:
    """KPI definitions for one app.

    A KPI is null if it has no measure, and 0 on days when its measure has no input rows. A day is
    "with bookings" if any source row contributes to its bookings, regardless of the amount.
    """

    name: str
    transactional_bookings: Measure
    daily_active_users: Measure
    installs: Measure
    monthly_active_users: Measure | None = None
    user_acquisition_spend: Measure | None = None
    advertising_revenue: Measure | None = None
    rows: RowPolicy = RowPolicy.EVERY_CALENDAR_DAY


# Excludes this ad network's revenue from all cards. Rows with a null vendor are also excluded.
BOOKED_VENDOR = "vendor <> 'OrvelAds'"
# Fallback for payments with a null device.
DEFAULT_PAYMENT_DEVICE = "web"
# Payment types that count as bookings for the canvas casino.
CANVAS_PAYMENT = "payment_type_id IN (8, 13)"
# Platform codes for phones and tablets.
MOBILE_PLATFORMS = (
    "kindle",
    "kindlep",
    "androidp",
    "androidap",
    "androidt",
    "androidat",
    "iphone",
    "ipad",
)
# Maps each row in the bingo studio's reports to a label. Only three of the labels have a card.
BINGO_LABEL = f"""
    CASE WHEN platform IS NULL OR platform = 'portal_pc' THEN 'excluded'
         WHEN app = 'SLOTS' THEN 'Slots'
         WHEN platform = 'pc' THEN 'BingoCanvas'
         WHEN platform IN {MOBILE_PLATFORMS} THEN 'BingoMobile'
         ELSE 'BingoOther' END
"""

_WEB_PAYMENT = f"coalesce(device, '{DEFAULT_PAYMENT_DEVICE}') = 'web'"


def _payments_total(condition: str) -> Total:
    return Total(PAYMENTS, "amount_paid", condition)


def _ad_revenue_total(condition: str) -> Total:
    return Total(AD_REVENUE, "revenue", f"{BOOKED_VENDOR} AND {condition}")


def _studio_report_total(studio: str, column: str) -> Total:
    return Total(STUDIO_REPORTS, column, f"studio = '{studio}'")


def _mobile_card(name: str, app: str, ads: Total | None) -> Card:
    return Card(
        name,
        transactional_bookings=_payments_total(f"app = '{app}'"),
        daily_active_users=ActiveUsers(app, 1),
        monthly_active_users=ActiveUsers(app, MONTH_DAYS),
        installs=Installs("synthetic_id", f"app = '{app}'"),
        advertising_revenue=ads,
    )


def _bingo_card(label: str) -> Card:
    report_filter = f"studio = 'bingo' AND {BINGO_LABEL} = '{label}'"
    return Card(
        label,
        transactional_bookings=Total(STUDIO_REPORTS, "gross_bookings", report_filter),
        daily_active_users=ActiveUsers(label, 1),
        monthly_active_users=ActiveUsers(label, MONTH_DAYS),
        installs=Total(STUDIO_REPORTS, "new_users", report_filter),
        rows=RowPolicy.CALENDAR_DAYS_WITH_BOOKINGS,
    )


PORTAL = Card(
    "Portal",
    transactional_bookings=_payments_total(f"app = 'Portal' AND {_WEB_PAYMENT}"),
    daily_active_users=ActiveUsers("Portal", 1),
    monthly_active_users=ActiveUsers("Portal", MONTH_DAYS),
    installs=FirstLogins("app = 'Portal' AND platform = 'web'"),
    advertising_revenue=_ad_revenue_total("app = 'portal.example'"),
)

CANVAS = Card(
    "Canvas",
    transactional_bookings=_payments_total(
        f"app = 'Canvas' AND {_WEB_PAYMENT} AND {CANVAS_PAYMENT}"
    ),
    daily_active_users=ActiveUsers("Canvas", 1),
    monthly_active_users=ActiveUsers("Canvas", MONTH_DAYS),
    installs=Installs("user_id", "app = 'Canvas' AND device = 'web'"),
    advertising_revenue=_ad_revenue_total("app = 'casino' AND platform = 'facebook'"),
)

CASINO = _mobile_card(
    "Casino", "Casino", _ad_revenue_total("app = 'casino' AND platform <> 'facebook'")
)
SOLITAIRE = _mobile_card(
    "Solitaire", "Solitaire", _ad_revenue_total("app = 'solitaire'")
)
PALACE = _mobile_card("Palace", "PalaceApp", ads=None)
MOBILE_APPS = (CASINO, SOLITAIRE, PALACE)

CASH_GAMES = Card(
    "CashGames",
    transactional_bookings=_studio_report_total("cash", "nar"),
    daily_active_users=ActiveUsers("CashGames", 1),
    monthly_active_users=ActiveUsers("CashGames", MONTH_DAYS),
    installs=Installs("user_id", "app = 'CashGames'"),
    # Double-counted with the Casino card; `ad_revenue_attribution` reports the overstatement.
    advertising_revenue=CASINO.advertising_revenue,
)

BINGO_STUDIO = (
    _bingo_card("Slots"),
    _bingo_card("BingoCanvas"),
    _bingo_card("BingoMobile"),
)

POKER = Card(
    "Poker",
    transactional_bookings=_studio_report_total("poker", "transactional_bookings"),
    daily_active_users=ActiveUsers("Poker", 1),
    monthly_active_users=ActiveUsers("Poker", MONTH_DAYS),
    # Installs and spend use the report date; `acquisition_efficiency` shifts both back one day.
    installs=_studio_report_total("poker", "previous_day_installs"),
    user_acquisition_spend=_studio_report_total("poker", "previous_day_ua_spend"),
    advertising_revenue=_studio_report_total("poker", "advertising_revenue"),
    rows=RowPolicy.CALENDAR_DAYS_WITH_BOOKINGS,
)

REELS = Card(
    "Reels",
    transactional_bookings=_studio_report_total("reels", "transactional_bookings"),
    daily_active_users=_studio_report_total("reels", "daily_active_users"),
    installs=_studio_report_total("reels", "installs"),
    user_acquisition_spend=Zero(),
    advertising_revenue=Zero(),
    rows=RowPolicy.CALENDAR_DAYS_WITH_BOOKINGS,
)

DUELS = Card(
    "Duels",
    transactional_bookings=Total(
        TOURNAMENT_ENTRIES, "user_revenue", "game_name IS NOT NULL"
    ),
    daily_active_users=ActiveUsers("Duels", 1),
    monthly_active_users=ActiveUsers("Duels", MONTH_DAYS),
    installs=Installs("synthetic_id", "app = 'Duels'"),
    rows=RowPolicy.ANY_DAY_WITH_BOOKINGS,
)

SPIN_SLOTS = Card(
    "SpinSlots",
    # The app's client fails to report some payments; `client_server_reconciliation` lists them.
    transactional_bookings=ServerBookings(),
    daily_active_users=ActiveUsers(SERVER_APP, 1),
    monthly_active_users=ActiveUsers(SERVER_APP, MONTH_DAYS),
    installs=Installs("synthetic_id", f"app = '{SERVER_APP}'", screened=True),
)

ALL_CARDS = (
    PORTAL,
    CANVAS,
    *MOBILE_APPS,
    CASH_GAMES,
    *BINGO_STUDIO,
    POKER,
    REELS,
    DUELS,
    SPIN_SLOTS,
)
