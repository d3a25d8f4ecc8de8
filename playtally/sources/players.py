"""Player-level views of the mobile feeds. A player is an (app, device) pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.dates import date_of, in_date_range
from playtally.functions.ids import PLAYER_KEYS
from playtally.functions.masks import shift_mask
from playtally.functions.nulls import all_not_null, or_unknown
from playtally.operators.trailing import build_block_masks
from playtally.periods import DayRange
from playtally.sources.tables import APP_INSTALLS, MOBILE_ACTIVITY, PAYMENTS
from playtally.sources.warehouse import Warehouse


def player_activity(warehouse: Warehouse, days: DayRange | None = None) -> DataFrame:
    """Return app launches with a non-null app, device and day."""
    return warehouse.dated(MOBILE_ACTIVITY, days).filter(all_not_null(*PLAYER_KEYS))


def player_installs(warehouse: Warehouse) -> DataFrame:
    """Return every install and reinstall as (app, synthetic_id, first_seen, channel)."""
    installs = warehouse.read(APP_INSTALLS).filter(
        all_not_null(*PLAYER_KEYS, "first_seen")
    )
    return installs.select(*PLAYER_KEYS, "first_seen", or_unknown("channel"))


def player_payments(warehouse: Warehouse, days: DayRange | None = None) -> DataFrame:
    """Return payments with a non-null app, device, day and amount."""
    return warehouse.dated(PAYMENTS, days).filter(
        all_not_null(*PLAYER_KEYS, "amount_paid")
    )


def install_days(warehouse: Warehouse, days: DayRange | None = None) -> DataFrame:
    """Return (app, synthetic_id, install_day) for players whose first install is within `days`."""
    return (
        player_installs(warehouse)
        .groupBy(*PLAYER_KEYS)
        .agg(F.min(date_of("first_seen")).alias("install_day"))
        .filter(in_date_range(F.col("install_day"), days))
    )


def days_played(warehouse: Warehouse, days: DayRange) -> DataFrame:
    """Return `install_days` with a `played` bitmask; bit n marks activity n days after install."""
    activity = build_block_masks(player_activity(warehouse), PLAYER_KEYS, days)
    mask_since_install = shift_mask(
        F.col("days"), F.datediff("block_start", "install_day")
    )
    return (
        install_days(warehouse, days)
        .join(activity, PLAYER_KEYS, "left")
        .groupBy(*PLAYER_KEYS, "install_day")
        .agg(F.coalesce(F.bit_or(mask_since_install), F.lit(0)).alias("played"))
    )


def first_installs(warehouse: Warehouse) -> DataFrame:
    """Return each player's earliest install, breaking ties by channel in ascending order."""
    return (
        player_installs(warehouse)
        .groupBy(*PLAYER_KEYS)
        .agg(F.min(F.struct("first_seen", "channel")).alias("install"))
        .select(*PLAYER_KEYS, "install.*")
    )


def daily_spend(warehouse: Warehouse, days: DayRange) -> DataFrame:
    """Return net `bookings` and the count of positive payments (`purchases`) per player and day.

    Joining this aggregate instead of raw payments limits a shared device ID to one row per day.
    """
    return (
        player_payments(warehouse, days)
        .groupBy(*PLAYER_KEYS, "event_day")
        .agg(
            F.sum("amount_paid").alias("bookings"),
            F.count_if(F.col("amount_paid") > 0).alias("purchases"),
        )
    )
