"""KPI card queries for a single run, for all apps or per app. Results are not published."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playtally.periods import DEFAULT_RUN_TIME, refresh_days
from playtally.plans.cards import specs
from playtally.plans.cards.build import build_cards
from playtally.sources.warehouse import Warehouse


def kpi_cards(
    spark: SparkSession, source: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the rows a refresh would publish: every app's card for the three refresh days."""
    return _build_refresh_cards(spark, source, run_time, specs.ALL_CARDS)


def card_portal(
    spark: SparkSession, source: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build the web portal card, counting page viewers as users and first logins as installs."""
    return _build_refresh_cards(spark, source, run_time, [specs.PORTAL])


def card_canvas(
    spark: SparkSession, source: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build the card for the social network's canvas casino; bookings cover two payment types."""
    return _build_refresh_cards(spark, source, run_time, [specs.CANVAS])


def card_mobile_apps(
    spark: SparkSession, source: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build the cards for the three mobile apps that share source feeds and KPI definitions."""
    return _build_refresh_cards(spark, source, run_time, specs.MOBILE_APPS)


def card_cash_games(
    spark: SparkSession, source: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build the cash games card: bookings are reported net revenue, installs are new accounts."""
    return _build_refresh_cards(spark, source, run_time, [specs.CASH_GAMES])


def card_bingo_slots(
    spark: SparkSession, source: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build the cards for the bingo studio's three labels, each limited to its reported days."""
    return _build_refresh_cards(spark, source, run_time, specs.BINGO_STUDIO)


def card_poker(
    spark: SparkSession, source: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build the poker card for reported days; all KPIs except active users are studio-reported."""
    return _build_refresh_cards(spark, source, run_time, [specs.POKER])


def card_reels(
    spark: SparkSession, source: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build the Reels slots card for reported days, using only studio-reported metrics."""
    return _build_refresh_cards(spark, source, run_time, [specs.REELS])


def card_duels(
    spark: SparkSession, source: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build the tournament app's card for days on which a tournament closed."""
    return _build_refresh_cards(spark, source, run_time, [specs.DUELS])


def card_spin_slots(
    spark: SparkSession, source: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build the SpinSlots card, with bookings from the game server.

    Blocklisted devices count only toward active users.
    """
    return _build_refresh_cards(spark, source, run_time, [specs.SPIN_SLOTS])


def _build_refresh_cards(
    spark: SparkSession, source: str, run_time: datetime, cards: Sequence[specs.Card]
) -> DataFrame:
    return build_cards(Warehouse(spark, source), refresh_days(run_time), cards)
