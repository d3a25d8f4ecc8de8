"""Ad revenue by card, network and country, using the same booking rules as the cards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.functions.dates import week_start
from playtally.functions.money import sum_counts, sum_money, safe_divide
from playtally.functions.nulls import UNKNOWN, all_not_null, or_unknown
from playtally.operators.trailing import daily_counts
from playtally.plans.cards.measures import Total
from playtally.plans.cards.specs import (
    ALL_CARDS,
    BOOKED_VENDOR,
    CASINO,
    SOLITAIRE,
    Card,
)
from playtally.sources.players import player_activity
from playtally.sources.tables import AD_REVENUE
from playtally.sources.warehouse import Warehouse

_CARDS_WITH_ADS = [
    card
    for card in ALL_CARDS
    if isinstance(card.advertising_revenue, Total)
    and card.advertising_revenue.table == AD_REVENUE
]
_MOBILE_CARDS_WITH_ADS = [CASINO, SOLITAIRE]


def ad_revenue_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Attribute daily ad revenue to a card, or mark it 'excluded' (by vendor) or 'unassigned'.

    `booked_revenue` is the total across all cards, so it exceeds `revenue` when multiple cards
    book the same report rows.
    """
    bucket = F.when(
        F.expr(BOOKED_VENDOR),
        F.coalesce(_first_matching_card(_CARDS_WITH_ADS), F.lit("unassigned")),
    ).otherwise("excluded")
    match_count = sum(
        F.when(_ad_revenue_filter(card), 1).otherwise(0) for card in _CARDS_WITH_ADS
    )
    return (
        Warehouse(spark, source)
        .dated(AD_REVENUE)
        .groupBy("event_day", bucket.alias("bucket"))
        .agg(
            F.count("*").alias("report_rows"),
            sum_money("revenue").alias("revenue"),
            sum_money(F.col("revenue") * match_count).alias("booked_revenue"),
        )
    )


def ad_vendor_yield(spark: SparkSession, source: str) -> DataFrame:
    """Compute each ad network's revenue, revenue rank and eCPM per app and week."""
    rank_window = Window.partitionBy("app", "week_start").orderBy(F.desc("revenue"))
    return (
        Warehouse(spark, source)
        .dated(AD_REVENUE)
        .filter(all_not_null("app"))
        .groupBy(
            "app", week_start("event_day").alias("week_start"), or_unknown("vendor")
        )
        .agg(
            F.count_distinct("placement_id").alias("placements"),
            sum_counts("impressions").alias("impressions"),
            sum_money("revenue").alias("revenue"),
        )
        .withColumns(
            {
                "revenue_per_mille": safe_divide(
                    F.col("revenue") * 1000, "impressions"
                ),
                "revenue_rank": F.rank().over(rank_window),
            }
        )
    )


def ad_revenue_by_country(spark: SparkSession, source: str) -> DataFrame:
    """Allocate each mobile app's daily ad revenue to countries in proportion to active devices.

    On days with no activity, all revenue is allocated to the country 'unknown'.
    """
    warehouse = Warehouse(spark, source)
    daily_revenue = (
        warehouse.dated(AD_REVENUE)
        .withColumn("app", _first_matching_card(_MOBILE_CARDS_WITH_ADS))
        .filter(all_not_null("app", "revenue"))
        .groupBy("app", "event_day")
        .agg(F.sum("revenue").cast("double").alias("pot"))
    )
    activity = (
        player_activity(warehouse)
        .filter(F.col("app").isin([card.name for card in _MOBILE_CARDS_WITH_ADS]))
        .withColumn("country", or_unknown("country"))
    )
    country_counts = daily_counts(
        activity, ["app", "country"], "synthetic_id", "active_devices"
    )
    total_devices = F.sum("active_devices").over(Window.partitionBy("app", "event_day"))
    share = F.coalesce(safe_divide("active_devices", total_devices), F.lit(1.0))
    return (
        daily_revenue.join(country_counts, ["app", "event_day"], "left")
        .fillna({"country": UNKNOWN, "active_devices": 0})
        .withColumn("allocated_revenue", F.col("pot") * share)
        .drop("pot")
    )


def _ad_revenue_filter(card: Card) -> Column:
    return F.expr(card.advertising_revenue.where)


def _first_matching_card(cards: Sequence[Card]) -> Column:
    """Return the name of the first card whose ad revenue filter matches the row, or null."""
    return F.coalesce(*(F.when(_ad_revenue_filter(card), card.name) for card in cards))
