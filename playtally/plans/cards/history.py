"""KPI card reports computed from source tables for all complete days, optionally from `since`."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.dates import month_start
from playtally.functions.money import MONEY_TYPE, to_money, safe_divide
from playtally.periods import DEFAULT_RUN_TIME, DayRange, last_complete_day
from playtally.plans.cards.build import KPI_KEY, build_cards, total_revenue
from playtally.plans.cards.measures import Zero
from playtally.plans.cards.specs import ALL_CARDS
from playtally.sources.ad_reports import get_latest_reports
from playtally.sources.tables import AD_REVENUE, Table
from playtally.sources.warehouse import Warehouse

_REVENUE_CARDS = [
    replace(card, daily_active_users=Zero(), monthly_active_users=None, installs=Zero())
    for card in ALL_CARDS
]


class _DeduplicatedWarehouse(Warehouse):
    """A warehouse whose `dated` reads drop duplicate rows and superseded ad reports."""

    def dated(self, table: Table, days: DayRange | None = None) -> DataFrame:
        df = super().dated(table, days)
        if table == AD_REVENUE:
            return get_latest_reports(df, "event_day")
        return df.drop("loaded_at").distinct()


def kpi_monthly_summary(
    spark: SparkSession,
    source: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    since: date = date.min,
) -> DataFrame:
    """Roll up each card's KPIs by calendar month.

    Monetary amounts and installs are summed. User counts are not additive, so each month reports
    mean and peak DAU, and MAU on its last day. `days` counts the days on which the card has a row.
    """
    warehouse = Warehouse(spark, source)
    amount_cols = (
        "transactional_bookings",
        "advertising_revenue",
        "user_acquisition_spend",
    )
    return (
        build_cards(warehouse, DayRange(since, last_complete_day(run_time)))
        .groupBy(month_start("event_day").alias("month_start"), "app_name")
        .agg(
            F.count("*").alias("days"),
            *(F.sum(name).cast(MONEY_TYPE).alias(name) for name in amount_cols),
            F.sum("installs").alias("installs"),
            F.avg("daily_active_users").alias("mean_daily_users"),
            F.max("daily_active_users").alias("peak_daily_users"),
            F.max_by("monthly_active_users", "event_day").alias(
                "closing_monthly_users"
            ),
            safe_divide(F.sum(total_revenue()), F.sum("daily_active_users")).alias(
                "revenue_per_active"
            ),
        )
    )


def kpi_repeat_inflation(
    spark: SparkSession,
    source: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    since: date = date.min,
) -> DataFrame:
    """Compute how much redelivered rows inflate each card's daily revenue.

    Cards sum all rows, including duplicates. `revenue_once` applies the same rules after
    deduplicating rows, ignoring `loaded_at`, and keeping only the latest report per ad placement.
    """
    days = DayRange(since, last_complete_day(run_time))

    def compute_revenue(warehouse: Warehouse, output_col: str) -> DataFrame:
        cards = build_cards(warehouse, days, _REVENUE_CARDS)
        return cards.select(*KPI_KEY, total_revenue().alias(output_col))

    return (
        compute_revenue(Warehouse(spark, source), "revenue_on_card")
        .join(
            compute_revenue(_DeduplicatedWarehouse(spark, source), "revenue_once"),
            KPI_KEY,
        )
        .withColumn(
            "inflation", to_money(F.col("revenue_on_card") - F.col("revenue_once"))
        )
    )
