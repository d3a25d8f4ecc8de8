"""Daily bookings for each revenue source over the full history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.functions.dates import month_start
from playtally.functions.ids import truncate_id
from playtally.functions.money import sum_counts, to_money, sum_money, safe_divide
from playtally.functions.nulls import all_not_null
from playtally.operators.exclusion import mark_allowed
from playtally.operators.spines import expand_to_calendar_days
from playtally.operators.stacking import union_by_name
from playtally.operators.trailing import daily_counts
from playtally.periods import DEFAULT_RUN_TIME, WEEK_DAYS, last_complete_day
from playtally.plans.cards.specs import (
    BINGO_LABEL,
    CANVAS_PAYMENT,
    DEFAULT_PAYMENT_DEVICE,
)
from playtally.sources.players import player_activity
from playtally.sources.purchases import SERVER_APP, server_purchases
from playtally.sources.tables import (
    APP_INSTALLS,
    BLOCKLIST,
    PAYMENTS,
    SERVER_EVENTS,
    STUDIO_REPORTS,
    TOURNAMENT_ENTRIES,
)
from playtally.sources.warehouse import Warehouse
from playtally.storage.scratch import stage


def bookings_by_app_day(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate gross bookings, refunds and net bookings by app, day and device.

    `canvas_type_bookings` is net bookings for the payment types that the canvas card includes.
    """
    amount = F.col("amount_paid")
    return (
        Warehouse(spark, source)
        .dated(PAYMENTS)
        .filter(all_not_null("app", "amount_paid"))
        .fillna(DEFAULT_PAYMENT_DEVICE, "device")
        .groupBy("app", "event_day", "device")
        .agg(
            F.count("*").alias("payment_rows"),
            sum_money(F.when(amount > 0, amount)).alias("gross_bookings"),
            sum_money(F.when(amount < 0, -amount)).alias("refunds"),
            sum_money(amount).alias("net_bookings"),
            sum_money(F.when(F.expr(CANVAS_PAYMENT), amount)).alias(
                "canvas_type_bookings"
            ),
        )
    )


def revenue_to_date(
    spark: SparkSession, source: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return bookings and period comparisons for each calendar day since an app's first payment.

    The trailing-week, month-to-date and week-over-week windows use date ranges, not row offsets.
    """
    warehouse = Warehouse(spark, source)
    daily_bookings = stage(
        warehouse.dated(PAYMENTS)
        .filter(all_not_null("app", "amount_paid"))
        .groupBy("app", "event_day")
        .agg(F.sum("amount_paid").alias("paid"))
    )
    first_days = daily_bookings.groupBy("app").agg(
        F.min("event_day").alias("first_day")
    )
    spine = expand_to_calendar_days(
        first_days, last_complete_day(run_time), warehouse.calendar()
    )

    date_window = Window.partitionBy("app").orderBy(F.unix_date("event_day"))
    windows = {
        "trailing_week": date_window.rangeBetween(1 - WEEK_DAYS, 0),
        "month_to_date": Window.partitionBy("app", month_start("event_day")).orderBy(
            "event_day"
        ),
        "week_before": date_window.rangeBetween(-WEEK_DAYS, -WEEK_DAYS),
    }
    weekly_change = safe_divide(
        F.col("bookings") - F.col("week_before"), F.abs("week_before")
    )
    return (
        spine.withColumn("reported", F.lit(True))
        .join(daily_bookings, ["app", "event_day"], "full")
        .withColumns(
            {
                name: to_money(F.sum("paid").over(window))
                for name, window in windows.items()
            }
        )
        .filter("reported")
        .select("app", "event_day", to_money("paid").alias("bookings"), *windows)
        .withColumn("weekly_change", weekly_change)
    )


def monetization_ratios(spark: SparkSession, source: str) -> DataFrame:
    """Compute bookings per active device, bookings per payer and payer share by app and day."""
    warehouse = Warehouse(spark, source)
    device_id = truncate_id("synthetic_id")
    activity = player_activity(warehouse).withColumn("device", device_id)
    dau = daily_counts(activity, ["app"], "device", "daily_active_users")
    spend = (
        warehouse.dated(PAYMENTS)
        .groupBy("app", "event_day")
        .agg(
            F.count_distinct(F.when(F.col("amount_paid") > 0, device_id)).alias(
                "payers"
            ),
            sum_money("amount_paid").alias("bookings"),
        )
    )
    return (
        dau.join(spend, ["app", "event_day"], "left")
        .fillna(0, ["payers", "bookings"])
        .withColumns(
            {
                "revenue_per_active": safe_divide("bookings", "daily_active_users"),
                "revenue_per_payer": safe_divide("bookings", "payers"),
                "payer_share": safe_divide("payers", "daily_active_users"),
            }
        )
    )


def studio_label_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate the bingo studio's reports by day and label, including labels with no card."""
    return (
        Warehouse(spark, source)
        .dated(STUDIO_REPORTS)
        .filter("studio = 'bingo'")
        .groupBy("event_day", F.expr(BINGO_LABEL).alias("label"))
        .agg(
            sum_money("gross_bookings").alias("bookings"),
            sum_counts("new_users").alias("installs"),
            F.count_distinct("campaign_id").alias("campaigns"),
        )
    )


def closed_entry_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate revenue, entries, tournaments and players by game and tournament close date."""
    return (
        Warehouse(spark, source)
        .dated(TOURNAMENT_ENTRIES)
        .filter(all_not_null("game_name"))
        .groupBy(F.col("event_day").alias("close_day"), "game_name")
        .agg(
            sum_money("user_revenue").alias("revenue"),
            F.count_distinct("entry_id").alias("entries"),
            F.count_distinct("tournament_id").alias("tournaments"),
            F.count_distinct("device_id").alias("players"),
        )
    )


def blocklist_impact(spark: SparkSession, source: str) -> DataFrame:
    """Split daily server bookings and installs into those allowed and excluded by the blocklist."""
    warehouse = Warehouse(spark, source)
    purchases = server_purchases(warehouse.dated(SERVER_EVENTS)).filter(
        all_not_null("amount")
    )
    installs = (
        warehouse.dated(APP_INSTALLS)
        .filter((F.col("app") == SERVER_APP) & all_not_null("synthetic_id"))
        .selectExpr("event_day", "synthetic_id AS device_id", "true AS installed")
    )
    device_days = (
        union_by_name([purchases, installs])
        .groupBy("event_day", "device_id")
        .agg(F.sum("amount").alias("amount"), F.bool_or("installed").alias("installed"))
    )
    allowed = F.col("allowed")
    amount = F.col("amount")
    installed = F.col("installed")
    return (
        mark_allowed(
            device_days, "device_id", warehouse.read(BLOCKLIST).select("hold_back_id")
        )
        .groupBy("event_day")
        .agg(
            sum_money(F.when(allowed, amount)).alias("counted_bookings"),
            sum_money(F.when(~allowed, amount)).alias("held_bookings"),
            F.count_if(allowed & installed).alias("counted_installs"),
            F.count_if(~allowed & installed).alias("held_installs"),
        )
    )
