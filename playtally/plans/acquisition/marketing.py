"""Marketing channel attribution and campaign performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.functions.dates import date_of, month_start, week_start
from playtally.functions.ids import PLAYER_KEYS
from playtally.functions.money import sum_counts, to_money, sum_money, safe_divide
from playtally.functions.nulls import all_not_null
from playtally.operators.asof import asof_join
from playtally.operators.spines import cross_join_values
from playtally.sources.players import player_installs
from playtally.sources.tables import PAYMENTS, STUDIO_REPORTS
from playtally.sources.warehouse import Warehouse


def bookings_by_install_channel(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate monthly mobile bookings by install channel.

    Each payment is attributed to the device's latest install as of the payment time. Payments with
    no such install are labeled 'unattributed'.
    """
    warehouse = Warehouse(spark, source)
    installs = player_installs(warehouse).withColumnRenamed("first_seen", "moment")
    payments = (
        warehouse.read(PAYMENTS)
        .filter(all_not_null(*PLAYER_KEYS, "paid_at", "amount_paid"))
        .selectExpr(
            *PLAYER_KEYS,
            "paid_at AS moment",
            "1L AS payment_rows",
            "amount_paid AS bookings",
        )
    )
    measures = {"payment_rows": F.sum, "bookings": F.sum}
    return (
        asof_join(payments, installs, PLAYER_KEYS, "moment", measures=measures)
        .fillna("unattributed", "channel")
        .groupBy("app", month_start(date_of("moment")).alias("month_start"), "channel")
        .agg(
            F.sum("payment_rows").alias("payment_rows"),
            F.count_distinct("synthetic_id").alias("payers"),
            sum_money("bookings").alias("bookings"),
        )
    )


def acquisition_efficiency(spark: SparkSession, source: str) -> DataFrame:
    """Compute weekly cost per install, return on spend and cumulative margin per poker campaign.

    Each report contains same-day revenue but the previous day's installs and spend, so a Monday
    report contributes to two weeks.
    """
    reports = (
        Warehouse(spark, source)
        .dated(STUDIO_REPORTS)
        .filter("studio = 'poker' AND campaign_id IS NOT NULL")
    )
    week = week_start(F.date_sub("event_day", F.col("days_back")))
    is_report_day = F.col("days_back") == 0
    is_previous_day = F.col("days_back") == 1
    revenue = to_money("transactional_bookings") + to_money("advertising_revenue")
    cumulative_window = Window.partitionBy("campaign_id").orderBy("week_start")
    return (
        cross_join_values(reports, "days_back", [0, 1])
        .groupBy("campaign_id", week.alias("week_start"))
        .agg(
            sum_counts(F.when(is_previous_day, F.col("previous_day_installs"))).alias(
                "installs"
            ),
            sum_money(F.when(is_previous_day, F.col("previous_day_ua_spend"))).alias(
                "spend"
            ),
            sum_money(F.when(is_report_day, revenue)).alias("revenue"),
        )
        .withColumns(
            {
                "cost_per_install": safe_divide("spend", "installs"),
                "return_on_spend": safe_divide("revenue", "spend"),
                "margin_to_date": to_money(
                    F.sum(F.col("revenue") - F.col("spend")).over(cumulative_window)
                ),
            }
        )
    )
