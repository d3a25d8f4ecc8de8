"""Reconciliation checks between pairs of sources that should agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.dates import month_start
from playtally.functions.ids import PLAYER_KEYS
from playtally.functions.money import sum_counts, sum_money
from playtally.functions.nulls import all_not_null
from playtally.sources.players import install_days, player_activity
from playtally.sources.purchases import SERVER_APP, server_purchases
from playtally.sources.tables import (
    PAYMENTS,
    PLAYER_LOGINS,
    SERVER_EVENTS,
    STUDIO_REPORTS,
)
from playtally.sources.warehouse import Warehouse

# Reported DAU is 'close' if it differs from measured DAU by at most this percentage.
TOLERANCE_PERCENT = 10


def reported_dau_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Compare the poker studio's reported DAU with the DAU measured from its logins."""
    warehouse = Warehouse(spark, source)
    reported = (
        warehouse.dated(STUDIO_REPORTS)
        .filter("studio = 'poker'")
        .groupBy("event_day")
        .agg(sum_counts("daily_active_users").alias("reported_users"))
    )
    measured = (
        warehouse.dated(PLAYER_LOGINS)
        .filter("app = 'Poker'")
        .groupBy("event_day")
        .agg(F.count_distinct("user_id").alias("measured_users"))
    )
    status = (
        F.when(F.isnull("reported_users"), "no_report")
        .when(F.isnull("measured_users"), "no_logins")
        .when(
            F.abs("difference") * 100 <= F.col("measured_users") * TOLERANCE_PERCENT,
            "close",
        )
        .otherwise("apart")
    )
    return (
        reported.join(measured, "event_day", "full")
        .withColumn("difference", F.col("reported_users") - F.col("measured_users"))
        .withColumn("status", status)
    )


def install_activity_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Count players by how their install date compares with their first activity date."""
    warehouse = Warehouse(spark, source)
    first_activity = (
        player_activity(warehouse)
        .groupBy(*PLAYER_KEYS)
        .agg(F.min("event_day").alias("active_day"))
    )
    gap_days = F.datediff("active_day", "install_day")
    status = (
        F.when(F.isnull("install_day"), "no_install")
        .when(F.isnull("active_day"), "no_activity")
        .when(gap_days == 0, "same_day")
        .when(gap_days < 0, "active_first")
        .otherwise("installed_first")
    )
    month = month_start(F.coalesce("install_day", "active_day"))
    return (
        install_days(warehouse)
        .join(first_activity, PLAYER_KEYS, "full")
        .groupBy("app", month.alias("month_start"), status.alias("status"))
        .agg(
            F.count("*").alias("players"), F.max(F.abs(gap_days)).alias("max_gap_days")
        )
    )


def client_server_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Return device-days where client and game server purchase counts or amounts differ.

    Purchases are deduplicated on each side before comparison.
    """
    warehouse = Warehouse(spark, source)
    client = (
        warehouse.dated(PAYMENTS)
        .filter(F.col("app") == SERVER_APP)
        .select("event_day", "synthetic_id", "payment_id", "amount_paid")
    )
    server = server_purchases(warehouse.dated(SERVER_EVENTS)).select(
        "event_day", "device_id", "event_id", "amount"
    )
    status = (
        F.when(F.col("client_count") == 0, "server_only")
        .when(F.col("server_count") == 0, "client_only")
        .otherwise("differs")
    )
    return (
        _aggregate_by_device_day(client, "client")
        .join(
            _aggregate_by_device_day(server, "server"),
            ["event_day", "device_id"],
            "full",
        )
        .fillna(0)
        .filter("client_count <> server_count OR client_amount <> server_amount")
        .select(
            "event_day",
            "device_id",
            "client_count",
            "server_count",
            "client_amount",
            "server_amount",
            status.alias("status"),
        )
    )


def _aggregate_by_device_day(purchases: DataFrame, prefix: str) -> DataFrame:
    return (
        purchases.toDF("event_day", "device_id", "purchase_id", "amount")
        .filter(all_not_null("device_id", "amount"))
        .distinct()
        .groupBy("event_day", "device_id")
        .agg(
            F.count("*").alias(f"{prefix}_count"),
            sum_money("amount").alias(f"{prefix}_amount"),
        )
    )
