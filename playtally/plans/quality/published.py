"""Audit published KPIs for defects in the stored table and changes from late-arriving data."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.ids import truncate_id
from playtally.functions.money import sum_money
from playtally.functions.nulls import all_not_null
from playtally.kpi_table import KpiTable
from playtally.operators.spines import expand_to_calendar_days
from playtally.periods import (
    DEFAULT_RUN_TIME,
    HISTORY_START,
    REFRESH_DAYS,
    DayRange,
    last_complete_day,
    refresh_days,
)
from playtally.plans.cards.build import KPI_KEY, KPIS
from playtally.plans.quality.feeds import arrival_lag_days
from playtally.sources.players import player_activity
from playtally.sources.tables import PAYMENTS
from playtally.sources.warehouse import Warehouse


def kpi_table_audit(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """List KPI table keys with defects caused by failed or repeated runs.

    `finding` is 'no_key', 'future', 'conflict' (conflicting duplicates), 'repeated' (matching
    duplicates) or 'missing' (a calendar day since the app's first that earlier runs should have
    populated).
    """
    warehouse = Warehouse(spark, source)
    metrics = KpiTable(warehouse, target).metrics()
    calendar = warehouse.calendar()
    finding = (
        F.when(~all_not_null(*KPI_KEY), "no_key")
        .when(F.col("event_day") >= run_time.date(), "future")
        .when(F.col("variants") > 1, "conflict")
        .when(F.col("stored_rows") > 1, "repeated")
        .when(F.col("stored_rows") == 0, "missing")
    )
    key_counts = metrics.groupBy(*KPI_KEY).agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct(F.struct(*KPIS)).alias("variants"),
    )
    first_days = (
        metrics.filter(all_not_null(*KPI_KEY))
        .groupBy("app_name")
        .agg(F.min("event_day").alias("first_day"))
    )
    last_expected_day = last_complete_day(run_time - timedelta(days=1))
    return (
        key_counts.join(
            expand_to_calendar_days(first_days, last_expected_day, calendar),
            KPI_KEY,
            "full",
        )
        .fillna(0, "stored_rows")
        .select(*KPI_KEY, finding.alias("finding"), "stored_rows")
        .filter(all_not_null("finding"))
    )


def late_data_restatement(
    spark: SparkSession,
    source: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    since: date = HISTORY_START,
) -> DataFrame:
    """Return app-days to backfill because DAU or bookings changed after their last refresh.

    The `_frozen` columns hold the values as of that refresh; the `_final` columns include all rows.
    """
    warehouse = Warehouse(spark, source)
    days = DayRange(since, refresh_days(run_time).first - timedelta(days=1))
    is_on_time = arrival_lag_days() <= REFRESH_DAYS
    dau = (
        player_activity(warehouse, days)
        .groupBy("app", "event_day", truncate_id("synthetic_id"))
        .agg(F.min("loaded_at").alias("loaded_at"))
        .groupBy("app", "event_day")
        .agg(
            F.count_if(is_on_time).alias("dau_frozen"), F.count("*").alias("dau_final")
        )
    )
    bookings = (
        warehouse.dated(PAYMENTS, days)
        .filter(all_not_null("app"))
        .groupBy("app", "event_day")
        .agg(
            sum_money(F.when(is_on_time, F.col("amount_paid"))).alias(
                "bookings_frozen"
            ),
            sum_money("amount_paid").alias("bookings_final"),
        )
    )
    return (
        dau.join(bookings, ["app", "event_day"], "full")
        .fillna(0)
        .filter("dau_frozen <> dau_final OR bookings_frozen <> bookings_final")
    )
