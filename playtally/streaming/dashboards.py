"""Streaming dashboard metrics: daily mobile app KPIs and hourly web traffic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.dates import date_of, hour_start
from playtally.functions.ids import truncate_id
from playtally.functions.money import MONEY_TYPE
from playtally.functions.nulls import all_not_null
from playtally.operators.stacking import union_by_name
from playtally.plans.cards.specs import MOBILE_APPS
from playtally.sources.tables import (
    APP_INSTALLS,
    MOBILE_ACTIVITY,
    PAYMENTS,
    WEB_EVENTS,
    Table,
)
from playtally.sources.warehouse import Warehouse
from playtally.storage.scratch import output_folder
from playtally.storage.versioned import VersionedTable
from playtally.streaming.ledger import Ledger
from playtally.streaming.sinks import parquet_sink, run_sinks, totals_sink

# A page view is counted only if its ingestion delay is between zero and this limit, inclusive.
MAX_LATENESS = timedelta(hours=72)


def stream_mobile_kpis(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain bookings, daily active users and installs for the mobile app cards, for all days.

    The three sources are unioned into one stream, so each micro-batch makes one commit.
    """
    warehouse = Warehouse(spark, source)
    output_dir = output_folder(spark, target)
    group_keys = ["event_day", "app_name"]
    key_schema = "event_day date, app_name string"
    ledger = Ledger(
        output_dir / "ledger", f"{key_schema}, active_id string, install_id string"
    )
    totals = VersionedTable(
        output_dir,
        f"{key_schema}, transactional_bookings {MONEY_TYPE}, daily_active_users bigint, installs bigint",
    )

    def read_stream(table: Table, value_col: Column) -> DataFrame:
        event_day = date_of(table.day_column).alias("event_day")
        df = warehouse.stream(table, files_per_batch).select(
            event_day, _card_name(), value_col
        )
        return df.filter(all_not_null(*group_keys))

    def compute_deltas(batch_df: DataFrame, batch_id: int) -> DataFrame:
        user_deltas = (
            ledger.record(batch_df.drop("transactional_bookings"), batch_id)
            .groupBy(*group_keys)
            .agg(
                F.count("active_id").alias("daily_active_users"),
                F.count("install_id").alias("installs"),
            )
        )
        return union_by_name(
            [user_deltas, batch_df.filter(all_not_null("transactional_bookings"))]
        )

    streams = [
        read_stream(MOBILE_ACTIVITY, truncate_id("synthetic_id").alias("active_id")),
        read_stream(APP_INSTALLS, F.col("synthetic_id").alias("install_id")),
        read_stream(PAYMENTS, F.col("amount_paid").alias("transactional_bookings")),
    ]
    run_sinks(
        output_dir,
        every,
        totals=totals_sink(union_by_name(streams), totals, group_keys, compute_deltas),
    )
    return totals.read()


def stream_hourly_visitors(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain exact counts of page views and unique visitors per site and hour.

    Page views that lack a timestamp, are future-dated or arrive over 72 hours late go to
    `<target>/untimely`. Lateness is based on each row's `loaded_at`, because a watermark would
    make the result depend on batch boundaries.
    """
    output_dir = output_folder(spark, target)
    group_keys = ["site", "hour_start"]
    key_schema = "site string, hour_start timestamp_ntz"
    ledger = Ledger(
        output_dir / "ledger",
        f"{key_schema}, event_day date, event_id bigint, visitor string",
    )
    totals = VersionedTable(
        output_dir, f"{key_schema}, pageviews bigint, visitors bigint"
    )

    def compute_deltas(batch_df: DataFrame, batch_id: int) -> DataFrame:
        # Deduplicate events and visitors separately, since one can be new when the other is not.
        ledger_entries = batch_df.selectExpr(
            *group_keys,
            "date(hour_start) AS event_day",
            "stack(2, event_id, NULL, NULL, visitor) AS (event_id, visitor)",
        )
        return (
            ledger.record(ledger_entries, batch_id)
            .groupBy(*group_keys)
            .agg(
                F.count("event_id").alias("pageviews"),
                F.count("visitor").alias("visitors"),
            )
        )

    events = Warehouse(spark, source).stream(WEB_EVENTS, files_per_batch)
    page_views = events.filter("event_name = 'pageview' AND attr1 IS NOT NULL")
    ingestion_delay = F.col("loaded_at") - F.col("event_time")
    is_on_time = ingestion_delay.between(timedelta(0), MAX_LATENESS).eqNullSafe(True)
    on_time_views = page_views.filter(is_on_time).select(
        F.col("attr1").alias("site"),
        hour_start("event_time").alias("hour_start"),
        "event_id",
        truncate_id("attr4").alias("visitor"),
    )
    run_sinks(
        output_dir,
        every,
        totals=totals_sink(on_time_views, totals, group_keys, compute_deltas),
        untimely=parquet_sink(page_views.filter(~is_on_time), output_dir / "untimely"),
    )
    return totals.read()


def _card_name() -> Column:
    name_exprs = (
        F.when(F.col("app") == card.daily_active_users.app, card.name)
        for card in MOBILE_APPS
    )
    return F.coalesce(*name_exprs).alias("app_name")
