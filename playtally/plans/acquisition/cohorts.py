"""Retention, conversion and lifetime value by install cohort."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.dates import date_of, to_micros, micros_between, week_start
from playtally.functions.ids import PLAYER_KEYS
from playtally.functions.money import sum_money, safe_divide
from playtally.functions.nulls import all_not_null
from playtally.operators.ranking import exact_median
from playtally.operators.skew import salted_join
from playtally.operators.spines import cross_join_values
from playtally.periods import (
    DEFAULT_RUN_TIME,
    HISTORY_START,
    WEEK_DAYS,
    DayRange,
    last_complete_day,
)
from playtally.sources.players import daily_spend, days_played, first_installs
from playtally.sources.tables import PAYMENTS
from playtally.sources.warehouse import Warehouse
from playtally.storage.scratch import stage

RETENTION_AGES = (1, 3, 7, 14, 30)
VALUE_HORIZONS = (1, 7, 30, 60)


def retention_by_age(
    warehouse: Warehouse, days: DayRange, ages: Sequence[int]
) -> DataFrame:
    """Return (app, install_day, age_days, cohort_size, retained) for ages reached within `days`."""
    return (
        cross_join_values(days_played(warehouse, days), "age_days", ages)
        .filter(F.date_add("install_day", F.col("age_days")) <= days.last)
        .groupBy("app", "install_day", "age_days")
        .agg(
            F.count("*").alias("cohort_size"),
            F.sum(F.getbit("played", "age_days")).alias("retained"),
        )
    )


def cohort_retention(
    spark: SparkSession,
    source: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    since: date = HISTORY_START,
) -> DataFrame:
    """Compute the share of each daily install cohort active on exactly day 1, 3, 7, 14 and 30.

    Reinstalls do not start a new cohort. Ages that a cohort has not yet reached are omitted.
    """
    days = DayRange(since, last_complete_day(run_time))
    cohorts = retention_by_age(Warehouse(spark, source), days, RETENTION_AGES)
    return cohorts.withColumn("retention", safe_divide("retained", "cohort_size"))


def cohort_lifetime_value(
    spark: SparkSession,
    source: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    since: date = HISTORY_START,
) -> DataFrame:
    """Compute bookings per install in the first 1, 7, 30 and 60 days, by app, channel and week.

    A horizon is reported only once it has elapsed for installs on the last day of the cohort week.
    """
    warehouse = Warehouse(spark, source)
    days = DayRange(since, last_complete_day(run_time))
    cohort_keys = ["channel", "cohort_week", "horizon_days"]
    players = (
        first_installs(warehouse)
        .withColumn("cohort_week", week_start(date_of("first_seen")))
        .filter(F.col("cohort_week") >= since)
        .join(daily_spend(warehouse, days), PLAYER_KEYS, "left")
    )
    max_age = F.col("horizon_days") - 1
    in_horizon = F.datediff("event_day", date_of("first_seen")).between(0, max_age)
    return (
        cross_join_values(players, "horizon_days", VALUE_HORIZONS)
        .filter(F.date_add("cohort_week", WEEK_DAYS - 1 + max_age) <= days.last)
        .groupBy(*PLAYER_KEYS, *cohort_keys)
        .agg(
            F.sum(F.when(in_horizon, F.col("bookings"))).alias("bookings"),
            F.bool_or(in_horizon & (F.col("purchases") > 0)).alias("paid"),
        )
        .groupBy("app", *cohort_keys)
        .agg(
            F.count("*").alias("installs"),
            F.count_if("paid").alias("payers"),
            sum_money("bookings").alias("bookings"),
        )
        .withColumn("value_per_install", safe_divide("bookings", "installs"))
    )


def install_purchase_funnel(
    spark: SparkSession, source: str, *, since: date = HISTORY_START
) -> DataFrame:
    """Count new players, buyers and repeat buyers per app and channel.

    Repeat buyers purchased on at least two different days. `median_hours` is the exact median time
    from install to first purchase.
    """
    warehouse = Warehouse(spark, source)
    group_keys = ["app", "channel"]
    players = first_installs(warehouse).filter(date_of("first_seen") >= since)
    purchases = (
        warehouse.read(PAYMENTS)
        .filter(
            all_not_null(*PLAYER_KEYS)
            & (F.col("amount_paid") > 0)
            & (date_of("paid_at") >= since)
        )
        .select(*PLAYER_KEYS, "paid_at")
        .distinct()
    )
    buyers = stage(
        salted_join(purchases, players, PLAYER_KEYS)
        .filter("paid_at >= first_seen")
        .groupBy(*PLAYER_KEYS, "channel", "first_seen")
        .agg(
            F.min("paid_at").alias("first_purchase"),
            F.max("paid_at").alias("last_purchase"),
        )
        .select(
            *group_keys,
            micros_between(F.col("first_seen"), F.col("first_purchase")).alias("wait"),
            (date_of("last_purchase") > date_of("first_purchase")).alias(
                "bought_again"
            ),
        )
    )
    conversions = buyers.groupBy(*group_keys).agg(
        F.count("*").alias("buyers"), F.count_if("bought_again").alias("repeat_buyers")
    )
    return (
        players.groupBy(*group_keys)
        .agg(F.count("*").alias("installs"))
        .join(conversions, group_keys, "left")
        .fillna(0, ["buyers", "repeat_buyers"])
        .withColumn("conversion", safe_divide("buyers", "installs"))
        .join(exact_median(buyers, group_keys, "wait"), group_keys, "left")
        .withColumn("median_hours", F.col("median") / to_micros(timedelta(hours=1)))
        .drop("median")
    )
