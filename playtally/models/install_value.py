"""Prediction of new players' 30-day bookings from first-week activity and spend."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.ids import PLAYER_KEYS
from playtally.functions.masks import highest_set_bit
from playtally.functions.money import sum_counts, sum_money
from playtally.periods import (
    DEFAULT_RUN_TIME,
    HISTORY_START,
    MONTH_DAYS,
    WEEK_DAYS,
    DayRange,
    last_complete_day,
)
from playtally.sources.players import daily_spend, days_played
from playtally.sources.warehouse import Warehouse
from playtally.storage.scratch import stage

DEFAULT_HOLDOUT_START = date(2024, 3, 1)
# A few high spenders dominate the squared error, so use strong regularization.
_RIDGE_PENALTY = 0.3


def install_value_prediction(
    spark: SparkSession,
    source: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    since: date = HISTORY_START,
    holdout_start: date = DEFAULT_HOLDOUT_START,
) -> DataFrame:
    """Predict each new player's 30-day bookings from their first 7 days.

    A ridge regression for spend after the first week is trained on players who installed before
    `holdout_start`. Returns predicted and actual bookings for holdout players with a complete
    30-day observation window.
    """
    days = DayRange(since, last_complete_day(run_time))
    players = stage(_summarize_first_month(Warehouse(spark, source), days))

    spend = F.greatest(F.col("early_bookings"), F.lit(0))
    purchases = F.col("early_purchases")
    # Early spend only predicts later spend for players still active at the end of the week.
    recency = F.col("last_active_age") / WEEK_DAYS
    features = F.array(
        spend, purchases, spend * recency, purchases * recency, "active_days", recency
    )
    players = players.withColumn("features", array_to_vector(features))

    is_holdout = F.col("install_day") >= holdout_start
    return _predict_later_spend(
        players.filter(~is_holdout), players.filter(is_holdout)
    ).select(
        *PLAYER_KEYS,
        "install_day",
        "early_bookings",
        "actual_bookings",
        (F.col("early_bookings") + F.col("prediction")).alias("predicted_bookings"),
    )


def _summarize_first_month(warehouse: Warehouse, days: DayRange) -> DataFrame:
    """Aggregate each player's first-week activity and spend, and their 30-day bookings."""
    first_week_mask = F.col("played").bitwiseAND(2**WEEK_DAYS - 1)
    age = F.datediff("event_day", "install_day")
    in_week = age.between(0, WEEK_DAYS - 1)
    in_month = age.between(0, MONTH_DAYS - 1)
    return (
        days_played(warehouse, days)
        .filter(F.date_add("install_day", MONTH_DAYS - 1) <= days.last)
        .join(daily_spend(warehouse, days), PLAYER_KEYS, "left")
        .groupBy(
            *PLAYER_KEYS,
            "install_day",
            F.bit_count(first_week_mask).alias("active_days"),
            highest_set_bit(first_week_mask).alias("last_active_age"),
        )
        .agg(
            sum_money(F.when(in_week, F.col("bookings"))).alias("early_bookings"),
            sum_money(F.when(in_month, F.col("bookings"))).alias("actual_bookings"),
            sum_counts(F.when(in_week, F.col("purchases"))).alias("early_purchases"),
        )
    )


def _predict_later_spend(training_df: DataFrame, players: DataFrame) -> DataFrame:
    later_spend = (F.col("actual_bookings") - F.col("early_bookings")).cast("double")
    mean, stddev = training_df.agg(
        F.avg(later_spend), F.stddev_pop(later_spend)
    ).first()
    if not stddev:
        return players.withColumn("prediction", F.lit(mean or 0.0))
    # Spark divides the penalty by the label's stddev; multiply it back to be currency-independent.
    regression = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY * stddev)
    return regression.fit(training_df.withColumn("label", later_spend)).transform(
        players
    )
