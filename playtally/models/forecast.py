"""A short-term forecast of daily active devices."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.functions.nulls import all_not_null
from playtally.functions.regression import fit_weighted_line
from playtally.operators.trailing import daily_counts
from playtally.periods import (
    DEFAULT_RUN_TIME,
    HISTORY_START,
    DayRange,
    last_complete_day,
)
from playtally.sources.players import player_activity
from playtally.sources.warehouse import Warehouse
from playtally.storage.scratch import stage

FORECAST_DAYS = 14
MIN_ACTIVE_DAYS = 28
_HALF_LIFE_DAYS = 28
_SERIES_KEYS = ["app", "platform"]


def dau_forecast(
    spark: SparkSession,
    source: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    since: date = HISTORY_START,
) -> DataFrame:
    """Forecast the last two weeks' daily active devices per app and platform from earlier data.

    Each series is modelled as a recency-weighted linear trend multiplied by its app's weekly
    seasonality. Series with activity on fewer than 28 training days are excluded.
    """
    days = DayRange(since, last_complete_day(run_time))
    offset = F.datediff("event_day", F.lit(days.last - timedelta(days=FORECAST_DAYS)))
    is_training = offset <= 0
    actual = F.col("actual_devices")

    activity = player_activity(Warehouse(spark, source)).filter(
        all_not_null("platform")
    )
    observed = stage(
        daily_counts(activity, _SERIES_KEYS, "synthetic_id", "actual_devices", days)
    )
    # Estimate weekly seasonality per app because a single platform is too noisy.
    weekday_window = Window.partitionBy("app", F.weekday("event_day"))
    series = (
        observed.filter(is_training)
        .groupBy(*_SERIES_KEYS)
        .count()
        .filter(F.col("count") >= MIN_ACTIVE_DAYS)
        .withColumn(
            "event_day", F.explode(F.sequence(F.lit(days.first), F.lit(days.last)))
        )
        .join(observed, [*_SERIES_KEYS, "event_day"], "left")
        .fillna(0, "actual_devices")
        .withColumn("rhythm", F.avg(F.when(is_training, actual)).over(weekday_window))
    )

    trend = fit_weighted_line(
        offset, actual / F.col("rhythm"), F.pow(2.0, offset / _HALF_LIFE_DAYS)
    )
    trends = (
        series.filter(is_training & (F.col("rhythm") > 0))
        .groupBy(*_SERIES_KEYS)
        .agg(trend.intercept.alias("level"), trend.slope.alias("growth"))
    )
    forecast = F.greatest(
        (F.col("level") + F.col("growth") * offset) * F.col("rhythm"), F.lit(0.0)
    )
    return (
        series.filter(~is_training)
        .join(trends, _SERIES_KEYS)
        .select(*_SERIES_KEYS, "event_day", actual, forecast.alias("forecast_devices"))
    )
