"""Approximate distinct user counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.functions.dates import week_start
from playtally.functions.ids import truncate_id
from playtally.functions.nulls import all_not_null
from playtally.operators.spines import cross_join_values
from playtally.periods import MONTH_DAYS, WEEK_DAYS
from playtally.sources.activity import ACTIVITY_APPS, activity_events
from playtally.sources.players import player_activity
from playtally.sources.tables import WEB_EVENTS
from playtally.sources.warehouse import Warehouse
from playtally.storage.scratch import output_folder
from playtally.storage.versioned import VersionedTable

# 2**14 HyperLogLog registers: at most 16 kB, with a standard error of 0.8%.
_HLL_LOG_SIZE = 14
# 2**16 theta entries: at most 1 MB, with a standard error of 0.4% of the larger set.
_THETA_LOG_SIZE = 16

REACH_PERIODS = ("week", "month", "quarter")
RETURN_WEEKS = range(1, 9)


def approx_mau_calendar(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Write an HLL sketch of users per app and day, then estimate DAU and MAU from the sketches.

    Estimates are within 5% of the exact counts. Calendar days with no activity in their trailing
    30-day window are omitted.
    """
    warehouse = Warehouse(spark, source)
    sketch_table = VersionedTable(output_folder(spark, target))
    sketch_table.replace(
        activity_events(warehouse.read)
        .filter(all_not_null("user_id"))
        .groupBy("app", "event_day")
        .agg(
            F.hll_sketch_agg(_hash_user_id(F.col("user_id")), _HLL_LOG_SIZE).alias(
                "users"
            )
        )
    )
    return estimate_active_users(sketch_table.read(), warehouse.calendar())


def estimate_active_users(sketches: DataFrame, calendar: DataFrame) -> DataFrame:
    """Estimate daily and trailing 30-day users from sketches written by `approx_mau_calendar`."""
    trailing_window = (
        Window.partitionBy("app")
        .orderBy(F.unix_date("event_day"))
        .rangeBetween(1 - MONTH_DAYS, 0)
    )
    date_spine = cross_join_values(calendar, "app", ACTIVITY_APPS).withColumn(
        "on_calendar", F.lit(True)
    )
    return (
        date_spine.join(sketches, ["app", "event_day"], "full")
        .withColumns(
            {
                "active_days": F.count("users").over(trailing_window),
                "monthly_users": F.hll_union_agg("users").over(trailing_window),
            }
        )
        .filter("on_calendar AND active_days > 0")
        .select(
            "app",
            "event_day",
            F.coalesce(F.hll_sketch_estimate("users"), F.lit(0)).alias(
                "daily_estimate"
            ),
            F.hll_sketch_estimate("monthly_users").alias("monthly_estimate"),
        )
    )


def approx_period_reach(spark: SparkSession, source: str) -> DataFrame:
    """Count page views and estimate unique visitors per week, month and quarter.

    A null `site` marks the total across all sites. Sketches are built once per site and day, then
    merged for each period.
    """
    daily_sketches = (
        Warehouse(spark, source)
        .dated(WEB_EVENTS)
        .filter((F.col("event_name") == "pageview") & all_not_null("attr1", "attr4"))
        .groupBy("attr1", "event_day")
        .agg(
            F.count("*").alias("pageviews"),
            F.hll_sketch_agg(_hash_user_id(truncate_id("attr4")), _HLL_LOG_SIZE).alias(
                "visitors"
            ),
        )
    )
    return (
        cross_join_values(daily_sketches, "period", REACH_PERIODS)
        .withColumn("site", F.explode(F.array("attr1", F.lit(None))))
        .groupBy(
            "period", F.expr("trunc(event_day, period)").alias("period_start"), "site"
        )
        .agg(
            F.sum("pageviews").alias("pageviews"),
            F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("visitors"),
        )
    )


def approx_weekly_return(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Write a theta sketch of devices per app and week, then estimate returning device counts."""
    sketch_table = VersionedTable(output_folder(spark, target))
    sketch_table.replace(
        player_activity(Warehouse(spark, source))
        .groupBy("app", week_start("event_day").alias("week_start"))
        .agg(
            F.theta_sketch_agg(
                _hash_user_id(F.col("synthetic_id")), _THETA_LOG_SIZE
            ).alias("devices")
        )
    )
    return estimate_returns(sketch_table.read())


def estimate_returns(sketches: DataFrame) -> DataFrame:
    """Estimate devices active again 1 to 8 weeks later from the `approx_weekly_return` sketches.

    Theta sketches are used because, unlike HyperLogLog, they can be intersected.
    """
    later_sketches = sketches.toDF("app", "later_week", "later_devices")
    base_estimate = F.theta_sketch_estimate("devices")
    intersection_estimate = F.theta_sketch_estimate(
        F.theta_intersection("devices", "later_devices")
    )
    return (
        cross_join_values(sketches, "weeks_later", RETURN_WEEKS)
        .withColumn(
            "later_week", F.date_add("week_start", F.col("weeks_later") * WEEK_DAYS)
        )
        .join(later_sketches, ["app", "later_week"])
        .select(
            "app",
            "week_start",
            "weeks_later",
            base_estimate.alias("base_devices"),
            F.least(intersection_estimate, base_estimate).alias("returning_devices"),
        )
    )


def _hash_user_id(user_id: Column) -> Column:
    """Hash the user ID so that an empty string, which sketches ignore, still counts as a user."""
    return F.xxhash64(user_id)
