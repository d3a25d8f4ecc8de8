"""Exact counts of active users by day, trailing window and calendar month."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.functions.dates import month_start
from playtally.functions.masks import day_mask, bitmask_agg
from playtally.functions.money import safe_divide
from playtally.functions.nulls import all_not_null, or_unknown
from playtally.operators.spines import cross_join_values
from playtally.operators.trailing import (
    build_block_masks,
    count_bits_by_day,
    trailing_counts,
)
from playtally.periods import (
    DEFAULT_RUN_TIME,
    MONTH_DAYS,
    WEEK_DAYS,
    DayRange,
    last_complete_day,
)
from playtally.sources.activity import (
    ACTIVITY_APPS,
    USER_COLUMNS,
    activity_events,
    recent_activity,
)
from playtally.sources.players import player_activity
from playtally.sources.tables import DIM_DATE, MOBILE_ACTIVITY
from playtally.sources.warehouse import Warehouse


def dau_by_app_day(spark: SparkSession, source: str) -> DataFrame:
    """Count daily active users per app over the full history.

    Activity with a null user ID is excluded from the count but sets `has_unknown_user`.
    """
    activity = activity_events(Warehouse(spark, source).read)
    masks = build_block_masks(activity, ["app", "user_id"]).selectExpr(
        "*",
        "if(user_id IS NULL, 0, days) AS named",
        "if(user_id IS NULL, days, 0) AS nameless",
    )
    return count_bits_by_day(masks, ["app"], ["named", "nameless"]).selectExpr(
        "app",
        "event_day",
        "named AS daily_active_users",
        "nameless > 0 AS has_unknown_user",
    )


def mau_full_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Count trailing 30-day active users for every app and calendar day, including zero counts."""
    warehouse = Warehouse(spark, source)
    warehouse.check([*USER_COLUMNS, DIM_DATE])
    activity = activity_events(warehouse.read)
    counts = trailing_counts(
        activity, ["app"], "user_id", {"monthly_active_users": MONTH_DAYS}
    )
    return (
        cross_join_values(warehouse.calendar(), "app", ACTIVITY_APPS)
        .join(counts, ["app", "event_day"], "left")
        .fillna(0, "monthly_active_users")
    )


def stickiness_by_platform(spark: SparkSession, source: str) -> DataFrame:
    """Count active devices over trailing 1, 7 and 30 days per mobile app, platform and calendar day.

    `stickiness` is the ratio of daily to monthly active devices (DAU/MAU).
    """
    warehouse = Warehouse(spark, source)
    activity = player_activity(warehouse).withColumn("platform", or_unknown("platform"))
    window_days = {
        "daily_active": 1,
        "weekly_active": WEEK_DAYS,
        "monthly_active": MONTH_DAYS,
    }
    return (
        trailing_counts(activity, ["app", "platform"], "synthetic_id", window_days)
        .join(warehouse.calendar(), "event_day", "left_semi")
        .select("app", "platform", "event_day", *window_days)
        .withColumn("stickiness", safe_divide("daily_active", "monthly_active"))
    )


def active_days_histogram(
    spark: SparkSession, source: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count each app's users by number of active days in the last 30 complete days."""
    day_range = DayRange.ending(last_complete_day(run_time), MONTH_DAYS)
    app_window = Window.partitionBy("app")
    return (
        recent_activity(Warehouse(spark, source), day_range)
        .filter(all_not_null("user_id"))
        .groupBy("app", "user_id")
        .agg(F.bit_count(day_mask(F.col("event_day"), day_range)).alias("active_days"))
        .groupBy("app", "active_days")
        .agg(F.count("*").alias("users"))
        .withColumns(
            {
                "users_at_least": F.sum("users").over(
                    app_window.orderBy(F.desc("active_days"))
                ),
                "share": F.col("users") / F.sum("users").over(app_window),
            }
        )
    )


def active_users_subtotals(spark: SparkSession, source: str) -> DataFrame:
    """Count monthly active devices and device-days per grouping set of app, platform and country.

    A null dimension marks a subtotal over all of its values, in which each device counts once.
    A cube with two distinct counts would shuffle sixteen copies of the input. Instead, a device's
    active days in a month are aggregated into one bitmask per app, platform and country. Each mask
    contributes to a subtotal only what the device's preceding masks did not, so subtotals are
    plain sums and tasks need no per-device state to aggregate them.
    """
    dimensions = ["app", "platform", "country"]
    device_month_keys = ["month_start", "synthetic_id"]
    device_masks = (
        Warehouse(spark, source)
        .dated(MOBILE_ACTIVITY)
        .filter(all_not_null("synthetic_id"))
        .withColumn("month_start", month_start("event_day"))
        .groupBy(*device_month_keys, *map(or_unknown, dimensions))
        .agg(bitmask_agg(F.dayofmonth("event_day")).alias("days"))
        .repartition(*device_month_keys)
    )

    def build_grouping_struct(
        grouping_set: Sequence[str], counted_mask: Column
    ) -> Column:
        fields = (
            F.when(F.lit(name in grouping_set), F.col(name)).alias(name)
            for name in dimensions
        )
        return F.struct(*fields, counted_mask.alias("counted"))

    grouping_structs = [build_grouping_struct(dimensions, F.expr("0L"))]
    # Every smaller grouping set is a prefix of a rotation of the dimensions, so three sorts suffice.
    # Rotating the other way would make the optimizer interleave the windows and double the sorts.
    for rotation in range(len(dimensions)):
        rotated_dims = dimensions[-rotation:] + dimensions[:-rotation]
        for prefix_len in range(1 if rotation else 0, len(rotated_dims)):
            grouping_set, mask_col = (
                rotated_dims[:prefix_len],
                f"counted_{len(grouping_structs)}",
            )
            preceding_window = (
                Window.partitionBy(*device_month_keys, *grouping_set)
                .orderBy(*rotated_dims[prefix_len:])
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            device_masks = device_masks.withColumn(
                mask_col, F.bit_or("days").over(preceding_window)
            )
            grouping_structs.append(
                build_grouping_struct(grouping_set, F.coalesce(mask_col, F.lit(0)))
            )
    return (
        device_masks.select("month_start", "days", F.inline(F.array(*grouping_structs)))
        .groupBy("month_start", *dimensions)
        .agg(
            F.count_if(F.col("counted") == 0).alias("active_devices"),
            F.sum(F.expr("bit_count(days & ~counted)")).alias("device_days"),
        )
    )


def audience_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Compute the monthly shared device count and Jaccard similarity for each pair of mobile apps.

    Devices are counted by the set of apps they used. Only these few sets are exploded into app
    pairs, which avoids a self-join on the activity feed.
    """
    app_sets = (
        player_activity(Warehouse(spark, source))
        .select(month_start("event_day").alias("month_start"), "synthetic_id", "app")
        .distinct()
        # Without this the optimizer drops the cheap `distinct` and builds sets from raw rows.
        .repartition("month_start", "synthetic_id")
        .groupBy("month_start", "synthetic_id")
        .agg(F.sort_array(F.collect_set("app")).alias("apps"))
        .groupBy("month_start", "apps")
        .count()
    )
    # An app's overlap with itself is its full audience, so the max overlap is its audience size.
    audience_sizes = {
        size_col: F.max("shared_devices").over(
            Window.partitionBy("month_start", app_col)
        )
        for size_col, app_col in (("devices_a", "app_a"), ("devices_b", "app_b"))
    }
    return (
        app_sets.withColumn("app_a", F.explode("apps"))
        .withColumn("app_b", F.explode("apps"))
        .filter("app_a <= app_b")
        .groupBy("month_start", "app_a", "app_b")
        .agg(F.sum("count").alias("shared_devices"))
        .withColumns(audience_sizes)
        .filter("app_a < app_b")
        .select("month_start", "app_a", "app_b", *audience_sizes, "shared_devices")
        .withColumn(
            "jaccard",
            F.expr("shared_devices / (devices_a + devices_b - shared_devices)"),
        )
    )
