"""Daily installs, derived from first logins and from install records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.functions.ids import device_or_account_id
from playtally.functions.nulls import all_not_null, or_unknown
from playtally.sources.tables import APP_INSTALLS, PLAYER_LOGINS
from playtally.sources.warehouse import Warehouse


def installs_from_first_login(spark: SparkSession, source: str) -> DataFrame:
    """Count accounts by first login date per app and platform, with a running total.

    `new_to_publisher` counts accounts with no login to any app or platform on an earlier day.
    """
    publisher_first_day = F.min("first_day").over(Window.partitionBy("user_id"))
    cumulative_window = Window.partitionBy("app", "platform").orderBy("first_day")
    return (
        Warehouse(spark, source)
        .dated(PLAYER_LOGINS)
        .filter(all_not_null("user_id"))
        .groupBy("app", or_unknown("platform"), "user_id")
        .agg(F.min("event_day").alias("first_day"))
        .withColumn("is_new", F.col("first_day") == publisher_first_day)
        .groupBy("app", "platform", "first_day")
        .agg(
            F.count("*").alias("installs"),
            F.count_if("is_new").alias("new_to_publisher"),
        )
        .withColumn("installs_to_date", F.sum("installs").over(cumulative_window))
    )


def installs_by_channel(spark: SparkSession, source: str) -> DataFrame:
    """Count players with a first install or a reinstall per app, day and marketing channel."""
    first_install_day = F.min("install_day").over(Window.partitionBy("app", "player"))
    return (
        Warehouse(spark, source)
        .dated(APP_INSTALLS)
        .select(
            "app",
            F.col("event_day").alias("install_day"),
            or_unknown("channel"),
            device_or_account_id().alias("player"),
        )
        .filter(all_not_null("app", "player"))
        .distinct()
        .withColumn("is_first", F.col("install_day") == first_install_day)
        .groupBy("app", "install_day", "channel")
        .agg(
            F.count("*").alias("installs"),
            F.count_if("is_first").alias("first_installs"),
        )
        .withColumn("reinstalls", F.col("installs") - F.col("first_installs"))
    )
