"""Checks for ID collisions and anomalies that distort active user counts."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.ids import USER_ID_LENGTH, truncate_id
from playtally.functions.nulls import or_unknown
from playtally.operators.spines import with_weekday_history
from playtally.operators.stacking import union_by_name
from playtally.operators.trailing import daily_counts
from playtally.periods import (
    DEFAULT_RUN_TIME,
    HISTORY_START,
    WEEK_DAYS,
    DayRange,
    last_complete_day,
)
from playtally.plans.quality.feeds import BASELINE_WEEKS
from playtally.sources.activity import USER_COLUMNS
from playtally.sources.players import player_activity
from playtally.sources.tables import MOBILE_ACTIVITY, WEB_EVENTS
from playtally.sources.warehouse import Warehouse

# Below this baseline, random noise alone would trigger flags.
MIN_EXPECTED_DEVICES = 5
DROP_FACTOR = 0.5
SPIKE_FACTOR = 1.5


def id_truncation_collisions(spark: SparkSession, source: str) -> DataFrame:
    """Find truncated IDs shared by multiple full IDs, which cause users to be counted as one."""
    warehouse = Warehouse(spark, source)
    ids = union_by_name(
        warehouse.read(table).select(
            F.lit(table.name).alias("source_table"),
            F.col(USER_COLUMNS[table]).alias("id"),
        )
        for table in (MOBILE_ACTIVITY, WEB_EVENTS)
    )
    return (
        # Shorter IDs are unchanged by truncation and cannot collide.
        ids.filter(F.length("id") >= USER_ID_LENGTH)
        .groupBy("source_table", truncate_id("id").alias("cut_id"))
        .agg(
            F.count_distinct("id").alias("whole_ids"),
            F.count("*").alias("row_count"),
            F.max(F.length("id")).alias("longest_length"),
        )
        .filter("whole_ids > 1")
    )


def dau_anomaly_flags(
    spark: SparkSession,
    source: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    since: date = HISTORY_START,
) -> DataFrame:
    """Flag daily active device counts per app and country as 'drop', 'spike' or 'normal'.

    The baseline is the median for the same weekday over the previous four weeks, so it is robust
    to a single earlier outage. Flags begin four weeks after `since`.
    """
    warehouse = Warehouse(spark, source)
    days = DayRange(since, last_complete_day(run_time))
    evaluation_start = since + timedelta(days=BASELINE_WEEKS * WEEK_DAYS)
    evaluation_days = warehouse.calendar(days).filter(
        F.col("event_day") >= evaluation_start
    )
    activity = player_activity(warehouse).withColumn("country", or_unknown("country"))
    dau = daily_counts(
        activity, ["app", "country"], "synthetic_id", "active_devices", days
    )
    sorted_history = F.sort_array("history")
    median = (
        sorted_history[(BASELINE_WEEKS - 1) // 2] + sorted_history[BASELINE_WEEKS // 2]
    ) / 2
    actual = F.col("active_devices")
    expected = F.col("expected_devices")
    flag = (
        F.when(actual < expected * DROP_FACTOR, "drop")
        .when(actual > expected * SPIKE_FACTOR, "spike")
        .otherwise("normal")
    )
    return (
        with_weekday_history(dau, ["app", "country"], "active_devices", BASELINE_WEEKS)
        .join(evaluation_days, "event_day", "left_semi")
        .withColumn("expected_devices", median)
        .filter(expected >= MIN_EXPECTED_DEVICES)
        .select("app", "country", "event_day", actual, expected, flag.alias("flag"))
    )
