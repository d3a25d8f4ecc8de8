"""Completeness, duplicate and late-arrival checks for the dated feeds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.functions.dates import date_of, in_date_range
from playtally.functions.money import sum_counts
from playtally.operators.skew import split_skewed_rows
from playtally.operators.spines import (
    date_spine,
    cross_join_values,
    with_weekday_history,
)
from playtally.operators.stacking import union_by_name
from playtally.periods import (
    DAILY_RUN_AT,
    DEFAULT_RUN_TIME,
    REFRESH_DAYS,
    WEEK_DAYS,
    refresh_days,
)
from playtally.session import run_concurrently
from playtally.sources.studio_files import STUDIOS
from playtally.sources.tables import DATED_FEEDS, STUDIO_REPORTS, Table
from playtally.sources.warehouse import Warehouse

BASELINE_WEEKS = 4
# A feed is flagged 'low' when its daily row count falls below this fraction of its baseline.
LOW_VOLUME_RATIO = 0.5

# Studios deliver independently, so each counts as a separate feed.
_FEED_NAMES = (
    *(table.name for table in DATED_FEEDS if table != STUDIO_REPORTS),
    *(f"studio_{studio}" for studio in STUDIOS),
)


def arrival_lag_days() -> Column:
    """Return the days from `event_day` to the first daily run at or after `loaded_at`."""
    run_offset = timedelta(hours=DAILY_RUN_AT.hour, minutes=DAILY_RUN_AT.minute)
    load_day = date_of("loaded_at")
    loaded_after_run = F.col("loaded_at") > load_day.cast("timestamp_ntz") + run_offset
    return F.datediff(load_day, "event_day") + loaded_after_run.cast("int")


def source_readiness_check(
    spark: SparkSession, source: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Classify each feed as 'missing', 'low' or 'ok' for each refresh day, as of `run_time`.

    The baseline is the mean row count for the same weekday over the previous four weeks.
    """
    warehouse = Warehouse(spark, source).as_of(run_time)
    warehouse.check(DATED_FEEDS)
    days = refresh_days(run_time)
    days_with_lookback = days.reaching_back(BASELINE_WEEKS * WEEK_DAYS)
    feed_rows = union_by_name(
        warehouse.dated(table, days_with_lookback).select(
            _feed_name(table).alias("feed"), "event_day"
        )
        for table in DATED_FEEDS
    )
    actual_counts = feed_rows.groupBy("feed", "event_day").agg(
        F.count("*").alias("row_count")
    )
    spine = cross_join_values(date_spine(spark, days), "feed", _FEED_NAMES)
    counts = union_by_name([actual_counts, spine]).fillna(0, "row_count")
    status = (
        F.when(F.col("row_count") == 0, "missing")
        .when(F.col("row_count") < F.col("usual_count") * LOW_VOLUME_RATIO, "low")
        .otherwise("ok")
    )
    return (
        with_weekday_history(counts, ["feed"], "row_count", BASELINE_WEEKS)
        .filter(
            in_date_range(F.col("event_day"), days) & F.col("feed").isin(*_FEED_NAMES)
        )
        .withColumn(
            "usual_count",
            F.expr("reduce(history, 0D, (a, b) -> a + b) / size(history)"),
        )
        .select("feed", "event_day", "row_count", "usual_count", status.alias("status"))
    )


def source_quality_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count duplicates and null or invalid dates, returning one row per dated feed.

    `repeated_rows` are exact duplicates; `resent_rows` differ from another row only in `loaded_at`.
    `future_rows` have an event date later than their load date.
    """
    warehouse = Warehouse(spark, source)
    warehouse.check(DATED_FEEDS)
    calendar = warehouse.calendar().withColumn("on_calendar", F.lit(True))
    daily_profiles = union_by_name(
        run_concurrently(
            spark, lambda table: _profile_by_day(warehouse, table), DATED_FEEDS
        )
    )
    # Ensure empty feeds still appear in the output.
    feeds = cross_join_values(
        spark.range(1, numPartitions=1), "source_table", [t.name for t in DATED_FEEDS]
    )
    is_null_day = F.isnull("event_day")
    row_count = F.col("row_count")
    return (
        union_by_name([daily_profiles.join(calendar, "event_day", "left"), feeds])
        .groupBy("source_table")
        .agg(
            sum_counts(row_count).alias("row_count"),
            sum_counts(row_count - F.col("deliveries")).alias("repeated_rows"),
            sum_counts(F.col("deliveries") - F.col("contents")).alias("resent_rows"),
            sum_counts(F.when(is_null_day, row_count)).alias("null_day_rows"),
            sum_counts("future_rows").alias("future_rows"),
            sum_counts(F.when(~is_null_day & F.isnull("on_calendar"), row_count)).alias(
                "off_calendar_rows"
            ),
            F.min("event_day").alias("first_day"),
            F.max("event_day").alias("last_day"),
        )
    )


def late_arrival_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count each feed's rows by the lag in days from their event date to the first run to see them.

    `missed_by_refresh` marks rows that arrived after the last run that recomputes their day.
    """
    warehouse = Warehouse(spark, source)
    warehouse.check(DATED_FEEDS)
    # The minimum lag is 1: a day is first processed the next day, even if its rows arrive earlier.
    lag = F.greatest(arrival_lag_days(), F.lit(1)).alias("lag_days")
    arrival_lags = union_by_name(
        warehouse.dated(table).select(F.lit(table.name).alias("source_table"), lag)
        for table in DATED_FEEDS
    )
    table_window = Window.partitionBy("source_table")
    cumulative_count = F.sum("row_count").over(table_window.orderBy("lag_days"))
    return (
        arrival_lags.groupBy("source_table", "lag_days")
        .agg(F.count("*").alias("row_count"))
        .withColumns(
            {
                "cumulative_share": cumulative_count
                / F.sum("row_count").over(table_window),
                "missed_by_refresh": F.col("lag_days") > REFRESH_DAYS,
            }
        )
    )


def _feed_name(table: Table) -> Column:
    return (
        F.concat(F.lit("studio_"), "studio")
        if table == STUDIO_REPORTS
        else F.lit(table.name)
    )


def _profile_by_day(warehouse: Warehouse, table: Table) -> DataFrame:
    """Count total rows, distinct rows (`deliveries`) and distinct payloads (`contents`) per day."""
    payload_cols = [name for name in table.columns if name != "loaded_at"]
    day = date_of(table.day_column)
    is_future = day > date_of("loaded_at")
    non_skewed, skewed = split_skewed_rows(warehouse.read(table), payload_cols)
    count_cols = ("contents", "row_count", "deliveries", "future_rows")
    return (
        union_by_name(
            [
                _add_count_flags(non_skewed, payload_cols, is_future),
                _aggregate_by_content(skewed, payload_cols, is_future),
            ]
        )
        .groupBy(F.lit(table.name).alias("source_table"), day.alias("event_day"))
        .agg(*(sum_counts(name).alias(name) for name in count_cols))
    )


def _add_count_flags(
    df: DataFrame, payload_cols: Sequence[str], is_future: Column
) -> DataFrame:
    """Flag each row's contribution to each count, using a single shuffle and sort.

    Most rows are unique, so pre-aggregating them would only cost memory and a second shuffle.
    """
    # The hash only speeds up the sort; equality is still determined by all columns.
    payload_window = Window.partitionBy(
        F.xxhash64(*payload_cols), *payload_cols
    ).orderBy("loaded_at")
    row_number = F.row_number().over(payload_window)
    return df.repartition(*payload_cols).select(
        *payload_cols,
        (row_number == 1).cast("int").alias("contents"),
        F.lit(1).alias("row_count"),
        (row_number == F.rank().over(payload_window)).cast("int").alias("deliveries"),
        is_future.cast("int").alias("future_rows"),
    )


def _aggregate_by_content(
    df: DataFrame, payload_cols: Sequence[str], is_future: Column
) -> DataFrame:
    """Compute counts per payload. Partial aggregation keeps hot keys from overloading one task."""
    return df.groupBy(*payload_cols).agg(
        F.lit(1).alias("contents"),
        F.count("*").alias("row_count"),
        # Wrap in a struct so null counts as a distinct value, matching the sort-based path.
        F.count_distinct(F.struct("loaded_at")).alias("deliveries"),
        F.count_if(is_future).alias("future_rows"),
    )
