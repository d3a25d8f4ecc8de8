"""Date spines and same-weekday history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.periods import WEEK_DAYS, DayRange


def date_spine(spark: SparkSession, days: DayRange) -> DataFrame:
    """Return one `event_day` row per day in the range, independent of the calendar table."""
    offsets = spark.range(len(days), numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(days.first), F.col("id").cast("int")).alias("event_day")
    )


def cross_join_values(
    df: DataFrame, output_col: str, values: Sequence[str | int]
) -> DataFrame:
    """Cross join `df` with a short list of literal `values`, added as `output_col`."""
    return df.withColumn(output_col, F.explode(F.lit(list(values))))


def expand_to_calendar_days(
    df: DataFrame, end_date: date, calendar: DataFrame
) -> DataFrame:
    """Explode each row into one row per calendar `event_day` from `first_day` to `end_date`."""
    # Clamp to the calendar start so a very old date cannot explode into centuries of rows.
    calendar_start = calendar.agg(F.min("event_day")).scalar()
    return (
        df.withColumn("first_day", F.greatest("first_day", calendar_start))
        .filter(F.col("first_day") <= end_date)
        .withColumn("event_day", F.explode(F.sequence("first_day", F.lit(end_date))))
        .drop("first_day")
        .join(calendar, "event_day", "left_semi")
    )


def with_weekday_history(
    daily_df: DataFrame, keys: Sequence[str], count_col: str, weeks: int
) -> DataFrame:
    """Add a `history` array of `count_col` values from the same weekday 1 to `weeks` weeks earlier.

    Missing days count as 0. A day with history but no input row also gets an output row.
    """

    def lagged_count_sql(lag: int) -> str:
        return f"sum(if(lag = {lag}, {count_col}, 0))"

    history = ", ".join(lagged_count_sql(lag) for lag in range(1, weeks + 1))
    return (
        cross_join_values(daily_df, "lag", range(weeks + 1))
        .withColumn("event_day", F.date_add("event_day", F.col("lag") * WEEK_DAYS))
        .groupBy(*keys, "event_day")
        .agg(
            F.expr(lagged_count_sql(0)).alias(count_col),
            F.expr(f"array({history})").alias("history"),
        )
    )
