"""Account growth, retention, churn and login streaks.

Logins are deduplicated by day or week before any window function, so each account's window
partition is bounded by the date range, even for a shared account with millions of logins.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.functions.dates import week_start
from playtally.periods import DEFAULT_RUN_TIME, WEEK_DAYS, last_complete_day
from playtally.sources.accounts import ACCOUNT, account_logins
from playtally.sources.warehouse import Warehouse


def growth_accounting(
    spark: SparkSession, source: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count new, retained and resurrected active accounts per app and complete week.

    `churned_users` counts accounts that were active in the previous week but not in this one.
    """
    current_week_start = run_time.date() - timedelta(days=run_time.weekday())
    active_weeks = (
        account_logins(
            Warehouse(spark, source), until=current_week_start - timedelta(days=1)
        )
        .select(*ACCOUNT, week_start("event_day").alias("week"))
        .distinct()
    )

    account_window = Window.partitionBy(*ACCOUNT).orderBy("week")
    days_since_previous = F.datediff("week", F.lag("week").over(account_window))
    days_until_next = F.datediff(F.lead("week").over(account_window), "week")
    active_status = (
        F.when(days_since_previous.isNull(), "new")
        .when(days_since_previous == WEEK_DAYS, "retained")
        .otherwise("resurrected")
    )
    churn_status = F.when(~days_until_next.eqNullSafe(WEEK_DAYS), "churned")
    transitions = active_weeks.withColumns(
        {
            "arrival": active_status,
            "next_week": F.date_add("week", WEEK_DAYS),
            "departure": churn_status,
        }
    ).selectExpr(
        "app", "stack(2, week, arrival, next_week, departure) AS (week_start, move)"
    )

    return (
        transitions.filter(
            F.isnotnull("move") & (F.col("week_start") < current_week_start)
        )
        .groupBy("app", "week_start")
        .agg(
            F.count_if(F.col("move") != "churned").alias("active_users"),
            *(
                F.count_if(F.col("move") == status).alias(f"{status}_users")
                for status in ("new", "retained", "resurrected", "churned")
            ),
        )
    )


def activity_streaks(
    spark: SparkSession, source: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Summarize streaks of consecutive login days and the longest gap per app and account.

    `longest_start` is the start date of the longest streak, with ties broken by earliest start.
    `current_streak` is the length of the streak that includes the last complete day, or 0.
    """
    last_day = last_complete_day(run_time)
    account_window = Window.partitionBy(*ACCOUNT).orderBy("event_day")
    gap_days = F.datediff("event_day", F.lag("event_day").over(account_window)) - 1
    streaks = (
        account_logins(Warehouse(spark, source), until=last_day)
        .distinct()
        # Gaps and islands: date minus row number is constant within a streak and identifies it.
        .withColumns(
            {
                "streak": F.date_sub("event_day", F.row_number().over(account_window)),
                "gap": gap_days,
            }
        )
        .groupBy(*ACCOUNT, "streak")
        .agg(
            F.min("event_day").alias("start"),
            F.count("*").cast("int").alias("length"),
            F.max("gap").alias("gap"),
            F.bool_or(F.col("event_day") == last_day).alias("is_current"),
        )
    )
    return streaks.groupBy(*ACCOUNT).agg(
        F.sum("length").cast("int").alias("active_days"),
        F.count("*").cast("int").alias("streaks"),
        F.max("length").alias("longest_streak"),
        F.min_by("start", F.struct(-F.col("length"), "start")).alias("longest_start"),
        F.expr("max(if(is_current, length, 0))").alias("current_streak"),
        F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap"),
    )
