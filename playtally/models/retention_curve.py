"""Long-term retention, extrapolated from the first month."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.regression import fit_weighted_line
from playtally.periods import (
    DEFAULT_RUN_TIME,
    HISTORY_START,
    DayRange,
    last_complete_day,
)
from playtally.plans.acquisition.cohorts import retention_by_age
from playtally.sources.warehouse import Warehouse

FITTED_AGES = range(1, 31)
MIN_FIT_POINTS = 3
LIFETIME_DAYS = 180


def retention_curve_fit(
    spark: SparkSession,
    source: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    since: date = HISTORY_START,
) -> DataFrame:
    """Fit retention = day1_retention * age ** -decay per app, and sum it over 180 days.

    Uses log-log linear regression, with each age weighted by its number of eligible players.
    `expected_active_days` includes the install day.
    """
    days = DayRange(since, last_complete_day(run_time))
    points = (
        retention_by_age(Warehouse(spark, source), days, FITTED_AGES)
        .groupBy("app", "age_days")
        .agg(
            F.sum("cohort_size").alias("eligible"), F.sum("retained").alias("retained")
        )
        .filter("retained > 0")
    )
    line = fit_weighted_line(
        F.ln("age_days"), F.expr("ln(retained / eligible)"), F.col("eligible")
    )

    def add_retention(acc: Column, age: Column) -> Column:
        return acc + F.least(
            F.col("day1_retention") * F.pow(age, -F.col("decay")), F.lit(1.0)
        )

    projected_ages = F.sequence(F.lit(1), F.lit(LIFETIME_DAYS - 1))
    return (
        points.groupBy("app")
        .agg(
            F.count("*").cast("int").alias("points"),
            F.exp(line.intercept).alias("day1_retention"),
            (-line.slope).alias("decay"),
        )
        .filter(F.col("points") >= MIN_FIT_POINTS)
        .withColumn(
            "expected_active_days",
            F.aggregate(projected_ages, F.lit(1.0), add_retention),
        )
    )
