"""A dry run of the daily refresh."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.money import MONEY_TYPE
from playtally.jobs.refresh import refresh_delete_condition
from playtally.kpi_table import KpiTable
from playtally.periods import DEFAULT_RUN_TIME, refresh_days
from playtally.plans.cards.build import KPI_KEY, build_cards
from playtally.sources.warehouse import Warehouse


def kpi_refresh_preview(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Preview the changes a refresh would make per day and app, without publishing anything.

    `change` is 'added', 'replaced', or 'dropped' for existing rows that no card would replace.
    """
    warehouse = Warehouse(spark, source)
    bookings = F.col("transactional_bookings")
    deleted_df = (
        KpiTable(warehouse, target)
        .rows()
        .filter(refresh_delete_condition(run_time))
        .groupBy(*KPI_KEY)
        .agg(
            F.count("*").alias("rows_before"),
            F.sum(bookings).cast(MONEY_TYPE).alias("bookings_before"),
        )
    )
    cards_df = build_cards(warehouse, refresh_days(run_time))
    change_type = (
        F.when(F.col("rows_before") == 0, "added")
        .when(F.isnull("bookings_after"), "dropped")
        .otherwise("replaced")
    )
    return (
        deleted_df.join(
            cards_df.select(*KPI_KEY, bookings.alias("bookings_after")), KPI_KEY, "full"
        )
        .fillna(0, "rows_before")
        .withColumn("change", change_type)
    )
