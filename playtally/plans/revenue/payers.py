"""Payer spend reports. None of them sorts all of an app's payers in a single task."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.functions.dates import month_start
from playtally.functions.ids import device_or_account_id
from playtally.functions.money import to_money, sum_money, safe_divide
from playtally.functions.nulls import all_not_null
from playtally.operators.ranking import top_n_per_group, lookup_ranks, values_at_ranks
from playtally.periods import DEFAULT_RUN_TIME
from playtally.sources.tables import PAYMENTS
from playtally.sources.warehouse import Warehouse
from playtally.storage.scratch import stage

APP_MONTH = ["app", "month_start"]
TOP_PERCENTS = (1, 5, 10, 25, 50, 100)


def payer_totals(warehouse: Warehouse, keys: list[str]) -> DataFrame:
    """Return positive net `bookings` per `payer_id`, by app or by app and `month_start`."""
    return _net_totals(warehouse, keys).filter("payer_id IS NOT NULL AND bookings > 0")


def top_payers(spark: SparkSession, source: str, *, count: int = 25) -> DataFrame:
    """Return the top payers per app and month, with their bookings share and prior-month rank.

    `previous_rank` is exact even if the payer was outside the top `count` that month.
    """
    totals = stage(payer_totals(Warehouse(spark, source), APP_MONTH))
    top = top_n_per_group(totals, APP_MONTH, "bookings", "payer_id", count)

    def shift_months(df: DataFrame, months: int) -> DataFrame:
        return df.withColumn("month_start", F.add_months("month_start", months))

    prior_month = lookup_ranks(
        shift_months(top, -1), totals, APP_MONTH, "bookings", "payer_id"
    )
    previous_ranks = shift_months(prior_month, 1).withColumnRenamed(
        "rank", "previous_rank"
    )
    return (
        top.join(
            totals.groupBy(*APP_MONTH).agg(F.sum("bookings").alias("total")), APP_MONTH
        )
        .join(previous_ranks, [*APP_MONTH, "payer_id"], "left")
        .select(
            *APP_MONTH,
            F.col("rank").cast("bigint").alias("spend_rank"),
            "payer_id",
            "bookings",
            safe_divide("bookings", "total").alias("share"),
            "previous_rank",
        )
    )


def spend_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Return the bookings of each app's top 1, 5, 10, 25, 50 and 100 percent of payers."""

    def cutoff_ranks(payer_count: Column) -> dict[int, Column]:
        return {
            percent: F.call_function("div", payer_count * percent + 99, F.lit(100))
            for percent in TOP_PERCENTS
        }

    totals = payer_totals(Warehouse(spark, source), ["app"])
    return values_at_ranks(
        totals, ["app"], "bookings", cutoff_ranks, descending=True
    ).select(
        "app",
        F.col("label").alias("top_percent"),
        F.col("rank").alias("payers"),
        to_money("sum_to_rank").alias("bookings"),
        F.col("value").alias("lowest_total"),
        safe_divide("sum_to_rank", "group_sum").alias("share"),
    )


def bookings_bridge(
    spark: SparkSession, source: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Break down the month-over-month change in each app's net bookings by payer movement.

    `bookings` equals `month_before` plus the `new`, `returned` and `grew` amounts, minus `shrank`
    and `lapsed`, plus two signed adjustments: the change in the totals of payers whose refunds
    exceed their payments (`net_refunds`), and the change in payments with no payer ID
    (`without_payer`). `finished` indicates whether the month had ended at `run_time`.
    """
    totals = _net_totals(Warehouse(spark, source), APP_MONTH)
    stack_months_expr = """
        stack(2, month_start, bookings, NULL, add_months(month_start, 1), NULL, bookings)
        AS (month_start, amount, before)
    """
    first_paid_month = F.min(F.expr("if(paid > 0, month_start, NULL)"))
    payer_months = (
        totals.selectExpr("app", "payer_id", stack_months_expr)
        .repartition("app", "payer_id")
        .groupBy(*APP_MONTH, "payer_id")
        .agg(sum_money("amount").alias("amount"), sum_money("before").alias("before"))
        .selectExpr(
            "*",
            "if(payer_id IS NULL, 0, greatest(amount, 0)) AS paid",
            "if(payer_id IS NULL, 0, greatest(before, 0)) AS paid_before",
        )
        .withColumn(
            "first_month", first_paid_month.over(Window.partitionBy("app", "payer_id"))
        )
    )
    movements = {
        "month_before": "before",
        "new": "if(month_start = first_month, paid, 0)",
        "returned": "if(month_start > first_month AND paid_before = 0, paid, 0)",
        "grew": "if(paid_before > 0, greatest(paid - paid_before, 0), 0)",
        "shrank": "if(paid > 0, greatest(paid_before - paid, 0), 0)",
        "lapsed": "if(paid = 0, paid_before, 0)",
        "net_refunds": "if(payer_id IS NULL, 0, least(amount, 0) - least(before, 0))",
        "without_payer": "if(payer_id IS NULL, amount - before, 0)",
        "bookings": "amount",
    }
    return (
        payer_months.groupBy(*APP_MONTH)
        .agg(*(sum_money(F.expr(expr)).alias(name) for name, expr in movements.items()))
        .withColumn("finished", F.col("month_start") < run_time.date().replace(day=1))
    )


def _net_totals(warehouse: Warehouse, keys: list[str]) -> DataFrame:
    """Sum net `bookings` by `keys` and `payer_id`, which is null for payments with no payer."""
    return (
        warehouse.read(PAYMENTS)
        .withColumns(
            {
                "payer_id": device_or_account_id(),
                "month_start": month_start("event_day"),
            }
        )
        .filter(all_not_null(*keys, "amount_paid"))
        .groupBy(*keys, "payer_id")
        .agg(sum_money("amount_paid").alias("bookings"))
    )
