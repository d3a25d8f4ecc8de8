"""Approximate percentiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.nulls import all_not_null
from playtally.operators.stacking import union_by_name
from playtally.plans.revenue.payers import APP_MONTH, payer_totals
from playtally.sources.activity import USER_COLUMNS
from playtally.sources.warehouse import Warehouse

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000

# An ID is a heavy hitter at 0.5% or more of a feed's rows, and negligible below 0.25%. The
# threshold is the midpoint, which allows for the sketch's error of at most 0.03% of the rows.
_HEAVY_HITTER_SHARE = 0.00375
_TRACKED_IDS = 10_000
# At most this many IDs can each account for 0.25% of the rows.
_MAX_HEAVY_HITTERS = 400
_MERGE_GROUPS = 256


def approx_spend_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of payer spend per app and month."""
    spend_percentiles = F.percentile_approx(
        "bookings", list(PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        payer_totals(Warehouse(spark, source), APP_MONTH)
        .groupBy(*APP_MONTH)
        .agg(
            F.count("*").alias("payers"),
            *(
                spend_percentiles[index].alias(name)
                for index, name in enumerate(PERCENTILES)
            ),
        )
    )


def approx_heavy_ids(spark: SparkSession, source: str) -> DataFrame:
    """Find placeholder, shared and bot IDs that make up 0.5% or more of an activity feed's rows."""
    warehouse = Warehouse(spark, source)
    user_ids = union_by_name(
        warehouse.read(table)
        .filter(all_not_null(column))
        .select(
            F.lit(table.name).alias("source_table"),
            F.col(column).cast("string").alias("id"),
        )
        for table, column in USER_COLUMNS.items()
    )
    # Merge in two stages so that no single task receives the sketch of every input partition.
    partial_sketches = (
        user_ids.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("source_table", "merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(id, {_TRACKED_IDS})").alias("sketch"),
            F.count("*").alias("total_rows"),
        )
    )
    return (
        partial_sketches.groupBy("source_table")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {_TRACKED_IDS})").alias("sketch"),
            F.sum("total_rows").alias("total_rows"),
        )
        .selectExpr(
            "source_table",
            f"inline(approx_top_k_estimate(sketch, {_MAX_HEAVY_HITTERS})) (user_id, estimated_rows)",
            "total_rows",
        )
        .filter(F.col("estimated_rows") >= F.col("total_rows") * _HEAVY_HITTER_SHARE)
    )
