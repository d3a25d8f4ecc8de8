"""Exact ranking within groups that are too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.operators.skew import salted_join

# Values are grouped into log-scale buckets, each about 0.4% wide.
_BUCKETS_PER_LOG_UNIT = 256


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks_fn: Callable[[Column], Mapping[int | str, Column]],
    *,
    descending: bool = False,
) -> DataFrame:
    """Return the values at the requested ranks in each group, ignoring nulls.

    `ranks_fn` takes a group's row count and returns 1-based target ranks by label. The result has
    one row per group and `label` with the `rank`, its `value`, the inclusive cumulative sum
    `sum_to_rank`, and the `group_sum`.

    A histogram locates the bucket containing each rank. Only that bucket's distinct values are
    sorted, so neither large groups nor frequent values overload a single task.
    """
    direction = F.desc if descending else F.asc
    value = F.col(value_col).cast("double")
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    histogram = (
        df.select(*keys, bucket.alias("band"), F.col(value_col).alias("value"))
        .filter(F.isnotnull("band"))
        .groupBy(*keys, "band", "value")
        .agg(F.count("*").alias("rows"), F.sum("value").alias("sum"))
    )

    group_window = Window.partitionBy(*keys)
    bucket_window = group_window.orderBy(direction("band"))
    target_ranks = [
        F.struct(F.lit(label).alias("label"), rank.alias("rank"))
        for label, rank in ranks_fn(F.col("group_rows")).items()
    ]
    target_buckets = (
        histogram.groupBy(*keys, "band")
        .agg(F.sum("rows").alias("band_rows"), F.sum("sum").alias("band_sum"))
        .withColumns(
            {
                "rows_before": F.sum("band_rows").over(bucket_window)
                - F.col("band_rows"),
                "sum_before": F.sum("band_sum").over(bucket_window) - F.col("band_sum"),
                "group_rows": F.sum("band_rows").over(group_window),
                "group_sum": F.sum("band_sum").over(group_window),
            }
        )
        .select("*", F.inline(F.array(*target_ranks)))
        .filter("rank > rows_before AND rank <= rows_before + band_rows")
    )

    value_window = Window.partitionBy(*keys, "band", "label").orderBy(
        direction("value")
    )
    return (
        histogram.join(target_buckets, [*keys, "band"])
        .withColumns(
            {
                "beyond": F.col("rows_before")
                + F.sum("rows").over(value_window)
                - F.col("rank"),
                "sum_through": F.col("sum_before") + F.sum("sum").over(value_window),
            }
        )
        .filter("beyond >= 0 AND beyond < rows")
        .selectExpr(
            *keys,
            "label",
            "rank",
            "value",
            "sum_through - beyond * value AS sum_to_rank",
            "group_sum",
        )
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's `median` as a double, averaging the middle two values for even counts."""

    def median_ranks(count: Column) -> dict[str, Column]:
        return {
            "lower": F.shiftright(count + 1, 1),
            "upper": F.shiftright(count, 1) + 1,
        }

    middle_values = values_at_ranks(
        df.withColumn(value_col, F.expr(f"double({value_col})")),
        keys,
        value_col,
        median_ranks,
    )
    return middle_values.groupBy(*keys).agg(F.avg("value").alias("median"))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], value_col: str, name_col: str, n: int
) -> DataFrame:
    """Return each group's top `n` rows with their `rank`, by `value_col` descending, then `name_col`.

    Spark pushes the limit down to each input partition before the shuffle, provided that
    `n` does not exceed `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    rank_window = Window.partitionBy(*keys).orderBy(F.desc(value_col), name_col)
    return df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= n
    )


def lookup_ranks(
    targets: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    name_col: str,
) -> DataFrame:
    """Return each target's `rank` within its group in `df`, ordered as in `top_n_per_group`.

    Avoids a sort by comparing each row with its group's targets and counting the rows that rank at
    or above them, so `targets` should have only a few rows per group.
    """
    target_values = df.join(targets, [*keys, name_col], "left_semi").select(
        *keys,
        F.col(name_col).alias("sought_name"),
        F.col(value_col).alias("sought_value"),
    )
    return (
        salted_join(df, target_values, keys)
        .filter(
            f"{value_col} > sought_value OR ({value_col} = sought_value AND {name_col} <= sought_name)"
        )
        .groupBy(*keys, F.col("sought_name").alias(name_col))
        .agg(F.count("*").alias("rank"))
    )
