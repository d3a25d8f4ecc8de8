"""Event sessionization based on inactivity gaps."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.dates import to_micros, micros_between, time_bucket
from playtally.operators.skew import ROWS_PER_TASK, HotKeys


def deduplicate_and_split_events(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    rows_per_task: int = ROWS_PER_TASK,
) -> tuple[DataFrame, DataFrame]:
    """Return deduplicated events for non-hot keys and for hot keys, to be sessionized separately.

    Non-hot events are partitioned by key, so `sessionize` does not need another shuffle. Hot-key
    events stay distributed across tasks until it aggregates them into time buckets.
    """
    non_hot_df, hot_df = HotKeys(events, keys, rows_per_task).split(events)
    bucket = time_bucket(F.col(time_col), gap)
    other_cols = [name for name in events.columns if name not in keys]
    dedup_window = Window.partitionBy(*keys, bucket).orderBy(*other_cols)
    deduplicated = (
        non_hot_df.repartition(*keys)
        # One sort serves both deduplication and bucketing. `distinct` would add two hash maps.
        .sortWithinPartitions(*keys, bucket, *other_cols)
        .withColumn(
            "first_copy",
            F.row_number().over(dedup_window) == F.rank().over(dedup_window),
        )
        .filter("first_copy")
        .drop("first_copy")
    )
    return deduplicated, hot_df.distinct()


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Return one row per session with `session_start`, `session_end` and the `measures`.

    Inactivity longer than `gap` ends a session. `measures` maps columns of `events` to aggregates
    that can be reapplied to their partial results, such as `sum`, `min` or `bool_or`.

    Events in the same time bucket of length `gap` always share a session, so they are
    pre-aggregated. The window then processes one row per bucket, so its size is bounded by the
    time range, even for an id with millions of events.
    """
    aggregates = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *(agg_fn(name).alias(name) for name, agg_fn in measures.items()),
    ]
    buckets = (
        events.withColumns(
            {"session_start": F.col(time_col), "session_end": F.col(time_col)}
        )
        .groupBy(*keys, time_bucket(F.col(time_col), gap).alias("slot"))
        .agg(*aggregates)
    )

    bucket_window = Window.partitionBy(*keys).orderBy("slot")
    idle_micros = micros_between(
        F.lag("session_end").over(bucket_window), F.col("session_start")
    )
    return (
        buckets.withColumn("after_break", idle_micros > to_micros(gap))
        .withColumn("session", F.count_if("after_break").over(bucket_window))
        .groupBy(*keys, "session")
        .agg(*aggregates)
        .drop("session")
    )
