"""An as-of join that matches each event to the latest state for its key."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.dates import time_bucket, timestamp_ntz_literal
from playtally.operators.skew import ROWS_PER_TASK, HotKeys
from playtally.operators.stacking import union_by_name

_TIME_BUCKET = timedelta(minutes=10)


def asof_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    time_col: str,
    rows_per_task: int = ROWS_PER_TASK,
    measures: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Left join each event to the latest state for its key at or before the event time.

    Both DataFrames must have non-null `keys` and `time_col`. Timestamp ties resolve to the
    smallest state. Events and states are unioned, sorted per key and forward-filled rather than
    joined. Hot keys are split into short time buckets, each seeded with the latest earlier state.

    Callers that aggregate the result can pass `measures`, mapping the other event columns to
    aggregates such as `sum`. Hot-key rows with the same timestamp are then pre-aggregated, so a
    burst of events cannot overload a task.
    """

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        value_cols = (
            column for column in df.columns if column not in (*keys, time_col)
        )
        return df.select(*keys, time_col, F.struct(*value_cols).alias(name))

    combined = union_by_name(
        [pack_values(states, "state"), pack_values(events, "event")]
    )
    non_hot_df, hot_df = HotKeys(combined, keys, rows_per_task).split(combined)
    bucketed = hot_df.withColumn("slot", time_bucket(F.col(time_col), _TIME_BUCKET))
    if measures:
        aggregates = (
            agg_fn(f"event.{name}").alias(name) for name, agg_fn in measures.items()
        )
        bucketed = bucketed.groupBy(*keys, "slot", time_col).agg(
            F.min("state").alias("state"),
            F.when(F.count("event") > 0, F.struct(*aggregates)).alias("event"),
        )
    latest_state = F.last("state", ignorenulls=True)

    prior_buckets_window = (
        Window.partitionBy(*keys)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    state_sort_key = F.struct(
        timestamp_ntz_literal(datetime.max) - F.col(time_col), "state"
    )
    initial_states = (
        bucketed.groupBy(*keys, "slot")
        .agg(
            F.min_by("state", F.when(F.isnotnull("state"), state_sort_key)).alias(
                "state"
            ),
            F.count("event").alias("events"),
        )
        .withColumn("state", latest_state.over(prior_buckets_window))
        .filter(F.col("events") > 0)
        .drop("events")
    )

    forward_fill_window = (
        Window.partitionBy(*keys, "slot")
        .orderBy(F.asc_nulls_first(time_col), F.isnotnull("event"), F.desc("state"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_by_name([non_hot_df, bucketed, initial_states])
        .withColumn("state", latest_state.over(forward_fill_window))
        .filter(F.isnotnull("event"))
        .select(*keys, time_col, "event.*", "state.*")
    )
