"""Exact distinct counts over trailing windows of days, such as monthly active users.

Dates are grouped into 64-day blocks, and a user's active days in each block are encoded as a
bitmask. Shifting and OR-ing the mask gives the days whose window includes the user, and summing
those bits gives the counts. This avoids a range join, longer windows add no shuffle, and partial
aggregation collapses a skewed ID before the first shuffle.

Throughout, `windows` maps output column names to window lengths in days, including the current day.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.dates import date_literal, in_date_range
from playtally.functions.masks import MASK_DAYS, bitmask_agg
from playtally.periods import DayRange

_EPOCH = date(1970, 1, 1)


def trailing_counts(
    activity: DataFrame,
    keys: Sequence[str],
    user_col: str,
    windows: Mapping[str, int],
    days: DayRange | None = None,
) -> DataFrame:
    """Count distinct non-null `user_col` values in each window, per `keys` and `event_day`.

    Days with no users in any window are omitted. If `days` is given, only those days are counted
    and only the activity they require is read.
    """
    lookback_days = max(windows.values()) - 1
    input_range = None if days is None else days.reaching_back(lookback_days)
    masks = build_block_masks(
        activity.filter(F.isnotnull(user_col)), [*keys, user_col], input_range
    )
    if lookback_days == 0 or (
        input_range is not None and len(input_range) <= MASK_DAYS
    ):
        return count_bits_by_day(
            add_block_window_masks(masks, windows), keys, windows, days
        )
    return count_bits_by_day(
        build_window_masks(masks, [*keys, user_col], windows), keys, windows, days
    )


def daily_counts(
    activity: DataFrame,
    keys: Sequence[str],
    user_col: str,
    output_col: str,
    days: DayRange | None = None,
) -> DataFrame:
    """Count distinct users per `keys` and `event_day`. Bitmasks cost less than `count_distinct`."""
    return trailing_counts(activity, keys, user_col, {output_col: 1}, days)


def build_block_masks(
    df: DataFrame, keys: Sequence[str], days: DayRange | None = None
) -> DataFrame:
    """Encode the `event_day` values in range as a `days` bitmask per `keys` and `block_start`."""
    origin = _EPOCH if days is None else days.first
    bit_position = F.expr(f"pmod(datediff(event_day, DATE '{origin}'), {MASK_DAYS})")
    return (
        df.filter(in_date_range(F.col("event_day"), days))
        .groupBy(*keys, F.date_sub("event_day", bit_position).alias("block_start"))
        .agg(bitmask_agg(bit_position).alias("days"))
    )


def add_block_window_masks(masks: DataFrame, windows: Mapping[str, int]) -> DataFrame:
    """Add a bitmask per window of the days each row counts toward, ignoring other blocks."""
    return masks.withColumns(
        {name: F.expr(_window_mask_sql(n)) for name, n in windows.items()}
    )


def build_window_masks(
    masks: DataFrame, keys: Sequence[str], windows: Mapping[str, int]
) -> DataFrame:
    """Build window bitmasks per `keys` and `block_start`, carrying overflow into the next block."""
    window_sql = ", ".join(map(_window_mask_sql, windows.values()))
    carry_sql = ", ".join(map(_carry_mask_sql, windows.values()))
    stack_sql = (
        f"stack(2, block_start, {window_sql}, block_start + {MASK_DAYS}, {carry_sql})"
    )
    return (
        masks.selectExpr(*keys, f"{stack_sql} AS (block_start, {', '.join(windows)})")
        .filter(f"({' | '.join(windows)}) <> 0")
        .groupBy(*keys, "block_start")
        .agg(*(F.bit_or(name).alias(name) for name in windows))
    )


def count_bits_by_day(
    masks: DataFrame,
    keys: Sequence[str],
    mask_cols: Collection[str],
    days: DayRange | None = None,
) -> DataFrame:
    """Count the set bits in each of `mask_cols` per `keys` and `event_day`."""
    first_bit = F.lit(0)
    last_bit = F.lit(MASK_DAYS - 1)
    if days is not None:
        first_bit = F.greatest(
            first_bit, F.datediff(date_literal(days.first), "block_start")
        )
        last_bit = F.least(last_bit, F.datediff(date_literal(days.last), "block_start"))
    return (
        masks.filter(first_bit <= last_bit)
        .withColumn("position", F.explode(F.sequence(first_bit, last_bit)))
        .filter(f"getbit({' | '.join(mask_cols)}, position) = 1")
        .groupBy(*keys, F.expr("block_start + position").alias("event_day"))
        .agg(
            *(
                F.expr(f"sum(getbit({name}, position))").alias(name)
                for name in mask_cols
            )
        )
    )


def _window_mask_sql(length: int) -> str:
    if not 1 <= length <= MASK_DAYS:
        raise ValueError(f"a window has 1 to {MASK_DAYS} days, not {length}")
    return " | ".join(f"shiftleft(days, {lag})" for lag in range(length))


def _carry_mask_sql(length: int) -> str:
    """Return SQL for the bits that overflow `_window_mask_sql` and carry into the next block."""
    lags = range(1, length)
    return (
        " | ".join(f"shiftrightunsigned(days, {MASK_DAYS - lag})" for lag in lags)
        or "0L"
    )
