"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Join = Callable[[DataFrame, DataFrame, list[str], Literal["inner", "left"]], DataFrame]

ROWS_PER_TASK = 100_000
# Caps the broadcast size, at 16 bytes per key. Any key beyond the cap holds less than
# 1 / _MAX_HOT_KEYS of the rows and is treated as a regular key.
_MAX_HOT_KEYS = 10_000
_BUCKETS = 4096


class HotKeys:
    """Keys that occur more than `rows_per_task` times in `rows`, identified by hash."""

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], rows_per_task: int
    ) -> None:
        self._key_hash = F.xxhash64(*keys).alias("key_hash")
        self._hot = F.broadcast(
            rows.groupBy(self._key_hash)
            .count()
            .filter(F.col("count") > rows_per_task)
            .orderBy(F.desc("count"), "key_hash")
            .limit(_MAX_HOT_KEYS)
            .select("key_hash", F.ceil(F.col("count") / rows_per_task).alias("tasks"))
        )

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add a `tasks` column with the number of tasks each key needs (1 unless it is hot)."""
        joined_df = rows.select("*", self._key_hash).join(self._hot, "key_hash", "left")
        return joined_df.selectExpr(*rows.columns, "coalesce(tasks, 1) AS tasks")

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into (rows with regular keys, rows with hot keys).

        If there are no hot keys, adaptive query execution prunes the second branch without a scan.
        """
        hashed_df = rows.select("*", self._key_hash)
        return (
            hashed_df.join(self._hot, "key_hash", "anti").drop("key_hash"),
            hashed_df.join(self._hot, "key_hash", "semi").drop("key_hash"),
        )


def split_skewed_rows(
    rows: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` by `keys` into (evenly distributed, skewed). The second part is usually empty.

    `HotKeys` shuffles one hash per key, which is expensive when keys are nearly unique. This
    instead counts rows in a fixed number of hash buckets in one scan. A bucket is skewed if it
    exceeds twice the mean by more than `rows_per_task`. All rows for a key go to the same part.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_BUCKETS))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    threshold = 2 * sum(bucket_sizes.values()) / _BUCKETS + rows_per_task
    skewed_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]
    if not skewed_buckets:
        # limit(0) lets the optimizer prune this branch from the query plan.
        return rows, rows.limit(0)
    return rows.filter(~bucket.isin(skewed_buckets)), rows.filter(
        bucket.isin(skewed_buckets)
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return the same rows as `facts.join(lookup, keys, how)`, salting hot keys to reduce skew.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    which is not true of a lookup just aggregated by the join key. The salt is a hash of the fact
    row, so it is deterministic across task retries. Only lookup rows with hot keys are replicated.
    Duplicate fact rows get the same salt, so deduplicate or pre-aggregate them first.
    """
    salted_facts, replicated_lookup = _add_salt(
        facts, lookup, keys, rows_per_task, "salt"
    )
    return salted_facts.join(replicated_lookup, [*keys, "salt"], how).drop("salt")


def grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Inner join with two-sided salting, for keys that may be hot on either or both sides."""
    right, left = _add_salt(right, left, keys, rows_per_task, "right_salt")
    joined_df = salted_join(left, right, [*keys, "right_salt"], "inner", rows_per_task)
    return joined_df.drop("right_salt")


def choose_join(max_rows_per_key: int, rows_per_task: int = ROWS_PER_TASK) -> Join:
    """Return a plain join function if the largest key fits in one task, otherwise a salted one."""
    if max_rows_per_key <= rows_per_task:
        return lambda facts, lookup, keys, how: facts.join(lookup, keys, how)
    return lambda facts, lookup, keys, how: salted_join(
        facts, lookup, keys, how, rows_per_task
    )


def _add_salt(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    rows_per_task: int,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    hot_keys = HotKeys(facts, keys, rows_per_task)
    salted = hot_keys.mark(facts).withColumn(
        salt_col, F.pmod(F.xxhash64(*facts.columns), "tasks")
    )
    replicated = hot_keys.mark(lookup).withColumn(
        salt_col, F.expr("explode(sequence(0, tasks - 1))")
    )
    return salted.drop("tasks"), replicated.drop("tasks")
