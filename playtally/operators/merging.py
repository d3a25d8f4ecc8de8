"""Key-based deduplication, upserts and uniqueness checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """Raised when multiple rows share a key that must be unique."""


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key by `order_cols`, breaking ties on the remaining columns.

    Nulls sort lowest. Uses an aggregate rather than a ranking window so that hot keys are
    partially aggregated before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    deduplicated = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("winner")
    )
    return deduplicated.select(*keys, "winner.*").select(*df.columns)


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `updates` into `target`, overwriting all columns of matched rows, even with nulls.

    Both inputs must have unique keys. The added `action` column is 'inserted', 'updated' or 'kept'.
    """
    values = F.struct(*(name for name in target.columns if name not in keys))
    joined = target.select(*keys, values.alias("stored")).join(
        updates.select(*keys, values.alias("fresh")), list(keys), "full"
    )
    action = (
        F.when(F.col("fresh").isNull(), "kept")
        .when(F.col("stored").isNull(), "inserted")
        .otherwise("updated")
    )
    merged = joined.select(
        *keys, F.coalesce("fresh", "stored").alias("row"), action.alias("action")
    )
    return merged.select(*keys, "row.*", "action")


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise `DuplicateKeyError` with an example key if any key is duplicated."""
    duplicate = df.groupBy(*keys).count().filter(F.col("count") > 1).first()
    if duplicate is not None:
        raise DuplicateKeyError(f"key occurs more than once: {duplicate.asDict()}")
