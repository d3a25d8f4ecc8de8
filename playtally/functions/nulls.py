"""Null-handling helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def or_unknown(name: str) -> Column:
    """Replace nulls in a string column with 'unknown', preserving the column name."""
    return F.coalesce(F.col(name), F.lit(UNKNOWN)).alias(name)


def all_not_null(*col_names: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this is pushed down to Parquet."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in col_names))
