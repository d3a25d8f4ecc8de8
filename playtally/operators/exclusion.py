"""SQL NOT IN semantics for exclusion lists of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mark_allowed(df: DataFrame, id_column: str, exclusions: DataFrame) -> DataFrame:
    """Add an `allowed` column indicating whether `id_column NOT IN exclusions` is true.

    `exclusions` must have one column. If it is empty, every row is allowed. Otherwise null ids are
    rejected, and a null in `exclusions` rejects every row. Spark's NOT IN broadcasts the list
    regardless of size; this uses a plain equi-join. Callers should aggregate `df` by id first so
    that frequent ids do not skew the join.
    """
    excluded_ids = exclusions.toDF("listed_id")
    # Scalar subquery: null if the list is empty, otherwise whether it contains a null.
    has_null = excluded_ids.agg(F.bool_or(F.col("listed_id").isNull())).scalar()
    is_unlisted = F.col(id_column).isNotNull() & F.col("listed_id").isNull()
    return (
        df.join(excluded_ids.distinct(), F.col(id_column) == F.col("listed_id"), "left")
        .withColumn("allowed", has_null.isNull() | (~has_null & is_unlisted))
        .drop("listed_id")
    )
