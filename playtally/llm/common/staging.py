"""Stage the corpus operators' large intermediate tables while limiting disk usage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from playtally.storage.files import Location
from playtally.storage.scratch import shared_folder, stage

_STAGING_CONF = {
    # Shuffle files are no longer needed once the result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def temp_workspace(spark: SparkSession) -> AbstractContextManager[Location]:
    """A new folder under `spark.checkpoint.dir` for tables that only the block itself needs."""
    return shared_folder(spark).temporary_folder()


def materialize(df: DataFrame, staging_dir: Location | None = None) -> DataFrame:
    """Compute `df` once and read it back from shared storage, so it survives executor loss."""
    with _use_staging_conf(df.sparkSession):
        return stage(df, staging_dir)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _use_staging_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in _STAGING_CONF}
    for key, value in _STAGING_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
