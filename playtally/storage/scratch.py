"""Intermediate tables staged in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from playtally.storage.files import Location

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> Location:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="playtally-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir) / f"playtally-{sc.applicationId}"


def output_folder(spark: SparkSession, target: str | None) -> Location:
    """Return the output directory: `target` if set, or a new scratch directory for a trial run."""
    if target is None:
        return shared_folder(spark) / f"trial-{uuid4().hex}"
    return Location(spark, target)


def stage(
    rows: DataFrame, folder: Location | None = None, partition_by: str | None = None
) -> DataFrame:
    """Materialize `rows` to Parquet and read them back, truncating the lineage.

    Unlike a checkpoint, the staged table supports column pruning and has accurate size statistics,
    which Spark uses to decide whether to broadcast it in later joins.
    """
    spark = rows.sparkSession
    path = ((folder or shared_folder(spark)) / f"stage-{uuid4().hex}").uri
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
