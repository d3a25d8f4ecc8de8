"""Incrementally load timestamp-based feeds into tables partitioned by day.

Spark cannot skip Parquet row groups on a `timestamp_ntz` filter, so a daily run on the original
warehouse files has to scan the full history of these feeds. This job partitions each feed as

    <target>/<table>.parquet/load=<number>/source_day=<date>/

so that a run reads only the days it needs. Pass `<target>,<source>` as any job's source to enable
this partition pruning. Each load is written to a hidden directory and committed with one rename.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playtally.operators.stacking import union_by_name
from playtally.periods import DEFAULT_RUN_TIME
from playtally.session import run_concurrently
from playtally.sources.tables import SOURCE_DAY, TIMESTAMP_FEEDS, Table
from playtally.sources.warehouse import Warehouse
from playtally.storage.files import Location
from playtally.storage.scratch import output_folder

log = logging.getLogger(__name__)

# Marker file in each load holding the maximum `loaded_at` so far. Spark's readers ignore it.
_HIGH_WATER_MARK = "_loaded_through"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PREVIOUS_RUN_TIME = DEFAULT_RUN_TIME - timedelta(days=1)


def load_feeds_by_day(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    loaded_by: datetime | None = None,
) -> DataFrame:
    """Append rows that arrived since the last load to day partitions, up to `loaded_by` if set.

    Late-arriving rows go to their original day's partition, and undated rows to the null partition.
    Existing files are never modified, and a rerun or resumed load adds only the missing rows.
    Returns row counts per feed and day, where `appended_rows` counts those added by this call.
    """
    warehouse = Warehouse(spark, source, loaded_by)
    output_dir = output_folder(spark, target)
    warehouse.check(TIMESTAMP_FEEDS)

    def load_feed(table: Table) -> DataFrame:
        table_dir = output_dir / f"{table.name}.parquet"
        load_id = len(table_dir.names("load=*")) + 1
        _append_load(warehouse.read(table), table, table_dir, load_id)
        return _summarize_partitions(table, table_dir, load_id)

    return union_by_name(run_concurrently(spark, load_feed, TIMESTAMP_FEEDS))


def feed_day_load(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    cutoff: datetime = _PREVIOUS_RUN_TIME,
) -> DataFrame:
    """Partition the feeds by day with an initial load up to `cutoff`, then an incremental load.

    Returns row counts per feed and day, where `appended_rows` counts those from the second load.
    """
    target = output_folder(spark, target).uri
    load_feeds_by_day(spark, source, target=target, loaded_by=cutoff)
    return load_feeds_by_day(spark, source, target=target)


def _append_load(
    df: DataFrame, table: Table, table_dir: Location, load_id: int
) -> None:
    if load_id > 1 and (
        watermark := (table_dir / f"load={load_id - 1}" / _HIGH_WATER_MARK).read_text()
    ):
        df = df.filter(F.col("loaded_at") > F.lit(watermark).cast("timestamp_ntz"))

    observation = Observation()
    # Rebalancing writes one file for a small partition and still splits a large one across tasks.
    output_df = df.withColumn(SOURCE_DAY, F.expr(table.source_day)).hint(
        "rebalance", SOURCE_DAY
    )
    output_df = output_df.observe(
        observation, F.max("loaded_at").cast("string").alias("mark")
    )
    with table_dir.temporary_folder() as temp_dir:
        staging_dir = temp_dir / "load"
        output_df.write.partitionBy(SOURCE_DAY).parquet(staging_dir.uri)
        has_rows = bool(staging_dir.names(f"{SOURCE_DAY}=*"))
        if not has_rows and load_id > 1:
            return
        if not has_rows:
            # An empty feed still needs a Parquet file to record its schema.
            df.limit(0).write.parquet(
                (staging_dir / f"{SOURCE_DAY}={_NULL_PARTITION}").uri
            )
        (staging_dir / _HIGH_WATER_MARK).create_text(
            observation.get["mark"] if has_rows else ""
        )
        staging_dir.rename(table_dir / f"load={load_id}")
    log.info("stored load %d of %s in %s", load_id, table.name, table_dir.uri)


def _summarize_partitions(
    table: Table, table_dir: Location, latest_load_id: int
) -> DataFrame:
    df = table_dir.spark.read.schema(
        f"{table.ddl}, load int, {SOURCE_DAY} date"
    ).parquet(table_dir.uri)
    return df.groupBy(F.lit(table.name).alias("source_table"), SOURCE_DAY).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("load") == latest_load_id).alias("appended_rows"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
