"""Incrementally merge a feed's new files into a table, in one batch per load month.

Both merges keep a minimum or maximum per key, so they are idempotent and independent of batch
order. The result always matches a full recompute from the source.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.dates import date_of, month_start
from playtally.functions.money import MONEY_TYPE
from playtally.functions.nulls import all_not_null
from playtally.sources.accounts import ACCOUNT
from playtally.sources.ad_reports import get_latest_reports
from playtally.sources.deliveries import PendingFiles
from playtally.sources.tables import AD_REVENUE, PLAYER_LOGINS, Table
from playtally.sources.warehouse import Warehouse
from playtally.storage.files import Location
from playtally.storage.scratch import output_folder, shared_folder, stage
from playtally.storage.versioned import VersionedTable

log = logging.getLogger(__name__)

_FIRST_LOGINS_SCHEMA = "app string, user_id bigint, platform string, login_time timestamp_ntz, last_day date"
_REPORTS_SCHEMA = (
    "placement_id bigint, report_day date, vendor string, app string, platform string, "
    f"impressions bigint, revenue {MONEY_TYPE}, loaded_at timestamp_ntz"
)
# Once the logins table has this many parts, the next batch compacts them into one.
_MOST_LOGIN_PARTS = 16


@dataclass(frozen=True)
class _Batch:
    """New rows for one load month, and the progress metadata to commit with them."""

    month: date
    rows: DataFrame
    progress: dict[str, str]


def first_seen_merge(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Maintain each account's first and last login day and first platform, per app.

    This table lets the daily refresh count new accounts without scanning all logins.
    """
    logins_df = current_first_logins(
        Warehouse(spark, source), output_folder(spark, target)
    )
    # Break ties on login time by preferring a non-null platform.
    first_login = F.min(F.struct("login_time", F.isnull("platform"), "platform"))
    return logins_df.groupBy(*ACCOUNT).agg(
        first_login["login_time"].cast("date").alias("first_day"),
        F.max("last_day").alias("last_day"),
        first_login["platform"].alias("first_platform"),
    )


def current_first_logins(warehouse: Warehouse, table_dir: Location) -> DataFrame:
    """Merge new logins into `table_dir` and return the updated table.

    Each batch appends one row per account and platform in that batch, with its exact earliest
    `login_time` and its `last_day`, leaving other accounts' rows in place. The result includes
    every account's first login per platform, but may have several rows per key.
    """
    table = VersionedTable(table_dir, _FIRST_LOGINS_SCHEMA)

    def prepare_logins(logins_df: DataFrame) -> DataFrame:
        valid_df = logins_df.filter(all_not_null("user_id", "login_time"))
        return _aggregate_login_bounds(
            valid_df.withColumn("last_day", date_of("login_time")), "load_month"
        )

    def merge_batch(batch: _Batch) -> None:
        if table.part_count < _MOST_LOGIN_PARTS:
            table.append(batch.rows, batch.progress)
        else:
            table.replace(
                _aggregate_login_bounds(table.read().unionByName(batch.rows)),
                batch.progress,
            )

    _merge_pending(warehouse, PLAYER_LOGINS, table, prepare_logins, merge_batch)
    return table.read()


def ad_report_merge(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Upsert the latest report for each ad placement and day, as networks restate their figures.

    The table is partitioned by month of `report_day`, and a batch rewrites only the affected
    months. Undated reports go to the table `<target>/quarantine`, tagged with their source file.
    """
    table = VersionedTable(output_folder(spark, target), _REPORTS_SCHEMA)
    quarantine_table = VersionedTable(table.location / "quarantine")
    report_month = month_start("report_day").cast("string")

    def prepare_reports(reports_df: DataFrame) -> DataFrame:
        return reports_df.withColumn("report_day", date_of("event_date")).drop(
            "event_date"
        )

    def merge_batch(batch: _Batch) -> None:
        months = {
            row[0] for row in batch.rows.select(report_month).distinct().collect()
        }
        if None in months:
            partition_key = F.xxhash64("file", F.lit(batch.month))
            quarantine_table.replace_parts(
                batch.rows.filter("report_day IS NULL"), partition_key
            )
        valid_df = batch.rows.filter(all_not_null("report_day")).drop("file")
        combined_df = table.read(months).unionByName(valid_df)
        table.replace_parts(
            get_latest_reports(combined_df, "report_day"), report_month, batch.progress
        )

    _merge_pending(
        Warehouse(spark, source), AD_REVENUE, table, prepare_reports, merge_batch
    )
    return table.read()


def _merge_pending(
    warehouse: Warehouse,
    feed: Table,
    table: VersionedTable,
    prepare: Callable[[DataFrame], DataFrame],
    merge_batch: Callable[[_Batch], None],
) -> None:
    """Call `merge_batch` for each `loaded_at` month in the unprocessed files, oldest first.

    New rows are transformed by `prepare` and staged in one scan, partitioned by `load_month`, so
    each merge reads only its own batch. Each commit records which files its month came from, so an
    interrupted run resumes at the next month. If there are no new files, no feed rows are read.
    """
    pending_files = PendingFiles(warehouse, feed, table.location / "merged_files")
    if not pending_files.new_files:
        return
    df = pending_files.new_rows().withColumn(
        "load_month", month_start(date_of("loaded_at"))
    )
    with shared_folder(warehouse.spark).temporary_folder() as temp_dir:
        staged_df = stage(prepare(df), temp_dir, partition_by="load_month")
        for (month,) in sorted(staged_df.select("load_month").distinct().collect()):
            if table.progress.get(str(month)) != pending_files.fingerprint:
                df = staged_df.filter(F.col("load_month") == month).drop("load_month")
                merge_batch(_Batch(month, df, {str(month): pending_files.fingerprint}))
                log.info(
                    "merged the new rows of %s loaded in the month of %s",
                    feed.name,
                    month,
                )
    pending_files.acknowledge()


def _aggregate_login_bounds(logins_df: DataFrame, *extra_keys: str) -> DataFrame:
    return logins_df.groupBy(*extra_keys, *ACCOUNT, "platform").agg(
        F.min("login_time").alias("login_time"), F.max("last_day").alias("last_day")
    )
