"""Loads the studios' report files into one conformed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.operators.stacking import union_by_name
from playtally.sources.studio_files import STUDIO_LAYOUTS, read_studio_files
from playtally.storage.files import Location
from playtally.storage.scratch import cached, output_folder
from playtally.storage.versioned import VersionedTable

_CONFORMED_COLUMNS = (
    "studio",
    "event_day",
    "campaign_id",
    "app",
    "platform",
    "bookings",
    "daily_active_users",
    "installs",
    "ua_spend",
    "advertising_revenue",
)


def load_studio_reports(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Publish all CSV files under `<source>/<studio>/` as one table with a common schema.

    `source` is the archive of all delivered files. Each load overwrites the whole table, so reruns
    are idempotent and pick up corrected files. Columns a studio does not provide are null.
    Rows with a null `event_day` go to `<target>/quarantine`. A malformed file fails the load
    before anything is published.
    """
    source_dir = Location(spark, source)
    conformed = union_by_name(
        read_studio_files(source_dir, layout)
        .withColumnsRenamed(layout.conformed_names)
        .withColumn("studio", F.lit(layout.studio))
        for layout in STUDIO_LAYOUTS
    )
    table = VersionedTable(output_folder(spark, target))
    with cached(conformed.select(*_CONFORMED_COLUMNS)) as reports:
        VersionedTable(table.location / "quarantine").replace(
            reports.filter("event_day IS NULL")
        )
        table.replace(reports.filter("event_day IS NOT NULL"))
    return table.read()
