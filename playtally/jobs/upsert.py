"""Upserts cards into the KPI table by day and app, preserving all existing keys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.nulls import all_not_null
from playtally.kpi_table import KpiTable, with_run_day
from playtally.operators.merging import greatest_per_key, require_unique, upsert
from playtally.periods import DEFAULT_RUN_TIME, refresh_days
from playtally.plans.cards.build import KPI_KEY, KPIS, build_cards
from playtally.sources.warehouse import Warehouse
from playtally.storage.scratch import stage
from playtally.storage.versioned import VersionedTable


def kpi_upsert(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert the run's cards into the KPI table, leaving exactly one row per day and app.

    Existing rows are deduplicated by key, keeping the row with the highest KPI values. Those with
    a null day or app name move to the table `<target>/quarantine`. Returns the published
    rows with the `action` taken on each: 'inserted', 'updated' or 'kept'.
    """
    warehouse = Warehouse(spark, source)
    table = KpiTable(warehouse, target)
    existing = table.rows()
    has_key = all_not_null(*KPI_KEY)

    deduplicated = greatest_per_key(existing.filter(has_key), KPI_KEY, KPIS)
    cards = with_run_day(
        build_cards(warehouse, refresh_days(run_time)), run_time.date()
    )
    merged = stage(upsert(deduplicated, cards, KPI_KEY))
    require_unique(merged, KPI_KEY)

    # Partition quarantined rows by source version so a retry overwrites them instead of appending.
    quarantine = VersionedTable(table.location / "quarantine")
    quarantine.replace_parts(
        existing.filter(~has_key), F.lit(f"version-{table.version}")
    )
    table.publish(merged.drop("action"))
    return merged.drop("run_day")
