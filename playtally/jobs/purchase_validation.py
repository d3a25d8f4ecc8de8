"""Parse and validate the game server's purchase events, quarantining invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.sources.purchases import server_purchases
from playtally.sources.tables import SERVER_EVENTS
from playtally.sources.warehouse import Warehouse
from playtally.storage.scratch import cached, output_folder
from playtally.storage.versioned import VersionedTable


def purchase_event_validation(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Publish valid purchases to `target` and invalid ones to `<target>/quarantine`.

    Identical events are deduplicated, with their count in `copies`. `status` holds the first
    failed check. Both tables are fully overwritten, and their union is returned.
    """
    classified_df = _classify_purchases(
        server_purchases(Warehouse(spark, source).read(SERVER_EVENTS))
    )
    purchases_table = VersionedTable(output_folder(spark, target))
    quarantine_table = VersionedTable(purchases_table.location / "quarantine")
    with cached(classified_df):
        quarantine_table.replace(classified_df.filter("status <> 'valid'"))
        purchases_table.replace(classified_df.filter("status = 'valid'"))
    return purchases_table.read().unionByName(quarantine_table.read())


def _classify_purchases(purchases_df: DataFrame) -> DataFrame:
    status = (
        F.when(F.isnull("event_day"), "no_day")
        .when(F.isnull("device_id"), "no_device")
        .when(F.isnull("raw_amount"), "no_amount")
        .when(F.isnull("amount"), "bad_amount")
        .otherwise("valid")
    )
    deduplicated_df = purchases_df.groupBy(*purchases_df.columns).agg(
        F.count("*").alias("copies")
    )
    return deduplicated_df.select(
        *purchases_df.columns, status.alias("status"), "copies"
    )
