"""Deduplication of ad network reports, where later reports may restate earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playtally.operators.merging import greatest_per_key

# For each placement and day, the report that sorts highest on these columns is the current one.
_PRECEDENCE = ["loaded_at", "revenue", "impressions", "vendor", "app", "platform"]


def get_latest_reports(reports: DataFrame, day_column: str) -> DataFrame:
    """Return the latest report for each placement and date in `day_column`."""
    return greatest_per_key(reports, ["placement_id", day_column], _PRECEDENCE)
