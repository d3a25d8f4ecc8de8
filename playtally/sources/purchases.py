"""Purchases parsed from untyped game server events, which store the amount as a string."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.money import parse_amount

PURCHASE_EVENT_TYPE = 10
# The app whose game server writes the events.
SERVER_APP = "SpinApp"


def server_purchases(server_events: DataFrame) -> DataFrame:
    """Return purchase events as (event_id, event_day, device_id, raw_amount, amount).

    `amount` is null where `raw_amount` is missing or malformed.
    """
    return server_events.filter(F.col("event_type_id") == PURCHASE_EVENT_TYPE).select(
        "event_id",
        "event_day",
        F.col("attr24").alias("device_id"),
        F.col("attr9").alias("raw_amount"),
        parse_amount(F.col("attr9")).alias("amount"),
    )
