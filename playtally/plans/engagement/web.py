"""Sessionization of web events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.nulls import all_not_null
from playtally.operators.sessions import deduplicate_and_split_events, sessionize
from playtally.operators.stacking import union_by_name
from playtally.sources.tables import WEB_EVENTS
from playtally.sources.warehouse import Warehouse

SESSION_GAP = timedelta(minutes=30)


def web_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per site session. A session ends after more than 30 minutes of inactivity.

    Duplicate events are counted once. The landing page is the minimum non-null page among the
    events at the session's earliest timestamp.
    """
    events = (
        Warehouse(spark, source)
        .read(WEB_EVENTS)
        .filter(all_not_null("attr1", "attr4", "event_time"))
        .select("attr1", "attr4", "event_time", "event_id", "event_name", "attr2")
    )
    event_splits = (
        split.selectExpr(
            "attr1 AS site",
            "attr4 AS visitor_id",
            "event_time",
            "1L AS event_count",
            "bigint(event_name <=> 'pageview') AS pageviews",
            "event_name <=> 'checkout' AS checked_out",
            "struct(event_time, attr2 IS NULL AS pageless, attr2 AS page) AS landing",
        )
        for split in deduplicate_and_split_events(
            events, ["attr1", "attr4"], "event_time", SESSION_GAP
        )
    )
    aggregations = {
        "event_count": F.sum,
        "pageviews": F.sum,
        "checked_out": F.bool_or,
        "landing": F.min,
    }
    sessions = union_by_name(
        sessionize(
            split, ["site", "visitor_id"], "event_time", SESSION_GAP, aggregations
        )
        for split in event_splits
    )
    return sessions.withColumn("landing_page", F.col("landing.page")).drop("landing")
