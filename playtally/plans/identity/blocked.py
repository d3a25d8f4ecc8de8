"""Find devices linked to blocklisted devices through shared accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.nulls import all_not_null
from playtally.operators.paths import find_nearest_origins
from playtally.operators.skew import salted_join
from playtally.operators.stacking import union_by_name
from playtally.plans.identity.sign_ins import distinct_sign_ins
from playtally.sources.tables import BLOCKLIST, MOBILE_ACTIVITY
from playtally.sources.warehouse import Warehouse
from playtally.storage.scratch import stage


def blocklist_link_distance(spark: SparkSession, source: str) -> DataFrame:
    """Return the nearest blocklisted device and hop count for each device connected to one.

    Devices that share an account are one hop apart; a blocklisted device has 0 hops. The search
    traverses the sign-in graph, since pairing the devices of a shared account would be quadratic.
    """
    warehouse = Warehouse(spark, source)
    sign_ins = stage(distinct_sign_ins(warehouse.read(MOBILE_ACTIVITY)))
    devices = stage(
        _select_bridge_or_blocked_devices(sign_ins, warehouse.read(BLOCKLIST))
    )

    signed_in = sign_ins.filter(all_not_null("user_id")).withColumn(
        "node", F.expr("'u:' || user_id")
    )
    search_links = salted_join(signed_in, devices, ["synthetic_id"])
    account_distances = find_nearest_origins(
        search_links.filter(all_not_null("bridge"))
        .selectExpr("bridge AS a", "node AS b")
        .distinct(),
        search_links.filter("listed")
        .groupBy("node")
        .agg(F.min("synthetic_id").alias("origin")),
    )

    # Adjacent accounts are two edges apart, and devices on an origin's account are one hop away.
    device_distances = salted_join(signed_in, account_distances, ["node"]).selectExpr(
        "synthetic_id", "int(distance DIV 2 + 1) AS hops", "origin"
    )
    return (
        devices.filter("listed")
        .selectExpr("synthetic_id", "0 AS hops", "synthetic_id AS origin")
        .unionByName(device_distances)
        .groupBy("synthetic_id")
        .agg(
            F.min(F.struct("hops", F.col("origin").alias("nearest_blocked_id"))).alias(
                "nearest"
            )
        )
        .select("synthetic_id", "nearest.*")
    )


def _select_bridge_or_blocked_devices(
    sign_ins: DataFrame, blocklist: DataFrame
) -> DataFrame:
    """Select the devices the search needs: blocklisted (`listed`) or with multiple accounts.

    `bridge` is a multi-account device's node ID. Devices linking the same two accounts share a
    node, so a household with several phones remains a simple chain that is fast to traverse.
    """
    bridge_expr = """
        CASE WHEN count(user_id) = 2 THEN concat('p:', min(user_id), ',', max(user_id))
             WHEN count(user_id) > 2 THEN concat('d:', synthetic_id) END
    """
    blocked_devices = blocklist.selectExpr(
        "hold_back_id AS synthetic_id", "true AS on_list"
    )
    return (
        union_by_name([sign_ins.withColumn("seen", F.lit(True)), blocked_devices])
        .groupBy("synthetic_id")
        .agg(
            F.expr(bridge_expr).alias("bridge"),
            F.expr("any(seen) AND any(on_list)").alias("listed"),
        )
        .filter("bridge IS NOT NULL OR listed")
    )
