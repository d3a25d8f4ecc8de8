"""Identity resolution: group devices and accounts transitively linked by sign-ins into persons."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.dates import month_start
from playtally.functions.nulls import all_not_null
from playtally.operators.components import connected_components
from playtally.operators.skew import salted_join
from playtally.operators.stacking import union_by_name
from playtally.plans.identity.sign_ins import is_valid_device, distinct_sign_ins
from playtally.sources.tables import MOBILE_ACTIVITY, PLAYER_LOGINS
from playtally.sources.warehouse import Warehouse
from playtally.storage.scratch import output_folder, stage
from playtally.storage.versioned import VersionedTable


@dataclass(frozen=True)
class _IdentityGraph:
    """Maps devices to their lowest account ID (`homes`) and accounts to connected `components`.

    Only multi-account devices connect accounts, so the graph uses accounts as nodes, with an
    edge from each such device's home account to each of its other accounts.
    """

    homes: DataFrame
    components: DataFrame

    @classmethod
    def linked_by(cls, sign_ins: DataFrame) -> _IdentityGraph:
        homes = stage(
            sign_ins.groupBy("synthetic_id").agg(F.min("user_id").alias("user_id"))
        )
        edges = salted_join(
            sign_ins, homes.withColumnRenamed("user_id", "home"), ["synthetic_id"]
        )
        return cls(
            homes, connected_components(edges.selectExpr("home AS a", "user_id AS b"))
        )

    def with_person(self, df: DataFrame) -> DataFrame:
        """Add `person`, the canonical account ID of the component containing `user_id`."""
        joined = salted_join(
            df, self.components.toDF("user_id", "person"), ["user_id"], "left"
        )
        return joined.withColumn("person", F.coalesce("person", "user_id"))


def identity_clusters(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Publish the device-to-person mapping with each person's device and account counts.

    `person_id` is the person's lowest device ID. A device that never signed in is its own person.
    """
    graph = _IdentityGraph.linked_by(
        stage(distinct_sign_ins(Warehouse(spark, source).read(MOBILE_ACTIVITY)))
    )

    linked_devices = graph.homes.filter(all_not_null("user_id"))
    signed_in = stage(graph.with_person(linked_devices).drop("user_id"))
    account_counts = graph.components.groupBy(
        F.col("component").alias("person")
    ).count()
    cluster_sizes = (
        signed_in.groupBy("person")
        .agg(F.min("synthetic_id").alias("person_id"), F.count("*").alias("devices"))
        .join(account_counts.withColumnRenamed("count", "accounts"), "person", "left")
        .fillna(1, "accounts")
    )
    guests = graph.homes.filter("user_id IS NULL").selectExpr(
        "synthetic_id", "synthetic_id AS person_id", "1L AS devices", "0L AS accounts"
    )

    table = VersionedTable(output_folder(spark, target))
    table.replace(
        guests.unionByName(
            salted_join(signed_in, cluster_sizes, ["person"]).drop("person")
        )
    )
    return table.read()


def person_level_actives(spark: SparkSession, source: str) -> DataFrame:
    """Count monthly active devices, accounts and persons across mobile and account-based games."""
    warehouse = Warehouse(spark, source)
    month = month_start("event_day").alias("month_start")
    device_id = F.when(is_valid_device(), F.col("synthetic_id")).alias("synthetic_id")
    mobile = stage(
        warehouse.read(MOBILE_ACTIVITY).select(device_id, "user_id", month).distinct()
    )
    device_activity = mobile.filter(all_not_null("synthetic_id"))
    graph = _IdentityGraph.linked_by(device_activity.drop("month_start"))

    devices = (
        device_activity.drop("user_id").distinct().join(graph.homes, "synthetic_id")
    )
    logins = warehouse.dated(PLAYER_LOGINS).select("user_id", month)
    accounts = (
        union_by_name([mobile.drop("synthetic_id"), logins])
        .filter(all_not_null("user_id"))
        .distinct()
    )
    members = graph.with_person(
        union_by_name([devices, accounts]).filter(all_not_null("month_start"))
    )
    # A device with no account has a null `person` and counts as a separate person.
    return members.groupBy("month_start").agg(
        F.count("synthetic_id").alias("active_devices"),
        F.count_if(F.isnull("synthetic_id")).alias("active_accounts"),
        (F.count_distinct("person") + F.count_if(F.isnull("person"))).alias(
            "active_persons"
        ),
    )
