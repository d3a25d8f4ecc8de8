"""Behavioural player segmentation with k-means."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.ids import PLAYER_KEYS
from playtally.functions.masks import day_mask, highest_set_bit
from playtally.functions.money import to_money
from playtally.periods import DEFAULT_RUN_TIME, MONTH_DAYS, DayRange, last_complete_day
from playtally.sources.players import player_activity, player_payments
from playtally.sources.warehouse import Warehouse
from playtally.storage.scratch import stage

NUM_SEGMENTS = 5
_SEED = 1
_FEATURE_EXPRESSIONS = ("ln(1 + greatest(bookings, 0))", "active_days", "idle_days")


def player_segments(
    spark: SparkSession, source: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Cluster the last 30 days' players into five k-means segments by spend, frequency and recency.

    Segments are numbered in ascending order of mean log spend.
    """
    days = DayRange.ending(last_complete_day(run_time), MONTH_DAYS)
    players = stage(_compute_behaviour_features(Warehouse(spark, source), days))
    scaled_features = _standardized_coordinates(players)
    if not scaled_features:
        return players.withColumn("segment", F.lit(0))

    features_df = players.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=NUM_SEGMENTS, seed=_SEED, maxIter=100, tol=1e-2).fit(features_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = F.get(segment_ids, "prediction").alias("segment")
    return model.transform(features_df).select(*players.columns, segment)


def _compute_behaviour_features(warehouse: Warehouse, days: DayRange) -> DataFrame:
    payments = player_payments(warehouse, days)
    return (
        player_activity(warehouse, days)
        .groupBy(*PLAYER_KEYS)
        .agg(day_mask(F.col("event_day"), days).alias("days"))
        .join(
            payments.groupBy(*PLAYER_KEYS).agg(F.sum("amount_paid").alias("paid")),
            PLAYER_KEYS,
            "left",
        )
        .select(
            *PLAYER_KEYS,
            F.bit_count("days").alias("active_days"),
            (len(days) - 1 - highest_set_bit(F.col("days"))).alias("idle_days"),
            to_money("paid").alias("bookings"),
        )
    )


def _standardized_coordinates(players: DataFrame) -> list[Column]:
    """Scale the features to zero mean and unit variance, dropping constant features."""
    features = [F.expr(expression) for expression in _FEATURE_EXPRESSIONS]
    stats = players.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in features)
    ).first()
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, stats, strict=True)
        if stddev
    ]
