"""Churn prediction for recently active players."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.ids import PLAYER_KEYS
from playtally.functions.masks import day_mask, lowest_set_bit, highest_set_bit
from playtally.periods import DEFAULT_RUN_TIME, WEEK_DAYS, DayRange, last_complete_day
from playtally.sources.players import player_activity
from playtally.sources.warehouse import Warehouse
from playtally.storage.scratch import stage

# A player is scored if active in this many days before a cutoff, and has churned if inactive for
# the same number of days after it.
CHURN_DAYS = 14
HISTORY_DAYS = 56

_ACTIVITY_FEATURES = [
    "idle_days",
    "known_days",
    "days_in_week",
    "days_in_fortnight",
    "days_in_history",
]


def churn_prediction(
    spark: SparkSession, source: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each recently active player's churn probability at the cutoff and observed outcome.

    The scoring cutoff is two weeks before the last complete day. A logistic regression is trained
    on a cutoff another two weeks earlier, whose labels are known by the scoring cutoff, so no
    later data leaks into the predictions.
    """
    outcome_days = DayRange.ending(last_complete_day(run_time), CHURN_DAYS)
    history_days = DayRange.ending(outcome_days.first - timedelta(days=1), HISTORY_DAYS)
    training_days = DayRange.ending(
        history_days.last - timedelta(days=CHURN_DAYS), HISTORY_DAYS
    )
    all_days = DayRange(training_days.first, outcome_days.last)
    day = F.col("event_day")
    players = stage(
        player_activity(Warehouse(spark, source), all_days)
        .groupBy(*PLAYER_KEYS)
        .agg(
            day_mask(day, training_days).alias("earlier_history"),
            day_mask(day, DayRange.ending(history_days.last, CHURN_DAYS)).alias(
                "earlier_outcome"
            ),
            day_mask(day, history_days).alias("history"),
            day_mask(day, outcome_days).alias("outcome"),
        )
    )

    # The features have low cardinality, so training cost is independent of the player count.
    training_df = stage(
        _compute_activity_features(players, "earlier_history", "earlier_outcome")
        .groupBy(*_ACTIVITY_FEATURES, F.col("churned").cast("double").alias("label"))
        .count()
    )
    scored = _predict(
        training_df, _compute_activity_features(players, "history", "outcome")
    )
    return scored.select(*PLAYER_KEYS, "idle_days", "churned", "churn_probability")


def _compute_activity_features(
    players: DataFrame, history_col: str, outcome_col: str
) -> DataFrame:
    """Derive features and labels for recently active players from pre- and post-cutoff bitmasks."""
    history_mask = F.col(history_col)
    return players.select(
        *PLAYER_KEYS,
        (HISTORY_DAYS - 1 - highest_set_bit(history_mask)).alias("idle_days"),
        (HISTORY_DAYS - 1 - lowest_set_bit(history_mask)).alias("known_days"),
        F.bit_count(F.shiftright(history_mask, HISTORY_DAYS - WEEK_DAYS)).alias(
            "days_in_week"
        ),
        F.bit_count(F.shiftright(history_mask, HISTORY_DAYS - CHURN_DAYS)).alias(
            "days_in_fortnight"
        ),
        F.bit_count(history_mask).alias("days_in_history"),
        (F.col(outcome_col) == 0).alias("churned"),
    ).filter("days_in_fortnight > 0")


def _with_features(activity: DataFrame) -> DataFrame:
    # Inactivity is a stronger churn signal for a daily player than for an occasional one.
    rate = F.col("days_in_history") / (F.col("known_days") - F.col("idle_days") + 2)
    features = F.array(
        *map(F.log1p, _ACTIVITY_FEATURES), "idle_days", rate, rate * F.col("idle_days")
    )
    return activity.withColumn("features", array_to_vector(features))


def _predict(training_df: DataFrame, players: DataFrame) -> DataFrame:
    if training_df.isEmpty():
        return players.withColumn("churn_probability", F.lit(0.5))
    regression = LogisticRegression(weightCol="count", regParam=0.005, tol=1e-4)
    model = regression.fit(_with_features(training_df))
    # `transform` would serialize the model with its training summary, which references the
    # SparkSession. A session cannot be serialized once any job has observed a query in it.
    features = vector_to_array(F.col("features"))
    terms = (
        features[i] * float(weight)
        for i, weight in enumerate(model.coefficients.toArray())
    )
    log_odds = sum(terms) + model.intercept
    return _with_features(players).withColumn(
        "churn_probability", 1 / (1 + F.exp(-log_odds))
    )
