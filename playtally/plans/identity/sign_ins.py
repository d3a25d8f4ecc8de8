"""Device-to-account links derived from sign-ins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.ids import PLACEHOLDER_DEVICE_ID


def is_valid_device() -> Column:
    """Check that `synthetic_id` is not empty or a placeholder, which would link unrelated users."""
    device_id = F.col("synthetic_id")
    return (device_id != "") & ~device_id.contains(PLACEHOLDER_DEVICE_ID)


def distinct_sign_ins(mobile_activity: DataFrame) -> DataFrame:
    """Return distinct (synthetic_id, user_id) pairs for valid devices; guests have no `user_id`."""
    return (
        mobile_activity.filter(is_valid_device())
        .select("synthetic_id", "user_id")
        .distinct()
    )
