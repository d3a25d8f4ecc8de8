"""Account-level view of the login feed. An account is an (app, user_id) pair."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.nulls import all_not_null
from playtally.sources.tables import PLAYER_LOGINS
from playtally.sources.warehouse import Warehouse

ACCOUNT = ["app", "user_id"]


def account_logins(warehouse: Warehouse, until: date) -> DataFrame:
    """Return (app, user_id, event_day) for each login with a user ID, on or before `until`."""
    logins = warehouse.dated(PLAYER_LOGINS).filter(all_not_null("user_id"))
    return logins.filter(F.col("event_day") <= until).select(*ACCOUNT, "event_day")
