"""Identifier expressions for devices, accounts and payers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ids are truncated to this many characters when counting distinct active users.
USER_ID_LENGTH = 80
# Sent in place of the real device id when tracking is disabled.
PLACEHOLDER_DEVICE_ID = "00000000-0000-0000-0000-000000000000"

# Composite key that identifies a player of a mobile app.
PLAYER_KEYS = ["app", "synthetic_id"]


def truncate_id(col_name: str) -> Column:
    """Cast an id column to string and truncate it to the length used for active user counts."""
    id_expr = f"string(`{col_name}`)"
    # Checking the byte length is cheap and avoids a per-character scan for nearly all ids.
    is_short = f"octet_length({id_expr}) <= {USER_ID_LENGTH}"
    return F.expr(
        f"if({is_short}, {id_expr}, substring({id_expr}, 1, {USER_ID_LENGTH}))"
    )


def device_or_account_id() -> Column:
    """Return the device id, falling back to the account id, prefixed to avoid collisions."""
    return F.coalesce(
        F.concat(F.lit("d:"), F.col("synthetic_id")),
        F.concat(F.lit("u:"), F.col("user_id").cast("string")),
    )
