"""User activity by app and day, conformed from the three activity feeds."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.dates import date_of, in_date_range
from playtally.functions.ids import truncate_id
from playtally.functions.text import quote_sql_string
from playtally.operators.stacking import union_by_name
from playtally.periods import DayRange
from playtally.sources.tables import MOBILE_ACTIVITY, PLAYER_LOGINS, WEB_EVENTS, Table
from playtally.sources.warehouse import Warehouse

# The column that identifies the user in each activity feed.
USER_COLUMNS = {
    MOBILE_ACTIVITY: "synthetic_id",
    WEB_EVENTS: "attr4",
    PLAYER_LOGINS: "user_id",
}


@dataclass(frozen=True)
class ActivityRule:
    """Maps rows of `table` that match `where` to activity in `app` on the date of `day_column`."""

    app: str
    table: Table
    day_column: str
    where: str


_PAGE_VIEW = "event_name = 'pageview'"

# The rules are mutually exclusive. Bingo played inside the portal ('portal_pc') is excluded.
ACTIVITY_RULES = (
    ActivityRule("Casino", MOBILE_ACTIVITY, "event_day", "app = 'Casino'"),
    ActivityRule("Solitaire", MOBILE_ACTIVITY, "event_day", "app = 'Solitaire'"),
    ActivityRule("PalaceApp", MOBILE_ACTIVITY, "event_day", "app = 'PalaceApp'"),
    ActivityRule("SpinApp", MOBILE_ACTIVITY, "event_day", "app = 'SpinApp'"),
    ActivityRule("Duels", MOBILE_ACTIVITY, "event_day", "app = 'Duels'"),
    ActivityRule(
        "Portal", WEB_EVENTS, "event_day", f"{_PAGE_VIEW} AND attr1 = 'portal.example'"
    ),
    ActivityRule(
        "CashGames",
        WEB_EVENTS,
        "event_time",
        f"{_PAGE_VIEW} AND attr1 = 'cash.example'",
    ),
    ActivityRule("Slots", PLAYER_LOGINS, "login_time", "app = 'Slots'"),
    ActivityRule("Poker", PLAYER_LOGINS, "login_time", "app = 'Poker'"),
    ActivityRule(
        "Canvas",
        PLAYER_LOGINS,
        "login_time",
        "app = 'Canvas' AND platform = 'canvas' AND activity = 'casino'",
    ),
    ActivityRule(
        "BingoCanvas", PLAYER_LOGINS, "login_time", "app = 'Bingo' AND platform = 'pc'"
    ),
    ActivityRule(
        "BingoMobile",
        PLAYER_LOGINS,
        "login_time",
        "app = 'Bingo' AND platform NOT IN ('pc', 'portal_pc')",
    ),
)
ACTIVITY_APPS = tuple(rule.app for rule in ACTIVITY_RULES)


def activity_events(
    read_table: Callable[[Table], DataFrame],
    days: DayRange | None = None,
    apps: Collection[str] = ACTIVITY_APPS,
) -> DataFrame:
    """Return (app, event_day, user_id, loaded_at) for each feed row matching an activity rule.

    `read_table` may be a batch or streaming reader. Each feed is scanned once for all its apps.
    Duplicates are kept, because every consumer deduplicates in its own first aggregation.
    """
    rules_by_table: dict[Table, list[ActivityRule]] = {}
    for rule in ACTIVITY_RULES:
        if rule.app in apps:
            rules_by_table.setdefault(rule.table, []).append(rule)
    return union_by_name(
        _normalize_feed(read_table(table), USER_COLUMNS[table], rules, days)
        for table, rules in rules_by_table.items()
    )


def recent_activity(
    warehouse: Warehouse, days: DayRange, apps: Collection[str] = ACTIVITY_APPS
) -> DataFrame:
    """Return the `activity_events` for `days`.

    Partition pruning is safe because every rule's event date matches the partition date.
    """
    return activity_events(lambda table: warehouse.read(table, days), days, apps)


def _normalize_feed(
    feed: DataFrame,
    user_column: str,
    rules: Sequence[ActivityRule],
    days: DayRange | None,
) -> DataFrame:
    def build_case_expr(value_sql: Callable[[ActivityRule], str]) -> Column:
        branches = " ".join(
            f"WHEN {rule.where} THEN {value_sql(rule)}" for rule in rules
        )
        # The ELSE is unreachable, but lets the optimizer eliminate a CASE with identical branches.
        return F.expr(f"CASE {branches} ELSE {value_sql(rules[0])} END")

    # Filter on the source columns to allow predicate pushdown.
    filters = (
        F.expr(rule.where) & in_date_range(date_of(rule.day_column), days)
        for rule in rules
    )
    return feed.filter(reduce(or_, filters)).select(
        build_case_expr(lambda rule: quote_sql_string(rule.app)).alias("app"),
        build_case_expr(lambda rule: f"date({rule.day_column})").alias("event_day"),
        truncate_id(user_column).alias("user_id"),
        "loaded_at",
    )
