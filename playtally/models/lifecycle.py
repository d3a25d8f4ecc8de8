"""Markov chain projection of account lifecycle states."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.periods import DEFAULT_RUN_TIME, DayRange, last_complete_day
from playtally.sources.accounts import ACCOUNT, account_logins
from playtally.sources.warehouse import Warehouse

# Minimum days since the last login for each state.
STATES = {"active": 0, "recent": 1, "lapsing": 7, "dormant": 30}
OBSERVED_TRANSITIONS = 60
PROJECTED_DAYS = 30


def lifecycle_projection(
    spark: SparkSession, source: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Project active, recent, lapsing and dormant account counts per app for the next 30 days.

    Assumes that state transitions and new account inflow continue at the daily rates observed
    over the last 60 days.
    """
    days = DayRange.ending(last_complete_day(run_time), OBSERVED_TRANSITIONS + 1)
    rates = _estimate_transition_rates(
        _count_login_gaps(Warehouse(spark, source), days), days
    )
    initial_counts_sql = ", ".join(
        f"double(now_{state}) AS {state}" for state in STATES
    )
    projection_sql = f"""
        aggregate(
            sequence(1, {PROJECTED_DAYS}),
            array(struct({initial_counts_sql})),
            (path, step) -> array_append(path, {_next_day_states_sql("path[step - 1]")})
        )
    """
    return (
        rates.selectExpr("app", f"posexplode({projection_sql}) AS (step, accounts)")
        .filter("step > 0")
        .select(
            "app",
            F.date_add(F.lit(days.last), F.col("step")).alias("event_day"),
            "accounts.*",
        )
        .unpivot(["app", "event_day"], list(STATES), "state", "expected_users")
    )


def _count_login_gaps(warehouse: Warehouse, days: DayRange) -> DataFrame:
    """Count `accounts` per app and pair of consecutive login dates (`login_day`, `next_login`).

    The pair determines the state on every day in between, which avoids a row per account per day.
    """
    # Clamp older logins to this date: they all leave the account dormant when observation begins.
    dormancy_cutoff = days.first - timedelta(days=max(STATES.values()))
    login_window = Window.partitionBy(*ACCOUNT).orderBy("login_day")
    return (
        account_logins(warehouse, until=days.last)
        .select(
            *ACCOUNT, F.greatest("event_day", F.lit(dormancy_cutoff)).alias("login_day")
        )
        .distinct()
        .withColumns(
            {
                "next_login": F.lead("login_day").over(login_window),
                "is_first": F.lag("login_day").over(login_window).isNull(),
            }
        )
        .groupBy("app", "login_day", "next_login")
        .agg(
            F.count("*").alias("accounts"),
            F.count_if(F.col("is_first") & (F.col("login_day") > days.first)).alias(
                "newcomers"
            ),
        )
    )


def _estimate_transition_rates(login_gaps: DataFrame, days: DayRange) -> DataFrame:
    """Return `now_<state>` counts, `<state>_to_<state>` rates and the daily `inflow` per app."""

    def rate_sql(src: str, dst: str) -> str:
        condition = f"NOT is_last AND state = '{src}'"
        numerator = (
            f"sum(if(next_state = '{dst}', accounts, 0)) FILTER (WHERE {condition})"
        )
        default_rate = int(src == dst)
        return f"coalesce({numerator} / sum(accounts) FILTER (WHERE {condition}), {default_rate})"

    aggregates = {
        **{
            f"now_{s}": f"sum(if(is_last AND state = '{s}', accounts, 0))"
            for s in STATES
        },
        **{f"{src}_to_{dst}": rate_sql(src, dst) for src in STATES for dst in STATES},
        "inflow": f"sum(if(day = login_day, newcomers, 0)) / {OBSERVED_TRANSITIONS}",
    }
    idle_days = "datediff(day, login_day)"
    return (
        login_gaps.withColumn(
            "day", F.explode(F.sequence(F.lit(days.first), F.lit(days.last)))
        )
        .filter("day >= login_day AND (next_login IS NULL OR day < next_login)")
        .withColumns(
            {
                "state": F.expr(_state_sql(idle_days)),
                "next_state": F.expr(
                    _state_sql(f"if(day + 1 = next_login, 0, {idle_days} + 1)")
                ),
                "is_last": F.col("day") == days.last,
            }
        )
        .groupBy("app")
        .agg(*(F.expr(sql).alias(name) for name, sql in aggregates.items()))
    )


def _state_sql(idle_days: str) -> str:
    branches = (
        f"WHEN {idle_days} >= {n} THEN '{state}'"
        for state, n in reversed(STATES.items())
    )
    return f"CASE {' '.join(branches)} END"


def _next_day_states_sql(counts_sql: str) -> str:
    """Build SQL that advances `counts_sql`, a struct of account counts per state, by one day."""
    state_terms = {
        dst: [f"{counts_sql}.{src} * {src}_to_{dst}" for src in STATES]
        for dst in STATES
    }
    state_terms["active"].append("inflow")
    fields = ", ".join(
        f"{' + '.join(terms)} AS {state}" for state, terms in state_terms.items()
    )
    return f"struct({fields})"
