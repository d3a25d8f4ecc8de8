"""Check physical plans for scalability problems that would not show up on small datasets."""

import inspect
import re
from collections import Counter

import pytest

from playtally.commands import COMMANDS
from playtally.plans.cards.queries import card_mobile_apps, kpi_cards
from tests.support.plans import get_physical_plan

QUERIES = [
    command
    for command in COMMANDS
    if command.__module__.startswith("playtally.plans")
    and "target" not in inspect.signature(command).parameters
]


@pytest.fixture(scope="module")
def large_tables(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_parquet_scans(plan):
    """Return (table name, scan details) for each Parquet scan of a warehouse table."""
    return re.findall(r"Location: .*/(\w+)\.parquet\]\n((?:.+\n)+)", plan)


@pytest.mark.parametrize("query", QUERIES)
def test_queries_avoid_nested_loop_joins_python_udfs_and_unbounded_broadcasts(
    large_tables, empty_source, query
):
    plan = get_physical_plan(query(large_tables, empty_source))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    tree_lines = plan.split("\n\n")[0].splitlines()
    for next_index, line in enumerate(tree_lines, start=1):
        if "BroadcastExchange" in line:
            assert "TakeOrderedAndProject" in "".join(
                tree_lines[next_index : next_index + 3]
            )


def test_kpi_cards_scan_each_feed_once_per_use(spark, empty_source):
    scan_counts = Counter(
        table
        for table, _ in get_parquet_scans(
            get_physical_plan(kpi_cards(spark, empty_source))
        )
    )
    del scan_counts["blocklist"]
    # Logins are scanned twice: once for recent activity, and once for first logins, which need
    # different columns and the full history.
    assert scan_counts.pop("player_logins") == 2
    assert set(scan_counts.values()) == {1}


def test_scans_push_down_date_filters_and_prune_columns(spark, empty_source):
    scans = dict(
        get_parquet_scans(get_physical_plan(card_mobile_apps(spark, empty_source)))
    )
    assert "GreaterThanOrEqual(event_day,2024-03-30)" in scans["mobile_activity"]
    assert (
        "struct<synthetic_id:string,app:string,event_day:date>"
        in scans["mobile_activity"]
    )
    assert "GreaterThanOrEqual(event_day,2024-04-28)" in scans["payments"]
    assert "struct<synthetic_id:string,app:string,first_seen:" in scans["app_installs"]
    assert "blocklist" not in scans
