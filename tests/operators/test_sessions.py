from datetime import datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from playtally.operators.sessions import deduplicate_and_split_events, sessionize
from tests.support.comparing import sorted_rows

GAP = timedelta(minutes=30)


def test_session_ends_only_when_inactivity_exceeds_gap(frame):
    # Twelve events exactly one gap apart, spanning midnight and the start of daylight saving time.
    timestamps = [datetime(2024, 3, 9, 23, 10) + n * GAP for n in range(12)]
    after_timeout = timestamps[-1] + GAP + timedelta(microseconds=1)
    events = [
        *(("a", ts, 1) for ts in [after_timeout, *timestamps, timestamps[3]]),
        ("b", timestamps[5], 1),
    ]
    sessions_df = sessionize(
        frame("id string, at timestamp_ntz, hits int", events),
        ["id"],
        "at",
        GAP,
        {"hits": F.sum},
    )
    assert sorted_rows(sessions_df) == [
        ("a", timestamps[0], timestamps[-1], 13),
        ("a", after_timeout, after_timeout, 1),
        ("b", timestamps[5], timestamps[5], 1),
    ]


@pytest.mark.parametrize(
    ("rows_per_task", "hot_ids"),
    [(1000, []), (30, ["busy"]), (1, ["busy", "a", "A", "", None])],
)
def test_events_are_deduplicated_and_split_into_regular_and_hot_keys(
    frame, rows_per_task, hot_ids
):
    timestamps = (datetime(2024, 3, 10, 2, 30), datetime.max, None)
    pages = ("/", "", None)
    events = list(product(["busy", "busy", "a", "A", "", None], timestamps, pages)) * 2
    events_df = frame("id string, at timestamp_ntz, page string", events)
    regular_df, hot_df = deduplicate_and_split_events(
        events_df, ["id"], "at", GAP, rows_per_task
    )
    expected = sorted_rows(events_df.distinct())
    assert sorted_rows(regular_df) == [row for row in expected if row[0] not in hot_ids]
    assert sorted_rows(hot_df) == [row for row in expected if row[0] in hot_ids]


def test_hot_key_events_with_identical_timestamps_are_distributed_across_partitions(
    spark,
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    events_df = session.range(6000).selectExpr(
        "id AS event",
        "if(id < 5000, 0, id) AS key",
        "TIMESTAMP_NTZ '1970-01-01 00:00:00' AS at",
    )
    _, hot_df = deduplicate_and_split_events(
        events_df, ["key"], "at", GAP, rows_per_task=100
    )
    partition_sizes = [
        count
        for _, count in sorted_rows(hot_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 5000
    assert max(partition_sizes) < 1500
