import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from playtally.operators.asof import asof_join
from playtally.operators.exclusion import mark_allowed
from playtally.operators.merging import (
    DuplicateKeyError,
    greatest_per_key,
    require_unique,
    upsert,
)
from playtally.operators.skew import grid_join, salted_join
from tests.support.comparing import sorted_rows


@pytest.mark.parametrize(
    ("listed", "allowed"),
    [
        ([], [None, "", "a", "b"]),
        (["a", "a", "unheard-of"], ["", "b"]),
        (["a", None], []),
        ([None], []),
    ],
)
def test_exclusion_follows_sql_not_in_null_semantics(frame, listed, allowed):
    df = frame("id string", [(None,), ("",), ("a",), ("b",)])
    marked_rows = sorted_rows(
        mark_allowed(df, "id", frame("id string", [(id,) for id in listed]))
    )
    assert marked_rows == [(id, id in allowed) for id in (None, "", "a", "b")]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join(frame, how):
    keys = ["hot"] * 60 + [None] * 30 + ["lonely"] * 20 + ["cold"]
    facts_df = frame(
        "key string, fact int", [(key, n % 50) for n, key in enumerate(keys)]
    )
    lookup_df = frame(
        "key string, info int", [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)]
    )
    joined_df = salted_join(facts_df, lookup_df, ["key"], how, rows_per_task=7)
    assert sorted_rows(joined_df) == sorted_rows(facts_df.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    facts_df = session.range(6000).withColumn("key", F.expr("if(id < 5000, 0, id)"))
    lookup_df = session.range(6000).toDF("key")
    joined_df = salted_join(facts_df, lookup_df, ["key"], rows_per_task=100)
    partition_sizes = [
        count
        for _, count in sorted_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 6000
    assert max(partition_sizes) < 1500


@pytest.mark.parametrize("left_rows, right_rows", [(1, 6000), (6000, 1), (60, 100)])
def test_grid_join_distributes_hot_key_on_either_side(spark, left_rows, right_rows):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    left_df = session.range(left_rows).selectExpr("id AS a", "id DIV 9000 AS key")
    right_df = session.range(right_rows).selectExpr("id AS b", "id DIV 9000 AS key")
    joined_df = grid_join(left_df, right_df, ["key"], rows_per_task=5)
    rows = sorted_rows(joined_df.select("a", "b", F.spark_partition_id()))
    assert [row[:2] for row in rows] == list(
        product(range(left_rows), range(right_rows))
    )
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 1500


@pytest.mark.parametrize(
    "rows_per_task", [40, 10_000], ids=["hot key cut into slots", "whole"]
)
def test_asof_join_finds_latest_state_at_or_before_each_event(frame, rows_per_task):
    rng = random.Random(0)

    def sample_key_and_timestamp():
        key = rng.choice(["hot"] * 12 + ["a", "b"])
        return key, datetime(2024, 3, 10) + timedelta(minutes=rng.randrange(0, 400, 2))

    states = {sample_key_and_timestamp(): rng.choice([None, n]) for n in range(40)}
    events = [(*sample_key_and_timestamp(), n) for n in range(200)] + [
        ("stateless", datetime(2024, 3, 10), 0)
    ]

    def get_latest_state(key, event_time):
        candidates = [
            state for state in states if state[0] == key and state[1] <= event_time
        ]
        return states[max(candidates)] if candidates else None

    joined_df = asof_join(
        frame("key string, at timestamp_ntz, event int", events * 2),
        frame(
            "key string, at timestamp_ntz, value int",
            [(*state, v) for state, v in states.items()],
        ),
        ["key"],
        "at",
        rows_per_task,
    )
    assert sorted_rows(joined_df) == sorted(
        (key, ts, n, get_latest_state(key, ts)) for key, ts, n in events * 2
    )


@pytest.mark.parametrize(
    ("rows_per_task", "measures"),
    [(1000, {"amount": F.sum}), (1, None), (1, {"amount": F.sum})],
    ids=["whole", "hot key cut into slots", "hot key folded"],
)
def test_asof_join_breaks_timestamp_ties_by_smallest_state(
    frame, rows_per_task, measures
):
    def make_timestamp(minute):
        return datetime(2024, 3, 10, 2) + timedelta(minutes=minute)

    states = [
        ("k", make_timestamp(m), value)
        for m, value in [(1, 1), (2, 7), (2, 5), (2, 5), (2, 9), (30, 8)]
    ]
    events = [
        ("k", make_timestamp(m), amount)
        for m in (0, 2, 3, 15, 45)
        for amount in (1, 1, None)
    ]
    joined_df = asof_join(
        frame(
            "key string, at timestamp_ntz, amount int",
            [*events, ("k", make_timestamp(50), None)],
        ),
        frame("key string, at timestamp_ntz, value int", states),
        ["key"],
        "at",
        rows_per_task,
        measures,
    )
    assert sorted_rows(joined_df.groupBy("at", "value").sum("amount")) == [
        (make_timestamp(0), None, 2),
        (make_timestamp(2), 5, 2),
        (make_timestamp(3), 5, 2),
        (make_timestamp(15), 5, 2),
        (make_timestamp(45), 8, 2),
        (make_timestamp(50), 8, None),
    ]


def test_greatest_per_key_returns_entire_row_and_ranks_nulls_lowest(frame):
    df = frame(
        "note string, key int, a int, b int", [("x", 1, None, 9), ("y", 1, -5, None)]
    )
    assert sorted_rows(greatest_per_key(df, ["key"], ["a", "b"])) == [
        ("y", 1, -5, None)
    ]


def test_upsert_overwrites_values_even_with_nulls(frame):
    existing_df = frame("key int, value int", [(1, 10), (2, 20)])
    updates_df = frame("key int, value int", [(2, None), (3, 30)])
    merged_df = upsert(existing_df, updates_df, ["key"])
    assert sorted_rows(merged_df) == [
        (1, 10, "kept"),
        (2, None, "updated"),
        (3, 30, "inserted"),
    ]


def test_require_unique_reports_duplicate_key(frame):
    with pytest.raises(DuplicateKeyError, match="'key': 2"):
        require_unique(frame("key int", [(1,), (2,), (2,)]), ["key"])
