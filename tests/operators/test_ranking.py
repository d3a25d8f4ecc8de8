import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from playtally.operators.ranking import (
    exact_median,
    top_n_per_group,
    lookup_ranks,
    values_at_ranks,
)
from tests.support.comparing import sorted_rows
from tests.support.plans import get_physical_plan

_rng = random.Random(0)
GROUPS = {
    "close": [10**15 + _rng.randrange(50) for _ in range(80)],
    "signed": [_rng.randrange(-2000, 2000) for _ in range(101)],
    "single": [0],
    "tied": [7] * 30 + [1, 9, 9],
}


@pytest.fixture(scope="module")
def values(frame):
    rows = [
        (key, n, value)
        for key, group in GROUPS.items()
        for n, value in enumerate(group)
    ]
    return frame("key string, name int, amount bigint", rows)


def test_median_is_exact_and_ignores_nulls(frame, values):
    nulls_df = frame(
        "key string, name int, amount bigint", [("single", 1, None), ("void", 1, None)]
    )
    medians_df = exact_median(values.union(nulls_df), ["key"], "amount")
    assert sorted_rows(medians_df) == [
        (key, median(group)) for key, group in GROUPS.items()
    ]


def test_median_does_not_overflow_when_sum_would(frame):
    large_values_df = frame("key string, amount bigint", [("a", 2**62)] * 5)
    assert sorted_rows(exact_median(large_values_df, ["key"], "amount")) == [
        ("a", 2**62)
    ]


@pytest.mark.parametrize("descending", [False, True])
def test_values_at_ranks_counts_tied_rows_individually(values, descending):
    def build_ranks(group_size):
        return {rank: F.least(F.lit(rank), group_size) for rank in (1, 2, 17, 1000)}

    expected = []
    for key, group in GROUPS.items():
        for rank in (1, 2, 17, 1000):
            top_values = sorted(group, reverse=descending)[:rank]
            expected.append(
                (
                    key,
                    rank,
                    len(top_values),
                    top_values[-1],
                    sum(top_values),
                    sum(group),
                )
            )
    result_df = values_at_ranks(
        values, ["key"], "amount", build_ranks, descending=descending
    )
    assert sorted_rows(result_df) == expected


def test_lookup_ranks_for_subset_matches_full_ranking(values):
    ranked_df = top_n_per_group(values, ["key"], "amount", "name", 1000).select(
        "key", "name", "rank"
    )
    subset_df = ranked_df.filter("name IN (0, 5, 31)")
    assert sorted_rows(
        lookup_ranks(subset_df, values, ["key"], "amount", "name")
    ) == sorted_rows(subset_df)


def test_top_n_applies_partial_limit_before_shuffle(values):
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_n_per_group(values, ["key"], "amount", "name", 3)
    )
