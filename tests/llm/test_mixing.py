from collections import Counter
from itertools import accumulate

import pytest

from playtally.llm.mixing import weights_by_name, round_robin_weights, mix_sources
from tests.llm import plain
from tests.llm.texts import text
from tests.support.comparing import sorted_rows

# Sorted by code point, nulls last. The small sources reach the epoch cap one after another.
SOURCES = {"B": 400, "a": 4, "b": 48, "é": 150, None: 100}
DOCUMENTS = [
    (1000 * source_index + n, text(1 + n % 9, n), source)
    for source_index, (source, count) in enumerate(SOURCES.items())
    for n in range(count)
]


@pytest.fixture(scope="module")
def mix(corpus):
    return mix_sources(corpus(DOCUMENTS), round_robin_weights(1, 2, 3))


def test_sources_are_sampled_to_capped_targets(mix):
    sizes, sampled, targets = Counter(), Counter(), {}
    for row in mix.usage().collect():
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        sizes[row.source] += row.size
        sampled[row.source] += row.taken
        targets[row.source] = row.target
    weights = dict(zip(SOURCES, [1, 2, 3, 1, 2]))
    assert targets == pytest.approx(
        plain.capped_targets(sizes, weights, sizes.total(), 3)
    )
    assert [source for source in SOURCES if targets[source] == 3 * sizes[source]] == [
        "a",
        "b",
    ]
    assert sampled == pytest.approx(targets, abs=12)


def test_schedule_is_globally_sorted_by_finish_time(mix):
    targets = dict(mix.usage().select("source", "target").distinct().collect())
    schedule = mix.schedule.orderBy("position").collect()
    assert [row.position for row in schedule] == [
        0,
        *accumulate(row.size for row in schedule[:-1]),
    ]
    assert [row.finish for row in schedule] == sorted(row.finish for row in schedule)
    running_totals = Counter()
    for row in schedule:
        running_totals[row.source] += row.size
        assert row.finish == pytest.approx(
            running_totals[row.source] / targets[row.source]
        )
    first_source_ids = [row.doc_id for row in schedule if row.source == "B"]
    assert first_source_ids != sorted(first_source_ids)


def test_mix_depends_on_seed_not_row_order_or_partitioning(corpus, mix):
    def get_usage(seed):
        reordered = corpus(DOCUMENTS[::-1]).repartition(5)
        return sorted_rows(
            mix_sources(reordered, round_robin_weights(1, 2, 3), seed=seed).usage()
        )

    assert get_usage(0) == sorted_rows(mix.usage()) != get_usage(1)


def test_rows_are_ordered_and_oversized_budget_uses_all_epochs(corpus):
    documents = corpus([(1, "a b", "x"), (2, "c", "y"), (3, "unwanted", "z")])
    mix = mix_sources(
        documents, weights_by_name({"x": 1, "y": 5}), budget=1000, max_epochs=2
    )
    rows = mix.rows(documents, position="position").collect()
    ids = [row.doc_id for row in rows]
    assert sorted(ids[:2]) == sorted(ids[2:]) == [1, 2]
    assert (rows[0].position, rows[2].position, rows[0].size) == (0, 3, "mine")


def test_edge_case_rows(corpus):
    rows = [
        (1, None, "a"),
        (2, " ", "empty"),
        (3, text(50_000, 0), "a"),
        (None, "x y", None),
    ]
    documents = corpus([*rows, (4, "z", None), (4, "z", None), (4, "z", "a")])
    mix = mix_sources(documents, round_robin_weights(1))
    assert sorted_rows(mix.usage()) == [
        (None, 2, 4, 12, 6, None),
        (1, 0, 50_001, 49_993, 0, "a"),
        (2, 0, 0, 0, 0, "empty"),
        (3, 50_000, 50_001, 49_993, 50_000, "a"),
        *[(4, 1, 4, 12, 3, None)] * 2,
        (4, 1, 50_001, 49_993, pytest.approx(0.5, abs=0.5), "a"),
    ]
    mixed = mix.rows(documents)
    assert mixed.dtypes == documents.dtypes
    assert mixed.filter("source IS NULL").count() == 9


def test_empty_input(corpus):
    mix = mix_sources(corpus([]), round_robin_weights(1, 2, 3))
    assert mix.usage().collect() == mix.rows(corpus([])).collect() == []
