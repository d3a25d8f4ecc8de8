from itertools import combinations

import pytest

from playtally.llm.decontamination import (
    MatchConfig,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
    apply_bloom_filter,
)
from tests.llm import plain
from tests.llm.texts import apply_random_edits, text, words
from tests.support.comparing import sorted_rows

# Broadcast the exact seeds, a sparse Bloom filter, or a heavily loaded Bloom filter.
MATCHING_CONFIGS = [
    MatchConfig(),
    MatchConfig(broadcast_rows=150),
    MatchConfig(broadcast_rows=1),
]


@pytest.fixture
def benchmark(corpus):
    return lambda items: corpus(items).withColumnRenamed("doc_id", "item_id")


def test_tolerates_two_substitutions_but_not_three(corpus, benchmark):
    item = words(13, "item")
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    documents = [
        (n, " ".join("other" if i in indices else word for i, word in enumerate(item)))
        for n, indices in enumerate(substitutions)
    ]
    flags = flag_contaminated(corpus(documents), benchmark([(7, " ".join(item))]))
    assert [flag for _, flag, _ in sorted_rows(flags)] == [
        len(indices) == 2 for indices in substitutions
    ]


@pytest.mark.parametrize("matching", MATCHING_CONFIGS)
def test_flags_match_brute_force_alignment(corpus, benchmark, matching):
    items = [(n, text(15 + 8 * n, n)) for n in range(5)]
    documents = [
        (
            n,
            f"{text(n % 4, n)} {apply_random_edits(items[n % 5][1], n // 12, n)} {text(n % 3, -n)}",
        )
        for n in range(140)
    ]
    expected = [
        [n for n, item in items if plain.has_overlap(doc, item)] for _, doc in documents
    ]
    flags = sorted_rows(
        flag_contaminated(corpus(documents), benchmark(items), matching)
    )
    assert flags == [(n, bool(ids), ids) for n, ids in enumerate(expected)]
    assert 30 < sum(map(bool, expected)) < 130


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(broadcast_rows=1)])
def test_locates_overlap_ignoring_case_and_punctuation(corpus, benchmark, matching):
    item = text(20, "item")
    documents = corpus(
        [(1, f"{text(30, 'lead')} {item.upper().replace(' ', ',  ')}. The end")]
    )
    overlaps = find_benchmark_overlaps(
        documents, benchmark([(4, item)]), matching
    ).drop("doc_key")
    assert sorted_rows(overlaps) == [(1, 4, 30, 50, 13)]


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(broadcast_rows=1)])
def test_reports_all_items_containing_matched_passage(corpus, benchmark, matching):
    passage = words(40, "passage")
    items = [(n, " ".join([*words(5, n), *passage, *words(5, -n)])) for n in (1, 2, 3)]
    documents = corpus([(9, " ".join(passage[10:30]))])
    overlaps = find_benchmark_overlaps(documents, benchmark(items), matching).drop(
        "doc_key"
    )
    assert sorted_rows(overlaps) == [(9, n, 0, 20, 13) for n in (1, 2, 3)]


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(broadcast_rows=1)])
def test_short_items_require_full_match(corpus, benchmark, matching, caplog):
    items = [
        (size, " ".join(f"w{size}n{n}" for n in range(size))) for size in range(1, 11)
    ]
    documents, expected = [], []
    for size, item in items:
        for offset, suffix_len in [(0, 0), (1, 20), (20, 0)]:
            documents.append(
                (100 * size + offset, f"{text(offset, 0)} {item} {text(suffix_len, 1)}")
            )
            expected.append((100 * size + offset, size, offset, offset + size, size))
        documents.append((-size, f"{text(9, 0)} {item}other {text(9, 1)}"))
    items = benchmark([*items, (11, None), (12, "?!")])
    overlaps = find_benchmark_overlaps(corpus(documents), items, matching).drop(
        "doc_key"
    )
    assert sorted_rows(overlaps) == expected
    assert "2 benchmark items have no tokens" in caplog.text


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    probes = spark.range(200_000).selectExpr("id", "xxhash64(id) AS seed")
    hits = apply_bloom_filter(probes, probes.filter("id < 10000"), filter_rows=100)
    true_pos, false_pos = hits.selectExpr(
        "count_if(id < 10000)", "count_if(id >= 10000)"
    ).first()
    assert true_pos == 10_000
    assert false_pos < 0.025 * 190_000


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(broadcast_rows=1)])
def test_edge_case_rows(corpus, benchmark, matching):
    item = text(20, "item")
    short_item = text(9, "short")
    null_id_item = text(20, "unnamed")
    items = [
        (1, item),
        (1, item),
        (2, item),
        (3, short_item),
        (4, None),
        (5, "too few"),
    ]
    items.append((None, null_id_item))
    documents = [(1, None), (2, ""), (3, "too few"), (4, item), (4, item), (4, "clean")]
    documents += [
        (None, item),
        (5, f"{text(80_000, 'long')} {short_item}"),
        (6, null_id_item),
    ]
    documents = corpus(documents)
    items = benchmark(items)
    assert sorted_rows(flag_contaminated(documents, items, matching)) == [
        (None, True, [1, 2]),
        *[(n, False, []) for n in (1, 2)],
        (3, True, [5]),
        (4, False, []),
        *[(4, True, [1, 2])] * 2,
        (5, True, [3]),
        (6, True, []),
    ]
    decontaminated = drop_contaminated(documents, items, matching)
    assert decontaminated.dtypes == documents.dtypes
    assert sorted_rows(decontaminated.select("text")) == [(None,), ("",), ("clean",)]


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(broadcast_rows=1)])
def test_empty_corpus_or_benchmark(corpus, benchmark, matching):
    rows = [(1, text(20, 0))]
    assert sorted_rows(flag_contaminated(corpus(rows), benchmark([]), matching)) == [
        (1, False, [])
    ]
    assert sorted_rows(flag_contaminated(corpus([]), benchmark(rows), matching)) == []


def test_rejects_masks_that_can_miss_overlaps():
    with pytest.raises(ValueError, match="miss substitutions"):
        MatchConfig(masks=("1111111",))
