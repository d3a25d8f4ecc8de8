import pytest

from playtally.llm.jaccard import drop_near_duplicates, join, similar_documents
from tests.llm import plain
from tests.llm.texts import apply_random_edits, text
from tests.support.comparing import sorted_rows


def get_similarity_groups(documents, **options):
    return sorted_rows(similar_documents(documents, **options).drop("kept"))


def make_near_duplicates():
    """Generate documents of varying length and similarity, plus a chain of successive edits."""
    texts = [
        apply_random_edits(text(length, length), copy * length // 300, (length, copy))
        for length in (6, 20, 46, 50, 110, 240, 640, 1500)
        for copy in range(12)
    ]
    texts += [f"{text(40 + n, n)} {text(60, 'shared passage')}" for n in range(30)]
    texts.append(text(200, "chain"))
    for step in range(25):
        texts.append(apply_random_edits(texts[-1], 2, step))
    return [(index * 7919 % 1009 - 500, content) for index, content in enumerate(texts)]


@pytest.mark.parametrize(
    "length, percent, sizing",
    [
        (3, 90, {}),
        (5, 80, {"block_sets": 3, "segment_shingles": 64, "bundle_bytes": 9000}),
    ],
)
def test_groups_match_brute_force(corpus, length, percent, sizing):
    actual = get_similarity_groups(
        corpus(make_near_duplicates()), shingle_words=length, percent=percent, **sizing
    )
    assert actual == plain.jaccard_groups(make_near_duplicates(), length, percent)


@pytest.mark.parametrize("percent", [30, 90])
def test_threshold_is_inclusive_for_all_set_sizes(corpus, percent):
    documents = []
    for size in range(10, 800, 10):
        tokens = [f"{size}-{n}" for n in range(size)]
        overlap = size * percent // 100
        documents += [
            (size, tokens),
            (size + 1, tokens[:overlap]),
            (size + 2, tokens[1 - overlap :]),
        ]
    documents = [(doc_id, " ".join(tokens)) for doc_id, tokens in documents]
    actual = get_similarity_groups(corpus(documents), shingle_words=1, percent=percent)
    assert actual == plain.jaccard_groups(documents, 1, percent)


@pytest.mark.parametrize("sizing", [{}, {"block_sets": 2, "segment_shingles": 64}])
def test_link_counts_match_brute_force(corpus, sizing):
    documents = make_near_duplicates()
    documents += [(1000 + n, content) for n, (_, content) in enumerate(documents[::4])]
    documents += [(2000 + n, f"{text(100, 'original')} copy{n}") for n in range(30)]
    sets = {
        n: set(plain.ngrams(plain.words(content, lower=True), 3))
        for n, content in documents
    }

    def count_links(query):
        return (
            sum(
                100 * len(query & other) >= 80 * len(query | other)
                for other in sets.values()
            )
            - 1
        )

    expected = plain.jaccard_groups(documents, 3, 80)
    expected = [(n, size, count_links(sets[n]), group) for n, size, group in expected]
    edge_cases = [
        documents[0],
        (None, documents[0][1]),
        (3000, None),
        (3001, "a b"),
        (3001, "A b"),
    ]
    actual = get_similarity_groups(
        corpus(documents + edge_cases), shingle_words=3, count_links=True, **sizing
    )
    assert actual == [
        (None, 4, 0, None),
        *expected,
        (3000, 0, 0, 3000),
        *[(3001, 1, 1, 3001)] * 2,
    ]


def test_near_duplicates_are_compared_only_with_one_representative(corpus, monkeypatch):
    original = text(300, "original")
    documents = [(n, f"{original} copy{n}") for n in range(400)]
    pair_counts = []
    real_spanning_links = join.spanning_links

    def spanning_links_spy(df, percent):
        pair_counts.append(
            df.selectExpr("sum(last_partner - first_partner + 1)").first()[0] or 0
        )
        return real_spanning_links(df, percent)

    monkeypatch.setattr(join, "spanning_links", spanning_links_spy)
    assert {
        group for *_, group in get_similarity_groups(corpus(documents), block_sets=10)
    } == {0}
    assert sum(pair_counts) < 1.2 * len(documents)


def test_edge_case_rows(corpus):
    long_text = text(50_000, "long")
    documents = [
        (1, None),
        (2, None),
        (3, " "),
        (4, "Two\twords"),
        (5, "two WORDS"),
        (6, "É"),
    ]
    documents += [
        (7, "é"),
        (8, long_text),
        (8, long_text),
        (9, apply_random_edits(long_text, 50, 0)),
        (None, long_text),
    ]
    documents += [
        (10, "two words"),
        (10, "TWO words"),
        (10, "another text"),
        (11, "another text"),
    ]
    assert get_similarity_groups(corpus(documents)) == [
        (None, 49_996, None),
        *[(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 1, 6), (7, 1, 7)],
        (8, 49_996, 8),
        (9, len(apply_random_edits(long_text, 50, 0).split()) - 4, 8),
        *[(10, 1, 4)] * 3,
        (11, 1, 4),
    ]


def test_keeps_one_row_per_group_and_preserves_columns(corpus):
    documents = corpus(
        [(2, "same", "b"), (1, "same", "a"), (1, "same", "a"), (None, None, None)]
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    actual = sorted_rows(deduplicated.select("doc_id", "source", "row"))
    assert actual == [(None, None, "mine"), (1, "a", "mine")]


def test_empty_input(corpus):
    assert get_similarity_groups(corpus([])) == []
    assert get_similarity_groups(corpus([]), count_links=True) == []
