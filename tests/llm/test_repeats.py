import random

import pytest

from playtally.llm.repeats import remove_repeated_passages
from tests.llm import plain
from tests.llm.texts import text, words
from tests.support.comparing import sorted_rows


def assert_matches_reference(corpus, documents, window, **options):
    expected = plain.remove_repeated_spans(documents, window)
    result = remove_repeated_passages(
        corpus(documents), window=window, **options
    ).collect()
    assert {row.doc_id: plain.words(row.text) for row in result} == expected
    for row in result:
        assert row.n_words - row.n_removed == len(expected[row.doc_id])
        assert sum(repeat.words for repeat in row.repeats) == row.n_removed


@pytest.mark.parametrize("window", [1, 8, 9])
def test_matches_reference_on_small_vocabulary_texts(corpus, window):
    rng = random.Random(window)
    documents = [
        (n - 40, " ".join(rng.choices("abc", k=rng.randrange(90)))) for n in range(120)
    ]
    assert_matches_reference(corpus, documents, window, bundle_bytes=500)


def test_detects_full_window_at_any_offset_and_ignores_shorter_matches(corpus):
    documents = []
    for offset in range(27):
        shared = words(50, offset)
        documents += [
            (offset, " ".join([*words(offset, ("lead", offset)), *shared])),
            (100 + offset, " ".join(["Before", *shared, "after"])),
            (200 + offset, " ".join(["Almost", *shared[1:], "there"])),
        ]
    assert_matches_reference(corpus, documents, 50)


def test_extends_match_against_later_occurrences_of_anchor(corpus):
    passage = text(60, "passage")
    documents = [
        (1, passage),
        (2, f"one two {passage} three"),
        (3, f"A\ttwo {passage} three\n\nB"),
    ]
    *_, last_row = (
        remove_repeated_passages(corpus(documents)).orderBy("doc_id").collect()
    )
    assert last_row.text == "A\tB"
    assert [tuple(repeat) for repeat in last_row.repeats] == [(1, 62, 2)]


def test_edge_case_rows(corpus):
    long_text = text(60_000, "long")
    passage = text(50, "own")
    documents = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text),
        (4, long_text),
        (None, long_text),
    ]
    documents += [(5, f"{passage} {passage}"), (5, passage), (6, passage.upper())]
    result = remove_repeated_passages(corpus(documents)).selectExpr(
        "doc_id", "n_words", "n_removed", "text IS NULL"
    )
    assert sorted_rows(result) == [
        (None, 60_000, 0, False),
        (1, 0, 0, True),
        (2, 0, 0, False),
        (3, 60_000, 0, False),
        (4, 60_000, 60_000, False),
        (5, 50, 0, False),
        (5, 100, 0, False),
        (6, 50, 0, False),
    ]


def test_empty_input(corpus):
    assert remove_repeated_passages(corpus([])).collect() == []
