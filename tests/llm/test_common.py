import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm.common.batches import split_batches, iter_sorted_groups
from playtally.llm.common.clusters import find_connected_components
from playtally.llm.common.staging import materialize
from playtally.llm.common.words import Words
from tests.llm import plain
from tests.support.comparing import sorted_rows

EDGE_CASE_TEXTS = st.lists(
    st.none() | st.text("aAbÉ\0 \t\n\x0b\x1c\xa0漢", max_size=40), max_size=6
)


@settings(deadline=None, database=None)
@given(EDGE_CASE_TEXTS, st.booleans())
def test_word_and_shingle_hashes_match_iff_values_are_equal(texts, lower):
    words = Words(pa.array(texts, pa.string()), lower=lower)
    expected = [plain.words(text, lower) for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    word_bytes = words.spelled(np.arange(len(words.hashes)))
    assert [word.decode() for word in word_bytes] == sum(expected, [])

    for length in (1, 3):
        shingles = [
            ngram
            for tokens in expected
            for ngram in plain.ngrams(tokens, min(length, len(tokens)))
        ]
        hashes = words.shingles(length)[0].tolist()
        assert (
            len(set(zip(shingles, hashes, strict=True)))
            == len({*shingles})
            == len({*hashes})
        )


def test_split_batches_preserves_all_rows_and_values():
    batch = pa.record_batch({"text": ["a" * 5, None, "b" * 50, "", "c" * 5, "d" * 5]})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in split_batches([batch, batch[:0]], "text", 10)
    ]
    assert chunks == [["a" * 5, None, "b" * 50], ["", "c" * 5], ["d" * 5]]


def test_sorted_group_can_span_batches():
    table = pa.table({"key": [1, 1, 2, 2, 2, 2, 3], "value": range(7)})
    groups = iter_sorted_groups(table.to_batches(2), ["key"])
    assert [group["value"].tolist() for group in groups] == [[0, 1], [2, 3, 4, 5], [6]]


@pytest.mark.parametrize("links_per_task", [250, 10_000])
def test_component_id_is_min_node_in_path_star_and_random_graphs(frame, links_per_task):
    rng = random.Random(0)
    edges = [*pairwise(range(300)), *((1500, leaf) for leaf in range(1000, 1200))]
    edges += [tuple(rng.sample(range(-200, 0), 2)) for _ in range(120)]
    edges_df = frame("a bigint, b bigint", [*edges, (9000, 9000), (None, 3)])
    expected = plain.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted_rows(find_connected_components(edges_df, links_per_task)) == sorted(
        expected.items()
    )


def test_materialize_preserves_session_config(spark):
    codec = spark.conf.get("spark.sql.parquet.compression.codec")
    assert materialize(spark.range(3)).count() == 3
    assert spark.conf.get("spark.sql.parquet.compression.codec") == codec
