import math

import numpy as np
import pyarrow as pa
import pytest

from playtally.llm.embeddings import near_duplicate_vectors
from playtally.llm.embeddings.quantisation import (
    to_unit_vectors,
    fit_quantiser,
    learn_rotation,
)
from tests.llm import plain
from tests.llm.conftest import with_clashing_columns
from tests.support.comparing import sorted_rows


@pytest.fixture
def embeddings(spark):
    types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    }

    def build(rows):
        table = pa.Table.from_pylist(
            [dict(zip(types, row)) for row in rows], pa.schema(types)
        )
        return with_clashing_columns(spark.createDataFrame(table))

    return build


def make_clustered_vectors(offset):
    """Generate labelled vectors in many small clusters and a large one, plus exact duplicates.

    Cosine similarities within clusters fall both above and below 0.98.
    """
    rng = np.random.default_rng(1)
    centres = to_unit_vectors(rng.standard_normal((300, 32)) + offset, 32)
    cluster_ids = np.concatenate([np.repeat(np.arange(300), 3), np.zeros(300, int)])
    vectors = centres[cluster_ids] + rng.standard_normal((1200, 32)) * 0.025
    vectors = np.vstack([vectors, vectors[-20:]]).astype(np.float32)
    return vectors, rng.integers(0, 2, len(vectors))


@pytest.mark.parametrize("offset, block_vectors", [(0, 1024), (1.5, 40)])
def test_finds_near_duplicates_with_high_recall_and_precision(
    embeddings, offset, block_vectors
):
    vectors, labels = make_clustered_vectors(offset)
    df = embeddings(list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())))
    result = near_duplicate_vectors(df, sample_size=500, block_vectors=block_vectors)
    ids, n_links, components, keep_flags = np.array(sorted_rows(result)).T

    adjacency = plain.cosine_links(vectors, labels, 0.98)
    expected = plain.connected_components(ids, zip(*np.nonzero(adjacency)))
    assert (n_links <= adjacency.sum(axis=1)).all()
    assert n_links.sum() >= 0.99 * adjacency.sum()
    assert n_links[3:900].sum() >= 0.99 * adjacency[3:900].sum() > 300
    assert all(
        expected[n] == expected[component] for n, component in zip(ids, components)
    )
    assert (
        np.mean([expected[n] == component for n, component in zip(ids, components)])
        > 0.99
    )
    assert (keep_flags == (ids == components)).all()


def test_learned_rotation_reduces_quantisation_error_and_balances_bits():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((3000, 16)) * np.linspace(0.2, 3, 16)
    random_rotation, _ = np.linalg.qr(
        np.random.default_rng(5).standard_normal((16, 16))
    )
    rotation = learn_rotation(points, np.random.default_rng(5))
    assert rotation @ rotation.T == pytest.approx(np.eye(16), abs=1e-9)
    assert np.abs(points @ rotation).sum() > np.abs(points @ random_rotation).sum()

    sample = to_unit_vectors(points + 1, 16)
    quantiser = fit_quantiser(sample, bits=16, cosine=0.98, recall=0.99, seed=0)
    assert quantiser.signs(sample).mean(axis=0) == pytest.approx(0.5, abs=0.06)


def test_edge_case_rows(embeddings):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, math.inf]]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(1, [1, 0], 1), (1, [1, 0], 1), (2, [3e38, 1e37], 1), (None, [1, 0], 1)]
    rows += [(3, [1, 0], None), (4, [1, 0], None), (5, [1, 0], 2), (6, [1, 0, 0], 1)]
    assert sorted_rows(near_duplicate_vectors(embeddings(rows))) == [
        (None, 0, None, True),
        *[(1, 2, 1, True)] * 2,
        (2, 2, 1, False),
        *[(n, 0, n, True) for n in [3, 4, 5, 6, *range(10, 22)]],
    ]


def test_empty_input(embeddings):
    assert near_duplicate_vectors(embeddings([])).collect() == []
