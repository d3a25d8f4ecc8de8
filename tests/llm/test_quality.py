"""Quality classifier tests. Junk and toxic texts are synthetic; "grobnik" is a made-up insult."""

import numpy as np
import pytest

from playtally.llm.quality import train_quality_classifier
from playtally.llm.quality.label_model import fit_label_model
from playtally.llm.quality.labellers import ABSTAIN, FAULTY, FINE
from tests.llm.texts import make_prose, words
from tests.support.comparing import sorted_rows

JUNK_GENERATORS = [
    lambda seed: " ".join(f"{word}@@" for word in words(80, seed)),
    lambda seed: " > ".join(words(80, seed)),
    lambda seed: " ".join(f"{word.upper()}!" for word in words(80, seed)),
    lambda seed: " ".join(words(4, seed) * 20),
]


def make_abusive_text(seed, insult):
    return f"{make_prose(40, seed)} You {insult}! {make_prose(30, -seed)} {insult.capitalize()}."


def make_mixed_documents(seeds):
    """Generate documents where the first of every ten is junk and the next two are abusive."""
    generators = {
        0: lambda seed: JUNK_GENERATORS[seed // 10 % 4](seed),
        1: lambda seed: make_abusive_text(seed, "idiot"),
        2: lambda seed: make_abusive_text(seed, "grobnik"),
    }
    return [
        (n, generators.get(n % 10, lambda seed: make_prose(5 + seed % 150, seed))(n))
        for n in seeds
    ]


@pytest.fixture(scope="module")
def classifier(corpus, frame):
    labels = [(n, int(n % 10 in (1, 2))) for n in range(300)] + [
        (None, 1),
        (3, None),
        (4, 0),
    ]
    labels = frame("doc_id bigint, toxic int", labels)
    return train_quality_classifier(
        corpus(make_mixed_documents(range(800))), labels, sample_words=50_000
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    is_faulty = rng.random(50_000) < 0.3
    is_correct = rng.random((len(is_faulty), 5)) < accuracies
    votes = np.where(is_correct == is_faulty[:, None], FAULTY, FINE)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN

    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.015)
    assert model.shares[1] == pytest.approx(0.3, abs=0.01)
    majority_vote = votes.mean(axis=1) > ABSTAIN
    assert np.mean((model.posterior(votes) > 0.5) == is_faulty) > np.mean(
        majority_vote == is_faulty
    )


def test_all_abstain_pattern_is_not_classified_as_faulty():
    patterns = np.array([[FINE] * 5, [ABSTAIN] * 5])
    assert (
        fit_label_model(patterns, np.array([900, 100])).posterior(patterns).max() < 0.01
    )


def test_rejects_only_junk_and_toxic_held_out_documents(corpus, classifier):
    for row in classifier.score(
        corpus(make_mixed_documents(range(1000, 1300)))
    ).collect():
        assert (row.quality < 0.5) == (row.doc_id % 10 == 0)
        assert (row.toxicity > 0.5) == (row.doc_id % 10 in (1, 2))
        assert row.keep == (row.doc_id % 10 > 2)
    assert all(0.5 < accuracy < 1 for accuracy in classifier.accuracies().values())


def test_does_not_overfit_to_benign_words_in_duplicated_toxic_text(corpus, frame):
    duplicates = [
        (1000 + n, f"{make_abusive_text(1, 'idiot')} Quince medlar {n}.")
        for n in range(30)
    ]
    documents = corpus(
        [
            *((n, make_prose(60, n)) for n in range(100)),
            *duplicates,
            (-1, "Quince medlar."),
        ]
    )
    labels = [(n, int(n >= 1000)) for n in [*range(100), *dict(duplicates)]]
    model = train_quality_classifier(
        documents, frame("doc_id bigint, toxic int", labels)
    )
    assert sorted_rows(model.filter(documents).select("doc_id")) == [
        (n,) for n in range(-1, 100)
    ]


def test_edge_case_rows(corpus):
    rows = [
        (1, None),
        (2, " \n"),
        (None, "Short."),
        (3, make_prose(60_000, 0)),
        (4, JUNK_GENERATORS[0](0)),
    ]
    documents = corpus([*rows, (4, make_prose(50, 1)), (4, make_prose(50, 1))])
    model = train_quality_classifier(documents)
    predictions = sorted_rows(model.score(documents).select("doc_id", "keep"))
    assert predictions[:4] == [(None, True), (1, False), (2, False), (3, True)]
    assert predictions[4:] == [(4, False), (4, True), (4, True)]
    filtered = model.filter(documents)
    assert (filtered.dtypes, filtered.count()) == (documents.dtypes, 4)


def test_empty_input(corpus, frame):
    model = train_quality_classifier(corpus([]), frame("doc_id bigint, toxic int", []))
    assert model.score(corpus([])).collect() == []
