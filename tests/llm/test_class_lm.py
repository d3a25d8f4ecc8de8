import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from playtally.llm.class_lm import train_class_model
from tests.llm import plain
from tests.llm.texts import text
from tests.support.comparing import sorted_rows

PARTS_OF_SPEECH = [
    [f"{part}{n}" for n in range(6)] for part in ("the", "big", "cat", "runs")
]
END = " "


def make_sentences(seed):
    rng = random.Random(seed)
    tokens = [
        rng.choice(part) for _ in range(rng.randint(1, 5)) for part in PARTS_OF_SPEECH
    ]
    return " ".join([*tokens, text(seed % 2, seed)]).capitalize()


TRAINING = [(n, make_sentences(n)) for n in range(300)]
HELD_OUT = [(n, make_sentences(n)) for n in range(300, 340)]


# The broadcast vocabulary holds either all clustered words or only a third of them.
@pytest.fixture(scope="module", params=[30, 8])
def model(corpus, request):
    return train_class_model(
        corpus(TRAINING), n_classes=9, broadcast_words=request.param
    )


@pytest.mark.parametrize("broadcast_words", [500_000, 100])
def test_words_seen_ten_times_are_clustered_by_context(corpus, broadcast_words):
    nouns, verbs = (
        [f"un{kind}{n}ed" for n in range(4500)] for kind in ("noun", "verb")
    )
    phrases = [f"the {noun} sat " * 10 for noun in nouns] + [
        f"to {v} it " * 10 for v in verbs
    ]
    documents = corpus(list(enumerate(phrases)))
    model = train_class_model(documents, n_classes=9, broadcast_words=broadcast_words)
    assert set(model.classes_of(nouns)).isdisjoint(model.classes_of(verbs))
    assert len(model.head.value[0]) <= broadcast_words


def test_no_class_mixes_parts_of_speech(model):
    classes = [set(model.classes_of(part)) for part in PARTS_OF_SPEECH]
    assert len(set.union(*classes)) == sum(map(len, classes))


def test_scores_match_smoothed_word_and_class_counts(corpus, model):
    tokens = {
        n: [*plain.words(content, lower=True), END]
        for n, content in TRAINING + HELD_OUT
    }
    vocabulary = sorted(
        {token for sequence in tokens.values() for token in sequence} - {END}
    )
    word_to_class = {END: 0, **dict(zip(vocabulary, model.classes_of(vocabulary)))}
    train_tokens = [token for n, _ in TRAINING for token in tokens[n]]
    counts = Counter(train_tokens)
    class_counts = Counter(map(word_to_class.get, train_tokens))
    n_members = Counter(map(word_to_class.get, counts))
    transitions = Counter(pairwise(map(word_to_class.get, [END, *train_tokens])))

    def bigram_prob(previous, token):
        a = word_to_class[previous]
        b = word_to_class[token]
        emission = (counts[token] + 0.1) / (
            class_counts[b] + 0.1 * (n_members[b] + (token != END))
        )
        return (transitions[a, b] + 0.1) / (class_counts[a] + 0.9) * emission

    def unigram_prob(token):
        return (counts[token] + 0.1) / (len(train_tokens) + 0.1 * (len(counts) + 1))

    for row in model.score(corpus(TRAINING + HELD_OUT)).collect():
        doc_tokens = tokens[row.doc_id]
        assert row[1:4] == (
            len(doc_tokens),
            sum(t in counts for t in doc_tokens),
            len(train_tokens),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10(unigram_prob(t)) for t in doc_tokens)
        )
        probs = [bigram_prob(*bigram) for bigram in pairwise([END, *doc_tokens])]
        assert row.score == pytest.approx(sum(map(math.log10, probs)))


def test_beats_unigram_baseline_on_held_out_text_unless_reversed(corpus, model):
    reversed_docs = [(-n, " ".join(content.split()[::-1])) for n, content in HELD_OUT]
    for row in model.score(corpus(HELD_OUT + reversed_docs)).collect():
        assert (row.score > row.base_score) == (row.doc_id > 0)


def test_edge_case_rows(corpus):
    documents = corpus(
        [(1, None), (2, " "), (None, "a"), *[(3, "A b")] * 2, (4, "a " * 90_000)]
    )
    model = train_class_model(documents, broadcast_words=1)
    scores = sorted_rows(model.score(documents))
    assert [row[:4] for row in scores] == [
        (doc_id, n_tokens, n_tokens, 90_011)
        for doc_id, n_tokens in [(None, 2), (1, 1), (2, 1), (3, 3), (3, 3), (4, 90_001)]
    ]
    assert scores[3] == scores[4]
    assert all(-math.inf < value < 0 for row in scores for value in row[4:6])


def test_model_trained_on_empty_corpus_can_score(corpus):
    model = train_class_model(corpus([]), n_classes=10)
    assert model.score(corpus([])).collect() == []
    assert sorted_rows(model.score(corpus([(1, "new")]))) == [
        pytest.approx((1, 2, 0, 0, 0, -2, 10))
    ]
