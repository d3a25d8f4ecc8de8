"""Heuristic labelling functions, each voting on one text metric. They are correlated and noisy."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from playtally.llm.common.arrays import (
    distinct_in_lists,
    search_sorted_keys,
    list_sums,
    list_parent_indices,
)
from playtally.llm.common.words import Words

FINE, ABSTAIN, FAULTY = range(3)

_LOWER, _UPPER, _OTHER_LETTER, _DIGIT, _STOP, _PUNCTUATION, _SYMBOL = (
    1 << n for n in range(7)
)
_LETTER = _LOWER | _UPPER | _OTHER_LETTER
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def _build_byte_classes() -> np.ndarray:
    byte_classes = np.full(256, _SYMBOL, np.uint8)
    byte_classes[128:] = _OTHER_LETTER
    for byte_class, characters in {
        0: string.whitespace,
        _LOWER: string.ascii_lowercase,
        _UPPER: string.ascii_uppercase,
        _DIGIT: string.digits,
        _STOP: ".?",
        _PUNCTUATION: ",;:'\"()-",
    }.items():
        byte_classes[list(characters.encode())] = byte_class
    return byte_classes


_BYTE_CLASSES = _build_byte_classes()


class Labeller(NamedTuple):
    """Votes fine or faulty by thresholding a metric; abstains in between and on short texts."""

    measure: str
    fine_up_to: float
    faulty_from: float
    fewest_words: int = 12


CLUTTER = (
    Labeller("words_with_symbols", 0.1, 0.3),
    Labeller("words_ending_in_symbols", 0.05, 0.2),
    Labeller("words_without_letters", 0.15, 0.33),
    Labeller("words_in_capitals", 0.15, 0.4),
    Labeller("words_unlike_prose", 0.2, 0.35),
    Labeller("words_per_sentence", 60, 150),
)
REPETITION = (
    Labeller("words_said_twice", 0.1, 0.3),
    Labeller("words_just_said", 0.2, 0.4),
    Labeller("commonest_word", 0.2, 0.3),
    Labeller("repeated_word_pairs", 0.45, 0.65),
    Labeller("repeated_phrases", 0.3, 0.55),
)
ABUSE = (
    Labeller("insults_beyond_chance", 1, 1.25, fewest_words=1),
    Labeller("insults_per_word", 0.001, 0.004, fewest_words=1),
    Labeller("different_insults", 1, 1.25, fewest_words=1),
)


def normalise_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words without ASCII punctuation, for lexicon lookups."""
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    cleaned_texts = [text.translate(_PUNCTUATION_TO_SPACE) for text in raw_texts]
    return Words(pa.array(cleaned_texts, pa.large_binary()), lower=True)


class TextMetrics:
    """Metrics for a batch of texts, given an insult `lexicon` of sorted word hashes."""

    def __init__(self, texts: pa.Array, lexicon: np.ndarray) -> None:
        words = Words(texts)
        self.n_words = words.counts
        byte_classes = _BYTE_CLASSES[words.bytes]
        word_flags = np.bitwise_or.reduceat(byte_classes, words.starts)
        last_byte_classes = byte_classes[words.ends - 1]
        self.shapes = (word_flags.astype(np.uint16) << 8) | last_byte_classes

        normalised = normalise_words(texts)
        self.terms, self.term_counts, self.n_terms = distinct_in_lists(
            normalised.hashes, normalised.counts
        )
        is_insult, _ = search_sorted_keys(lexicon, self.terms)
        insult_counts = list_sums(self.term_counts * is_insult, self.n_terms)
        # Non-toxic texts also match the lexicon occasionally, and long ones match several times.
        expected_matches = self.n_words / 1000

        text_indices = list_parent_indices(words.counts)
        repeats_by_lag = np.zeros((3, len(text_indices)), bool)
        for lag, is_repeat in enumerate(repeats_by_lag, 1):
            same_text = text_indices[lag:] == text_indices[:-lag]
            is_repeat[lag:] = same_text & (words.hashes[lag:] == words.hashes[:-lag])
        is_all_caps = (word_flags & (_LOWER | _UPPER) == _UPPER) & (
            words.ends - words.starts > 1
        )
        has_symbol = word_flags & _SYMBOL > 0
        has_no_letters = word_flags & _LETTER == 0
        self._measures = {
            "words_with_symbols": self._share(has_symbol),
            "words_ending_in_symbols": self._share(last_byte_classes == _SYMBOL),
            "words_without_letters": self._share(has_no_letters),
            "words_in_capitals": self._share(is_all_caps),
            "words_unlike_prose": self._share(
                has_symbol | has_no_letters | is_all_caps
            ),
            "words_said_twice": self._share(repeats_by_lag[0]),
            "words_just_said": self._share(repeats_by_lag.any(axis=0)),
            "commonest_word": _top_word_frequency(words) / np.maximum(self.n_words, 1),
            "repeated_word_pairs": _repeated_ngram_fraction(words, 2),
            "repeated_phrases": _repeated_ngram_fraction(words, 5),
            "words_per_sentence": self.n_words
            / (1 + list_sums(word_flags & _STOP > 0, self.n_words)),
            "insults_beyond_chance": insult_counts - expected_matches,
            "insults_per_word": insult_counts / np.maximum(self.n_words, 1),
            "different_insults": list_sums(is_insult, self.n_terms)
            - np.minimum(expected_matches, 3),
        }

    def measured(self, labellers: Sequence[Labeller]) -> np.ndarray:
        """Return one row per text with each labeller's metric, or NaN if the text is too short."""
        return np.column_stack(
            [
                np.where(
                    self.n_words >= labeller.fewest_words,
                    self._measures[labeller.measure],
                    np.nan,
                )
                for labeller in labellers
            ]
        )

    def votes(self, labellers: Sequence[Labeller]) -> np.ndarray:
        """Return one row per text with each labeller's vote."""
        metric_values = self.measured(labellers)
        is_fine = metric_values <= [labeller.fine_up_to for labeller in labellers]
        is_faulty = metric_values >= [labeller.faulty_from for labeller in labellers]
        return np.select([is_fine, is_faulty], [FINE, FAULTY], ABSTAIN)

    def _share(self, word_mask: np.ndarray) -> np.ndarray:
        return list_sums(word_mask, self.n_words) / np.maximum(self.n_words, 1)


def _top_word_frequency(words: Words) -> np.ndarray:
    _, counts, sizes = distinct_in_lists(words.hashes, words.counts)
    max_counts = np.zeros(len(sizes), np.int64)
    np.maximum.at(max_counts, list_parent_indices(sizes), counts)
    return max_counts


def _repeated_ngram_fraction(words: Words, ngram_size: int) -> np.ndarray:
    """Return the fraction of each text's word n-grams that duplicate an earlier one."""
    shingles, counts = words.shingles(ngram_size)
    return (counts - distinct_in_lists(shingles, counts)[2]) / np.maximum(counts, 1)
