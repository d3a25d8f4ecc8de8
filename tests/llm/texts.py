"""Generators for synthetic text with a known structure."""

from __future__ import annotations

import random
from itertools import product

VOCABULARY = [
    "".join(parts) for parts in product("bdfklmnprst", "aeiou", "lmnrs", "aeiou")
]


def words(num_words: int, seed: object) -> list[str]:
    return random.Random(str(seed)).choices(VOCABULARY, k=num_words)


def text(num_words: int, seed: object) -> str:
    return " ".join(words(num_words, seed))


def make_prose(num_words: int, seed: object) -> str:
    """Return random words grouped into sentences of up to nine words."""
    tokens = words(num_words, seed)
    return " ".join(
        f"{' '.join(tokens[i : i + 9]).capitalize()}." for i in range(0, num_words, 9)
    )


def apply_random_edits(original: str, num_edits: int, seed: object) -> str:
    """Return `original` with random word substitutions, deletions and insertions."""
    rng = random.Random(str(seed))
    tokens = original.split()
    for _ in range(num_edits):
        i = rng.randrange(len(tokens))
        tokens[i : i + 1] = rng.choice([[], ["x"], [tokens[i], rng.choice(VOCABULARY)]])
    return " ".join(tokens)
