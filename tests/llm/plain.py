"""Naive reference implementations of the corpus operators, used as test oracles."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations

import numpy as np

Documents = Sequence[tuple[int, str | None]]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(_ASCII_LOWER) if lower else text
    )


def ngrams(sequence: Sequence, length: int) -> list[tuple]:
    return list(zip(*(sequence[offset:] for offset in range(length))))


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    neighbours = defaultdict(list)
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    components: dict[int, int] = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = start
                stack += neighbours[node]
    return components


def jaccard_groups(
    documents: Documents, length: int, percent: int
) -> list[tuple[int, int, int]]:
    """Return (doc_id, shingle count, component) tuples using all-pairs Jaccard similarity."""
    sets = {}
    for doc_id, text in documents:
        tokens = words(text, lower=True)
        sets[doc_id] = set(ngrams(tokens, min(length, len(tokens))))
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(
            sorted(sets.items(), key=lambda item: len(item[1])), 2
        )
        if x
        and 100 * len(x) >= percent * len(y)
        and 100 * len(x & y) >= percent * len(x | y)
    ]
    components = connected_components(sets, edges)
    return sorted((doc_id, len(sets[doc_id]), components[doc_id]) for doc_id in sets)


def remove_repeated_spans(documents: Documents, window: int) -> dict[int, list[str]]:
    """Return each document's words, excluding windows that occur in an earlier document."""
    seen: set[str] = set()
    deduplicated = {}
    for doc_id, text in sorted(documents):
        tokens = words(text)
        windows = [
            " ".join(tokens[i : i + window]) for i in range(len(tokens) - window + 1)
        ]
        keep_mask = np.ones(len(tokens), bool)
        for start, content in enumerate(windows):
            if content in seen:
                keep_mask[start : start + window] = False
        deduplicated[doc_id] = [word for word, keep in zip(tokens, keep_mask) if keep]
        seen.update(windows)
    return deduplicated


def without_boilerplate(pages: Sequence[tuple], min_sites: int) -> list[str | None]:
    """Return the text of each (site, text) row with cross-site boilerplate lines removed."""
    pairs = {
        (line.strip(), site)
        for site, text in pages
        for line in (text or "").split("\n")
    }
    n_sites = Counter(line for line, _ in pairs if line)
    return [
        text
        and "\n".join(
            line for line in text.split("\n") if n_sites[line.strip()] < min_sites
        )
        for _, text in pages
    ]


def has_overlap(text: str, item: str, window: int = 13, substitutions: int = 2) -> bool:
    """Return whether any alignment has a window with at most `substitutions` token mismatches."""
    a, b = (re.findall(r"[^\W_]+", content.lower()) for content in (text, item))
    for shift in range(-len(b), len(a)):
        matches = [
            0 <= shift + i < len(a) and a[shift + i] == token
            for i, token in enumerate(b)
        ]
        if any(
            sum(matches[i : i + window]) >= window - substitutions
            for i in range(len(b))
        ):
            return True
    return False


def cosine_links(
    vectors: np.ndarray, labels: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the adjacency matrix of same-label vectors that meet the cosine threshold."""
    unit_vectors = (
        vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    )
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    return adjacency


def capped_targets(sizes: dict, weights: dict, budget: int, epochs: int) -> dict:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    capped: dict = {}
    while True:
        weight_sum = sum(
            weight for name, weight in weights.items() if name not in capped
        )
        unused = budget - sum(capped.values())
        shares = {
            n: unused * w / (weight_sum or 1)
            for n, w in weights.items()
            if n not in capped
        }
        over_cap = {
            n: epochs * sizes[n]
            for n, share in shares.items()
            if share > epochs * sizes[n]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap
