"""Vectorized operations on ragged arrays, stored as a flat array plus the length of each list."""

from __future__ import annotations

import numpy as np
from numpy.typing import ArrayLike


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def list_offsets(lengths: ArrayLike) -> np.ndarray:
    """Return each list's start offset in the flat array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `lengths[i]` consecutive integers starting at `starts[i]`."""
    offsets = list_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or zero for an empty list."""
    non_empty = lengths > 0
    non_empty_sums = np.add.reduceat(values, list_offsets(lengths)[:-1][non_empty])
    sums = np.zeros(len(lengths), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sort_lists(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a copy of the flat array with each list sorted in ascending order."""
    values = values.copy()
    offsets = list_offsets(lengths).tolist()
    for start, end in zip(offsets, offsets[1:]):
        values[start:end].sort()
    return values


def distinct_in_lists(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each list's sorted distinct values, their frequencies, and the new list lengths."""
    values = sort_lists(values, lengths)
    parents = list_parent_indices(lengths)
    runs = run_offsets(parents, values)
    return (
        values[runs[:-1]],
        np.diff(runs),
        np.bincount(parents[runs[:-1]], minlength=len(lengths)),
    )


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted distinct values, the index of one occurrence of each, and inverse indices."""
    order = np.argsort(values)
    runs = run_offsets(values[order])
    inverse = np.empty(len(values), np.int64)
    inverse[order] = list_parent_indices(np.diff(runs))
    unique_idx = order[runs[:-1]]
    return values[unique_idx], unique_idx, inverse


def search_sorted_keys(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of matched `query_keys` and the index of each match in `sorted_keys`."""
    indices = np.searchsorted(sorted_keys, query_keys)
    found = indices < len(sorted_keys)
    found[found] = sorted_keys[indices[found]] == query_keys[found]
    return found, indices[found]


def lookup_values(
    sorted_keys: np.ndarray, query_keys: np.ndarray, *columns: tuple[np.ndarray, int]
) -> list[np.ndarray]:
    """Look up `query_keys` in each `(values, default)` column aligned with `sorted_keys`."""
    unique_keys, _, inverse = distinct(query_keys)
    found, indices = search_sorted_keys(sorted_keys, unique_keys)
    results = []
    for values, default in columns:
        result = np.full(len(unique_keys), default, values.dtype)
        result[found] = values[indices]
        results.append(result[inverse])
    return results


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking positions covered by any half-open interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
