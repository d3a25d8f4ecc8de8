"""Candidate generation for the Jaccard similarity join, with no false negatives.

The n-gram hash space is partitioned into equal ranges called fragments. A segment is the subset of
a set's n-grams that falls in one fragment. Two sets that differ in at most k n-grams differ in at
most k segments, so they share at least one of their k + 1 rarest segments (Deng, Li, Wen and Feng,
"An efficient partition based method for exact set similarity joins", VLDB 2015). Unlike single
n-grams, whole segments stay selective as the corpus grows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playtally.llm.common.arrays import (
    distinct_in_lists,
    list_sums,
    mix64,
    list_offsets,
    list_parent_indices,
    concat_ranges,
    run_offsets,
)
from playtally.llm.common.batches import to_list_array, pack_lists
from playtally.llm.common.bundles import (
    KEY_COUNT_SCHEMA,
    Bundles,
    KeySpace,
    document_ids,
    lookup_key_counts,
    count_duplicate_keys,
    build_count_requests,
)
from playtally.llm.common.words import Words

# Maximum number of differing n-grams supported at each level, where level n has 2**n fragments.
# The limit leaves enough spare segments for the prefix filter to skip the frequent ones.
_LEVEL_TOLERANCE = 2 ** np.arange(40) * 2 // 3 - 16
# Bytes of text per segment at 99% similarity. The segment count scales with (100 - percent).
_BYTES_PER_SEGMENT = 240
_PROFILE_SCHEMA = (
    "doc_id long, n_shingles long, fingerprint binary, typicality double,"
    " leaders array<long>, shingles binary"
)


def build_profiles(bundles: Bundles, shingle_words: int, percent: int) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, shingle set `fingerprint` and `leaders`.

    A leader is the first document that contains one of the set's rarest segments. Any two similar
    sets share a leader, so the sorted `shingles` are only populated for sets that have one.
    `typicality` is the mean log document frequency of the set's segments.
    """
    shards = bundles.shards_for(_BYTES_PER_SEGMENT / max(100 - percent, 2))
    search = _CandidateSearch(shingle_words, percent, KeySpace(shards, short=True))
    key_counts = count_duplicate_keys(
        search.space, bundles.apply(search.enter_segments, KEY_COUNT_SCHEMA)
    )
    return bundles.apply_with(key_counts, search.choose_leaders, _PROFILE_SCHEMA)


class _SegmentedSets(NamedTuple):
    """Segmented shingle sets, with one entry per set and level at which it could have a match."""

    rows: np.ndarray
    tolerances: np.ndarray
    segment_counts: np.ndarray
    segments: np.ndarray


class _CandidateSearch(NamedTuple):
    shingle_words: int
    percent: int
    space: KeySpace

    def enter_segments(self, bundle: pa.Table) -> pa.Table:
        segmented = self._cut(bundle, *self._sets(bundle))
        doc_ids = np.repeat(
            document_ids(bundle)[segmented.rows], segmented.segment_counts
        )
        return build_count_requests(self.space, bundle, segmented.segments, doc_ids)

    def choose_leaders(self, bundle: pa.Table, key_counts: pa.Table) -> pa.Table:
        shingles, sizes = self._sets(bundle)
        segmented = self._cut(bundle, shingles, sizes)
        counts, first_doc_ids = lookup_key_counts(
            self.space, key_counts, segmented.segments
        )
        entry_indices = list_parent_indices(segmented.segment_counts)

        # Unique segments are the rarest, so they count towards the prefix but yield no candidates.
        prefix_slots = (
            segmented.tolerances + 1 - list_sums(counts == 1, segmented.segment_counts)
        )
        shared = np.flatnonzero((counts > 1) & (prefix_slots > 0)[entry_indices])
        shared = shared[
            np.lexsort(
                (segmented.segments[shared], counts[shared], entry_indices[shared])
            )
        ]
        n_shared = np.bincount(entry_indices[shared], minlength=len(prefix_slots))
        rarest = shared[
            concat_ranges(
                list_offsets(n_shared)[:-1], np.clip(prefix_slots, 0, n_shared)
            )
        ]
        row_indices = segmented.rows[entry_indices]
        leaders, _, n_leaders = distinct_in_lists(
            first_doc_ids[rarest],
            np.bincount(row_indices[rarest], minlength=len(bundle)),
        )

        hash_sums = [list_sums(hashes, sizes) for hashes in (shingles, mix64(shingles))]
        n_segments = np.maximum(np.bincount(row_indices, minlength=len(bundle)), 1)
        is_candidate = n_leaders > 0
        return pa.table(
            {
                "doc_id": bundle["doc_id"],
                "n_shingles": sizes,
                "fingerprint": pack_lists(
                    np.column_stack(hash_sums).ravel(), np.full(len(bundle), 2)
                ),
                "typicality": np.bincount(row_indices, np.log(counts), len(bundle))
                / n_segments,
                "leaders": to_list_array(leaders, n_leaders),
                "shingles": pack_lists(
                    shingles[np.repeat(is_candidate, sizes)], sizes * is_candidate
                ),
            }
        )

    def _sets(self, bundle: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        shingles = Words(bundle["text"], lower=True).shingles(self.shingle_words)
        shingles, _, sizes = distinct_in_lists(*shingles)
        return shingles, sizes

    def _tolerance(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference with a similar set of equal or greater size."""
        return sizes * (100 - self.percent) // self.percent

    def _cut(
        self, bundle: pa.Table, shingles: np.ndarray, sizes: np.ndarray
    ) -> _SegmentedSets:
        """Segment each set. Pairs match at the smaller set's level, so a set may need two levels."""
        min_match_sizes = -(-sizes * self.percent // 100)
        min_levels = np.searchsorted(_LEVEL_TOLERANCE, self._tolerance(min_match_sizes))
        max_levels = np.searchsorted(_LEVEL_TOLERANCE, self._tolerance(sizes))
        n_levels = (
            (max_levels - min_levels + 1)
            * (sizes > 0)
            * bundle["doc_id"].is_valid().to_numpy()
        )
        rows = list_parent_indices(n_levels)
        levels = concat_ranges(min_levels, n_levels)
        tolerances = np.minimum(self._tolerance(sizes[rows]), _LEVEL_TOLERANCE[levels])

        hashes = shingles[concat_ranges(list_offsets(sizes)[rows], sizes[rows])]
        entry_indices = list_parent_indices(sizes[rows])
        offsets = run_offsets(
            entry_indices, hashes >> (64 - levels).astype(np.uint64)[entry_indices]
        )
        segments = mix64(
            list_sums(mix64(hashes), np.diff(offsets))
            + mix64(levels)[entry_indices[offsets[:-1]]]
        )
        counts = np.bincount(entry_indices[offsets[:-1]], minlength=len(rows))

        # Append a shared sentinel segment to sets with so few segments that all could differ.
        is_sparse = counts <= tolerances
        segments = np.insert(
            segments, list_offsets(counts)[1:][is_sparse], mix64(levels[is_sparse])
        )
        return _SegmentedSets(rows, tolerances, counts + is_sparse, segments)
