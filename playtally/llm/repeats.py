"""Cross-document passage deduplication using fixed-size block anchors.

1. Split each document into non-overlapping blocks of half a window and index them as anchors.
   Every window in the document contains at least one complete anchor.
2. Probe the index with every rolling block of every document. Text with no hit cannot be a
   duplicate.
3. Extend each hit in both directions for as long as the text matches an earlier document. A
   passage can occur in millions of documents, so pairwise comparison is avoided: each document
   containing the anchor hashes the candidate windows around it, and those hashes are matched.
   Overlapping matches are merged into a maximal duplicate span.

Two windows are considered equal if their 64-bit hashes match.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playtally.llm.common.arrays import (
    interval_mask,
    distinct,
    search_sorted_keys,
    list_sums,
    list_parent_indices,
    run_offsets,
)
from playtally.llm.common.batches import Batches, to_list_array
from playtally.llm.common.bundles import (
    BUNDLE_BYTES,
    KEY_COUNT_SCHEMA,
    Bundles,
    KeySpace,
    document_ids,
    lookup_key_counts,
    count_duplicate_keys,
    build_count_requests,
)
from playtally.llm.common.words import Words

_BYTES_PER_WORD = 6
_KEYS_SCHEMA = "bundle long, shard int, keys binary"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long,"
    " repeats array<struct<start: long, words: long, earlier_doc_id: long>>, text string"
)


def remove_repeated_passages(
    documents: DataFrame, *, window: int = 50, bundle_bytes: int = BUNDLE_BYTES
) -> DataFrame:
    """Remove every span of `window` words that also occurs in a document with a lower `doc_id`.

    Words are compared exactly, and windows are matched against the original input, before any
    removal. Returns one row per document with `doc_id`, `n_words`, `n_removed`, the remaining
    `text` (whitespace preserved) and `repeats`. For each removed span, `repeats` gives its `start`
    (zero-based word index), its length in `words` and the earliest document containing its first
    window.

    Null texts and texts shorter than the window are unchanged. Long texts are never truncated.
    Duplicates within a document, or between rows with the same ID, are kept. Rows with a null ID
    are unchanged and cause no removals from other rows. Rows with the same ID and text are
    deduplicated, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    bundles = Bundles(documents, bundle_bytes)
    block_size = (window + 1) // 2
    search = _RepeatSearch(
        window,
        block_size,
        anchors=KeySpace(bundles.shards_for(block_size * _BYTES_PER_WORD), short=True),
        windows=KeySpace(bundles.shards_for(_BYTES_PER_WORD), short=False),
    )
    hits = (
        bundles.apply(search.anchors_and_probes, f"{_KEYS_SCHEMA}, is_probe boolean")
        .repartitionById(search.anchors.shards, "shard")
        .sortWithinPartitions("is_probe")
        .mapInArrow(search.probe_index, _KEYS_SCHEMA)
    )
    matches = count_duplicate_keys(
        search.windows, bundles.apply_with(hits, search.extend_hits, KEY_COUNT_SCHEMA)
    )
    return bundles.apply_with(matches, search.cut_repeats, _RESULT_SCHEMA)


class _AnchorIndex:
    """Index of one shard's anchors that tracks which ones have been seen more than once."""

    def __init__(self, key_space: KeySpace, rows: list[pa.RecordBatch]) -> None:
        self._space = key_space
        self._rows = pa.Table.from_batches(rows)
        self._keys, _, self._places = distinct(key_space.received(self._rows))
        self._was_hit = np.bincount(self._places, minlength=len(self._keys)) > 1

    def probe(self, probes: pa.RecordBatch) -> pa.Table:
        is_hit, key_indices = search_sorted_keys(
            self._keys, self._space.received(probes)
        )
        self._was_hit[key_indices] = True
        return self._space.reply(probes, is_hit)

    def anchors_hit(self) -> pa.Table:
        return self._space.reply(self._rows, self._was_hit[self._places])


class _RepeatSearch(NamedTuple):
    """Executor-side steps of the duplicate search, in execution order."""

    window: int
    block: int
    anchors: KeySpace
    windows: KeySpace

    def anchors_and_probes(self, bundle: pa.Table) -> pa.Table:
        words = Words(bundle["text"])
        starts, keys = self._rolling_blocks(words)
        offsets_in_doc = starts - np.repeat(words.offsets[:-1], words.counts)[starts]
        aligned_indices = np.flatnonzero(offsets_in_doc % self.block == 0)
        anchors, unique_indices, _ = distinct(keys[aligned_indices])
        # Exclude each anchor's representative block from the probes to avoid self-matches.
        probes = np.sort(np.delete(keys, aligned_indices[unique_indices]))
        probes = probes[run_offsets(probes)[:-1]]
        tables = []
        for is_probe, block_keys in ((False, anchors), (True, probes)):
            rows = self.anchors.rows(bundle, block_keys)
            tables.append(
                rows.append_column("is_probe", pa.repeat(is_probe, len(rows)))
            )
        return pa.concat_tables(tables)

    def probe_index(self, batches: Batches) -> Batches:
        """Buffer and index the anchors, which arrive first, then stream the larger probe side."""
        anchors, index = [], None
        for batch in batches:
            if index is None:
                anchors.append(batch.filter(pc.invert(batch["is_probe"])))
            if probes := batch.filter(batch["is_probe"]):
                index = index or _AnchorIndex(self.anchors, anchors)
                yield from index.probe(probes).to_batches()
        if anchors:
            yield from (
                index or _AnchorIndex(self.anchors, anchors)
            ).anchors_hit().to_batches()

    def extend_hits(self, bundle: pa.Table, hits: pa.Table) -> pa.Table:
        words = Words(bundle["text"])
        starts, keys = self._rolling_blocks(words)
        is_hit = pc.is_in(keys, pa.array(self.anchors.received(hits)))
        hit_starts = starts[is_hit.to_numpy(zero_copy_only=False)]
        # A window's first anchor begins less than one block after the start of the window.
        is_candidate = interval_mask(
            np.maximum(hit_starts - self.block + 1, 0),
            hit_starts + 1,
            len(words.hashes),
        )
        starts = words.window_starts(self.window)
        starts = starts[is_candidate[starts]]
        doc_ids = np.repeat(document_ids(bundle), words.counts)[starts]
        return build_count_requests(
            self.windows, bundle, words.span_hashes(starts, self.window), doc_ids
        )

    def cut_repeats(self, bundle: pa.Table, matches: pa.Table) -> pa.Table:
        words = Words(bundle["text"])
        doc_indices = list_parent_indices(words.counts)
        starts = words.window_starts(self.window)
        _, min_doc_ids = lookup_key_counts(
            self.windows, matches, words.span_hashes(starts, self.window)
        )
        doc_ids = bundle["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
        is_duplicate = min_doc_ids < doc_ids[doc_indices[starts]]
        starts = starts[is_duplicate]
        min_doc_ids = min_doc_ids[is_duplicate]

        is_removed = interval_mask(starts, starts + self.window, len(doc_indices))
        runs = run_offsets(doc_indices, is_removed)
        span_starts = runs[:-1][is_removed[runs[:-1]]]
        span_ends = runs[1:][is_removed[runs[:-1]]]
        repeats = {
            "start": span_starts - words.offsets[doc_indices[span_starts]],
            "words": span_ends - span_starts,
            "earlier_doc_id": min_doc_ids[np.searchsorted(starts, span_starts)],
        }
        return pa.table(
            {
                "doc_id": bundle["doc_id"],
                "n_words": words.counts,
                "n_removed": list_sums(is_removed, words.counts),
                "repeats": to_list_array(
                    pa.record_batch(repeats).to_struct_array(),
                    np.bincount(doc_indices[span_starts], minlength=len(bundle)),
                ),
                "text": _remove_word_spans(
                    words, span_starts, span_ends, bundle["text"].is_valid()
                ),
            }
        )

    def _rolling_blocks(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        starts = words.window_starts(self.block)
        return starts, self.anchors.keys(words.span_hashes(starts, self.block))


def _remove_word_spans(
    words: Words,
    span_starts: np.ndarray,
    span_ends: np.ndarray,
    is_valid: pa.ChunkedArray,
) -> pa.Array:
    """Remove each word span [start, end) and its trailing whitespace from the texts."""
    text_ends = words.text_starts[1:] - 1
    doc_indices = np.searchsorted(words.offsets, span_starts, "right") - 1
    byte_ends = np.minimum(
        np.append(words.starts, len(words.raw))[span_ends], text_ends[doc_indices]
    )
    parts_by_doc: list[list[bytes]] = [[] for _ in text_ends]
    cursors = words.text_starts[:-1].tolist()
    for doc_index, start, stop in zip(
        doc_indices.tolist(), words.starts[span_starts].tolist(), byte_ends.tolist()
    ):
        parts_by_doc[doc_index].append(words.raw[cursors[doc_index] : start])
        cursors[doc_index] = stop
    texts = [
        b"".join([*parts, words.raw[cursor:end]])
        for parts, cursor, end in zip(parts_by_doc, cursors, text_ends)
    ]
    return pa.array(texts, pa.binary(), mask=~is_valid.to_numpy()).view(pa.string())
