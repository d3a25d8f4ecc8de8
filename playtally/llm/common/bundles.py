"""Batched corpus-wide hash lookups that avoid shuffling one row per hash.

Documents are hash-partitioned into bundles of a few megabytes, and the hash space is
range-partitioned into shards. A bundle sends each shard one request row with its distinct hashes
for that shard and gets one response row. This limits skew, since a shard receives even a hot key
only once per bundle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.common.arrays import (
    distinct,
    list_sums,
    lookup_values,
    mix64,
    run_offsets,
)
from playtally.llm.common.batches import pack_lists, unpack_lists
from playtally.llm.common.documents import select_id_and_text
from playtally.llm.common.staging import get_shuffle_partitions

BUNDLE_BYTES = 3 << 20
NO_DOC_ID = np.iinfo(np.int64).max
KEY_COUNT_SCHEMA = "bundle long, shard int, keys binary, counts binary, firsts binary"

_KEYS_PER_SHARD = 1_500_000


class Bundles:
    """The `doc_id` and `text` of `documents`, grouped into bundles of about `bundle_bytes` of text.

    Rows are deduplicated on both columns. Passes within one query reuse a single shuffle.
    """

    def __init__(self, documents: DataFrame, bundle_bytes: int = BUNDLE_BYTES) -> None:
        df = select_id_and_text(documents)
        self._partitions = get_shuffle_partitions(documents.sparkSession)
        self._text_bytes = df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        n_bundles = max(self._partitions, math.ceil(self._text_bytes / bundle_bytes))
        bundle_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_bundles))
        self._rows = df.withColumn("bundle", bundle_id).repartition("bundle").distinct()

    def shards_for(self, text_bytes_per_key: float) -> int:
        """Estimate the number of shards needed for each shard's keys to fit in task memory."""
        estimated_keys = self._text_bytes / text_bytes_per_key
        return max(self._partitions, math.ceil(estimated_keys / _KEYS_PER_SHARD))

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to the documents in each bundle."""
        return self._rows.groupBy("bundle").applyInArrow(
            lambda bundle: func(bundle), schema
        )

    def apply_with(
        self,
        responses: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup documents and `responses` by bundle and apply `func` to each pair."""
        cogrouped = self._rows.groupBy("bundle").cogroup(responses.groupBy("bundle"))
        return cogrouped.applyInArrow(
            lambda bundle, response: func(bundle, response), schema
        )


def document_ids(bundle: pa.Table) -> np.ndarray:
    """Return the bundle's document IDs, replacing nulls with `NO_DOC_ID` so they sort last."""
    return bundle["doc_id"].fill_null(NO_DOC_ID).to_numpy()


class KeySpace(NamedTuple):
    """Maps 64-bit hashes to keys and partitions them into `shards` shards.

    A `short` key keeps only its shard ID and 32 hash bits. This halves the shuffle size and suits
    filters that tolerate false positives: about 1 key in 3,000 collides, regardless of corpus size.
    """

    shards: int
    short: bool

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Return the key for each hash. Sorting by key also sorts by shard."""
        if not self.short:
            return hashes
        return (self._shard_of_hash(hashes) << np.uint64(32)) | (
            mix64(hashes) >> np.uint64(32)
        )

    def rows(
        self, bundle: pa.Table, sorted_keys: np.ndarray, **values: np.ndarray
    ) -> pa.Table:
        """Pack the bundle's keys and their `values` into one request row per shard."""
        shards = (
            sorted_keys >> np.uint64(32)
            if self.short
            else self._shard_of_hash(sorted_keys)
        )
        runs = run_offsets(shards)
        columns = {"keys": sorted_keys.astype(self._sent_as), **values}
        return pa.table(
            {
                "bundle": pa.repeat(bundle["bundle"][0], len(runs) - 1),
                "shard": shards[runs[:-1]].astype(np.int32),
                **{
                    name: pack_lists(column, np.diff(runs))
                    for name, column in columns.items()
                },
            }
        )

    def received(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Unpack all keys in `rows`, preserving their order."""
        keys, lengths = unpack_lists(rows["keys"], self._sent_as)
        if not self.short:
            return keys
        return (
            np.repeat(
                rows["shard"].to_numpy().astype(np.uint64) << np.uint64(32), lengths
            )
            | keys
        )

    def reply(
        self, rows: pa.Table | pa.RecordBatch, mask: np.ndarray, **values: np.ndarray
    ) -> pa.Table:
        """Build responses to the request `rows` from the keys and `values` selected by `mask`."""
        keys, lengths = unpack_lists(rows["keys"], self._sent_as)
        lengths = list_sums(mask, lengths)
        packed = {
            name: pack_lists(v[mask], lengths)
            for name, v in {"keys": keys, **values}.items()
        }
        responses = pa.table(
            {"bundle": rows["bundle"], "shard": rows["shard"], **packed}
        )
        return responses.filter(lengths > 0)

    @property
    def _sent_as(self) -> type:
        return np.uint32 if self.short else np.uint64

    def _shard_of_hash(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) * np.uint64(self.shards)) >> np.uint64(32)


def build_count_requests(
    key_space: KeySpace, bundle: pa.Table, hashes: np.ndarray, doc_ids: np.ndarray
) -> pa.Table:
    """Build a bundle's pre-aggregated count requests from `hashes` and their `doc_ids`."""
    keys, _, inverse = distinct(key_space.keys(hashes))
    counts, min_ids = _merge_key_counts(
        inverse, len(keys), np.ones(len(inverse)), doc_ids
    )
    return key_space.rows(bundle, keys, counts=counts, firsts=min_ids)


def count_duplicate_keys(key_space: KeySpace, requests: DataFrame) -> DataFrame:
    """Return the global count and minimum document ID of each duplicate key, by requesting bundle."""

    def aggregate_shard(rows: pa.Table) -> pa.Table:
        keys, _, inverse = distinct(key_space.received(rows))
        partials = (
            unpack_lists(rows["counts"], np.float32)[0],
            unpack_lists(rows["firsts"], np.int64)[0],
        )
        counts, min_ids = (
            merged[inverse]
            for merged in _merge_key_counts(inverse, len(keys), *partials)
        )
        return key_space.reply(rows, counts > 1, counts=counts, firsts=min_ids)

    return requests.groupBy("shard").applyInArrow(
        lambda rows: aggregate_shard(rows), KEY_COUNT_SCHEMA
    )


def lookup_key_counts(
    key_space: KeySpace, responses: pa.Table, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's count and minimum document ID, or 1 and `NO_DOC_ID` if it is unique.

    Large counts are rounded to float32 precision (seven digits) but are consistent across bundles.
    """
    keys = key_space.received(responses)
    order = np.argsort(keys)
    counts = unpack_lists(responses["counts"], np.float32)[0][order]
    min_ids = unpack_lists(responses["firsts"], np.int64)[0][order]
    counts, min_ids = lookup_values(
        keys[order], key_space.keys(hashes), (counts, 1), (min_ids, NO_DOC_ID)
    )
    return counts, min_ids


def _merge_key_counts(
    key_idx: np.ndarray, n_keys: int, counts: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    min_ids = np.full(n_keys, NO_DOC_ID)
    np.minimum.at(min_ids, key_idx, doc_ids)
    return np.bincount(key_idx, counts, n_keys).astype(np.float32), min_ids
