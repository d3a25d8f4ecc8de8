"""Tokenize texts into hashed keys and count key frequencies."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.common.arrays import mix64, list_offsets, run_offsets
from playtally.llm.common.batches import Batches, split_batches
from playtally.llm.common.words import Words

# The low bits of a key are the word's spelling group, a hash of its first and last two bytes.
SPELLING_GROUPS = 1024
# Key of the end-of-text token. Its spelling group is reserved and never assigned to a word.
END_KEY = 0

_MAX_BUFFERED_KEYS = 6_000_000


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit keys of each text's words and end token, and the token count per text."""
    words = Words(texts, lower=True)
    first, last = words.starts, words.ends - 1
    affix_positions = (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    )
    affixes = (
        np.column_stack([words.bytes[pos] for pos in affix_positions])
        .view(np.uint32)
        .ravel()
    )
    groups = 1 + (mix64(affixes) % np.uint64(SPELLING_GROUPS - 1)).astype(np.int64)
    keys = (words.hashes.view(np.int64) & -SPELLING_GROUPS) | groups
    return np.insert(keys, words.offsets[1:], END_KEY), words.counts + 1


def map_to_units(keys: np.ndarray, word_units: np.ndarray) -> np.ndarray:
    """Return each token's clustering unit: its word unit if nonzero, else its spelling group."""
    return np.where(word_units > 0, word_units, keys & (SPELLING_GROUPS - 1))


def lag_values(values: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """Return the previous token's value for each token, or `END_KEY` at the start of a text."""
    lagged = np.roll(values, 1)
    lagged[list_offsets(n_tokens)[:-1]] = END_KEY
    return lagged


def count_keys(
    texts: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the `count` of each `key` across all texts, using map-side partial aggregation."""

    def count_partition(batches: Batches) -> Batches:
        return _aggregate_key_counts(
            extract_keys(batch["text"]) for batch in split_batches(batches, "text")
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _aggregate_key_counts(chunks: Iterable[np.ndarray]) -> Batches:
    def count_buffered(buffer: list[np.ndarray]) -> list[pa.RecordBatch]:
        keys = np.concatenate(buffer)
        keys.sort()
        runs = run_offsets(keys)
        return pa.table({"key": keys[runs[:-1]], "count": np.diff(runs)}).to_batches(
            1 << 18
        )

    buffer: list[np.ndarray] = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(map(len, buffer)) >= _MAX_BUFFERED_KEYS:
            yield from count_buffered(buffer)
            buffer = []
    if buffer:
        yield from count_buffered(buffer)
