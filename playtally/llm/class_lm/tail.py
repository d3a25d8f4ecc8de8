"""Lookups for tail words: individually clustered words outside the broadcast head.

A task cannot distinguish a tail word from a rare word. It emits every bigram containing a word
outside the head as unresolved, and both sides are then resolved by joining with the tail table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.class_lm.tokens import END_KEY, lag_values

UNRESOLVED_BIGRAM_SCHEMA = "left long, right long, left_key long, right_key long"


def find_unresolved_bigrams(
    keys: np.ndarray, is_resolved: np.ndarray, values: np.ndarray, n_tokens: np.ndarray
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return a mask of tokens ending a bigram the head cannot resolve, and those bigrams.

    `left` and `right` hold the tokens' `values`. A resolved side has its key set to `END_KEY`.
    """
    right_keys = np.where(is_resolved, END_KEY, keys)
    left_keys = lag_values(right_keys, n_tokens)
    is_unresolved = (left_keys != END_KEY) | (right_keys != END_KEY)
    columns = {
        "left": lag_values(values, n_tokens),
        "right": values,
        "left_key": left_keys,
        "right_key": right_keys,
    }
    return is_unresolved, pa.record_batch(
        {name: column[is_unresolved] for name, column in columns.items()}
    )


def resolve_bigrams(bigrams: DataFrame, tail: DataFrame, value_col: str) -> DataFrame:
    """Replace each bigram side whose key matches a `unit` in `tail` with that row's `value_col`."""
    lookup = tail.select(F.col("unit").alias("key"), F.col(value_col).alias("value"))
    for side in ("left", "right"):
        key = F.col(f"{side}_key")
        # Resolved sides never match but all share END_KEY, so salt their join key to avoid skew.
        salted_key = F.when(key != END_KEY, key).otherwise(
            F.xxhash64("left_key", "right_key")
        )
        bigrams = (
            bigrams.withColumn("key", salted_key)
            .join(lookup, "key", "left")
            .withColumn(side, F.coalesce("value", side))
            .drop("key", "value")
        )
    return bigrams.drop("left_key", "right_key")
