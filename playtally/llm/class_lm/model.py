"""Class-based bigram model from Brown et al., "Class-based n-gram models of natural language" (1992).

    P(word | previous word) = P(its class | previous class) * P(word | its class)

Each word with at least ten occurrences is its own clustering unit. Rarer words have too little
context, so they share a unit based on a hash of their prefix and suffix, which also assigns a class
to unseen words. Counts are kept per word regardless of frequency. Counts and classes stay
distributed: a bounded head of the vocabulary is broadcast, and other words are looked up with joins.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.class_lm.exchange import exchange_classes
from playtally.llm.class_lm.tail import (
    UNRESOLVED_BIGRAM_SCHEMA,
    find_unresolved_bigrams,
    resolve_bigrams,
)
from playtally.llm.class_lm.tokens import (
    END_KEY,
    SPELLING_GROUPS,
    count_keys,
    lag_values,
    token_keys,
    map_to_units,
)
from playtally.llm.common.arrays import distinct_in_lists, list_sums, lookup_values
from playtally.llm.common.batches import Batches, to_list_array, split_batches
from playtally.llm.common.documents import select_id_and_text
from playtally.llm.common.staging import materialize, temp_workspace

# Additive smoothing for word and class bigram counts, including unseen ones.
SMOOTHING = 0.1
_MIN_COUNT_TO_CLUSTER = 10
_SCORED_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, log_counts double, log_classes double,"
    f" others array<struct<key: long, times: long>>, open_steps array<struct<{UNRESOLVED_BIGRAM_SCHEMA}>>"
)


@dataclass(frozen=True)
class ClassModel:
    """A class-based bigram model returned by `train_class_model`.

    `vocabulary` holds the `count` of every `key`. `head` holds the sorted keys, counts and units of
    the most frequent words. `classes` is indexed by unit. `tail` holds the key (as `unit`) and
    `class` of each individually clustered word outside the head, or is None if there are none.
    `transitions` holds class bigram counts, and `class_words` the distinct word count per class.
    """

    vocabulary: DataFrame
    head: Broadcast
    classes: np.ndarray
    tail: DataFrame | None
    transitions: np.ndarray
    class_words: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Score each row's full `text`, tokenized as ASCII-lowercased words plus an end token.

        Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, the
        log10 probability under a smoothed unigram baseline (`base_score`) and under the model
        (`score`), and the model's `perplexity`.

        Null or blank text has only the end token. IDs may be null or duplicated; each row is scored
        independently. An untrained model has uniform class probabilities. Empty input gives no rows.
        """
        train_tokens = int(self.transitions.sum())
        unigram_total = train_tokens + SMOOTHING * (self.class_words.sum() + 1)
        has_tail = self.tail is not None
        score_head = partial(
            _score_head, self.head, has_tail, self.classes, self._log_steps()
        )
        scored = select_id_and_text(documents).mapInArrow(score_head, _SCORED_SCHEMA)
        scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
        # The first pass treats words outside the head as unseen. Correct for those in the vocabulary.
        corrections = (
            scored.select("row", F.inline("others"))
            .join(self.vocabulary, "key")
            .groupBy("row")
            .agg(
                F.sum("times").alias("more_known"),
                F.sum(F.expr(f"times * log10(1 + count / {SMOOTHING}D)")).alias(
                    "more_counts"
                ),
            )
        )
        if has_tail:
            scored = self._with_open_steps(scored)
        log_counts = F.col("log_counts") + F.coalesce("more_counts", F.lit(0))
        return (
            scored.join(corrections, "row", "left")
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias(
                    "n_known"
                ),
                F.lit(train_tokens).cast("long").alias("train_tokens"),
                (log_counts - F.col("n_tokens") * math.log10(unigram_total)).alias(
                    "base_score"
                ),
                (log_counts + F.col("log_classes")).alias("score"),
            )
            .withColumn("perplexity", F.expr("power(10, -score / n_tokens)"))
        )

    def classes_of(self, words: list[str]) -> list[int]:
        """Return the class of each word, including out-of-vocabulary words."""
        keys = token_keys(pa.array([" ".join(words)]))[0][:-1]
        classes = self.classes[_lookup_counts_and_units(self.head, keys)[1]].tolist()
        if self.tail is None:
            return classes
        tail_classes = dict(
            self.tail.filter(F.col("unit").isin(keys.tolist())).collect()
        )
        return list(map(tail_classes.get, keys.tolist(), classes))

    def _with_open_steps(self, scored: DataFrame) -> DataFrame:
        """Add the scores of transitions involving words outside the head to `log_classes`."""
        log_steps = self._log_steps()
        left, right = np.indices(log_steps.shape).reshape(2, -1)
        transition_scores = pa.table(
            {"left": left, "right": right, "step": log_steps.ravel()}
        )
        corrections = (
            resolve_bigrams(
                scored.select("row", F.inline("open_steps")), self.tail, "class"
            )
            .join(
                F.broadcast(scored.sparkSession.createDataFrame(transition_scores)),
                ["left", "right"],
            )
            .groupBy("row")
            .agg(F.sum("step").alias("more_classes"))
        )
        log_classes = F.col("log_classes") + F.coalesce("more_classes", F.lit(0))
        return scored.join(corrections, "row", "left").withColumn(
            "log_classes", log_classes
        )

    def _log_steps(self) -> np.ndarray:
        """Return log10(transition probability / emission denominator) by previous and next class."""
        smoothed = self.transitions + SMOOTHING
        unseen_slots = np.where(
            np.arange(len(smoothed)) == END_KEY, self.class_words == 0, 1
        )
        emission_totals = self.transitions.sum(axis=0) + SMOOTHING * (
            self.class_words + unseen_slots
        )
        return np.log10(
            smoothed / smoothed.sum(axis=1, keepdims=True) / emission_totals
        )


def train_class_model(
    documents: DataFrame,
    *,
    n_classes: int = 64,
    passes: int = 6,
    broadcast_words: int = 500_000,
) -> ClassModel:
    """Learn word classes and counts from the full `text` of every row in `documents`.

    Clustering runs for at most `passes` iterations. At most `broadcast_words` words are collected
    to the driver; this does not affect which words are clustered. Rows are not deduplicated.
    """
    if n_classes < 2:
        raise ValueError(
            "the end of a text takes one class, and the words need another"
        )
    if broadcast_words < 1:
        raise ValueError("the broadcast head has at least one word")
    texts = documents.select(F.col("text").cast("string"))
    vocabulary = materialize(count_keys(texts, lambda batch: token_keys(batch)[0]))
    is_clustered = (F.col("count") >= _MIN_COUNT_TO_CLUSTER) & (F.col("key") != END_KEY)
    histogram = vocabulary.groupBy(
        F.col("key").bitwiseAND(SPELLING_GROUPS - 1).alias("group"),
        F.floor(F.log2("count") * 4).alias("band"),
    ).agg(F.count("*"), F.count_if(is_clustered))
    groups, bands, sizes, n_clustered = (
        column.to_numpy() for column in histogram.toArrow().columns
    )
    keys, counts = _collect_top_keys(vocabulary, bands, sizes, broadcast_words)

    clustered_idx = np.flatnonzero(
        (counts >= _MIN_COUNT_TO_CLUSTER) & (keys != END_KEY)
    )
    units = np.zeros(len(keys), np.int64)
    units[clustered_idx] = SPELLING_GROUPS + np.arange(len(clustered_idx))
    order = np.argsort(keys)
    head = documents.sparkSession.sparkContext.broadcast(
        (keys[order], counts[order], units[order])
    )

    # Initialize the most frequent words with one class each; all others share the last class.
    classes = np.full(SPELLING_GROUPS + len(clustered_idx), n_classes - 1)
    classes[SPELLING_GROUPS:] = np.minimum(
        1 + np.arange(len(clustered_idx)), n_classes - 1
    )
    classes[END_KEY] = END_KEY
    has_tail = bool(n_clustered.sum() > len(clustered_idx))
    bigrams = count_keys(texts, partial(_get_head_bigrams, head, has_tail)).selectExpr(
        "shiftright(key, 32) AS left", "key & 4294967295 AS right", "count"
    )
    with temp_workspace(documents.sparkSession) as workspace:
        tail_bigrams = None
        if has_tail:
            last_key = int(keys[-1])
            last_count = int(counts[-1])
            is_tail_tie = (F.col("count") == last_count) & (F.col("key") > last_key)
            tail_words = vocabulary.filter(
                is_clustered & ((F.col("count") < last_count) | is_tail_tie)
            )
            tail_bigrams = materialize(
                _count_tail_bigrams(texts, head, tail_words), workspace
            )
        classes, tail, transitions = exchange_classes(
            bigrams, tail_bigrams, classes, n_classes, passes
        )

    group_sizes = np.bincount(groups, sizes - n_clustered, SPELLING_GROUPS)
    class_words = np.bincount(
        classes, np.append(group_sizes, np.ones(len(clustered_idx))), n_classes
    )
    if has_tail:
        for class_id, size in tail.groupBy("class").count().collect():
            class_words[class_id] += size
    return ClassModel(vocabulary, head, classes, tail, transitions, class_words)


def _collect_top_keys(
    vocabulary: DataFrame, bands: np.ndarray, sizes: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the `limit` most frequent keys and their counts, reading only the bands needed."""
    cumulative_sizes = np.cumsum(np.bincount(bands, sizes, 1)[::-1])[::-1]
    min_band = max(np.count_nonzero(cumulative_sizes >= limit) - 1, 0)
    candidates = vocabulary.filter(F.log2("count") * 4 >= int(min_band))
    top = candidates.orderBy(F.desc("count"), "key").limit(limit).toArrow()
    return top["key"].to_numpy(), top["count"].to_numpy()


def _lookup_counts_and_units(
    head: Broadcast, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    head_keys, head_counts, head_units = head.value
    counts, word_units = lookup_values(
        head_keys, keys, (head_counts, 0), (head_units, 0)
    )
    return counts, map_to_units(keys, word_units)


def _get_head_bigrams(head: Broadcast, has_tail: bool, texts: pa.Array) -> np.ndarray:
    """Return the bigrams resolvable from the head, or all bigrams if there is no tail."""
    keys, n_tokens = token_keys(texts)
    counts, units = _lookup_counts_and_units(head, keys)
    bigrams = (lag_values(units, n_tokens) << 32) | units
    return (
        bigrams[~find_unresolved_bigrams(keys, counts > 0, units, n_tokens)[0]]
        if has_tail
        else bigrams
    )


def _count_tail_bigrams(
    texts: DataFrame, head: Broadcast, tail_words: DataFrame
) -> DataFrame:
    """Count the bigrams the head cannot resolve, looking up their units in `tail_words`."""

    def extract_unresolved(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            keys, n_tokens = token_keys(batch["text"])
            counts, units = _lookup_counts_and_units(head, keys)
            yield find_unresolved_bigrams(keys, counts > 0, units, n_tokens)[1]

    tail = tail_words.selectExpr("key AS unit")
    bigrams = resolve_bigrams(
        texts.mapInArrow(extract_unresolved, UNRESOLVED_BIGRAM_SCHEMA), tail, "unit"
    )
    return bigrams.groupBy("left", "right").count()


def _score_head(
    head: Broadcast,
    has_tail: bool,
    classes: np.ndarray,
    log_steps: np.ndarray,
    batches: Batches,
) -> Batches:
    for batch in split_batches(batches, "text"):
        keys, n_tokens = token_keys(batch["text"])
        counts, units = _lookup_counts_and_units(head, keys)
        class_ids = classes[units]
        transition_scores = log_steps[lag_values(class_ids, n_tokens), class_ids]
        is_unresolved, unresolved = find_unresolved_bigrams(
            keys, (counts > 0) | (not has_tail), class_ids, n_tokens
        )
        transition_scores[is_unresolved] = 0
        n_known = list_sums(counts > 0, n_tokens)
        unmatched, frequencies, n_unmatched = distinct_in_lists(
            keys[counts == 0], n_tokens - n_known
        )
        unmatched = pa.record_batch(
            {"key": unmatched, "times": frequencies}
        ).to_struct_array()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": n_tokens,
                "n_known": n_known,
                "log_counts": list_sums(np.log10(counts + SMOOTHING), n_tokens),
                "log_classes": list_sums(transition_scores, n_tokens),
                "others": to_list_array(unmatched, n_unmatched),
                "open_steps": to_list_array(
                    unresolved.to_struct_array(), list_sums(is_unresolved, n_tokens)
                ),
            }
        )
