"""Build the abuse labellers' lexicon from seed insults and words learned from reviews."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.common.arrays import distinct_in_lists, list_parent_indices
from playtally.llm.common.batches import Batches, to_list_array, split_batches
from playtally.llm.common.documents import select_id_and_text
from playtally.llm.common.staging import materialize, temp_workspace
from playtally.llm.quality.labellers import normalise_words

# Common English insults that rarely have any other meaning.
INSULTS = (
    "cretin dimwit dumbass halfwit idiot idiots imbecile loser moron morons scum stupid"
)

_MAX_LEARNED_WORDS = 20_000
_MIN_TOXIC_TEXTS = 3
_MIN_TOXIC_TEXT_FRACTION = 0.005
_MIN_PRECISION = 0.85


def build_insult_lexicon(
    documents: DataFrame, reviews: DataFrame | None, sample_size: int
) -> np.ndarray:
    """Return the sorted hashes of `INSULTS` and of words found almost only in toxic documents.

    `reviews` labels some `doc_id` values as `toxic` (non-zero) or non-toxic. An id is toxic if any
    of its labels is, and null labels and ids are ignored. At most `sample_size` ids are used,
    sampled by hash.
    """
    seed_hashes = normalise_words(pa.array([INSULTS])).hashes
    if reviews is None:
        return np.unique(seed_hashes)
    labels = (
        reviews.select(F.col("doc_id").cast("long"), F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_size)
    )
    with temp_workspace(documents.sparkSession) as workspace:
        # Drop near-duplicates, or every word of a widely copied toxic text would look toxic.
        deduplicated = materialize(
            select_id_and_text(documents)
            .join(F.broadcast(labels), "doc_id")
            .mapInArrow(
                _extract_vocabularies, "family long, toxic boolean, words array<long>"
            )
            .groupBy("family", "toxic")
            .agg(F.min("words").alias("words")),
            workspace,
        )
        n_toxic = deduplicated.filter("toxic").count()
        min_toxic_count = max(_MIN_TOXIC_TEXTS, _MIN_TOXIC_TEXT_FRACTION * n_toxic)
        learned_words = (
            deduplicated.select("toxic", F.explode("words").alias("word"))
            .groupBy("word")
            .agg(F.count_if("toxic").alias("toxic"), F.count("*").alias("texts"))
            .filter(f"toxic >= {min_toxic_count} AND toxic >= {_MIN_PRECISION} * texts")
            .orderBy(F.desc("toxic"), "word")
            .limit(_MAX_LEARNED_WORDS)
        )
        # Without a majority of non-toxic texts as a baseline, any word could appear toxic.
        if 2 * n_toxic >= deduplicated.count():
            return np.unique(seed_hashes)
        return np.union1d(
            seed_hashes, learned_words.toArrow()["word"].to_numpy().view(np.uint64)
        )


def _extract_vocabularies(batches: Batches) -> Batches:
    """Yield each text's distinct words and its shingle MinHash, used to group near-duplicates."""
    for batch in split_batches(batches, "text"):
        words = normalise_words(batch["text"])
        shingles, counts = words.shingles(5)
        min_hashes = np.full(len(batch), np.iinfo(np.int64).max)
        np.minimum.at(min_hashes, list_parent_indices(counts), shingles.view(np.int64))
        terms, _, sizes = distinct_in_lists(words.hashes.view(np.int64), words.counts)
        yield pa.record_batch(
            {
                "family": min_hashes,
                "toxic": batch["toxic"],
                "words": to_list_array(terms, sizes),
            }
        )
