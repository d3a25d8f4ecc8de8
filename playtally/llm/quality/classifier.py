"""Weak supervision: a label model combines heuristic votes into soft labels that train a scorer.

A text is unsuitable for training if it is low quality (cluttered or repetitive) or abusive. Each
labeller detects only one type of defect, so each defect has its own labellers, label model and
scorer. The label models are fitted on vote counts from all documents. The scorers, which also use
word and word-shape features, are trained on the posterior labels of a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.common.batches import (
    Batches,
    pack_lists,
    split_batches,
    slice_by_bytes,
    unpack_lists,
)
from playtally.llm.common.documents import select_id_and_text
from playtally.llm.quality.label_model import LabelModel, fit_label_model
from playtally.llm.quality.labellers import ABUSE, CLUTTER, REPETITION, TextMetrics
from playtally.llm.quality.lexicon import build_insult_lexicon
from playtally.llm.quality.scorer import SparseFeatures, fit_weights, hashed_features

LABELLERS_BY_DEFECT = {"clutter": CLUTTER, "repetition": REPETITION, "abuse": ABUSE}
# Per-text overhead of the shape and metric features, counted towards the sample size in words.
_OVERHEAD_WORDS = 32


@dataclass(frozen=True)
class QualityClassifier:
    """The result of `train_quality_classifier`, with a label model and weights for each defect."""

    lexicon: np.ndarray
    label_models: dict[str, LabelModel]
    weights: dict[str, np.ndarray]

    def score(self, documents: DataFrame) -> DataFrame:
        """Score each row's full `text`, returning `doc_id`, `keep`, `quality` and `toxicity`.

        `quality` is the probability that the text is neither cluttered nor repetitive, and
        `toxicity` the probability that it is abusive. `keep` is true if quality is at least 0.5
        and toxicity at most 0.5. Null and blank texts have quality 0. Ids may be null or
        duplicated, and each row is scored independently. Empty input gives an empty result.
        """
        df = select_id_and_text(documents)
        return df.select("doc_id", self._verdict(df).alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def filter(self, documents: DataFrame) -> DataFrame:
        """Return the rows that `score` marks as `keep`, with all columns and without a shuffle."""
        return documents.filter(self._verdict(documents)["keep"])

    def accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each labeller, keyed by metric name."""
        return {
            labeller.measure: float(accuracy)
            for defect, labellers in LABELLERS_BY_DEFECT.items()
            for labeller, accuracy in zip(
                labellers, self.label_models[defect].accuracies()
            )
        }

    def _verdict(self, documents: DataFrame) -> Column:
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            (self.lexicon, self.weights)
        )

        @F.arrow_udf("keep boolean, quality double, toxicity double")
        def predict(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _score_texts(texts[chunk], *broadcast_model.value)
                    for chunk in slice_by_bytes(texts)
                ]
            )

        return predict(documents["text"].cast("string"))


def train_quality_classifier(
    documents: DataFrame,
    reviews: DataFrame | None = None,
    *,
    sample_words: int = 5_000_000,
    reviewed_sample: int = 20_000,
    seed: int = 0,
) -> QualityClassifier:
    """Train a classifier on the `doc_id` and `text` of `documents`. No labels are required.

    The scorers are fitted in memory on a hash-based sample of whole documents totalling about
    `sample_words` words. Up to `reviewed_sample` optional `reviews` (`doc_id`, `toxic`) extend the
    abuse labellers' lexicon with insults in the corpus's languages; see `build_insult_lexicon`.
    """
    df = select_id_and_text(documents)
    lexicon = build_insult_lexicon(df, reviews, reviewed_sample)
    vote_counts = (
        df.select("text")
        .mapInArrow(
            partial(_apply_labellers, lexicon), "fault string, votes binary, words long"
        )
        .groupBy("fault", "votes")
        .agg(F.count("*").alias("texts"), F.sum("words").alias("words"))
        .toArrow()
        .sort_by("votes")
    )
    label_models = {}
    for defect, labellers in LABELLERS_BY_DEFECT.items():
        defect_votes = vote_counts.filter(vote_counts["fault"].to_numpy() == defect)
        patterns = unpack_lists(defect_votes["votes"], np.uint8)[0].reshape(
            -1, len(labellers)
        )
        label_models[defect] = fit_label_model(
            patterns, defect_votes["texts"].to_numpy()
        )

    sizes = (
        vote_counts["words"].to_numpy()
        + _OVERHEAD_WORDS * vote_counts["texts"].to_numpy()
    )
    sample_fraction = sample_words * len(LABELLERS_BY_DEFECT) / max(int(sizes.sum()), 1)
    label_schema = ", ".join(f"{defect} double" for defect in LABELLERS_BY_DEFECT)
    sample = (
        df.select(F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"), "text")
        .filter(F.col("draw") / 2.0**64 + 0.5 <= sample_fraction)
        .distinct()
        .mapInArrow(
            partial(_build_training_examples, lexicon, label_models),
            f"draw long, slots binary, values binary, {label_schema}",
        )
        .toArrow()
        .sort_by("draw")
    )
    features = SparseFeatures(
        unpack_lists(sample["slots"], np.int32)[0],
        *unpack_lists(sample["values"], np.float32),
    )
    weights = {
        defect: fit_weights(features, sample[defect].to_numpy(), seed)
        for defect in LABELLERS_BY_DEFECT
    }
    return QualityClassifier(lexicon, label_models, weights)


def _apply_labellers(lexicon: np.ndarray, batches: Batches) -> Batches:
    for batch in split_batches(batches, "text"):
        metrics = TextMetrics(batch["text"], lexicon)
        for defect, labellers in LABELLERS_BY_DEFECT.items():
            votes = metrics.votes(labellers).astype(np.uint8).ravel()
            yield pa.record_batch(
                {
                    "fault": pa.repeat(defect, len(batch)),
                    "votes": pack_lists(votes, np.full(len(batch), len(labellers))),
                    "words": metrics.n_words,
                }
            )


def _build_training_examples(
    lexicon: np.ndarray, label_models: dict[str, LabelModel], batches: Batches
) -> Batches:
    for batch in split_batches(batches, "text"):
        metrics = TextMetrics(batch["text"], lexicon)
        features = hashed_features(metrics)
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "slots": pack_lists(features.slots, features.sizes),
                "values": pack_lists(features.values, features.sizes),
                **{
                    defect: label_models[defect].posterior(metrics.votes(labellers))
                    for defect, labellers in LABELLERS_BY_DEFECT.items()
                },
            }
        )


def _score_texts(
    texts: pa.Array, lexicon: np.ndarray, weights: dict[str, np.ndarray]
) -> pa.Array:
    metrics = TextMetrics(texts, lexicon)
    features = hashed_features(metrics)
    clutter, repetition, toxicity = (
        features.probabilities(weights[defect]) for defect in LABELLERS_BY_DEFECT
    )
    quality = (1 - clutter) * (1 - repetition) * (metrics.n_words > 0)
    keep = (quality >= 0.5) & (toxicity <= 0.5)
    predictions = pa.record_batch(
        {"keep": keep, "quality": quality, "toxicity": toxicity}
    )
    return predictions.to_struct_array()
