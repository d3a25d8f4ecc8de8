"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents, repeated for up to a given number of epochs. A
document's virtual finish time is its source's cumulative word count at the end of the document,
divided by the source's target. Sorting by finish time interleaves the sources in the target
proportions throughout, so the mix can simply be truncated at the budget.

No step collects a whole source, or the whole mix, into a single task. Running totals are computed
within ranges of the sort key, and only the per-range totals are sorted together.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.llm.common.documents import WORD_PATTERN, doc_key, select_id_and_text
from playtally.llm.common.staging import (
    get_shuffle_partitions,
    materialize,
    temp_workspace,
)

WeightFn = Callable[[Column], Column]

_RANGES_PER_TASK = 8


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFn:
    """Return a weight function that looks sources up in `weights`, falling back to `default`."""

    def get_weight(source: Column) -> Column:
        cases = [
            F.when(source.eqNullSafe(name), weight) for name, weight in weights.items()
        ]
        return F.coalesce(*cases, F.lit(default))

    return get_weight


def round_robin_weights(*weights: float) -> WeightFn:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""

    def get_weight(source: Column) -> Column:
        source_index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.get(F.lit(list(weights)), source_index % len(weights))

    return get_weight


@dataclass(frozen=True)
class MixResult:
    """The result of `mix_sources`.

    `queues` has one row per input row. `schedule` has one row per occurrence of a document in the
    mix, with its zero-based `epoch`, virtual `finish` time and `position` (word offset in the mix).
    """

    queues: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return the number of words the mix takes from each input row.

        The columns are `doc_id`, `size`, `source_size`, `target`, `taken` and `source`.
        """
        join_keys = ["doc_key", "queue", "sent_before", "size"]
        words_taken = self.schedule.groupBy(*join_keys).agg(
            F.sum("size").alias("taken")
        )
        return (
            self.queues.join(words_taken, join_keys, "left")
            .fillna({"taken": 0})
            .select("doc_id", "size", "source_size", "target", "taken", "source")
        )

    def rows(self, documents: DataFrame, position: str | None = None) -> DataFrame:
        """Return the rows of `documents`, with all columns, once per occurrence in the mix.

        If `position` is given, store the word offset in a column of that name and sort by it.
        """
        # Match the stored key's exact type so the join can reuse the deduplication shuffle.
        key = (
            doc_key(documents)
            .cast(self.schedule.schema["doc_key"].dataType)
            .alias("doc_key")
        )
        originals = documents.select(
            key, _row_hash(documents), F.struct("*").alias("row")
        )
        originals = originals.dropDuplicates(["doc_key", "row_hash"])
        mixed = self.schedule.join(originals, ["doc_key", "row_hash"])
        if position is None:
            return mixed.select("row.*")
        row_with_position = F.col("row").withField(f"`{position}`", F.col("position"))
        return materialize(
            mixed.select(row_with_position.alias("row")).select("row.*")
        ).orderBy(position)


def mix_sources(
    documents: DataFrame,
    weight_fn: WeightFn,
    *,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixResult:
    """Sample `budget` words of `text` (by default the corpus size), weighted by `source`.

    A source's target is its share of the budget, capped at `max_epochs` times its size. Any
    shortfall is redistributed to the other sources by weight. Documents are never split. A source
    starts no new document once its target is met, and the mix ends with the last document whose
    midpoint is within the budget. The result is deterministic for the same rows and `seed`,
    regardless of partitioning. Ties in finish time are broken by a hash of the source.

    Null is treated as a regular source, and sources without a positive weight are excluded. Null
    and blank texts have size 0 and are never selected; long texts are counted in full. Ids may be
    null or duplicated, and duplicate rows are queued separately. Empty input gives an empty mix.
    """
    if max_epochs < 1 or (budget is not None and budget < 0):
        raise ValueError(
            "a mix needs at least one epoch and a budget that is not negative"
        )
    spark = documents.sparkSession
    n_ranges = _RANGES_PER_TASK * get_shuffle_partitions(spark)
    with temp_workspace(spark) as workspace:
        doc_sizes = materialize(
            _get_sizes_and_shuffle_keys(documents, seed, n_ranges), workspace
        )
        sources = materialize(
            _compute_source_targets(doc_sizes, weight_fn, budget, max_epochs), workspace
        )
        range_offsets = _compute_range_offsets(doc_sizes, ["queue"]).join(
            sources.drop("source"), "queue"
        )
        queues = materialize(
            _with_running_total(
                doc_sizes, range_offsets, ["queue"], ["draw", "doc_key"], "sent_before"
            )
        )
        total_words = sources.agg(F.sum("source_size")).first()[0] or 0
    return MixResult(
        queues,
        _build_schedule(
            queues, total_words if budget is None else budget, max_epochs, n_ranges
        ),
    )


def _row_hash(documents: DataFrame) -> Column:
    """Hash the non-text columns, of any type, to distinguish rows with the same id and text."""
    non_text_cols = [
        F.col(f"`{name.replace('`', '``')}`")
        for name in documents.columns
        if name != "text"
    ]
    return F.xxhash64(
        F.struct(*non_text_cols).cast("string"), F.isnull("source")
    ).alias("row_hash")


def _get_sizes_and_shuffle_keys(
    documents: DataFrame, seed: int, n_ranges: int
) -> DataFrame:
    """Compute each row's `size`, random sort key (`draw`) and equal-width key bucket (`range`)."""
    df = select_id_and_text(
        documents, F.col("source").cast("string"), _row_hash(documents)
    )
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
    return (
        df.select(
            *("doc_id", "source", "row_hash"),
            doc_key(df).alias("doc_key"),
            F.xxhash64(F.isnull("source"), "source").alias("queue"),
            word_count.cast("long").alias("size"),
        )
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_key", "row_hash"))
        .withColumn("range", F.floor(F.col("draw") * (n_ranges / 2**64)))
    )


def _compute_source_targets(
    df: DataFrame, weight_fn: WeightFn, budget: int | None, max_epochs: int
) -> DataFrame:
    """Compute each source's `source_size` and `target` by water-filling over one row per source.

    Sources are exhausted in order of capacity per unit weight. Each gives a candidate level: the
    words per unit weight that meet the budget if only the preceding sources are exhausted. The
    highest candidate is the correct level.
    """
    global_window = Window.partitionBy()
    exhaustion_window = Window.orderBy(F.try_divide("capacity", "weight"), "queue")
    exhausted_capacity = F.sum("capacity").over(exhaustion_window) - F.col("capacity")
    remaining_weight = F.sum("weight").over(
        Window.orderBy(F.try_divide("capacity", "weight").desc(), F.desc("queue"))
    )
    total_budget = (
        F.sum("source_size").over(global_window) if budget is None else F.lit(budget)
    )
    words_per_weight = F.coalesce(F.max("offer").over(global_window), F.lit(0))
    return (
        df.groupBy("queue", "source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn(
            "weight", F.greatest(weight_fn(F.col("source")).cast("double"), F.lit(0.0))
        )
        .withColumn(
            "capacity", F.expr(f"if(weight > 0, source_size * {max_epochs}, 0)")
        )
        .withColumn(
            "offer", F.try_divide(total_budget - exhausted_capacity, remaining_weight)
        )
        .withColumn("target", F.least("capacity", words_per_weight * F.col("weight")))
        .select("queue", "source", "source_size", "target")
    )


def _build_schedule(
    queues: DataFrame, budget: int, max_epochs: int, n_ranges: int
) -> DataFrame:
    # Words are spread uniformly over virtual time up to time 1, when all targets are met.
    candidates = (
        queues.filter("size > 0 AND target > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .filter("epoch * source_size + sent_before < target")
        .withColumn(
            "finish", F.expr("(epoch * source_size + sent_before + size) / target")
        )
        .withColumn("range", F.floor(F.expr("1 - 1 / (1 + finish)") * 2 * n_ranges))
        .drop("draw", "source_size", "target")
    )
    range_offsets = _compute_range_offsets(candidates, []).filter(
        F.col("range_start") < budget
    )
    schedule = _with_running_total(
        candidates, range_offsets, [], ["finish", "queue", "sent_before"], "position"
    )
    return schedule.filter(F.col("position") + F.col("size") / 2 <= budget)


def _compute_range_offsets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the starting word offset of each `range` within its group."""
    offset = F.sum("words").over(Window.partitionBy(*keys).orderBy("range")) - F.col(
        "words"
    )
    totals = df.groupBy(*keys, "range").agg(F.sum("size").alias("words"))
    return totals.select(*keys, "range", offset.alias("range_start"))


def _with_running_total(
    df: DataFrame,
    range_offsets: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the total word count of the group's preceding rows, sorting each range independently."""
    range_window = Window.partitionBy(*keys, "range").orderBy(*order_cols)
    running_total = F.sum("size").over(
        range_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.join(range_offsets, [*keys, "range"])
        .withColumn(output_col, F.col("range_start") + running_total - F.col("size"))
        .drop("range", "range_start")
    )
