"""Exchange clustering: reassigns each unit to the class that maximizes the corpus likelihood.

Implements the algorithm of Kneser and Ney (Eurospeech 1993), distributed following Uszkoreit
and Brants (ACL 2008). Bigrams are never collected to the driver. In each pass, every task
reassigns its units sequentially, with neighbour classes fixed as of the start of the pass.

Spelling groups and head words are indexed from 0, and their classes are sent to every task.
Tail words use their key as the unit ID, and their classes are joined in on each pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.class_lm.tokens import END_KEY
from playtally.llm.common.arrays import list_parent_indices
from playtally.llm.common.batches import (
    Batches,
    Rows,
    pack_single_row,
    coalesce_batches,
    split_batches,
    iter_sorted_groups,
    unpack_lists,
)
from playtally.llm.common.staging import materialize, temp_workspace


def exchange_classes(
    bigrams: DataFrame,
    tail_bigrams: DataFrame | None,
    classes: np.ndarray,
    n_classes: int,
    max_passes: int,
) -> tuple[np.ndarray, DataFrame | None, np.ndarray]:
    """Refine the assignments in `classes` using bigram counts (`left`, `right`, `count`).

    `tail_bigrams` holds additional bigrams and is the only input that may contain tail units,
    which are initialized to the last class. Returns the updated classes, the tail assignments
    (`unit`, `class`) or None, and the class bigram counts. The end token has a reserved class.
    """
    spark = bigrams.sparkSession
    bigram_contexts = _explode_bigram_contexts(bigrams)
    tail_classes = None
    with temp_workspace(spark) as work_dir:
        if tail_bigrams is not None:
            bigram_contexts = bigram_contexts.union(
                _explode_bigram_contexts(tail_bigrams)
            )
            tail_contexts = _explode_bigram_contexts(tail_bigrams).filter(
                ~_is_head_unit("neighbour", classes)
            )
            tail_classes = tail_contexts.selectExpr("neighbour AS unit").distinct()
            tail_classes = materialize(
                tail_classes.withColumn("class", F.lit(n_classes - 1).cast("long")),
                work_dir,
            )
        # Skew is bounded: each unit has at most two rows per head unit, regardless of frequency.
        contexts = materialize(
            bigram_contexts.filter(_is_head_unit("neighbour", classes))
            .selectExpr("unit", "neighbour * 2 + leads AS neighbour", "count")
            .repartition("unit")
            .sortWithinPartitions("unit")
            .mapInArrow(
                _pack_contexts_by_unit, "unit long, neighbours binary, counts binary"
            ),
            work_dir,
        )
        for completed_passes in range(max_passes + 1):
            with temp_workspace(spark) as pass_dir:
                units = contexts
                if tail_classes is not None:
                    units = materialize(
                        _with_tail_contexts(
                            contexts, tail_contexts, tail_classes, n_classes
                        ),
                        pass_dir,
                    )
                transitions = _count_transitions(units, classes, n_classes)
                if completed_passes == max_passes:
                    break
                run_pass = partial(_run_exchange_pass, classes, transitions)
                updates = materialize(
                    units.mapInArrow(run_pass, "unit long, class long"), pass_dir
                )
                if updates.isEmpty():
                    break
                if tail_classes is not None:
                    unchanged = tail_classes.join(updates, "unit", "left_anti")
                    tail_classes = materialize(
                        unchanged.union(
                            updates.filter(~_is_head_unit("unit", classes))
                        ),
                        work_dir,
                    )
                head_updates = updates.filter(_is_head_unit("unit", classes)).toArrow()
                classes = classes.copy()
                classes[head_updates["unit"].to_numpy()] = head_updates[
                    "class"
                ].to_numpy()
        return (
            classes,
            None if tail_classes is None else materialize(tail_classes),
            transitions,
        )


def _explode_bigram_contexts(bigrams: DataFrame) -> DataFrame:
    """Explode each bigram into two (`unit`, `neighbour`) rows; `leads` is 1 for left neighbours."""
    contexts = [
        F.struct(
            F.col(unit_col).alias("unit"),
            F.col(neighbour_col).alias("neighbour"),
            F.lit(n).alias("leads"),
        )
        for n, (unit_col, neighbour_col) in enumerate(
            [("left", "right"), ("right", "left")]
        )
    ]
    return bigrams.select(F.inline(F.array(*contexts)), "count")


def _is_head_unit(unit_col: str, classes: np.ndarray) -> Column:
    return F.col(unit_col).between(0, len(classes) - 1)


def _with_tail_contexts(
    contexts: DataFrame,
    tail_contexts: DataFrame,
    tail_classes: DataFrame,
    n_classes: int,
) -> DataFrame:
    """Add each unit's tail neighbour counts by class, plus the `class` of each tail unit."""
    counts_by_class = (
        tail_contexts.join(
            tail_classes.withColumnRenamed("unit", "neighbour"), "neighbour"
        )
        .groupBy("unit", (F.col("class") + F.col("leads") * n_classes).alias("slot"))
        .agg(F.sum("count").alias("count"))
        .groupBy("unit")
        .agg(F.collect_list(F.struct("slot", "count")).alias("tail"))
    )
    return contexts.join(
        counts_by_class.join(tail_classes, "unit", "full"), "unit", "full"
    )


def _pack_contexts_by_unit(batches: Batches) -> Batches:
    def pack_group(rows: Rows) -> Rows:
        return {
            "unit": rows["unit"][:1],
            "neighbours": pack_single_row(rows["neighbour"].astype(np.int32)),
            "counts": pack_single_row(rows["count"]),
        }

    return coalesce_batches(map(pack_group, iter_sorted_groups(batches, ["unit"])))


def _iter_class_contexts(
    classes: np.ndarray, n_classes: int, batches: Batches
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield units, their classes, and their per-class successor and then predecessor counts."""
    slots = np.column_stack([classes, classes + n_classes]).ravel()
    width = 2 * n_classes
    for batch in split_batches(batches, "neighbours"):
        units = batch["unit"].to_numpy()
        neighbours, sizes = unpack_lists(batch["neighbours"].fill_null(b""), np.int32)
        counts, _ = unpack_lists(batch["counts"].fill_null(b""), np.int64)
        flat_indices = list_parent_indices(sizes) * width + slots[neighbours]
        if "tail" in batch.schema.names:
            unit_classes = batch["class"].fill_null(-1).to_numpy().copy()
            unit_classes[unit_classes < 0] = classes[units[unit_classes < 0]]
            tail_counts = batch["tail"].flatten()
            parent_indices = list_parent_indices(
                batch["tail"].value_lengths().fill_null(0).to_numpy()
            )
            flat_indices = np.append(
                flat_indices,
                parent_indices * width + tail_counts.field("slot").to_numpy(),
            )
            counts = np.append(counts, tail_counts.field("count").to_numpy())
        else:
            unit_classes = classes[units]
        yield units, unit_classes, np.bincount(
            flat_indices, counts, len(units) * width
        ).reshape(-1, width)


def _count_transitions(
    contexts: DataFrame, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros((n_classes, n_classes))
        for _, unit_classes, context_counts in _iter_class_contexts(
            classes, n_classes, batches
        ):
            np.add.at(counts, unit_classes, context_counts[:, :n_classes])
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": flat_indices, "count": counts.ravel()[flat_indices]}
        )

    cells = contexts.mapInArrow(count_partition, "cell long, count double")
    cells = cells.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    totals = np.bincount(
        cells["cell"].to_numpy(), cells["count"].to_numpy(), n_classes**2
    )
    return totals.reshape(n_classes, n_classes).astype(float)


def _run_exchange_pass(
    classes: np.ndarray, transitions: np.ndarray, batches: Batches
) -> Batches:
    slot_counts = np.vstack([transitions.T, transitions])
    class_counts = transitions.sum(axis=1)
    for units, old_classes, contexts in _iter_class_contexts(
        classes, len(transitions), batches
    ):
        new_classes = old_classes.copy()
        unit_counts = contexts.sum(axis=1) / 2
        for row in np.flatnonzero(units != END_KEY).tolist():
            context = contexts[row]
            unit_count = unit_counts[row]
            (nonzero_slots,) = context.nonzero()
            slot_counts[:, old_classes[row]] -= context
            class_counts[old_classes[row]] -= unit_count
            gains = _n_log_n_delta(
                slot_counts[nonzero_slots], context[nonzero_slots, None]
            ).sum(axis=0)
            gains -= 2 * _n_log_n_delta(class_counts, unit_count)
            gains[END_KEY] = -np.inf
            new_classes[row] = best_class = gains.argmax()
            slot_counts[:, best_class] += context
            class_counts[best_class] += unit_count
        changed = new_classes != old_classes
        yield pa.record_batch({"unit": units[changed], "class": new_classes[changed]})


def _n_log_n_delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
    """Return the change in n log n when `increment` is added to `counts`."""
    new_counts = counts + increment
    return new_counts * np.log(new_counts) - counts * np.log(np.maximum(counts, 1))
