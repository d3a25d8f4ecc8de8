"""Idempotent sinks that tolerate micro-batch replays, and a helper to run them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playtally.operators.stacking import union_by_name
from playtally.storage.files import Location
from playtally.storage.versioned import VersionedTable

_LAST_BATCH = "last_batch"
_POLL_SECONDS = 1


def totals_sink(
    stream: DataFrame,
    table: VersionedTable,
    keys: Sequence[str],
    compute_deltas: Callable[[DataFrame, int], DataFrame],
    keep: str = "true",
) -> DataStreamWriter:
    """Build a sink that upserts running totals by adding each micro-batch's deltas.

    `compute_deltas` returns `keys` and any of the table's other columns. The batch id is committed
    with the totals, so no batch is applied twice. Rows that no longer satisfy `keep` are removed.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.progress.get(_LAST_BATCH, -1):
            return
        stored_df = table.read()
        sum_exprs = [
            F.expr(f"CAST(coalesce(sum({name}), 0) AS {dtype})").alias(name)
            for name, dtype in stored_df.dtypes
            if name not in keys
        ]
        totals = (
            union_by_name([stored_df, compute_deltas(batch_df, batch_id)])
            .groupBy(*keys)
            .agg(*sum_exprs)
        )
        table.replace(totals.filter(keep), {_LAST_BATCH: batch_id})

    return stream.writeStream.foreachBatch(upsert_batch)


def parquet_sink(stream: DataFrame, output_dir: Location) -> DataStreamWriter:
    """Build a sink that appends to a Parquet directory using Spark's exactly-once file sink."""
    return stream.writeStream.format("parquet").option("path", output_dir.uri)


def run_sinks(
    output_dir: Location, interval: str | None, **sinks: DataStreamWriter
) -> None:
    """Run the named sinks concurrently until all finish or one fails."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    with ExitStack() as cleanup:
        queries = []
        for name, sink in sinks.items():
            checkpoint = output_dir / f"checkpoints/{name}"
            queries.append(
                sink.trigger(**trigger).start(checkpointLocation=checkpoint.uri)
            )
            cleanup.callback(queries[-1].stop)
        while queries:
            queries = [
                query for query in queries if not query.awaitTermination(_POLL_SECONDS)
            ]
