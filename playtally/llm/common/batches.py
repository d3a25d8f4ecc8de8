"""Convert between a Spark task's Arrow batches and NumPy arrays in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

from playtally.llm.common.arrays import list_offsets, run_offsets

Batches = Iterator[pa.RecordBatch]
Rows = dict[str, np.ndarray]

MICRO_BATCH_BYTES = 2 << 20


def slice_by_bytes(
    column: pa.Array, target_bytes: int = MICRO_BATCH_BYTES
) -> Iterator[slice]:
    """Split a string or binary column into slices of about `target_bytes`, keeping values whole."""
    lengths = pc.binary_length(column).fill_null(0).to_numpy()
    boundaries = run_offsets(list_offsets(lengths)[:-1] // target_bytes).tolist()
    return map(slice, boundaries, boundaries[1:])


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str,
    target_bytes: int = MICRO_BATCH_BYTES,
) -> Batches:
    """Split batches so that each holds about `target_bytes` of `column`."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch[column], target_bytes)
    )


def pack_lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Serialize each list as one binary value to avoid per-element overhead in Spark."""
    offsets = list_offsets(lengths) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def unpack_lists(
    column: pa.Array | pa.ChunkedArray | np.ndarray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of `pack_lists` into a flat array and list lengths."""
    values = (
        column
        if isinstance(column, np.ndarray)
        else column.to_numpy(zero_copy_only=False)
    )
    byte_lengths = np.fromiter(map(len, values), np.int64, len(values))
    return (
        np.frombuffer(b"".join(values), dtype),
        byte_lengths // np.dtype(dtype).itemsize,
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array for use as a Spark array column."""
    return pa.ListArray.from_arrays(pa.array(list_offsets(lengths), pa.int32()), values)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Rows]:
    """Yield each group from a partition already sorted by `keys`.

    Per-group overhead is microseconds, compared with milliseconds for `applyInArrow`.
    """
    pending: Rows = {}
    for batch in filter(len, batches):
        rows = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        rows |= {
            name: np.concatenate([values, rows[name]])
            for name, values in pending.items()
        }
        *starts, _ = run_offsets(*(rows[key] for key in keys)).tolist()
        for start, end in zip(starts, starts[1:]):
            yield {name: values[start:end] for name, values in rows.items()}
        pending = {name: values[starts[-1] :] for name, values in rows.items()}
    if pending:
        yield pending


def coalesce_batches(chunks: Iterable[Rows]) -> Batches:
    """Combine small chunks with the same schema into larger record batches."""

    def concat_chunks(buffer: list[Rows]) -> pa.RecordBatch:
        return pa.record_batch(
            {name: np.concatenate([c[name] for c in buffer]) for name in buffer[0]}
        )

    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        if chunk_bytes := sum(map(_size_in_bytes, chunk.values())):
            buffer.append(chunk)
            buffered_bytes += chunk_bytes
        if buffered_bytes >= MICRO_BATCH_BYTES:
            yield concat_chunks(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield concat_chunks(buffer)


def pack_single_row(values: np.ndarray) -> np.ndarray:
    """Serialize `values` into a single-row binary column."""
    return np.array([values.tobytes()], object)


def _size_in_bytes(values: np.ndarray) -> int:
    return values.nbytes + (sum(map(len, values)) if values.dtype == object else 0)
