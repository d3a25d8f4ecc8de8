"""Length-limited canonical Huffman coding with vectorized encoding and decoding."""

from __future__ import annotations

import numpy as np

from playtally.llm.common.arrays import list_offsets, run_offsets

# Bounds the decoding table, which has 2**n entries when the longest code is n bits.
MAX_CODE_LENGTH = 24


def code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute optimal code lengths using package-merge (Larmore and Hirschberg, 1990).

    No code exceeds `max_length` bits, and unused IDs get length 0. When frequencies are tied, the
    lower ID never gets the shorter code.
    """
    used_ids = np.flatnonzero(counts)
    if not 0 < max_length <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_length:
        raise ValueError(
            f"{len(used_ids)} ids cannot have codes of at most {max_length} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    levels, packages = [], counts[:0]
    for _ in range(max_length):
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used_ids))
        packages = weights[order][: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(levels):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code. Codewords are assigned in (length, ID) order and packed MSB first."""

    def __init__(self, lengths: np.ndarray) -> None:
        self._lengths = lengths.astype(np.int64)
        self._longest = int(lengths.max(initial=1))
        ids = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        entries_per_id = 1 << (self._longest - self._lengths[ids])
        # Each code is left-aligned in a 64-bit integer.
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[ids] = list_offsets(entries_per_id)[:-1].astype(np.uint64) << (
            64 - self._longest
        )
        self._table = np.resize(
            np.repeat(ids, entries_per_id), 1 << self._longest
        ).astype(np.uint32)

    def encode(self, ids: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Return the encoded `ids` and the bit offset of each block of `block_size` IDs."""
        offsets = list_offsets(self._lengths[ids])
        word_indices = offsets[:-1] >> 5
        shifts = (offsets[:-1] & 31).view(np.uint64)
        # Codes starting in the same 32-bit word do not overlap, so addition acts as a bitwise OR.
        starts = run_offsets(word_indices)[:-1]
        packed = np.add.reduceat(self._codes[ids] >> shifts, starts)
        words = np.zeros(len(starts) + 1, np.uint32)
        words[:-1] = packed >> np.uint64(32)
        words[1:] |= packed.astype(np.uint32)
        return (
            words.astype(">u4").tobytes()[: (offsets[-1] + 7) // 8],
            offsets[:-1:block_size],
        )

    def decode(
        self, payload: bytes, checkpoints: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode a row of `block_size` IDs per checkpoint. Values past the last ID are undefined.

        Blocks are independent, so each step advances all of them with one vectorized table lookup.
        """
        padding = bytes(-len(payload) % 4 + 4 * (block_size + 2))
        words = np.frombuffer(payload + padding, ">u4").astype(np.uint64)
        windows = (words[:-1] << np.uint64(32)) | words[1:]
        offsets = checkpoints.astype(np.int64)
        ids = np.empty((block_size, len(offsets)), np.uint32)
        for step in range(block_size):
            lookahead = windows[offsets >> 5] << (offsets & 31).view(np.uint64)
            ids[step] = self._table[
                (lookahead >> np.uint64(64 - self._longest)).view(np.int64)
            ]
            offsets += self._lengths[ids[step]]
        return ids.T
