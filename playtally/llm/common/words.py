"""Tokenize and hash a batch of texts without allocating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from playtally.llm.common.arrays import mix64, list_offsets, concat_ranges

# Words up to this many bytes use vectorized hashing, read as two 64-bit integers.
_SHORT_WORD_BYTES = 16
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)
# Must be odd to be invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


class Words:
    """A flat sequence of the words in `texts`, split on ASCII whitespace.

    A null text has no words. `lower` lowercases ASCII letters only.
    `starts` and `ends` are each word's byte offsets in `raw`, the joined, space-padded texts.
    `counts` and `offsets` give each text's word count and start index in the word sequence.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, *, lower: bool = False
    ) -> None:
        encoded_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        raw = b" ".join([b"", *encoded_texts, b" " * _SHORT_WORD_BYTES])
        self.raw = raw.lower() if lower else raw
        self.bytes = np.frombuffer(self.raw, np.uint8)
        in_word = (self.bytes != 0x20) & ((self.bytes < 0x09) | (self.bytes > 0x0D))
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_starts = 1 + list_offsets([len(text) + 1 for text in encoded_texts])
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)
        self.hashes = self._hash_words()
        self._rolling: tuple[np.ndarray, np.ndarray] | None = None

    def spelled(self, positions: np.ndarray) -> list[bytes]:
        """Return the words at `positions` as bytes."""
        bounds = zip(self.starts[positions].tolist(), self.ends[positions].tolist())
        return [self.raw[start:end] for start, end in bounds]

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start of every sliding window of `length` words that fits within one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - length + 1, 0))

    def span_hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return 64-bit rolling hashes of the word spans at `starts`, in constant time per span."""
        if self._rolling is None:
            powers, inverse_powers = (
                np.cumprod(np.full(len(self.hashes), base, np.uint64))
                for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
            )
            self._rolling = (
                np.insert(np.cumsum(self.hashes * powers), 0, 0),
                inverse_powers,
            )
        prefix_sums, inverse_powers = self._rolling
        return mix64(
            (prefix_sums[starts + lengths] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `length`-word shingles and the shingle count per text.

        A shorter text produces one shingle of all its words. A text with no words produces none.
        """
        lengths = np.minimum(self.counts, length)
        counts = np.where(self.counts > 0, self.counts - lengths + 1, 0)
        starts = concat_ranges(self.offsets[:-1], counts)
        return self.span_hashes(starts, np.repeat(lengths, counts)), counts

    def _hash_words(self) -> np.ndarray:
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=1)
        first_chunk = (
            uint64_view[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes = mix64(first_chunk + lengths.astype(np.uint64) * np.uint64(_HASH_BASE))
        multi_chunk_idx = np.flatnonzero(lengths > 8)
        second_chunk = uint64_view[self.starts[multi_chunk_idx] + 8]
        second_chunk &= _PREFIX_BYTE_MASKS[np.minimum(lengths[multi_chunk_idx] - 8, 8)]
        hashes[multi_chunk_idx] = mix64(hashes[multi_chunk_idx] ^ second_chunk)
        long_word_idx = multi_chunk_idx[lengths[multi_chunk_idx] > _SHORT_WORD_BYTES]
        digests = map(xxhash.xxh3_64_intdigest, self.spelled(long_word_idx))
        hashes[long_word_idx] = np.fromiter(digests, np.uint64, len(long_word_idx))
        return hashes
