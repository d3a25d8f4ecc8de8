"""Convert text to token IDs using a Hugging Face `tokenizers` file."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Sequence
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from playtally.llm.common.arrays import (
    distinct,
    search_sorted_keys,
    list_sums,
    list_offsets,
    concat_ranges,
)
from playtally.llm.common.batches import Batches, pack_lists, split_batches
from playtally.llm.common.documents import select_id_and_text
from playtally.llm.common.words import Words
from playtally.storage.files import Location

_MOST_REMEMBERED = 2_000_000
_WORDS_PER_CHUNK = 500
_TRAILING_PUNCTUATION_PATTERN = f"[{re.escape(string.punctuation)}]{{0,3}}"
_PROBE_TEXT = (
    " It's Année, Straße?! a\ttrial,\r\n12 + 3.4 's\n\nand ΟΔΟΣ e \u0301té 漢 字 \x0b"
)


def tokenize(documents: DataFrame, tokenizer_file: str, *, end_id: int) -> DataFrame:
    """Tokenize each row's full `text`, returning `doc_id` and token `ids` terminated by `end_id`.

    Each ID is a little-endian integer of `id_bytes` bytes, the smallest width that fits the
    vocabulary. No other special tokens are added. Null or empty text yields only `end_id`, and
    `doc_id` may be null or duplicated. `tokenizer_file` can be any path or URI and does not need
    to be accessible from the executors.
    """
    spark = documents.sparkSession
    definition = Location(spark, tokenizer_file).read_text()
    # A Python worker deserializes a broadcast once, so its tasks can reuse an encoder cached there.
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def encode(batches: Batches) -> Batches:
        if "encoder" not in broadcast.value:
            # Spark allocates one core per task, so tokenizer threads would only add contention.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            broadcast.value["encoder"] = select_encoder(broadcast.value["definition"])
        for batch in split_batches(batches, "text"):
            ids, counts = broadcast.value["encoder"].encode(batch["text"])
            ids = ids.astype(
                np.promote_types(ids.dtype, np.min_scalar_type(end_id)), copy=False
            )
            packed = pack_lists(
                np.insert(ids, list_offsets(counts)[1:], end_id), counts + 1
            )
            id_bytes = np.full(len(batch), ids.itemsize)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": packed, "id_bytes": id_bytes}
            )

    return select_id_and_text(documents).mapInArrow(
        encode, "doc_id long, ids binary, id_bytes long"
    )


class TextEncoder:
    """Encoder that passes full texts directly to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._id_type = _id_type(tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and the token count of each text."""
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return _flatten_ids(_encode_texts(self._tokenizer, raw_texts), self._id_type)


class WordEncoder:
    """Encoder that caches token IDs per word, for tokenizers that discard whitespace.

    Normalisation and pre-tokenization dominate tokenizer runtime, so their result is precomputed
    for each Latin-1 letter. Words made of those letters go directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._id_type = _id_type(tokenizer)
        self._letters = _build_normalised_letter_map(tokenizer)
        letters = "".join(map(chr, self._letters))
        self._plain_word = re.compile(
            f"([a{letters}]+)({_TRAILING_PUNCTUATION_PATTERN})"
        ).fullmatch
        self._mark_ids = cache(
            lambda punctuation: _encode_texts(tokenizer, [punctuation.encode()])[0]
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and the token count of each text."""
        if (
            len(self._hashes) > _MOST_REMEMBERED
            or len(self._ids) > 8 * _MOST_REMEMBERED
        ):
            self._forget()
        words = Words(texts)
        hashes, unique_indices, inverse = distinct(words.hashes)
        is_cached, _ = search_sorted_keys(self._hashes, hashes)
        self._learn(hashes[~is_cached], words.spelled(unique_indices[~is_cached]))
        cache_indices = np.searchsorted(self._hashes, hashes)
        starts = self._starts[cache_indices][inverse]
        counts = self._counts[cache_indices][inverse]
        return self._ids[concat_ranges(starts, counts)], list_sums(counts, words.counts)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        ids, counts = [self._ids], [self._counts[:0]]
        for start in range(0, len(words), _WORDS_PER_CHUNK):
            encoded = list(
                map(self._encode_word, words[start : start + _WORDS_PER_CHUNK])
            )
            new_ids, new_counts = _flatten_ids(encoded, self._id_type)
            ids.append(new_ids)
            counts.append(new_counts)
        counts = np.concatenate(counts)
        insert_indices = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_indices, hashes)
        self._starts = np.insert(
            self._starts, insert_indices, len(self._ids) + list_offsets(counts)[:-1]
        )
        self._counts = np.insert(self._counts, insert_indices, counts)
        self._ids = np.concatenate(ids)

    def _encode_word(self, word: bytes) -> list[int]:
        if not (match := self._plain_word(word.decode(errors="replace"))):
            return _encode_texts(self._tokenizer, [word])[0]
        tokens = self._model.tokenize(match[1].translate(self._letters))
        return [token.id for token in tokens] + self._mark_ids(match[2])

    def _forget(self) -> None:
        self._hashes = np.empty(0, np.uint64)
        self._starts = self._counts = np.empty(0, np.int32)
        self._ids = np.empty(0, self._id_type)


def select_encoder(definition: str) -> TextEncoder | WordEncoder:
    """Return the faster `WordEncoder` if both encoders agree on a sample, else `TextEncoder`."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text_encoder = TextEncoder(tokenizer)
    word_encoder = WordEncoder(tokenizer)
    sample = [_PROBE_TEXT]
    outputs_match = np.array_equal(
        text_encoder.encode(pa.array(sample))[0],
        word_encoder.encode(pa.array(sample))[0],
    )
    return word_encoder if outputs_match else text_encoder


def _id_type(tokenizer: Tokenizer) -> np.dtype:
    return np.min_scalar_type(max(tokenizer.get_vocab().values()))


def _build_normalised_letter_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map Latin-1 letter code points to normalised forms, skipping letters that split a word."""
    letters = {}
    for letter in filter(str.isalpha, map(chr, range(256))):
        word = f"a{letter}a"
        word = (
            tokenizer.normalizer.normalize_str(word) if tokenizer.normalizer else word
        )
        pre_tokens = (
            tokenizer.pre_tokenizer.pre_tokenize_str(word)
            if tokenizer.pre_tokenizer
            else []
        )
        if len(pre_tokens) == 1:
            letters[ord(letter)] = pre_tokens[0][0][1:-1]
    return letters


def _encode_texts(tokenizer: Tokenizer, texts: list[bytes]) -> list[list[int]]:
    decoded = [text.decode(errors="replace") for text in texts]
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
    ]


def _flatten_ids(
    id_lists: Sequence[list[int]], id_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.fromiter(map(len, id_lists), np.int32, len(id_lists))
    return np.fromiter(chain.from_iterable(id_lists), id_type, counts.sum()), counts
