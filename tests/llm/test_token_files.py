import os
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playtally.llm.token_files import (
    read_token_files,
    tokenize,
    tokenizing,
    write_token_files,
)
from playtally.llm.token_files.huffman import HuffmanCode, code_lengths
from tests.llm.texts import make_prose

EDGE_CASE_TEXTS = ["It's 42!", "ΟΔΟΣ ΟΔΟΣ", "e \u0301 e\u0301", "a\xa0b\x1cc\0"]
EDGE_CASE_TEXTS += ["x<|endoftext|> 's", "漢字 😀"]
EDGE_CASE_TEXTS += [
    f"{letter} X{letter}{letter}, {letter}y!" for letter in map(chr, range(33, 256))
]


def tokenizer_file(name="word_bpe_49k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 200), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_prefix_code_is_optimal(counts, limit):
    lengths = code_lengths(np.array(counts), limit).astype(int)
    candidates = np.array(list(product(range(1, limit + 1), repeat=len(counts))))
    assert lengths.max() <= limit and (0.5**lengths).sum() == 1
    assert (
        lengths @ counts
        == (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    )


def test_codes_are_canonical():
    lengths = code_lengths(np.array([2, 0, 5, 1, 1]), 8)
    assert lengths.tolist() == [2, 0, 1, 3, 3]
    payload, checkpoints = HuffmanCode(lengths).encode(np.array([2, 0, 3, 4]), 2)
    assert (payload, checkpoints.tolist()) == (
        bytes([0b0_10_110_11, 0b1_0000000]),
        [0, 3],
    )


@pytest.mark.parametrize("counts", [[0, 7], [2**n for n in range(40)], [1] * 1000])
def test_blocks_decode_independently(counts):
    code = HuffmanCode(code_lengths(np.array(counts), 20))
    ids = np.random.default_rng(0).choice(np.flatnonzero(counts), 1003)
    payload, checkpoints = code.encode(ids, 16)
    assert code.decode(payload, checkpoints, 16).ravel()[:1003].tolist() == ids.tolist()
    assert (
        code.decode(payload, checkpoints[[37]], 16)[0].tolist() == ids[592:608].tolist()
    )


@pytest.mark.parametrize(
    "name, kind",
    [
        ("word_bpe_49k.json", tokenizing.WordEncoder),
        ("byte_bpe_50k.json", tokenizing.TextEncoder),
    ],
)
def test_encoders_match_tokenizer_after_cache_eviction(monkeypatch, name, kind):
    monkeypatch.setattr(tokenizing, "_MOST_REMEMBERED", 780)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = tokenizing.select_encoder(tokenizer.to_str())
    assert isinstance(encoder, kind)
    for seed in range(5):
        texts = [*EDGE_CASE_TEXTS, "", make_prose(60, seed)]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )


def test_edge_case_rows_round_trip_in_order(spark, corpus, target):
    documents = [(50 - n, make_prose(n, n)) for n in range(40)] + list(
        enumerate(EDGE_CASE_TEXTS, 100)
    )
    documents += [
        (-1, None),
        (None, "no id"),
        (60, "twice"),
        (60, "twice"),
        (8, make_prose(70_000, 0)),
    ]
    tokens = tokenize(corpus(documents), tokenizer_file(), end_id=2)
    write_token_files(tokens, target, block_ids=32, segment_bytes=500)

    tokenizer = Tokenizer.from_file(tokenizer_file())
    offset = 0
    stored_rows = read_token_files(spark, target).orderBy("start").collect()
    sorted_docs = sorted(documents, key=lambda row: (row[0] is not None, row[0]))
    for row, (doc_id, text) in zip(stored_rows, sorted_docs, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(row) == (doc_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        offset += len(ids)
    payloads = pq.read_table(f"{target}/segments")["payload"].to_pylist()
    assert sum(map(len, payloads)) < 1.25 * offset


def test_start_offsets_are_contiguous_across_shards(spark, target):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tokens = session.range(200).selectExpr(
        "199 - id doc_id", "X'05000200' ids", "2 id_bytes"
    )
    write_token_files(tokens, target)
    assert len(list(Path(target).glob("segments/*.parquet"))) > 1
    offsets = read_token_files(session, target).select("doc_id", "start").collect()
    assert dict(offsets) == {n: 2 * n for n in range(200)}


def test_empty_input_round_trips_and_overwrite_is_rejected(spark, corpus, target):
    tokens = tokenize(corpus([]), tokenizer_file(), end_id=2)
    write_token_files(tokens, target)
    assert read_token_files(spark, target).collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_token_files(tokens, target)
