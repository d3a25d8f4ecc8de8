"""End-to-end tests of the queries and pipeline on a representative corpus."""

import os
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from playtally.llm import queries, sql
from playtally.llm.common.staging import materialize
from tests.llm import plain
from tests.llm.texts import make_prose
from tests.support.comparing import sorted_rows
from tests.support.warehouses import read_table


@pytest.fixture(scope="module")
def texts(typical_source):
    return dict(
        sorted_rows(read_table(typical_source, "documents").select(["doc_id", "text"]))
    )


def run_sql(source, statement):
    documents = read_table(source, "documents")
    held_out = [
        zlib.crc32(str(n).encode()) % 10 == 0 for n in documents["doc_id"].to_pylist()
    ]
    folds = pa.table({"doc_id": documents["doc_id"], "held_out": held_out})
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        connection.register("folds", folds)
        return connection.sql(statement).to_arrow_table()


def stage_results(spark, documents, source):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(documents := materialize(stage(spark, documents, source)))
    return results


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.cross_site_lines_removed, sql.CROSS_SITE_LINES_REMOVED_SQL),
        (queries.repeated_passages_removed, sql.REPEATED_PASSAGES_REMOVED_SQL),
    ],
    ids=["lines", "passages"],
)
def test_queries_match_sql(spark, typical_source, query, statement):
    actual = query(spark, typical_source).toArrow()
    expected = run_sql(typical_source, statement)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert sorted_rows(actual) == sorted_rows(expected)


def test_class_model_beats_unigram_baseline_on_held_out_documents(
    spark, typical_source
):
    scores = (
        queries.class_model_scores(spark, typical_source).orderBy("doc_id").collect()
    )
    expected = sorted_rows(run_sql(typical_source, sql.WORD_FREQUENCY_SCORES_SQL))
    assert [row[:6] for row in scores] == [
        pytest.approx(row, rel=1e-9) for row in expected
    ]
    gain = sum(row.score - row.base_score for row in scores if row.held_out)
    assert gain > 0.1 * sum(row.n_tokens for row in scores if row.held_out)


def test_jaccard_groups_match_brute_force(spark, typical_source, texts):
    groups = queries.jaccard_groups(spark, typical_source).drop("kept")
    assert sorted_rows(groups) == plain.jaccard_groups(list(texts.items()), 3, 90)


def test_quality_predictions_match_unseen_labels(spark, typical_source):
    labels = queries.read_table(spark, typical_source, "labels").toDF(
        "doc_id", "grade", "toxic"
    )
    predictions = (
        queries.weak_label_quality(spark, typical_source)
        .join(labels, "doc_id")
        .collect()
    )
    confusion_matrix = Counter((row.grade, row.quality >= 0.5) for row in predictions)
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_token_files_match_tokenizer_output(spark, typical_source, texts):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    expected, offset = [], 0
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted_rows(queries.huffman_token_files(spark, typical_source)) == expected


def test_each_source_is_within_one_document_of_target(spark, typical_source):
    sources = (
        queries.fair_queue_mix(spark, typical_source)
        .groupBy("source", "target")
        .agg({"taken": "sum", "size": "max"})
        .collect()
    )
    assert sources
    assert all(
        abs(row["sum(taken)"] - row.target) < row["max(size)"] for row in sources
    )


def test_flags_all_documents_containing_benchmark_items(spark, typical_source, texts):
    items = dict(sorted_rows(read_table(typical_source, "benchmark")))
    for doc_id, _, matched_ids in queries.benchmark_contamination(
        spark, typical_source
    ).collect():
        assert {n for n, item in items.items() if item in texts[doc_id]} <= set(
            matched_ids
        )
        assert all(plain.has_overlap(texts[doc_id], items[n]) for n in matched_ids)


def test_each_pipeline_stage_produces_expected_output(spark, typical_source, texts):
    documents = queries.read_table(spark, typical_source, "documents")
    results = stage_results(spark, documents, typical_source)
    assert all(result.dtypes == documents.dtypes for result in results[:-1])
    filtered, deduped, decontaminated, mixed, written = (
        sorted(result.toArrow()["doc_id"].to_pylist()) for result in results
    )
    assert 0.65 * len(texts) < len(filtered) < 0.9 * len(texts)

    groups = plain.jaccard_groups([(n, texts[n]) for n in filtered], 5, 80)
    assert deduped == sorted({group for *_, group in groups}) != filtered

    items = read_table(typical_source, "benchmark")["text"].to_pylist()
    assert (
        decontaminated
        == [n for n in deduped if not any(item in texts[n] for item in items)]
        != deduped
    )

    assert set(mixed) < set(decontaminated) and 1 < max(Counter(mixed).values()) <= 3
    assert written == mixed
    assert sorted_rows(corpus_pipeline.run(spark, typical_source)) == sorted_rows(
        results[-1]
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None), (None, "No id.", None), (1, "", "a")]]
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus, tmp_path, rows
):
    rows = rows and [
        *rows,
        *[(2, make_prose(20, 0), "a")] * 2,
        (3, make_prose(30_000, 1), "b"),
    ]
    nulls = pa.array([None], pa.int64())
    pq.write_table(
        pa.table({"doc_id": nulls, "toxic": nulls}), tmp_path / "labels.parquet"
    )
    pq.write_table(
        pa.table({"item_id": nulls, "text": [""]}), tmp_path / "benchmark.parquet"
    )
    results = [
        stage(spark, corpus(rows), str(tmp_path)) for _, stage in corpus_pipeline.STAGES
    ]
    assert [result.count() for result in results] == (
        [4, 5, 6, 10, 6] if rows else [0] * 5
    )
