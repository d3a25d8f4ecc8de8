"""Run each corpus operator with its production settings on a directory of tables.

The directory contains `documents` (doc_id, text, source), `embeddings` (vec_id, embedding, label),
`benchmark` (item_id, text) and `labels` (doc_id, toxic), each stored as `<table>.parquet`.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm.boilerplate import remove_boilerplate
from playtally.llm.class_lm import train_class_model
from playtally.llm.decontamination import flag_contaminated
from playtally.llm.embeddings import near_duplicate_vectors
from playtally.llm.jaccard import similar_documents
from playtally.llm.mixing import round_robin_weights, mix_sources
from playtally.llm.quality import train_quality_classifier
from playtally.llm.repeats import remove_repeated_passages
from playtally.llm.token_files import read_token_files, tokenize, write_token_files
from playtally.storage.files import Location
from playtally.storage.scratch import output_folder

SOURCE_WEIGHTS = round_robin_weights(1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a Parquet table from the `source` directory."""
    return spark.read.parquet((Location(spark, source) / f"{table}.parquet").uri)


def class_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log10 probability under a class bigram model trained on a 90% split.

    A document is held out if the CRC32 of its id, cast to a string, is divisible by ten. Documents
    with a null id are also excluded from training, and their `held_out` is null.
    """
    documents = read_table(spark, source, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = train_class_model(documents.filter(~is_held_out)).score(documents)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def cross_site_lines_removed(spark: SparkSession, source: str) -> DataFrame:
    """Remove boilerplate lines that appear in ten or more sources from every document."""
    return remove_boilerplate(read_table(spark, source, "documents"))


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each vector's group, linking same-label vectors with cosine similarity >= 0.98."""
    return near_duplicate_vectors(read_table(spark, source, "embeddings"))


def huffman_token_files(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Write all documents to token files and return each document's location in them."""
    return export_tokens(read_table(spark, source, "documents"), target)


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Return the benchmark items that match each document on 11 of 13 consecutive tokens."""
    documents, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(documents, benchmark)


def fair_queue_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the size of the corpus."""
    return mix_sources(read_table(spark, source, "documents"), SOURCE_WEIGHTS).usage()


def jaccard_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's group, linking pairs with 3-word shingle Jaccard similarity >= 90%."""
    return similar_documents(
        read_table(spark, source, "documents"), shingle_words=3, percent=90
    )


def repeated_passages_removed(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words in repeated 50-word passages and hash the remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, source, "documents"))
    normalised_text = F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    kept_sha256 = F.sha2(F.coalesce(F.trim(normalised_text), F.lit("")), 256).alias(
        "kept_sha256"
    )
    return cleaned.select("doc_id", "n_words", "n_removed", kept_sha256)


def weak_label_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's `keep` flag and its quality and toxicity probabilities."""
    documents = read_table(spark, source, "documents")
    return train_quality_classifier(
        documents, read_table(spark, source, "labels")
    ).score(documents)


def export_tokens(
    documents: DataFrame, target: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to `target` (by default a new shared directory) and read them back.

    Returns `doc_id`, `start`, `n_tokens` and `ids_crc32` for each document. `tokenizer_dir` is a
    local directory on the calling machine and defaults to the TOKENIZER_DIR environment variable.
    """
    spark = documents.sparkSession
    tokenizer_path = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    ).resolve()
    output_path = output_folder(spark, target).uri
    write_token_files(
        tokenize(documents, f"file://{tokenizer_path}", end_id=END_ID), output_path
    )
    stored_tokens = read_token_files(spark, output_path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
