"""Build token files from raw documents: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the previous stage's output and the input table directory. All but the last
preserve the input schema. See each stage's operator for how it handles nulls, empty text,
duplicates and ties. All stages accept extra columns and empty input.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py SOURCE TARGET
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from playtally.llm.common.staging import materialize, temp_workspace
from playtally.llm.decontamination import drop_contaminated
from playtally.llm.jaccard import drop_near_duplicates
from playtally.llm.mixing import mix_sources
from playtally.llm.quality import train_quality_classifier
from playtally.llm.queries import SOURCE_WEIGHTS, export_tokens, read_table
from playtally.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality or abusive documents and those with no words.

    The `labels` table is only used to learn additional abusive terms.
    """
    return train_quality_classifier(docs, read_table(spark, sf_dir, "labels")).filter(
        docs
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, from each cluster of near-duplicates.

    Documents are linked at a Jaccard similarity threshold of 80% over five-word shingles.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a `benchmark` item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, using the input's total word count as the budget.

    A row may be sampled up to three times.
    """
    return mix_sources(docs, SOURCE_WEIGHTS).rows(docs)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and return each row's location."""
    return export_tokens(docs, target)


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet.

    Token files are written to `target`, by default a new directory under `spark.checkpoint.dir`.
    """
    docs = read_table(spark, sf_dir, "documents")
    *transform_stages, (_, write_stage) = STAGES
    with temp_workspace(spark) as workspace:
        for _, stage in transform_stages:
            docs = materialize(stage(spark, docs, sf_dir), workspace)
        return write_stage(spark, docs, sf_dir, target)


def main() -> None:
    """Run the pipeline from the command line and print the output document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("target", help="new folder for the token files")
    args = parser.parse_args()
    index_df = run(build_session("playtally corpus"), args.source, args.target)
    index_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
