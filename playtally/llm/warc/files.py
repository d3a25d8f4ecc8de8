"""Spark source and sink for WARC files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm.warc.records import RECORD_END


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under `path` as a row of `archive` (its path) and `content` (gzipped or not).

    A task loads one whole file at a time, so files should not exceed the customary 1 GB.
    """
    files = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return files.select(F.col("path").alias("archive"), "content")


def write_records(records: DataFrame, path: str, *, compression: str = "gzip") -> None:
    """Write each non-null `record` to the new directory `path`, partitioned by `record_type`.

    Each task writes its own WARC files, which are published by Spark's commit protocol. Compression
    is per file rather than per record, so files should be read sequentially from the start.
    """
    output_df = records.filter(F.isnotnull("record")).select(
        "record_type", F.expr("string(record)")
    )
    output_df.write.partitionBy("record_type").text(
        path, compression, lineSep=RECORD_END.decode()
    )
