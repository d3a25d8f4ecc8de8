"""Fixtures for small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, added to inputs to test for name collisions.
CLASHING_COLUMNS = (
    "row key count bundle shard doc_key row_hash size position finish tokens seed line lines"
    " number site vector node verdict keep kept quality score ids component_id n_words salt tasks"
).split()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CLASHING_COLUMNS})


@pytest.fixture(scope="session")
def corpus(spark: SparkSession) -> Callable[[Sequence[tuple]], DataFrame]:
    """Return a corpus factory that takes (doc_id, text[, source]) and adds clashing columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )

    def create_corpus(rows: Sequence[tuple]) -> DataFrame:
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        return with_clashing_columns(spark.createDataFrame(table).coalesce(2))

    return create_corpus
