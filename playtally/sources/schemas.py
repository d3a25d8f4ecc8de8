"""Validation of stored tables against their declared schemas.

Spark infers a table's schema from one file and fills columns missing from other files with
nulls. Without validation, a job would succeed and publish understated metrics.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from playtally.functions.money import MONEY_TYPE
from playtally.session import run_concurrently
from playtally.sources.tables import Table

# Per-type sentinels that mark a missing column. Each is an arbitrary value that no feed contains.
_MISSING_SENTINELS = {
    "string": "'missing column 5d1f0c7e9b2a'",
    "int": "-2087654319",
    "bigint": "-9087654321987654319L",
    "date": "DATE '0317-09-23'",
    "timestamp_ntz": "TIMESTAMP_NTZ '0317-09-23 05:41:17.904613'",
    MONEY_TYPE: "-9087654321987654.31BD",
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has the wrong type."""


def check_columns(
    table: Table, df: DataFrame, source: str, exclude: Collection[str] = ()
) -> None:
    """Validate `df` against the declared columns and types, skipping columns in `exclude`.

    Raises `SchemaMismatchError` on a mismatch, with `source` in the message.
    """
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in table.columns.items()
        if actual_types.get(name) != dtype and name not in exclude
    ]
    if mismatches:
        raise SchemaMismatchError(
            f"table {table.name} at {source}: {'; '.join(mismatches)}"
        )


def check_files(spark: SparkSession, table: Table, files: Sequence[str]) -> None:
    """Validate the schemas of the Parquet `files`, given as URIs, without reading any rows.

    Executors read the footers and group the files by schema, then one file per group is validated
    with Spark's reader. A file that PyArrow cannot read is validated individually.
    """

    def read_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["file"].to_pylist()):
            try:
                file_system, path = FileSystem.from_uri(uri.replace("s3a://", "s3://"))
                metadata = pq.read_metadata(path, filesystem=file_system)
                schema_key = str([str(column) for column in metadata.schema])
            except (OSError, pa.ArrowException):
                schema_key = uri
            yield pa.record_batch({"file": [uri], "kind": [schema_key]})

    def check_file(uri: str) -> None:
        partition_columns = [name for name in table.columns if f"/{name}=" in uri]
        check_columns(table, spark.read.parquet(unquote(uri)), uri, partition_columns)

    if files:
        files_df = spark.createDataFrame(pa.table({"file": files}))
        groups = files_df.mapInArrow(read_schemas, "file string, kind string").groupBy(
            "kind"
        )
        list(
            run_concurrently(
                spark,
                check_file,
                [row[1] for row in groups.agg(F.min("file")).collect()],
            )
        )


def schema_with_sentinels(table: Table) -> StructType:
    """Return the declared schema with sentinel defaults for columns missing from a file."""
    return StructType(
        [
            StructField(
                field.name,
                field.dataType,
                metadata={"EXISTS_DEFAULT": _MISSING_SENTINELS[dtype]},
            )
            for field, dtype in zip(
                StructType.fromDDL(table.ddl), table.columns.values()
            )
        ]
    )


def columns_with_sentinel_checks(table: Table) -> list[Column]:
    """Return the columns of `schema_with_sentinels`, each failing the task on its sentinel value.

    A stream cannot validate its files up front. Spark's reader already rejects type mismatches.
    """
    return [
        F.when(
            F.col(name) == F.expr(_MISSING_SENTINELS[dtype]),
            F.raise_error(f"table {table.name}: {name} is missing from a file"),
        )
        .otherwise(F.col(name))
        .alias(name)
        for name, dtype in table.columns.items()
    ]
