"""Atomic publishing to a table or view in the session catalog, for plain SQL consumers."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from playtally.functions.text import quote_sql_string


class NamedTable:
    """An existing view or unpartitioned Parquet table that is overwritten atomically.

    Data is written to a new directory under the schema location, then a single catalog update
    points to it. Prefer a view: Spark resolves it on every query, whereas a session that has read
    a table caches its file listing until it runs REFRESH TABLE. Use one writer per table or view.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        table = spark.catalog.getTable(name)
        self._name = ".".join(map(_identifier, [*table.namespace, table.name]))
        self._is_view = table.tableType == "VIEW"
        if not self._is_view and not self._is_plain_parquet():
            raise ValueError(
                f"{name} is neither a lasting view nor an unpartitioned Parquet table"
            )
        database = spark.catalog.getDatabase(_identifier(table.database))
        self._versions = f"{database.locationUri}/{table.name}.versions"

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table or view with `df`, which may be derived from its current data."""
        path = f"{self._versions}/{uuid4().hex}"
        df.write.parquet(path)
        if self._is_view:
            self._spark.sql(f"ALTER VIEW {self._name} AS {select_from_files(path)}")
        else:
            self._spark.sql(
                f"ALTER TABLE {self._name} SET LOCATION {quote_sql_string(path)}"
            )

    def _is_plain_parquet(self) -> bool:
        describe_rows = self._spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._name}"
        ).collect()
        metadata = {row.col_name: row.data_type.lower() for row in describe_rows}
        is_partitioned_or_bucketed = (
            "# Partition Information" in metadata or "Num Buckets" in metadata
        )
        return metadata.get("Provider") == "parquet" and not is_partitioned_or_bucketed


def select_from_files(path: str) -> str:
    """Build a query that selects all rows from a Parquet file or directory."""
    return f"SELECT * FROM parquet.{_identifier(path)}"


def _identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
