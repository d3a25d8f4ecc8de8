"""Detection of new and modified feed files using only the file listing."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.sources.schemas import check_files
from playtally.sources.tables import Table
from playtally.sources.warehouse import Warehouse
from playtally.storage.files import Location
from playtally.storage.versioned import VersionedTable

_FILE_SCHEMA = "path string, length bigint, modified bigint"


class PendingFiles:
    """Files of `table` that are new or modified since the consumer's checkpoint at `record`."""

    def __init__(self, warehouse: Warehouse, table: Table, record: Location) -> None:
        self._spark, self._table = warehouse.spark, table
        self._record = VersionedTable(record, _FILE_SCHEMA)
        self._feed = Location(self._spark, warehouse.path(table))
        files = self._spark.read.load(
            self._feed.uri, "binaryFile", recursiveFileLookup=True
        )
        self._files = files.selectExpr(
            "path", "length", "unix_micros(modificationTime) modified"
        )
        unprocessed = self._files.join(
            self._record.read(), self._files.columns, "left_anti"
        )
        file_metadata = sorted(map(tuple, unprocessed.collect()))
        self.new_files = [path for path, *_ in file_metadata]
        self.fingerprint = hashlib.sha256(repr(file_metadata).encode()).hexdigest()

    def new_rows(self) -> DataFrame:
        """Validate the new files' schemas and return their rows, with the source path in `file`."""
        # Set basePath so that Spark discovers any partition columns in the directory layout.
        options = {} if self._feed.is_file() else {"basePath": self._feed.uri}
        df = (
            self._spark.read.schema(self._table.ddl)
            .options(**options)
            .parquet(*self.new_files)
        )
        check_files(self._spark, self._table, df.inputFiles())
        return df.select(
            *self._table.columns, F.col("_metadata.file_path").alias("file")
        )

    def acknowledge(self) -> None:
        """Mark the files that were listed when this object was created as processed."""
        self._record.replace(self._files)
