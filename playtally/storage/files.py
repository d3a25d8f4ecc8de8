"""File operations used for publishing, on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed with the session's Hadoop configuration."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._file_system.isFile(self._path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names matching a glob, or an empty list if the directory is missing."""
        matches = self._file_system.globStatus((self / pattern)._path) or []
        return sorted(status.getPath().getName() for status in matches)

    def read_parquet(
        self, subdirs: Sequence[str], schema: StructType | str
    ) -> DataFrame:
        """Read all Parquet files under `subdirs`. Return an empty DataFrame if none are given."""
        if not subdirs:
            # limit(0) lets the optimizer prune this branch of the plan.
            return self.spark.createDataFrame([], schema).limit(0)
        paths = [(self / subdir).uri for subdir in subdirs]
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_file = Location(self.spark, f"{self.uri}.{uuid4().hex}.draft")
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename(self)

    def rename(self, destination: Location) -> None:
        """Rename this file, failing if `destination` already exists."""
        if destination.exists() or not self._file_system.rename(
            self._path, destination._path
        ):
            raise FileExistsError(f"{destination.uri} already exists")

    def rename_over(self, destination: Location) -> None:
        """Atomically rename this file, overwriting `destination` if it exists."""
        options = self.spark.sparkContext._gateway.new_array(
            self._hadoop.Options.Rename, 1
        )
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        file_context = self._hadoop.FileContext.getFileContext(
            self._file_system.getUri(), self._file_system.getConf()
        )
        file_context.rename(self._path, destination._path, options)

    @contextmanager
    def temporary_folder(self) -> Iterator[Location]:
        """Create a uniquely named subdirectory and delete it on exit."""
        temp_dir = self / f"_work-{uuid4().hex}"
        self._file_system.mkdirs(temp_dir._path)
        try:
            yield temp_dir
        finally:
            self._file_system.delete(temp_dir._path, True)

    @cached_property
    def _hadoop(self) -> JavaObject:
        return self.spark._jvm.org.apache.hadoop.fs

    @cached_property
    def _path(self) -> JavaObject:
        return self._hadoop.Path(self.uri)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
