"""A versioned Parquet table with atomic commits.

Overwriting a directory in place loses the table if the job fails midway. Instead, each write goes
to a new directory under `data/` and becomes visible only when a numbered commit file in `commits/`
references it. Readers always see a consistent snapshot, and earlier versions stay readable.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from playtally.storage.files import Location

_UNPARTITIONED = "all"
_PARTITION_COLUMN = "part"


class ConcurrentCommitError(RuntimeError):
    """Raised when another job committed to the table after this job read it."""


@dataclass(frozen=True)
class _Commit:
    schema: dict[str, Any]
    folders: dict[str, str]
    progress: dict[str, Any]


class VersionedTable:
    """A table snapshot at the given `version`, or at the latest commit when it was opened.

    With a `schema`, the table reads as empty before its first commit. `progress` is job-defined
    checkpoint metadata. It is committed with the data, so the two stay consistent after a failure.
    """

    def __init__(
        self,
        location: Location,
        schema: str | None = None,
        *,
        version: int | None = None,
    ) -> None:
        self.location = location
        self._schema = schema
        self.version = self._latest_version() if version is None else version
        self._commit: _Commit | None = None
        if self.version > 0:
            self._commit = _Commit(
                **json.loads(self._commit_file(self.version).read_text())
            )

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self._commit is not None

    @property
    def progress(self) -> Mapping[str, Any]:
        """Progress metadata merged across commits, with the latest value for each key."""
        return self._commit.progress if self._commit else {}

    @property
    def part_count(self) -> int:
        """The number of data directories in the current version."""
        return len(self._commit.folders) if self._commit else 0

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        if self._commit is None:
            if self._schema is None:
                raise FileNotFoundError(
                    f"nothing has been published to {self.location.uri}"
                )
            return self.location.read_parquet([], self._schema)
        dirs = self._commit.folders
        paths = [
            path
            for name, path in dirs.items()
            if partitions is None or name in partitions
        ]
        return self.location.read_parquet(
            paths, StructType.fromJson(self._commit.schema)
        )

    def replace(self, df: DataFrame, progress: Mapping[str, Any] | None = None) -> None:
        """Overwrite the table with `df`, which may be derived from `read()`."""
        data_dir = f"data/{uuid4().hex}"
        df.write.parquet((self.location / data_dir).uri)
        self._publish(df.schema, {_UNPARTITIONED: data_dir}, progress)

    def append(self, df: DataFrame, progress: Mapping[str, Any] | None = None) -> None:
        """Append `df` to the table as a new partition."""
        data_dir = f"data/{uuid4().hex}"
        df.write.parquet((self.location / data_dir).uri)
        existing_dirs = self._commit.folders if self._commit else {}
        self._publish(df.schema, existing_dirs | {data_dir: data_dir}, progress)

    def replace_parts(
        self,
        df: DataFrame,
        partition_expr: Column,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite only the partitions present in `df`, without reading the others."""
        existing_dirs = self._commit.folders if self._commit else {}
        if _UNPARTITIONED in existing_dirs:
            raise ValueError(f"{self.location.uri} was not published in parts")
        data_dir = f"data/{uuid4().hex}"
        df.withColumn(_PARTITION_COLUMN, partition_expr).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet((self.location / data_dir).uri)
        new_dirs = {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{data_dir}/{name}"
            for name in (self.location / data_dir).names(f"{_PARTITION_COLUMN}=*")
        }
        self._publish(df.schema, existing_dirs | new_dirs, progress)

    def _publish(
        self,
        schema: StructType,
        partition_dirs: dict[str, str],
        progress: Mapping[str, Any] | None,
    ) -> None:
        commit = _Commit(
            schema.jsonValue(), partition_dirs, {**self.progress, **(progress or {})}
        )
        try:
            self._commit_file(self.version + 1).create_text(json.dumps(asdict(commit)))
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.location.uri} is past version {self.version}"
            ) from error
        self.version += 1
        self._commit = commit

    def _commit_file(self, version: int) -> Location:
        return self.location / f"commits/{version:010d}.json"

    def _latest_version(self) -> int:
        """Binary search for the latest version. Versions have no gaps, so no listing is needed."""
        low, high = 0, 1
        while self._commit_file(high).exists():
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._commit_file(mid).exists():
                low = mid
            else:
                high = mid
        return low
