"""Streaming job state, stored as an append-only table of previously seen records."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.dates import month_start
from playtally.operators.stacking import union_by_name
from playtally.storage.files import Location

# Maximum number of rows to broadcast per batch, each as one 8-byte hash.
MOST_BROADCAST_ROWS = 2_000_000


@dataclass(frozen=True)
class _PartitionedStore:
    """A Parquet directory partitioned by one column and then by micro-batch id.

    Jobs append only rows missing from the ledger, so replaying a batch after a failure is
    idempotent: rows from the first attempt are skipped and the rest get the same batch id.
    """

    location: Location
    schema: str

    def read(self) -> DataFrame:
        """Read all partitions."""
        return self.location.read_parquet(self._parts(), self.schema)

    def _parts(self) -> list[str]:
        return self.location.names("*=*")

    def _read_parts(self, partitions: Iterable[str]) -> DataFrame:
        return self.location.read_parquet(
            sorted(set(partitions) & set(self._parts())), self.schema
        )

    def _append(
        self, df: DataFrame, batch_id: int, partition_col: str, sort_cols: Sequence[str]
    ) -> DataFrame:
        (
            df.withColumn("batch", F.lit(batch_id))
            .sortWithinPartitions(partition_col, "batch", *sort_cols)
            .write.partitionBy(partition_col, "batch")
            # Committer v2 publishes files at task commit. With the default, completed tasks of a
            # killed attempt stay hidden and would appear as duplicates when the replay commits.
            .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
            .parquet(self.location.uri, mode="append")
        )
        batch_glob = f"{partition_col}=*/batch={batch_id}"
        subdirs = [batch_glob] if self.location.names(batch_glob) else []
        return self.location.read_parquet(subdirs, self.schema)


@dataclass(frozen=True)
class Ledger(_PartitionedStore):
    """A ledger that is looked up by the date column `day` and partitioned by its month."""

    day: str = "event_day"

    def candidates(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return a superset of the stored rows that match `df` on day and `keys`.

        Only the days in `df` are read. Late data spans many days with a few rows each, so these
        sparse days are filtered by key hash during the scan. Only dense days are returned in full.
        """
        if not self._parts():
            return self.read()
        # Collect days as integers and months as strings, since Python's date range is narrower.
        day_counts = df.groupBy(
            F.unix_date(self.day), month_start(self.day).cast("string")
        ).count()
        sorted_counts = sorted(day_counts.collect(), key=lambda row: row["count"])
        month_by_day = {day: month for day, month, _ in sorted_counts}
        running_totals = accumulate(row["count"] for row in sorted_counts)
        num_sparse = sum(total <= MOST_BROADCAST_ROWS for total in running_totals)
        sparse_days = list(month_by_day)[:num_sparse]
        dense_days = list(month_by_day)[num_sparse:]
        filtered_df = _filter_by_key_hash(
            self._on(sparse_days, month_by_day),
            df.filter(self._is_among(sparse_days)),
            keys,
        )
        return union_by_name([filtered_df, self._on(dense_days, month_by_day)])

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append rows known to be new and return the rows written by all attempts of this batch."""
        with_month_df = df.withColumn("month", month_start(self.day))
        return self._append(with_month_df, batch_id, "month", [self.day])

    def record(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append the distinct rows not yet stored and return those first seen in this batch."""
        new_df = (
            union_by_name(
                [df, self.candidates(df, df.columns).withColumn("stored", F.lit(True))]
            )
            .groupBy(*df.columns)
            .agg(F.count("stored").alias("stored"))
            .filter("stored = 0")
            .drop("stored")
        )
        return self.append(new_df, batch_id)

    def _on(self, days: Collection[int], month_by_day: Mapping[int, str]) -> DataFrame:
        return self._read_parts(f"month={month_by_day[day]}" for day in days).filter(
            self._is_among(days)
        )

    def _is_among(self, days: Collection[int]) -> str:
        dates = ", ".join(f"date_from_unix_date({day})" for day in days)
        return f"{self.day} IN ({dates})" if days else "false"


@dataclass(frozen=True)
class KeyedLedger(_PartitionedStore):
    """A ledger that is looked up by `keys` regardless of date and hash-partitioned on them."""

    keys: Sequence[str]
    buckets: int = 64

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return a superset of the stored rows that match `df` on `keys`.

        Only the buckets in `df` are read. If `df` is small enough to broadcast, they are also
        filtered by key hash during the scan.
        """
        if not self._parts():
            return self.read()
        bucket_counts = dict(self._bucketed(df).groupBy("bucket").count().collect())
        stored_df = self._read_parts(f"bucket={bucket}" for bucket in bucket_counts)
        can_broadcast = sum(bucket_counts.values()) <= MOST_BROADCAST_ROWS
        return (
            _filter_by_key_hash(stored_df, df, self.keys)
            if can_broadcast
            else stored_df
        )

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append rows known to be new and return the rows written by all attempts of this batch."""
        bucketed_df = self._bucketed(df).hint("rebalance", "bucket")
        return self._append(bucketed_df, batch_id, "bucket", self.keys)

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "bucket", F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets))
        )


def _filter_by_key_hash(
    stored_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `stored_df` without shuffling it, using a broadcast semi join on the key hash."""
    key_hashes = F.broadcast(
        lookup_df.select(F.xxhash64(*keys).alias("key_hash")).distinct()
    )
    return stored_df.join(
        key_hashes, F.xxhash64(*keys) == F.col("key_hash"), "left_semi"
    )
