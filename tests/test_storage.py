from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from playtally.storage.files import Location
from playtally.storage.scratch import shared_folder, stage
from playtally.storage.versioned import ConcurrentCommitError, VersionedTable
from playtally.streaming.ledger import Ledger
from tests.support.comparing import sorted_rows
from tests.support.failures import stopped_at

JANUARY = date(2024, 1, 5)
FEBRUARY = date(2024, 2, 5)
ENTRY_SCHEMA = "id string, event_day date"


@pytest.fixture
def location(spark, tmp_path):
    return Location(spark, str(tmp_path / "table"))


def test_previous_versions_remain_readable(spark, location):
    VersionedTable(location).replace(spark.range(1))
    for _ in range(5):
        table = VersionedTable(location)
        table.replace(table.read().withColumn("id", F.col("id") + 1))
    assert sorted_rows(VersionedTable(location).read()) == [(5,)]
    assert sorted_rows(VersionedTable(location, version=2).read()) == [(1,)]


def test_uncommitted_table_reads_as_empty_only_with_schema(location):
    assert sorted_rows(VersionedTable(location, "id bigint").read()) == []
    with pytest.raises(FileNotFoundError):
        VersionedTable(location).read()


def test_rows_and_progress_are_committed_atomically(spark, location):
    VersionedTable(location).replace(spark.range(1), {"first": 1})
    with stopped_at(Location, "rename"):
        VersionedTable(location).replace(spark.range(2), {"second": 2})
    table = VersionedTable(location)
    assert (table.read().count(), table.progress) == (1, {"first": 1})

    table.replace(spark.range(3), {"third": 3})
    assert VersionedTable(location).progress == {"first": 1, "third": 3}


def test_stale_writer_raises_concurrent_commit_error(spark, location):
    first_writer = VersionedTable(location)
    stale_writer = VersionedTable(location)
    first_writer.replace(spark.range(1))
    with pytest.raises(ConcurrentCommitError):
        stale_writer.replace(spark.range(2))
    assert VersionedTable(location).read().count() == 1


def test_create_text_does_not_overwrite_existing_file(location):
    (location / "note").create_text("first")
    with pytest.raises(FileExistsError):
        (location / "note").create_text("second")
    assert (location / "note").read_text() == "first"


def test_partition_overwrite_preserves_files_of_other_partitions(frame, location):
    table = VersionedTable(location)
    table.replace_parts(frame("key string, n int", [("a", 1), ("b", 1)]), F.col("key"))
    original_files = table.read(["a"]).inputFiles()
    table.replace_parts(frame("key string, n int", [("b", 2), ("c", 2)]), F.col("key"))
    assert sorted_rows(table.read()) == [("a", 1), ("b", 2), ("c", 2)]
    assert table.read(["a"]).inputFiles() == original_files


def test_temporary_folder_cleanup_preserves_other_files(location):
    (location / "kept").create_text("")
    with location.temporary_folder() as temp_dir:
        (temp_dir / "scrap").create_text("")
    assert location.names("*") == ["kept"]


def test_stage_writes_to_shared_folder(spark):
    [file] = stage(spark.range(1, numPartitions=1)).inputFiles()
    assert shared_folder(spark).uri.removeprefix("file:") in file


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_ledger_deduplicates_within_and_across_batches(frame, location):
    ledger = Ledger(location, ENTRY_SCHEMA)
    rows = [(None, JANUARY), ("a", JANUARY)]
    assert sorted_rows(ledger.record(frame(ENTRY_SCHEMA, rows * 2), 0)) == rows
    assert sorted_rows(
        ledger.record(frame(ENTRY_SCHEMA, [*rows, ("a", FEBRUARY)]), 1)
    ) == [("a", FEBRUARY)]
    assert sorted_rows(ledger.record(frame(ENTRY_SCHEMA, rows), 2)) == []


def test_replay_completes_partially_written_batch(frame, location):
    ledger = Ledger(location, ENTRY_SCHEMA)
    batch = [("a", JANUARY), ("b", JANUARY), ("c", FEBRUARY)]
    ledger.record(frame(ENTRY_SCHEMA, batch[:1]), 7)
    assert sorted_rows(ledger.record(frame(ENTRY_SCHEMA, batch), 7)) == batch
    assert sorted_rows(ledger.read()) == batch


@pytest.mark.parametrize(
    ("most_broadcast", "found"),
    [(3, ["a", "c"]), (2, ["a", "c", "d"]), (0, ["a", "b", "c", "d"])],
    ids=["all days sifted", "busy day whole", "all days whole"],
)
def test_ledger_lookup_reads_only_requested_days(
    frame, location, monkeypatch, most_broadcast, found
):
    monkeypatch.setattr(
        "playtally.streaming.ledger.MOST_BROADCAST_ROWS", most_broadcast
    )
    sparse_day, dense_day, other_day = (FEBRUARY.replace(day=day) for day in (1, 2, 3))
    ledger = Ledger(location, ENTRY_SCHEMA)
    stored_rows = [
        ("a", sparse_day),
        ("b", sparse_day),
        ("c", dense_day),
        ("d", dense_day),
        ("a", other_day),
        ("a", JANUARY),
    ]
    ledger.record(frame(ENTRY_SCHEMA, stored_rows), 0)

    candidates_df = ledger.candidates(
        frame(ENTRY_SCHEMA, [("a", sparse_day), ("c", dense_day), ("x", dense_day)]),
        ["id"],
    )
    assert [entry_id for entry_id, _ in sorted_rows(candidates_df)] == found
    assert all("month=2024-02-01" in file for file in candidates_df.inputFiles())
