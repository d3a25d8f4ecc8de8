import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playtally.sources.tables import (
    APP_INSTALLS,
    BLOCKLIST,
    DATED_FEEDS,
    MOBILE_ACTIVITY,
    PAYMENTS,
    SERVER_EVENTS,
)
from playtally.storage.files import Location
from playtally.storage.versioned import VersionedTable
from playtally.streaming import activity, bookings, dashboards, sql
from tests.support.comparing import assert_matches_sql, sorted_rows
from tests.support.failures import stopped_at
from tests.support.warehouses import ALL_TABLES, arrow_table, read_table

DAY = date(2024, 4, 10)
PAYMENT = {
    "payment_id": 1,
    "app": "Casino",
    "event_day": DAY,
    "amount_paid": Decimal("2.00"),
}
DEFAULT_FEED_ROW = {
    **{
        "app": "Casino",
        "synthetic_id": "a",
        "user_id": 1,
        "amount_paid": Decimal("2.00"),
    },
    **{"event_name": "pageview", "attr1": "cash.example", "attr4": "a"},
    **{"event_type_id": 10, "attr9": "3", "attr24": "a"},
}

AGGREGATE_JOB_TO_SQL = {
    activity.stream_trailing_mau: sql.STREAM_TRAILING_MAU_SQL,
    activity.stream_first_seen_installs: sql.STREAM_FIRST_SEEN_INSTALLS_SQL,
    dashboards.stream_mobile_kpis: sql.STREAM_MOBILE_KPIS_SQL,
    dashboards.stream_hourly_visitors: sql.STREAM_HOURLY_VISITORS_SQL,
    bookings.stream_bookings_once: sql.STREAM_BOOKINGS_ONCE_SQL,
    bookings.stream_blocklist_bookings: sql.STREAM_BLOCKLIST_BOOKINGS_SQL,
}
JOB_TO_SQL = {
    **AGGREGATE_JOB_TO_SQL,
    activity.stream_activity_union: sql.STREAM_ACTIVITY_UNION_SQL,
    bookings.stream_install_payments: sql.STREAM_INSTALL_PAYMENTS_SQL,
}
SIDE_OUTPUTS = {
    dashboards.stream_hourly_visitors: ("untimely", sql.LATE_OR_EARLY_PAGE_VIEWS_SQL),
    bookings.stream_bookings_once: ("quarantine", sql.REJECTED_PAYMENTS_SQL),
}


class IncrementalFileSource:
    """Simulate a streaming source by adding Parquet files to table directories one at a time."""

    def __init__(self, root_dir):
        self.source = str(root_dir)
        self._numbers = count()
        for table in ALL_TABLES:
            (root_dir / f"{table.name}.parquet").mkdir(parents=True)

    def deliver(self, table, rows):
        arrow_data = arrow_table(table, rows) if isinstance(rows, list) else rows
        file = f"{self.source}/{table.name}.parquet/{next(self._numbers)}.parquet"
        pq.write_table(arrow_data, file)
        return file


@pytest.fixture
def arrivals(tmp_path):
    return IncrementalFileSource(tmp_path / "warehouse")


def uncommit_last_batch(target):
    """Delete each checkpoint's latest commit to simulate a crash just after the sink write."""
    for commits_dir in target.glob("checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", JOB_TO_SQL)
def test_jobs_match_sql(spark, typical_source, job):
    assert_matches_sql(job(spark, typical_source), typical_source, JOB_TO_SQL[job])


@pytest.mark.parametrize("job", JOB_TO_SQL)
def test_output_is_independent_of_order_batching_and_restarts(
    spark, odd_source, arrivals, tmp_path, job
):
    target = tmp_path / "target"

    def run_job():
        return job(spark, arrivals.source, target=str(target), files_per_batch=1)

    def write_shard(shard_index):
        for table in set(ALL_TABLES) - {BLOCKLIST}:
            rows = read_table(odd_source, table.name)
            arrivals.deliver(
                table, rows.take(list(range(shard_index, rows.num_rows, 3)))
            )

    arrivals.deliver(BLOCKLIST, read_table(odd_source, "blocklist"))
    assert run_job().isEmpty()
    write_shard(0)
    run_job()
    uncommit_last_batch(target)
    write_shard(1)
    write_shard(2)
    if job in AGGREGATE_JOB_TO_SQL:
        with stopped_at(Location, "rename"):
            run_job()

    assert_matches_sql(run_job(), odd_source, JOB_TO_SQL[job])
    if job in SIDE_OUTPUTS:
        subdir, expected_sql = SIDE_OUTPUTS[job]
        assert_matches_sql(
            spark.read.parquet(str(target / subdir)), odd_source, expected_sql
        )


@pytest.mark.parametrize("job", JOB_TO_SQL)
def test_jobs_handle_min_and_max_dates(spark, arrivals, tmp_path, job):
    def write_events(record_id, timestamps):
        for table in DATED_FEEDS:
            values = {
                **DEFAULT_FEED_ROW,
                "payment_id": record_id,
                "event_id": record_id,
            }
            time_values = [
                {"date": ts.date(), "timestamp_ntz": ts} for ts in timestamps
            ]
            rows = [
                {name: by_type.get(dtype) for name, dtype in table.columns.items()}
                for by_type in time_values
            ]
            arrivals.deliver(table, [row | values for row in rows])

    def run_job(target_name):
        return job(spark, arrivals.source, target=str(tmp_path / target_name))

    arrivals.deliver(BLOCKLIST, [])
    write_events(1, [datetime(2024, 4, 10), datetime.max])
    run_job("in steps")
    write_events(2, [datetime.min, datetime(2024, 4, 11), datetime.max])
    assert sorted_rows(run_job("in steps")) == sorted_rows(run_job("at once")) != []


@pytest.mark.parametrize("column", ["payment_id", "app", "event_day", "amount_paid"])
def test_stream_fails_when_later_file_is_missing_column(
    spark, arrivals, target, column
):
    arrivals.deliver(PAYMENTS, [PAYMENT])
    rows_before = sorted_rows(
        bookings.stream_bookings_once(spark, arrivals.source, target=target)
    )
    new_payments = arrow_table(PAYMENTS, [{**PAYMENT, "payment_id": 2}])
    arrivals.deliver(PAYMENTS, new_payments.drop_columns(column))
    with pytest.raises(StreamingQueryException, match=f"{column} is missing"):
        bookings.stream_bookings_once(spark, arrivals.source, target=target)
    assert sorted_rows(VersionedTable(Location(spark, target)).read()) == rows_before


def test_small_batch_reads_only_matching_device_buckets(spark, arrivals, tmp_path):
    def run_job():
        return activity.stream_first_seen_installs(
            spark, arrivals.source, target=str(tmp_path)
        )

    activity_rows = [
        {"app": "Duels", "synthetic_id": f"d{n}", "event_day": DAY} for n in range(500)
    ]
    arrivals.deliver(MOBILE_ACTIVITY, activity_rows)
    run_job()
    # Corrupt the ledger files that do not contain device d7, so the next batch fails if it
    # reads any of them.
    for file in tmp_path.glob("ledger/*/*/*.parquet"):
        if "d7" not in pq.read_table(file)["synthetic_id"].to_pylist():
            file.write_bytes(b"not Parquet")
    arrivals.deliver(
        MOBILE_ACTIVITY, [{**activity_rows[7], "event_day": date(2024, 1, 1)}]
    )
    assert sorted_rows(run_job()) == [
        ("Duels", date(2024, 1, 1), 1),
        ("Duels", DAY, 499),
    ]


def test_late_event_updates_first_seen_day_and_retracts_old_count(
    spark, arrivals, target
):
    for day, first_seen_day in ((9, 9), (20, 9), (5, 5), (2, 2)):
        activity_row = {
            "app": "Duels",
            "synthetic_id": "a",
            "event_day": date(2024, 4, day),
        }
        arrivals.deliver(MOBILE_ACTIVITY, [activity_row])
        counts_df = activity.stream_first_seen_installs(
            spark, arrivals.source, target=target
        )
        assert sorted_rows(counts_df) == [("Duels", date(2024, 4, first_seen_day), 1)]


def test_late_arriving_install_joins_payments_within_window(spark, arrivals, target):
    player = {"app": "Casino", "synthetic_id": "a"}
    installed_at = datetime(2024, 3, 28, 23)
    epsilon = timedelta(microseconds=1)
    week = timedelta(days=7)
    offsets = [-epsilon, timedelta(0), week - epsilon, week]
    arrivals.deliver(
        PAYMENTS,
        [{**PAYMENT, **player, "paid_at": installed_at + offset} for offset in offsets],
    )
    assert bookings.stream_install_payments(
        spark, arrivals.source, target=target
    ).isEmpty()

    arrivals.deliver(APP_INSTALLS, [{**player, "first_seen": installed_at}])
    matched_df = bookings.stream_install_payments(spark, arrivals.source, target=target)
    assert sorted_rows(matched_df.select("seconds_to_pay")) == [
        (0,),
        (7 * 24 * 3600 - 1,),
    ]


def test_stream_reads_new_file_with_old_modification_time(spark, arrivals, target):
    arrivals.deliver(PAYMENTS, [PAYMENT])
    bookings.stream_bookings_once(spark, arrivals.source, target=target)
    os.utime(
        arrivals.deliver(PAYMENTS, [PAYMENT, {**PAYMENT, "payment_id": 2}]), (1, 1)
    )
    totals_df = bookings.stream_bookings_once(spark, arrivals.source, target=target)
    assert sorted_rows(totals_df) == [("Casino", DAY, 2, 0, 4)]


def test_new_blocklist_entry_excludes_later_purchases(spark, arrivals, target):
    purchase = {"event_day": DAY, "event_type_id": 10, "attr9": "3", "attr24": "a"}
    for blocked_id in ("someone else", "a"):
        arrivals.deliver(BLOCKLIST, [{"hold_back_id": blocked_id}])
        arrivals.deliver(SERVER_EVENTS, [purchase])
        totals_df = bookings.stream_blocklist_bookings(
            spark, arrivals.source, target=target
        )
    assert sorted_rows(totals_df) == [(DAY, 1, 1, 0, 3)]


def test_job_with_trigger_interval_runs_until_stopped(spark, arrivals, target):
    for _ in range(2):
        arrivals.deliver(PAYMENTS, [PAYMENT])
    options = {"target": target, "files_per_batch": 1, "every": "100 milliseconds"}
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            bookings.stream_bookings_once, spark, arrivals.source, **options
        )
        deadline = time.monotonic() + 120
        while (
            VersionedTable(Location(spark, target)).version < 2
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        still_running = not future.done()
        for query in spark.streams.active:
            query.stop()
    assert still_running
    assert sorted_rows(future.result()) == [("Casino", DAY, 1, 0, 2)]
