from datetime import date, datetime
from pathlib import Path

import pytest

from playtally.jobs import sql
from playtally.jobs.day_load import feed_day_load, load_feeds_by_day
from playtally.jobs.refresh import daily_kpi_refresh, kpi_refresh_catch_up
from playtally.periods import DayRange
from playtally.plans.cards.queries import kpi_cards
from playtally.plans.engagement.actives import active_days_histogram
from playtally.plans.quality.feeds import source_readiness_check
from playtally.sources.tables import TIMESTAMP_FEEDS
from playtally.sources.warehouse import Warehouse
from playtally.storage.files import Location
from tests.support.comparing import assert_matches_sql, sorted_rows
from tests.support.failures import stopped_at
from tests.support.plans import count_scanned_files
from tests.support.warehouses import write_warehouse


@pytest.fixture(scope="module")
def by_day(spark, odd_source, tmp_path_factory):
    target_dir = str(tmp_path_factory.mktemp("by_day"))
    partition_stats = feed_day_load(spark, odd_source, target=target_dir)
    assert_matches_sql(partition_stats, odd_source, sql.FEED_DAY_LOAD_SQL)
    return target_dir


@pytest.mark.parametrize("table", TIMESTAMP_FEEDS, ids=lambda table: table.name)
def test_load_preserves_all_rows(spark, odd_source, by_day, table):
    assert_matches_sql(
        Warehouse(spark, by_day).read(table), odd_source, f"FROM {table.name}"
    )


@pytest.mark.parametrize(
    "job",
    [
        daily_kpi_refresh,
        kpi_refresh_catch_up,
        active_days_histogram,
        source_readiness_check,
    ],
)
def test_partitioned_and_unpartitioned_sources_give_same_results(
    spark, odd_source, by_day, job
):
    assert sorted_rows(job(spark, f"{by_day},{odd_source}")) == sorted_rows(
        job(spark, odd_source)
    )


def test_cards_prune_partitions_by_date(spark, odd_source, by_day):
    def count_partition_files(table, days):
        files = Path(by_day, f"{table}.parquet").glob("*/*/*.parquet")
        partitions = {
            f"source_day={day}" for day in DayRange.ending(date(2024, 4, 30), days or 1)
        }
        return table, sum(
            days is None or file.parent.name in partitions for file in files
        )

    lookback_days = {"web_events": 32, "player_logins": 32}
    expected = [
        count_partition_files(table.name, lookback_days.get(table.name, 3))
        for table in TIMESTAMP_FEEDS
    ]
    assert all(
        0 < count < count_partition_files(table, None)[1] for table, count in expected
    )

    scans = count_scanned_files(kpi_cards(spark, f"{by_day},{odd_source}"))
    # Without a first-login table, Portal installs require a full scan of the login history.
    scans.remove(count_partition_files("player_logins", None))
    assert [scan for scan in scans if scan[0] in dict(expected)] == sorted(expected)


def test_retried_load_appends_late_rows_once_without_rewriting_files(spark, tmp_path):
    def make_login(login_time, load_day):
        return {
            "app": "Poker",
            "login_time": login_time,
            "loaded_at": datetime(2024, 3, load_day),
        }

    def get_file_mtimes():
        return {
            file: file.stat().st_mtime_ns
            for file in target.glob("*/load=*/*/*.parquet")
        }

    logins = [
        make_login(datetime.min, 1),
        make_login(datetime.max, 1),
        *[make_login(datetime.min, 2)] * 2,
    ]
    source = write_warehouse(
        tmp_path / "in", player_logins=[*logins, make_login(None, 3)]
    )
    target = tmp_path / "out"
    load_feeds_by_day(spark, source, target=str(target), loaded_by=datetime(2024, 3, 1))
    initial_mtimes = get_file_mtimes()
    with stopped_at(Location, "rename", call=2):
        load_feeds_by_day(spark, source, target=str(target))
    assert get_file_mtimes() == initial_mtimes

    for appended_count in (1, 0):
        partition_stats = load_feeds_by_day(spark, source, target=str(target))
        assert sorted_rows(
            partition_stats.select("source_day", "row_count", "appended_rows")
        ) == [
            (None, 1, appended_count),
            (date.min, 3, 2 * appended_count),
            (date.max, 1, 0),
        ]
    assert (
        initial_mtimes.items() < get_file_mtimes().items()
        and len(get_file_mtimes()) == len(initial_mtimes) + 2
    )
    assert sorted_rows(kpi_cards(spark, f"{target},{source}")) == sorted_rows(
        kpi_cards(spark, source)
    )
