import csv
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from playtally.jobs import sql
from playtally.jobs.preview import kpi_refresh_preview
from playtally.jobs.refresh import daily_kpi_refresh, kpi_backfill, kpi_refresh_catch_up
from playtally.jobs.report import daily_kpi_report
from playtally.jobs.upsert import kpi_upsert
from playtally.kpi_table import KpiTable
from playtally.periods import DayRange
from playtally.plans.quality.published import kpi_table_audit
from playtally.sources.tables import PLAYER_LOGINS
from playtally.sources.warehouse import Warehouse
from playtally.storage.files import Location
from playtally.storage.versioned import VersionedTable
from tests.support.comparing import assert_matches_sql, sorted_rows
from tests.support.failures import stopped_at
from tests.support.odd_rows import make_edge_case_tables
from tests.support.warehouses import (
    arrow_table,
    read_table,
    split_into_files,
    write_warehouse,
)

JOB_TO_SQL = {
    daily_kpi_refresh: sql.DAILY_KPI_REFRESH_SQL,
    kpi_refresh_catch_up: sql.KPI_REFRESH_CATCH_UP_SQL,
    kpi_backfill: sql.KPI_BACKFILL_SQL,
    kpi_upsert: sql.KPI_UPSERT_SQL,
    daily_kpi_report: sql.DAILY_KPI_REPORT_SQL,
}


@pytest.fixture
def open_table(spark, odd_source, target):
    return lambda: KpiTable(Warehouse(spark, odd_source), target)


@pytest.mark.parametrize("job", JOB_TO_SQL)
def test_jobs_match_sql(spark, typical_source, job):
    assert_matches_sql(job(spark, typical_source), typical_source, JOB_TO_SQL[job])


def test_refresh_is_atomic_and_idempotent(spark, odd_source, target, open_table):
    with stopped_at(Location, "rename"):
        daily_kpi_refresh(spark, odd_source, target=target)
    assert_matches_sql(open_table().metrics(), odd_source, "FROM app_daily_metrics")

    for _ in range(2):
        published_df = daily_kpi_refresh(spark, odd_source, target=target)
        assert_matches_sql(published_df, odd_source, sql.DAILY_KPI_REFRESH_SQL)


def test_refresh_with_first_login_table_handles_late_arriving_rows(
    spark, tmp_path, target
):
    tables = make_edge_case_tables(seed=3) | {
        "dim_date": [{"thedate": date(2024, 4, 29)}]
    }
    login = {"app": "Portal", "platform": "web", "login_time": datetime(2024, 4, 29, 8)}
    tables["player_logins"] += [
        {**login, "user_id": account} for account in (9001, 9002)
    ]
    source = write_warehouse(tmp_path / "warehouse", **tables)
    split_into_files(source, "player_logins", [read_table(source, "player_logins")])
    late_logins = [
        {**login, "user_id": 9001, "login_time": datetime(2024, 2, 1)},
        {
            **login,
            "user_id": 9002,
            "login_time": datetime(2024, 2, 1),
            "platform": "tv",
        },
    ]
    portal_rows = []
    for _ in range(2):
        published_df = daily_kpi_refresh(
            spark, source, target=target, first_seen=str(tmp_path / "first")
        )
        assert_matches_sql(published_df, source, sql.DAILY_KPI_REFRESH_SQL)
        portal_rows.append(
            published_df.filter(
                "app_name = 'Portal' AND event_day = '2024-04-29'"
            ).first()
        )
        late_file_path = f"{source}/player_logins.parquet/late.parquet"
        pq.write_table(arrow_table(PLAYER_LOGINS, late_logins), late_file_path)
    assert portal_rows[1].installs == portal_rows[0].installs - 1


def test_catch_up_scans_sources_no_more_often_than_single_run(
    spark, odd_source, monkeypatch
):
    scans = Counter()
    original_write = DataFrameWriter.parquet

    def count_scans_and_write(writer, *args, **kwargs):
        scans.update(
            Path(file).stem for file in writer._df.inputFiles() if odd_source in file
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_scans_and_write)
    kpi_refresh_catch_up(spark, odd_source)
    assert scans.pop("player_logins") == 2
    assert set(scans.values()) == {1}


def test_preview_reports_changes_without_publishing(
    spark, odd_source, target, open_table
):
    preview = kpi_refresh_preview(spark, odd_source, target=target)
    assert_matches_sql(preview, odd_source, sql.KPI_REFRESH_PREVIEW_SQL)
    assert open_table().version == 0


def test_interrupted_catch_up_resumes_from_first_incomplete_run(
    spark, odd_source, target, open_table
):
    with stopped_at(Location, "rename", call=5):
        kpi_refresh_catch_up(spark, odd_source, target=target)
    assert open_table().finished_runs == list(
        DayRange(date(2024, 4, 25), date(2024, 4, 28))
    )

    for _ in range(2):
        published_df = kpi_refresh_catch_up(spark, odd_source, target=target)
        assert open_table().version == 7
    assert_matches_sql(published_df, odd_source, sql.KPI_REFRESH_CATCH_UP_SQL)


def test_rerunning_earlier_day_invalidates_later_runs(open_table):
    for day in (1, 2, 3, 2):
        table = open_table()
        table.publish(table.rows(), finished_run=date(2024, 4, day))
    assert open_table().finished_runs == [date(2024, 4, 1), date(2024, 4, 2)]


def test_backfill_supports_overlapping_out_of_order_ranges(spark, odd_source, target):
    kpi_backfill(spark, odd_source, target=target, first_day=date(2024, 4, 10))
    published_df = kpi_backfill(
        spark, odd_source, target=target, last_day=date(2024, 4, 12)
    )
    assert_matches_sql(published_df, odd_source, sql.KPI_BACKFILL_SQL)


def test_upsert_deduplicates_and_quarantines_null_keys_once(
    spark, odd_source, target, open_table
):
    with stopped_at(KpiTable, "publish"):
        kpi_upsert(spark, odd_source, target=target)
    merged_df = kpi_upsert(spark, odd_source, target=target)
    assert_matches_sql(merged_df, odd_source, sql.KPI_UPSERT_SQL)

    rerun_df = kpi_upsert(spark, odd_source, target=target)
    assert rerun_df.filter("action = 'inserted'").isEmpty()
    assert sorted_rows(open_table().metrics()) == sorted_rows(merged_df.drop("action"))
    findings = (
        kpi_table_audit(spark, odd_source, target=target).select("finding").distinct()
    )
    assert sorted_rows(findings) == [("future",), ("missing",)]

    quarantine_df = (
        VersionedTable(Location(spark, target) / "quarantine").read().drop("run_day")
    )
    null_key_sql = "FROM app_daily_metrics WHERE event_day IS NULL OR app_name IS NULL"
    assert_matches_sql(quarantine_df, odd_source, null_key_sql)


def test_report_writes_one_sorted_csv_per_run_day(
    spark, odd_source, empty_source, tmp_path
):
    previous_csv = tmp_path / "daily_kpi_report_2024-04-30.csv"
    current_csv = tmp_path / "daily_kpi_report_2024-05-01.csv"
    previous_csv.touch()
    daily_kpi_report(
        spark, empty_source, target=str(tmp_path), run_time=datetime(2024, 5, 1, 6)
    )
    report = daily_kpi_report(spark, odd_source, target=str(tmp_path))

    assert_matches_sql(report, odd_source, sql.DAILY_KPI_REPORT_SQL)
    assert sorted(tmp_path.glob("[!.]*")) == [previous_csv, current_csv]
    header, *lines = csv.reader(current_csv.read_text().splitlines())
    assert header == report.columns
    assert [int(line[0]) for line in lines] == list(range(1, report.count() + 1))
