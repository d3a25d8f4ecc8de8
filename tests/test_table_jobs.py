import os
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from playtally.jobs import sql
from playtally.jobs.activity_stage import activity_union
from playtally.jobs.incremental import ad_report_merge, first_seen_merge
from playtally.jobs.profiles import player_profiles
from playtally.jobs.purchase_validation import purchase_event_validation
from playtally.storage.files import Location
from playtally.storage.versioned import VersionedTable
from tests.support.comparing import assert_matches_sql, sorted_rows
from tests.support.failures import stopped_at
from tests.support.warehouses import read_table, run_sql, write_warehouse

JOB_TO_SQL = {
    activity_union: sql.ACTIVITY_UNION_SQL,
    first_seen_merge: sql.FIRST_SEEN_MERGE_SQL,
    ad_report_merge: sql.AD_REPORT_MERGE_SQL,
    purchase_event_validation: sql.PURCHASE_EVENT_VALIDATION_SQL,
    player_profiles: sql.PLAYER_PROFILES_SQL,
}


def open_versioned_table(spark, path):
    return VersionedTable(Location(spark, path))


@pytest.mark.parametrize("job", JOB_TO_SQL)
def test_jobs_match_sql(spark, source, job):
    assert_matches_sql(job(spark, source), source, JOB_TO_SQL[job])


def test_interrupted_first_seen_merge_resumes_from_next_month(
    spark, odd_source, target
):
    with stopped_at(Location, "rename", call=3):
        first_seen_merge(spark, odd_source, target=target)
    assert list(open_versioned_table(spark, target).progress) == [
        "2024-02-01",
        "2024-03-01",
    ]

    for _ in range(2):
        accounts_df = first_seen_merge(spark, odd_source, target=target)
        assert open_versioned_table(spark, target).version == 4
    assert_matches_sql(accounts_df, odd_source, sql.FIRST_SEEN_MERGE_SQL)


def test_first_seen_merge_reprocesses_month_with_late_rows(spark, tmp_path, target):
    login = {
        "app": "Poker",
        "user_id": 1,
        "login_time": datetime(2024, 1, 9, 8),
        "platform": "pc",
    }
    late_login = {**login, "login_time": datetime(2024, 1, 9, 7), "platform": "web"}
    first_seen_merge(
        spark, write_warehouse(tmp_path / "a", player_logins=[login]), target=target
    )
    updated_source = write_warehouse(tmp_path / "b", player_logins=[login, late_login])
    accounts_df = first_seen_merge(spark, updated_source, target=target)
    assert sorted_rows(accounts_df) == [
        ("Poker", 1, date(2024, 1, 9), date(2024, 1, 9), "web")
    ]


@pytest.mark.parametrize(
    "merge, feed",
    [(first_seen_merge, "player_logins"), (ad_report_merge, "ad_revenue")],
)
def test_merge_skips_processed_files(
    spark, odd_source, tmp_path, target, monkeypatch, merge, feed
):
    monkeypatch.setattr("playtally.jobs.incremental._MOST_LOGIN_PARTS", 3)
    rows = read_table(odd_source, feed)
    feed_dir = tmp_path / f"{feed}.parquet"
    feed_dir.mkdir()
    for shard_index in (0, 1):
        file = feed_dir / f"delivery {shard_index}.parquet"
        pq.write_table(rows.take(list(range(shard_index, len(rows), 2))), file)
        merge(spark, str(tmp_path), target=target)
        # Corrupt the file so that rereading it fails. Preserve its size and modification time
        # so it looks unchanged in the file listing.
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert_matches_sql(
        merge(spark, str(tmp_path), target=target), odd_source, JOB_TO_SQL[merge]
    )


def test_interrupted_ad_report_merge_does_not_lose_or_duplicate_rows(
    spark, odd_source, target
):
    with stopped_at(Location, "rename", call=5):
        ad_report_merge(spark, odd_source, target=target)
    assert open_versioned_table(spark, f"{target}/quarantine").exists

    reports_df = ad_report_merge(spark, odd_source, target=target)
    assert_matches_sql(reports_df, odd_source, sql.AD_REPORT_MERGE_SQL)
    null_date_rows = run_sql(odd_source, "FROM ad_revenue WHERE event_date IS NULL")
    assert (
        open_versioned_table(spark, f"{target}/quarantine").read().count()
        == null_date_rows.num_rows
    )


def test_stale_report_does_not_overwrite_newer_report(spark, tmp_path, target):
    for month, revenue in ((3, Decimal("1.00")), (2, Decimal("9.00"))):
        report = {
            "placement_id": 1,
            "event_date": datetime(2024, 2, 1),
            "revenue": revenue,
        }
        report["loaded_at"] = datetime(2024, month, 2)
        source = write_warehouse(tmp_path / str(month), ad_revenue=[report])
        reports_df = ad_report_merge(spark, source, target=target)
    assert sorted_rows(reports_df.select("revenue")) == [(1,)]


def test_purchase_validation_quarantines_invalid_rows_idempotently(
    spark, odd_source, target
):
    for _ in range(2):
        purchase_event_validation(spark, odd_source, target=target)
    for path, operator in ((target, "="), (f"{target}/quarantine", "<>")):
        expected_sql = f"FROM ({sql.PURCHASE_EVENT_VALIDATION_SQL}) WHERE status {operator} 'valid'"
        assert_matches_sql(
            open_versioned_table(spark, path).read(), odd_source, expected_sql
        )
