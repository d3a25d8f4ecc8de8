from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from playtally.operators.skew import ROWS_PER_TASK
from playtally.plans.acquisition import cohorts, installs, marketing
from playtally.plans.acquisition import sql as acquisition
from playtally.plans.engagement import accounts, actives, web
from playtally.plans.engagement import sql as engagement
from playtally.plans.quality import feeds, published, reconciliation, user_counts
from playtally.plans.quality import sql as quality
from playtally.plans.revenue import ads, bookings, payers
from playtally.plans.revenue import sql as revenue
from tests.support.comparing import assert_matches_sql, sorted_rows
from tests.support.odd_rows import make_edge_case_tables
from tests.support.plans import measured
from tests.support.warehouses import write_warehouse

QUERY_TO_SQL = {
    actives.dau_by_app_day: engagement.DAU_BY_APP_DAY_SQL,
    actives.mau_full_calendar: engagement.MAU_FULL_CALENDAR_SQL,
    actives.stickiness_by_platform: engagement.STICKINESS_BY_PLATFORM_SQL,
    actives.active_days_histogram: engagement.ACTIVE_DAYS_HISTOGRAM_SQL,
    actives.active_users_subtotals: engagement.ACTIVE_USERS_SUBTOTALS_SQL,
    actives.audience_overlap: engagement.AUDIENCE_OVERLAP_SQL,
    accounts.growth_accounting: engagement.GROWTH_ACCOUNTING_SQL,
    accounts.activity_streaks: engagement.ACTIVITY_STREAKS_SQL,
    web.web_sessions: engagement.WEB_SESSIONS_SQL,
    installs.installs_from_first_login: acquisition.INSTALLS_FROM_FIRST_LOGIN_SQL,
    installs.installs_by_channel: acquisition.INSTALLS_BY_CHANNEL_SQL,
    cohorts.cohort_retention: acquisition.COHORT_RETENTION_SQL,
    cohorts.cohort_lifetime_value: acquisition.COHORT_LIFETIME_VALUE_SQL,
    cohorts.install_purchase_funnel: acquisition.INSTALL_PURCHASE_FUNNEL_SQL,
    marketing.bookings_by_install_channel: acquisition.BOOKINGS_BY_INSTALL_CHANNEL_SQL,
    marketing.acquisition_efficiency: acquisition.ACQUISITION_EFFICIENCY_SQL,
    bookings.bookings_by_app_day: revenue.BOOKINGS_BY_APP_DAY_SQL,
    bookings.revenue_to_date: revenue.REVENUE_TO_DATE_SQL,
    bookings.monetization_ratios: revenue.MONETIZATION_RATIOS_SQL,
    bookings.studio_label_rollup: revenue.STUDIO_LABEL_ROLLUP_SQL,
    bookings.closed_entry_revenue: revenue.CLOSED_ENTRY_REVENUE_SQL,
    bookings.blocklist_impact: revenue.BLOCKLIST_IMPACT_SQL,
    payers.top_payers: revenue.TOP_PAYERS_SQL,
    payers.spend_concentration: revenue.SPEND_CONCENTRATION_SQL,
    payers.bookings_bridge: revenue.BOOKINGS_BRIDGE_SQL,
    ads.ad_revenue_attribution: revenue.AD_REVENUE_ATTRIBUTION_SQL,
    ads.ad_vendor_yield: revenue.AD_VENDOR_YIELD_SQL,
    ads.ad_revenue_by_country: revenue.AD_REVENUE_BY_COUNTRY_SQL,
    feeds.source_readiness_check: quality.SOURCE_READINESS_CHECK_SQL,
    feeds.source_quality_profile: quality.SOURCE_QUALITY_PROFILE_SQL,
    feeds.late_arrival_profile: quality.LATE_ARRIVAL_PROFILE_SQL,
    published.kpi_table_audit: quality.KPI_TABLE_AUDIT_SQL,
    published.late_data_restatement: quality.LATE_DATA_RESTATEMENT_SQL,
    reconciliation.reported_dau_reconciliation: quality.REPORTED_DAU_RECONCILIATION_SQL,
    reconciliation.install_activity_reconciliation: quality.INSTALL_ACTIVITY_RECONCILIATION_SQL,
    reconciliation.client_server_reconciliation: quality.CLIENT_SERVER_RECONCILIATION_SQL,
    user_counts.id_truncation_collisions: quality.ID_TRUNCATION_COLLISIONS_SQL,
    user_counts.dau_anomaly_flags: quality.DAU_ANOMALY_FLAGS_SQL,
}


@pytest.mark.parametrize("query", QUERY_TO_SQL)
def test_queries_match_sql(spark, source, query):
    assert_matches_sql(query(spark, source), source, QUERY_TO_SQL[query])


@pytest.mark.parametrize(
    "listed", [[], ["d1", None]], ids=["empty list", "list with a null"]
)
def test_blocklist_impact_handles_empty_list_and_null_ids(spark, tmp_path, listed):
    tables = {
        **make_edge_case_tables(seed=2),
        "blocklist": [{"hold_back_id": id} for id in listed],
    }
    source = write_warehouse(tmp_path, **tables)
    impact = bookings.blocklist_impact(spark, source)
    assert_matches_sql(impact, source, revenue.BLOCKLIST_IMPACT_SQL)


def test_bookings_bridge_reconciles_with_net_bookings(spark, odd_source):
    bridge = sorted_rows(payers.bookings_bridge(spark, odd_source).drop("finished"))
    assert bridge
    for (
        _,
        _,
        opening,
        new,
        reactivation,
        expansion,
        contraction,
        churn,
        refunds,
        unattributed,
        closing,
    ) in bridge:
        assert (
            opening
            + new
            + reactivation
            + expansion
            - contraction
            - churn
            + refunds
            + unattributed
            == closing
        )

    monthly_net = Counter()
    for row in bookings.bookings_by_app_day(spark, odd_source).collect():
        monthly_net[row.app, row.event_day.replace(day=1)] += row.net_bookings
    assert Counter({row[:2]: row[-1] for row in bridge}) == monthly_net


def test_row_loaded_exactly_at_last_refresh_is_not_missed(spark, tmp_path):
    last_refresh = datetime(2024, 3, 11, 9)
    payments = [
        {"event_day": date(2024, 3, 8), "loaded_at": loaded_at}
        for loaded_at in (
            datetime(2024, 3, 1),
            last_refresh,
            last_refresh.replace(microsecond=1),
        )
    ]
    profile = feeds.late_arrival_profile(
        spark, write_warehouse(tmp_path, payments=payments)
    )
    lags = sorted_rows(profile.select("lag_days", "missed_by_refresh"))
    assert lags == [(1, False), (3, False), (4, True)]


def test_outage_with_no_rows_is_flagged_as_dau_drop(spark, tmp_path):
    app_starts = [
        {
            "app": "Casino",
            "synthetic_id": f"d{device}",
            "event_day": date(2024, 1, monday),
        }
        for monday, device_count in ((1, 5), (8, 6), (15, 7), (22, 90))
        for device in range(device_count)
    ]
    flags = user_counts.dau_anomaly_flags(
        spark, write_warehouse(tmp_path, mobile_activity=app_starts)
    )
    assert sorted_rows(flags)[0] == (
        "Casino",
        "unknown",
        date(2024, 1, 29),
        0,
        6.5,
        "drop",
    )


def test_subtotals_avoid_aggregating_per_device_and_grouping_set(spark, tmp_path):
    app_starts = [
        {
            "synthetic_id": f"d{n % 401}",
            "event_day": date(2024, 1, 1 + n % 4 * 10),
            "app": ("Casino", "Duels", None)[n % 3],
            "platform": "ipad" if n % 5 else "iphone",
            "country": "US" if n % 7 < 4 else "DE",
        }
        for n in range(2000)
    ]
    source = write_warehouse(tmp_path, mobile_activity=app_starts)
    subtotals = actives.active_users_subtotals(spark, source)
    assert max(measured(subtotals, "AggregateExec", "numOutputRows")) <= len(app_starts)
    assert len(measured(subtotals, "SortExec", "peakMemory")) <= 3
    assert_matches_sql(subtotals, source, engagement.ACTIVE_USERS_SUBTOTALS_SQL)


def test_quality_profile_shuffles_each_row_once(spark, tmp_path):
    app_starts = [
        {"synthetic_id": f"d{n}", "event_day": date(2024, 1, 1)} for n in range(5000)
    ]
    redelivered = [
        {**row, "loaded_at": datetime(2024, 1, 2)} for row in app_starts[:30]
    ]
    source = write_warehouse(
        tmp_path,
        mobile_activity=app_starts + app_starts[:20] + redelivered + redelivered[:5],
    )
    profile = feeds.source_quality_profile(spark, source)
    shuffle_records = measured(profile, "ShuffleExchangeExec", "shuffleRecordsWritten")
    assert sum(shuffle_records) < 1.1 * len(app_starts)
    assert ("mobile_activity", 5055, 25, 30) in [
        row[:4] for row in sorted_rows(profile)
    ]


def test_quality_profile_preaggregates_skewed_duplicates_before_shuffle(
    spark, tmp_path
):
    load_times = (datetime(2024, 1, 1), datetime(2024, 1, 2), None)
    duplicates = [
        {"event_day": date(2024, 1, 2), "loaded_at": load_times[n % 3]}
        for n in range(ROWS_PER_TASK + 1000)
    ]
    other_rows = [
        {"synthetic_id": f"d{n % 900}", "event_day": date(2024, 1, 2)}
        for n in range(1000)
    ]
    other_rows.append({**other_rows[0], "loaded_at": None})
    source = write_warehouse(tmp_path, mobile_activity=duplicates + other_rows)
    profile = feeds.source_quality_profile(spark, source)
    shuffle_records = measured(profile, "ShuffleExchangeExec", "shuffleRecordsWritten")
    assert sum(shuffle_records) < 1.5 * len(other_rows)
    assert_matches_sql(profile, source, quality.SOURCE_QUALITY_PROFILE_SQL)


def test_web_sessions_shuffles_each_event_once(spark, tmp_path):
    events = [
        {
            "event_id": n,
            "attr1": "portal.example",
            "attr4": f"v{n % 50}",
            "event_time": datetime(2024, 1, 1) + timedelta(minutes=n),
        }
        for n in range(5000)
    ]
    source = write_warehouse(tmp_path, web_events=events + events[:20])
    sessions = web.web_sessions(spark, source)
    shuffle_records = measured(sessions, "ShuffleExchangeExec", "shuffleRecordsWritten")
    assert sum(shuffle_records) < 1.1 * len(events)
    assert len(measured(sessions, "SortExec", "peakMemory")) <= 2
    assert_matches_sql(sessions, source, engagement.WEB_SESSIONS_SQL)


def test_web_sessions_handles_hot_key_and_edge_cases(spark, tmp_path):
    hot_key_events = [
        {
            "event_id": n % 1000,
            "event_name": ("pageview", "checkout", None)[n % 3],
            "attr1": "portal.example",
            "attr2": (None, None, "/b", "/a", "")[n % 5],
            "attr4": "anonymous",
            "event_time": datetime(2024, 1, 1) + timedelta(minutes=(n % 70) ** 2),
        }
        for n in range(ROWS_PER_TASK + 1000)
    ]
    source = write_warehouse(
        tmp_path,
        web_events=hot_key_events + make_edge_case_tables(seed=3)["web_events"],
    )
    assert_matches_sql(
        web.web_sessions(spark, source), source, engagement.WEB_SESSIONS_SQL
    )


def test_bookings_by_channel_shuffles_each_payment_and_install_once(spark, tmp_path):
    players = [{"app": "Casino", "synthetic_id": f"d{n % 50}"} for n in range(3000)]
    timestamps = [datetime(2024, 1, 1) + timedelta(minutes=n) for n in range(3000)]
    payments = [
        {**p, "paid_at": ts, "amount_paid": Decimal("0.99")}
        for p, ts in zip(players, timestamps)
    ]
    app_installs = [{**p, "first_seen": ts} for p, ts in zip(players, timestamps)][
        1000:
    ]
    source = write_warehouse(tmp_path, payments=payments, app_installs=app_installs)
    channel_bookings = marketing.bookings_by_install_channel(spark, source)
    shuffle_records = measured(
        channel_bookings, "ShuffleExchangeExec", "shuffleRecordsWritten"
    )
    assert sum(shuffle_records) < 1.1 * len(payments + app_installs)
    assert_matches_sql(
        channel_bookings, source, acquisition.BOOKINGS_BY_INSTALL_CHANNEL_SQL
    )


def test_bookings_by_channel_preaggregates_hot_key_with_edge_cases(spark, tmp_path):
    player = {"app": "Casino", "synthetic_id": "shared"}
    epoch = datetime(1970, 1, 1)
    timestamps = [
        datetime.min,
        *[epoch] * ROWS_PER_TASK,
        datetime(2024, 1, 1),
        datetime.max,
        None,
    ]
    payments = [
        {**player, "paid_at": ts, "amount_paid": Decimal("0.99")} for ts in timestamps
    ]
    app_installs = [
        {**player, "first_seen": epoch, "channel": c} for c in ("video", None, "éco")
    ]
    edge_cases = make_edge_case_tables(seed=3)
    source = write_warehouse(
        tmp_path,
        payments=payments + edge_cases["payments"],
        app_installs=app_installs * 10_000 + edge_cases["app_installs"],
    )
    channel_bookings = marketing.bookings_by_install_channel(spark, source)
    shuffle_records = measured(
        channel_bookings, "ShuffleExchangeExec", "shuffleRecordsWritten"
    )
    assert sum(shuffle_records) < 3 * len(
        edge_cases["payments"] + edge_cases["app_installs"]
    )
    assert_matches_sql(
        channel_bookings, source, acquisition.BOOKINGS_BY_INSTALL_CHANNEL_SQL
    )
