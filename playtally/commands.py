"""Registry of CLI commands. Each subcommand is named after its function."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtally.jobs import (
    activity_stage,
    catalog_refresh,
    day_load,
    incremental,
    preview,
    profiles,
    purchase_validation,
    refresh,
    report,
    studio_load,
    upsert,
)
from playtally.models import (
    churn,
    forecast,
    install_value,
    lifecycle,
    retention_curve,
    segments,
)
from playtally.plans.acquisition import cohorts, installs, marketing
from playtally.plans.cards import history
from playtally.plans.cards import queries as cards
from playtally.plans.engagement import accounts, actives, web
from playtally.plans.estimates import distributions, reach
from playtally.plans.identity import blocked, persons
from playtally.plans.quality import feeds, published, reconciliation, user_counts
from playtally.plans.revenue import ads, bookings, payers
from playtally.storage.files import Location
from playtally.storage.versioned import VersionedTable
from playtally.streaming import activity as live_activity
from playtally.streaming import bookings as live_bookings
from playtally.streaming import dashboards


def read_published(
    spark: SparkSession, source: str, *, version: int | None = None
) -> DataFrame:
    """Read the table published to `source` at the given version, by default the latest."""
    return VersionedTable(Location(spark, source), version=version).read()


COMMANDS = (
    read_published,
    refresh.daily_kpi_refresh,
    preview.kpi_refresh_preview,
    refresh.kpi_refresh_catch_up,
    refresh.kpi_backfill,
    upsert.kpi_upsert,
    report.daily_kpi_report,
    catalog_refresh.refresh_named_table,
    catalog_refresh.catalog_kpi_publish,
    day_load.load_feeds_by_day,
    day_load.feed_day_load,
    activity_stage.activity_union,
    incremental.first_seen_merge,
    incremental.ad_report_merge,
    purchase_validation.purchase_event_validation,
    studio_load.load_studio_reports,
    profiles.player_profiles,
    cards.kpi_cards,
    cards.card_portal,
    cards.card_canvas,
    cards.card_mobile_apps,
    cards.card_cash_games,
    cards.card_bingo_slots,
    cards.card_poker,
    cards.card_reels,
    cards.card_duels,
    cards.card_spin_slots,
    history.kpi_monthly_summary,
    history.kpi_repeat_inflation,
    actives.dau_by_app_day,
    actives.mau_full_calendar,
    actives.stickiness_by_platform,
    actives.active_days_histogram,
    actives.active_users_subtotals,
    actives.audience_overlap,
    accounts.growth_accounting,
    accounts.activity_streaks,
    web.web_sessions,
    installs.installs_from_first_login,
    installs.installs_by_channel,
    cohorts.cohort_retention,
    cohorts.cohort_lifetime_value,
    cohorts.install_purchase_funnel,
    marketing.bookings_by_install_channel,
    marketing.acquisition_efficiency,
    bookings.bookings_by_app_day,
    bookings.revenue_to_date,
    bookings.monetization_ratios,
    bookings.studio_label_rollup,
    bookings.closed_entry_revenue,
    bookings.blocklist_impact,
    payers.top_payers,
    payers.spend_concentration,
    payers.bookings_bridge,
    ads.ad_revenue_attribution,
    ads.ad_vendor_yield,
    ads.ad_revenue_by_country,
    feeds.source_readiness_check,
    feeds.source_quality_profile,
    feeds.late_arrival_profile,
    published.kpi_table_audit,
    published.late_data_restatement,
    reconciliation.reported_dau_reconciliation,
    reconciliation.install_activity_reconciliation,
    reconciliation.client_server_reconciliation,
    user_counts.id_truncation_collisions,
    user_counts.dau_anomaly_flags,
    reach.approx_mau_calendar,
    reach.approx_period_reach,
    reach.approx_weekly_return,
    distributions.approx_spend_percentiles,
    distributions.approx_heavy_ids,
    persons.identity_clusters,
    persons.person_level_actives,
    blocked.blocklist_link_distance,
    lifecycle.lifecycle_projection,
    retention_curve.retention_curve_fit,
    forecast.dau_forecast,
    churn.churn_prediction,
    install_value.install_value_prediction,
    segments.player_segments,
    live_activity.stream_activity_union,
    live_activity.stream_trailing_mau,
    live_activity.stream_first_seen_installs,
    dashboards.stream_mobile_kpis,
    dashboards.stream_hourly_visitors,
    live_bookings.stream_bookings_once,
    live_bookings.stream_blocklist_bookings,
    live_bookings.stream_install_payments,
)
