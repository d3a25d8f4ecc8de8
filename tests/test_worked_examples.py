"""Tests on small datasets with hand-calculated results, independent of the reference SQL."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from playtally.models.lifecycle import lifecycle_projection
from playtally.plans.acquisition.cohorts import cohort_lifetime_value
from playtally.plans.cards.history import kpi_monthly_summary, kpi_repeat_inflation
from playtally.plans.engagement.accounts import growth_accounting
from playtally.plans.revenue.bookings import revenue_to_date
from playtally.plans.revenue.payers import bookings_bridge, top_payers
from tests.support.comparing import sorted_rows
from tests.support.warehouses import write_warehouse

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 2, 3, 4))


def make_payment_row(device_id, day, amount, **extra_fields):
    row = {"app": "Casino", "synthetic_id": device_id, "event_day": day}
    return {**row, "amount_paid": Decimal(amount), **extra_fields}


def test_history_reports_include_previous_year(spark, tmp_path):
    day = date(2023, 6, 5)
    source = write_warehouse(
        tmp_path,
        dim_date=[{"thedate": day}],
        app_installs=[
            {"app": "Casino", "synthetic_id": "a", "first_seen": datetime(2023, 6, 5)}
        ],
        payments=[make_payment_row("a", day, 3)] * 2,
    )
    summary_df = kpi_monthly_summary(spark, source).filter("app_name = 'Casino'")
    summary_df = summary_df.select("month_start", "transactional_bookings", "installs")
    assert sorted_rows(summary_df) == [(date(2023, 6, 1), 6, 1)]
    inflation_df = kpi_repeat_inflation(spark, source).filter("app_name = 'Casino'")
    assert sorted_rows(inflation_df) == [(day, "Casino", 6, 3, 3)]


def test_bookings_bridge_includes_refunds_and_unattributed_payments(spark, tmp_path):
    payments = [
        make_payment_row("grows", JANUARY, 10),
        make_payment_row("pauses", JANUARY, 7),
        make_payment_row(None, JANUARY, 1),
    ]
    payments += [
        make_payment_row("grows", FEBRUARY, 15),
        make_payment_row("refunded", FEBRUARY, -4),
    ]
    payments += [
        make_payment_row("grows", MARCH, 12),
        make_payment_row("pauses", MARCH, 2),
        make_payment_row(None, MARCH, 5),
    ]
    bridge_df = bookings_bridge(spark, write_warehouse(tmp_path, payments=payments))
    # Columns: month, previous bookings, new, reactivation, expansion, contraction, churn,
    # net refunds, unattributed, bookings.
    assert sorted_rows(bridge_df.drop("app", "finished")) == [
        (JANUARY, 0, 17, 0, 0, 0, 0, 0, 1, 18),
        (FEBRUARY, 18, 0, 0, 5, 0, 7, -4, -1, 11),
        (MARCH, 11, 0, 2, 0, 3, 0, 4, 5, 19),
        (APRIL, 19, 0, 0, 0, 0, 14, 0, -5, 0),
    ]


def test_top_payers_breaks_ties_by_id_and_reports_previous_rank_outside_top_n(
    spark, tmp_path
):
    payments = [
        make_payment_row("a", JANUARY, 5),
        make_payment_row("b", JANUARY, 4),
        make_payment_row(None, JANUARY, 1, user_id=7),
    ]
    payments += [
        make_payment_row("a", FEBRUARY, 9),
        make_payment_row("a", FEBRUARY, -9),
        make_payment_row("c", FEBRUARY, 4),
    ]
    payments += [make_payment_row(None, FEBRUARY, 2, user_id=7)] * 2 + [
        make_payment_row(None, FEBRUARY, 50)
    ]
    top_payers_df = top_payers(
        spark, write_warehouse(tmp_path, payments=payments), count=2
    )
    assert sorted_rows(top_payers_df.drop("app")) == [
        (JANUARY, 1, "d:a", 5, 0.5, None),
        (JANUARY, 2, "d:b", 4, 0.4, None),
        (FEBRUARY, 1, "d:c", 4, 0.5, None),
        (FEBRUARY, 2, "u:7", 4, 0.5, 3),
    ]


def test_revenue_to_date_includes_days_missing_from_date_dimension(spark, tmp_path):
    payments = [
        make_payment_row("a", date(2024, 3, 25), -4),
        make_payment_row("a", date(2024, 3, 26), 10),
    ]
    calendar_days = [
        date(2024, 3, 24),
        date(2024, 3, 31),
        APRIL,
        date(2024, 4, 2),
        date(2024, 5, 1),
    ]
    source = write_warehouse(
        tmp_path,
        payments=[*payments, make_payment_row("a", APRIL, 2)],
        dim_date=[{"thedate": day} for day in calendar_days],
    )
    assert sorted_rows(revenue_to_date(spark, source).drop("app")) == [
        (date(2024, 3, 31), 0, 6, 6, 0, None),
        (APRIL, 2, 12, 2, -4, 1.5),
        (date(2024, 4, 2), 0, 2, 2, 10, -1),
    ]


def test_growth_accounting_tracks_accounts_across_inactive_week(spark, tmp_path):
    active_days_by_user = {1: [1, 7, 8, 22, 29], 2: [3], 3: [14], None: [16]}
    logins = [
        {"app": "Poker", "user_id": user_id, "login_time": datetime(2024, 4, day, 23)}
        for user_id, active_days in active_days_by_user.items()
        for day in active_days
    ]
    weekly_df = growth_accounting(
        spark, write_warehouse(tmp_path, player_logins=logins)
    )
    # Columns: week, active, new, retained, resurrected, churned.
    assert sorted_rows(weekly_df.drop("app")) == [
        (date(2024, 4, 1), 2, 2, 0, 0, 0),
        (date(2024, 4, 8), 2, 1, 1, 0, 1),
        (date(2024, 4, 15), 0, 0, 0, 0, 2),
        (date(2024, 4, 22), 1, 0, 0, 1, 0),
    ]


def test_lifetime_value_window_starts_at_each_players_first_install(spark, tmp_path):
    installs = [
        {
            "app": "Casino",
            "synthetic_id": device_id,
            "first_seen": datetime(2024, 4, day),
            **extra_fields,
        }
        for device_id, day, extra_fields in [
            ("a", 2, {}),
            ("a", 9, {"channel": "ads"}),
            ("b", 7, {}),
        ]
    ]
    payments = [
        make_payment_row("a", date(2024, 4, day), amount)
        for day, amount in [(1, 50), (2, 4), (9, 70)]
    ]
    payments += [
        make_payment_row("a", date(2024, 4, 8), 3),
        make_payment_row("b", date(2024, 4, 13), -1),
    ]
    source = write_warehouse(tmp_path, app_installs=installs, payments=payments)
    assert sorted_rows(cohort_lifetime_value(spark, source).drop("app")) == [
        ("unknown", APRIL, 1, 2, 1, 4, 2),
        ("unknown", APRIL, 7, 2, 1, 6, 3),
    ]


def test_first_projected_day_applies_observed_transition_probabilities(spark, tmp_path):
    """User 1 has 59 active-to-active transitions and one active-to-recent. User 2 is new."""
    login_times = [datetime(2024, 4, 29) - timedelta(days=n) for n in range(70)]
    logins = [{"app": "Poker", "user_id": 1, "login_time": ts} for ts in login_times]
    logins.append({"app": "Poker", "user_id": 2, "login_time": datetime(2024, 4, 30)})
    projection_df = lifecycle_projection(
        spark, write_warehouse(tmp_path, player_logins=logins)
    )
    first_day_df = projection_df.filter("event_day = '2024-05-01'").select(
        "state", "expected_users"
    )
    expected = {
        "active": 59 / 60 + 1 / 60,
        "recent": 1 + 1 / 60,
        "lapsing": 0,
        "dormant": 0,
    }
    assert dict(sorted_rows(first_day_df)) == pytest.approx(expected)
