from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from playtally.periods import DayRange
from playtally.plans.cards import history, queries, specs, sql
from playtally.plans.cards.build import build_cards
from playtally.plans.cards.measures import StagedActivity
from playtally.sources.warehouse import Warehouse
from tests.support.comparing import assert_matches_sql, sorted_rows
from tests.support.warehouses import write_warehouse

DAY = date(2024, 4, 30)
NOON = datetime(2024, 4, 30, 12)
ONE = Decimal("1.00")

SINGLE_CARD_TO_SQL = {
    queries.card_portal: sql.CARD_PORTAL_SQL,
    queries.card_canvas: sql.CARD_CANVAS_SQL,
    queries.card_mobile_apps: sql.CARD_MOBILE_APPS_SQL,
    queries.card_cash_games: sql.CARD_CASH_GAMES_SQL,
    queries.card_bingo_slots: sql.CARD_BINGO_SLOTS_SQL,
    queries.card_poker: sql.CARD_POKER_SQL,
    queries.card_reels: sql.CARD_REELS_SQL,
    queries.card_duels: sql.CARD_DUELS_SQL,
    queries.card_spin_slots: sql.CARD_SPIN_SLOTS_SQL,
}
HISTORY_REPORT_TO_SQL = {
    history.kpi_monthly_summary: sql.KPI_MONTHLY_SUMMARY_SQL,
    history.kpi_repeat_inflation: sql.KPI_REPEAT_INFLATION_SQL,
}


def test_all_cards_match_sql(spark, source):
    assert_matches_sql(queries.kpi_cards(spark, source), source, sql.KPI_CARDS_SQL)


@pytest.mark.parametrize("card", SINGLE_CARD_TO_SQL)
def test_single_card_matches_sql(spark, odd_source, card):
    assert_matches_sql(card(spark, odd_source), odd_source, SINGLE_CARD_TO_SQL[card])


@pytest.mark.parametrize("report", HISTORY_REPORT_TO_SQL)
def test_full_history_reports_match_sql(spark, odd_source, report):
    assert_matches_sql(
        report(spark, odd_source), odd_source, HISTORY_REPORT_TO_SQL[report]
    )


def test_date_range_is_derived_from_run_time(spark, odd_source):
    cards = queries.kpi_cards(spark, odd_source, run_time=datetime(2024, 3, 12))
    assert_matches_sql(cards, odd_source, sql.cards_sql("2024-03-09", "2024-03-11"))


def test_null_device_defaults_to_web_for_payments_but_not_installs(spark, tmp_path):
    payment = {
        "app": "Canvas",
        "event_day": DAY,
        "payment_type_id": 8,
        "amount_paid": ONE,
    }
    install = {"app": "Canvas", "first_seen": NOON}
    source = write_warehouse(
        tmp_path,
        payments=[payment, payment, {**payment, "device": ""}],
        app_installs=[
            {**install, "user_id": 1},
            *[{**install, "user_id": 2, "device": "web"}] * 2,
        ],
    )
    assert sorted_rows(queries.card_canvas(spark, source))[-1] == (
        DAY,
        "Canvas",
        2,
        0,
        0,
        1,
        None,
        0,
    )


def test_portal_installs_exclude_accounts_with_historical_logins(spark, tmp_path):
    login = {"app": "Portal", "platform": "web", "login_time": NOON}
    historical_login = {**login, "login_time": datetime(1970, 1, 1)}
    logins = [
        *({**login, "user_id": user_id} for user_id in (1, 2, None)),
        {**historical_login, "user_id": 1},
        {**historical_login, "user_id": 2, "platform": "mobile_web"},
    ]
    card = queries.card_portal(spark, write_warehouse(tmp_path, player_logins=logins))
    assert sorted_rows(card.select("event_day", "installs"))[-1] == (DAY, 1)


@pytest.mark.parametrize(
    ("listed", "bookings", "installs"), [([], 3, 2), (["a"], 1, 1), (["a", None], 0, 0)]
)
def test_blocklist_does_not_filter_active_users(
    spark, tmp_path, listed, bookings, installs
):
    devices = [
        {"app": "SpinApp", "synthetic_id": id, "attr24": id} for id in ("a", "b", None)
    ]
    source = write_warehouse(
        tmp_path,
        blocklist=[{"hold_back_id": id} for id in listed],
        server_events=[
            {**d, "event_day": DAY, "event_type_id": 10, "attr9": "1"} for d in devices
        ],
        app_installs=[{**d, "first_seen": NOON} for d in devices],
        mobile_activity=[{**d, "event_day": DAY} for d in devices],
    )
    last_row = sorted_rows(queries.card_spin_slots(spark, source))[-1]
    assert last_row == (DAY, "SpinSlots", bookings, 2, 2, installs, None, None)


def test_date_coverage_varies_by_card(spark, tmp_path):
    calendar = [date(2024, 4, 28), date(2024, 4, 29)]
    source = write_warehouse(
        tmp_path,
        dim_date=[{"thedate": day} for day in calendar],
        studio_reports=[
            {"studio": "reels", "event_day": day} for day in (calendar[1], DAY)
        ],
        tournament_entries=[{"game_name": "", "tourn_close_time": NOON}],
        mobile_activity=[{"app": "Duels", "synthetic_id": "a", "event_day": DAY}],
    )
    cards = [specs.PALACE, specs.REELS, specs.DUELS]
    assert sorted_rows(
        build_cards(Warehouse(spark, source), DayRange(calendar[0], DAY), cards)
    ) == [
        (calendar[0], "Palace", 0, 0, 0, 0, None, None),
        (calendar[1], "Palace", 0, 0, 0, 0, None, None),
        (calendar[1], "Reels", 0, 0, None, 0, 0, 0),
        (DAY, "Duels", 0, 1, 0, 0, None, None),
    ]


def test_staged_activity_must_cover_mau_window(spark, frame, empty_source):
    masks = frame("app string, user_id string, days bigint", [("Poker", "1", 1)])
    partial_activity = StagedActivity(masks, DayRange.ending(DAY, 29))
    with pytest.raises(ValueError, match="need activity"):
        build_cards(
            Warehouse(spark, empty_source),
            DayRange(DAY, DAY),
            [specs.POKER],
            partial_activity,
        )


def test_builds_card_from_custom_spec(spark, tmp_path):
    payments = [{"app": "Trivia", "event_day": DAY, "amount_paid": ONE}]
    bookings = replace(specs.PALACE.transactional_bookings, where="app = 'Trivia'")
    card = replace(specs.PALACE, name="Joker's Trivia", transactional_bookings=bookings)
    warehouse = Warehouse(spark, write_warehouse(tmp_path, payments=payments))
    rows = sorted_rows(build_cards(warehouse, DayRange(DAY, DAY), [card]))
    assert rows == [(DAY, "Joker's Trivia", 1, 0, 0, 0, None, None)]
