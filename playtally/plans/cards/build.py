"""Build a DataFrame with the KPI table schema from card specifications."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.money import to_money
from playtally.functions.text import quote_sql_string
from playtally.operators.stacking import union_by_name
from playtally.periods import DayRange
from playtally.plans.cards.measures import CardKpi, CardInputs, StagedActivity
from playtally.plans.cards.specs import ALL_CARDS, Card, RowPolicy
from playtally.sources.tables import APP_DAILY_METRICS, DIM_DATE
from playtally.sources.warehouse import Warehouse

KPI_KEY = ["event_day", "app_name"]
KPIS = [name for name in APP_DAILY_METRICS.columns if name not in KPI_KEY]

_ROW_CONDITIONS = {
    RowPolicy.EVERY_CALENDAR_DAY: "on_calendar",
    RowPolicy.CALENDAR_DAYS_WITH_BOOKINGS: "on_calendar AND transactional_bookings IS NOT NULL",
    RowPolicy.ANY_DAY_WITH_BOOKINGS: "transactional_bookings IS NOT NULL",
}


def build_cards(
    warehouse: Warehouse,
    days: DayRange,
    cards: Sequence[Card] = ALL_CARDS,
    activity: StagedActivity | None = None,
    first_logins: DataFrame | None = None,
) -> DataFrame:
    """Build the KPI rows for `cards` over `days`, with at most one row per day and card.

    Each source is scanned once and aggregated to daily KPI values. These are unioned with the
    calendar and pivoted in one small aggregation, which avoids joining on the date.
    """
    measure_dfs = _compute_measures(
        CardInputs(warehouse, days, activity, first_logins), cards
    )
    calendar = warehouse.calendar(days).selectExpr(
        "event_day",
        f"explode({_card_names_sql(cards)}) AS app_name",
        "true AS on_calendar",
    )
    row_filter = " OR ".join(
        f"({_card_filter_sql(card for card in cards if card.rows is policy)} AND {condition})"
        for policy, condition in _ROW_CONDITIONS.items()
    )
    return (
        union_by_name([*measure_dfs, calendar])
        .groupBy(*KPI_KEY)
        .agg(
            F.expr("count(on_calendar) > 0 AS on_calendar"),
            *(
                F.expr(f"max(value) FILTER (WHERE kpi = '{kpi}') AS {kpi}")
                for kpi in KPIS
            ),
        )
        .filter(row_filter)
        # MAU is defined only for dates in the calendar table, even if the card has other dates.
        .withColumn(
            "monthly_active_users",
            F.expr("if(on_calendar, monthly_active_users, NULL)"),
        )
        .selectExpr(*KPI_KEY, *(_kpi_with_default_sql(kpi, cards) for kpi in KPIS))
    )


def total_revenue() -> Column:
    """Return a card's bookings plus its ad revenue, if any."""
    return to_money(F.col("transactional_bookings") + to_money("advertising_revenue"))


def _compute_measures(inputs: CardInputs, cards: Sequence[Card]) -> Iterator[DataFrame]:
    """Group the cards' KPIs by measure type and compute each group in one batch."""
    specs = [
        CardKpi(card.name, kpi, measure)
        for card in cards
        for kpi in KPIS
        if (measure := getattr(card, kpi)) is not None
    ]
    inputs.warehouse.check({DIM_DATE}.union(*(spec.measure.tables() for spec in specs)))
    for measure_cls in dict.fromkeys(type(spec.measure) for spec in specs):
        yield from measure_cls.figures(
            inputs, [spec for spec in specs if type(spec.measure) is measure_cls]
        )


def _kpi_with_default_sql(kpi: str, cards: Sequence[Card]) -> str:
    """Return SQL that defaults `kpi` to 0 for cards that define it and is null for other cards."""
    has_kpi = _card_filter_sql(card for card in cards if getattr(card, kpi) is not None)
    data_type = APP_DAILY_METRICS.columns[kpi]
    return f"CAST(if({has_kpi}, coalesce({kpi}, 0), NULL) AS {data_type}) AS {kpi}"


def _card_names_sql(cards: Iterable[Card]) -> str:
    names = ", ".join(quote_sql_string(card.name) for card in cards)
    return f"CAST(array({names}) AS array<string>)"


def _card_filter_sql(cards: Iterable[Card]) -> str:
    return f"array_contains({_card_names_sql(cards)}, app_name)"
