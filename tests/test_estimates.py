from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from playtally.plans.estimates import distributions, reach, sql
from playtally.plans.revenue.sql import MONTHLY_PAYER_TOTALS_SQL
from tests.support.comparing import sorted_rows
from tests.support.warehouses import run_sql, write_warehouse


@pytest.fixture(scope="module")
def crowded_source(tmp_path_factory):
    """Create a warehouse with enough distinct IDs to force every sketch to approximate."""
    base_event = {"app": "Casino", "event_name": "pageview", "attr1": "portal.example"}
    monday = date(2024, 4, 1)
    rows = [
        {**base_event, "synthetic_id": f"d{n}", "attr4": f"v{n}", "event_day": day}
        for first_id, day in ((0, monday), (100_000, monday + timedelta(days=7)))
        for n in [*range(first_id, first_id + 160_000), *[7] * 850, *[8] * 380]
    ]
    payments = [
        {**row, "amount_paid": Decimal(n % 9973) / 100}
        for n, row in enumerate(rows[::9])
    ]
    warehouse_dir = tmp_path_factory.mktemp("crowded")
    return write_warehouse(
        warehouse_dir, mobile_activity=rows, web_events=rows[::4], payments=payments
    )


@pytest.fixture(params=["typical", "odd", "empty", "crowded"])
def source(request):
    return request.getfixturevalue(f"{request.param}_source")


def pair_estimates_with_exact(result_df, source, exact_sql, num_key_cols):
    """Assert that the row keys match, then return the (estimated, exact) values for each row."""
    estimated = sorted_rows(result_df)
    exact = sorted_rows(run_sql(source, exact_sql))
    assert [row[:num_key_cols] for row in estimated] == [
        row[:num_key_cols] for row in exact
    ]
    return [
        (a[num_key_cols:], b[num_key_cols:])
        for a, b in zip(estimated, exact, strict=True)
    ]


def approx_count(count):
    return pytest.approx(count, abs=max(0.05 * count, 2) if count else 0)


def test_active_users_are_within_five_percent(spark, source):
    result_df = reach.approx_mau_calendar(spark, source)
    assert not any("activity" in file for file in result_df.inputFiles())
    for estimates, (dau, mau) in pair_estimates_with_exact(
        result_df, source, sql.EXACT_ACTIVE_USERS_SQL, 2
    ):
        assert estimates == (approx_count(dau), approx_count(mau))


def test_visitors_are_within_five_percent(spark, source):
    result_df = reach.approx_period_reach(spark, source)
    for estimates, (pageviews, visitors) in pair_estimates_with_exact(
        result_df, source, sql.EXACT_PERIOD_REACH_SQL, 3
    ):
        assert estimates == (pageviews, approx_count(visitors))
        assert estimates[1] >= 1


def test_returning_device_error_is_within_three_percent_of_union(spark, source):
    result_df = reach.approx_weekly_return(spark, source)
    assert not any("activity" in file for file in result_df.inputFiles())
    for (base, returning), exact in pair_estimates_with_exact(
        result_df, source, sql.EXACT_WEEKLY_RETURN_SQL, 3
    ):
        device_count, intersection_count, union_count = exact
        assert base == approx_count(device_count)
        assert returning == pytest.approx(
            intersection_count, abs=max(0.03 * union_count, 2)
        )
        assert 0 <= returning <= base


def test_percentiles_are_observed_totals_within_rank_tolerance(spark, source):
    groups = defaultdict(list)
    for app, month, _, total in sorted_rows(run_sql(source, MONTHLY_PAYER_TOTALS_SQL)):
        groups[app, month].append(total)

    rows = sorted_rows(distributions.approx_spend_percentiles(spark, source))
    assert [row[:3] for row in rows] == [
        (*key, len(totals)) for key, totals in groups.items()
    ]
    for app, month, payer_count, *values in rows:
        totals = sorted(groups[app, month])
        for quantile, value in zip((0.5, 0.9, 0.99), values, strict=True):
            assert value in totals
            assert bisect_right(totals, value) >= (quantile - 0.005) * payer_count
            assert bisect_left(totals, value) <= (quantile + 0.005) * payer_count


def test_detects_heavy_hitters_and_excludes_infrequent_ids(spark, source):
    heavy_hitters = {
        row[:2]: row[2:]
        for row in sorted_rows(distributions.approx_heavy_ids(spark, source))
    }
    for table, user_id, row_count, total in sorted_rows(
        run_sql(source, sql.EXACT_ID_ROWS_SQL)
    ):
        estimate = heavy_hitters.pop((table, user_id), None)
        if estimate is None:
            assert row_count < 0.005 * total
        else:
            assert row_count >= 0.0025 * total
            assert estimate == (
                pytest.approx(row_count, abs=max(0.001 * total, 1)),
                total,
            )
    assert not heavy_hitters
