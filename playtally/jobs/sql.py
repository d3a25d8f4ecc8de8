"""DuckDB reference queries for tests: each batch job's expected output with default arguments."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from playtally.plans.cards.sql import (
    ALL_ACTIVITY_SQL,
    KPI_CARDS_SQL,
    SERVER_PURCHASES_SQL,
    cards_sql,
)
from playtally.sources.tables import BLOCKLIST, DATED_FEEDS


def _retained_rows_sql(stored: str, first_day: date) -> str:
    return f"""
    SELECT * FROM ({stored})
    WHERE (event_day >= DATE '{first_day}' OR app_name IN ('Poker', 'Reels')) IS NOT TRUE
    """


def _apply_refresh_sql(stored: str, run_day: date) -> str:
    first = run_day - timedelta(days=3)
    last = run_day - timedelta(days=1)
    as_of_ctes = ", ".join(
        f"{table.name} AS (FROM main.{table.name} WHERE loaded_at <= '{run_day} 09:00:00')"
        for table in (*DATED_FEEDS, BLOCKLIST)
    )
    return f"""
    {_retained_rows_sql(stored, first)}
    UNION ALL
    (WITH {as_of_ctes} SELECT *, DATE '{run_day}' FROM ({cards_sql(first=str(first), last=str(last))}))
    """


ACTIVITY_UNION_SQL = f"""
SELECT * FROM ({ALL_ACTIVITY_SQL}) WHERE event_day BETWEEN '2024-03-28' AND '2024-04-30'
"""

DAILY_KPI_REFRESH_SQL = f"""
{_retained_rows_sql("FROM app_daily_metrics", date(2024, 4, 28))} UNION ALL ({KPI_CARDS_SQL})
"""

KPI_REFRESH_PREVIEW_SQL = f"""
WITH removed AS (
    FROM app_daily_metrics EXCEPT ALL ({_retained_rows_sql("FROM app_daily_metrics", date(2024, 4, 28))})
)
SELECT event_day, app_name, count(*) FILTER (NOT is_card) AS rows_before,
       CAST(sum(transactional_bookings) FILTER (NOT is_card) AS DECIMAL(18, 2)) AS bookings_before,
       max(transactional_bookings) FILTER (is_card) AS bookings_after,
       CASE WHEN bool_and(is_card) THEN 'added' WHEN bool_or(is_card) THEN 'replaced'
            ELSE 'dropped' END AS change
FROM (SELECT *, false AS is_card FROM removed UNION ALL SELECT *, true FROM ({KPI_CARDS_SQL}))
GROUP BY 1, 2
"""

KPI_REFRESH_CATCH_UP_SQL = reduce(
    _apply_refresh_sql,
    (date(2024, 4, 25) + timedelta(days=offset) for offset in range(7)),
    "SELECT *, CAST(NULL AS DATE) AS run_day FROM app_daily_metrics",
)

KPI_BACKFILL_SQL = f"""
SELECT * FROM app_daily_metrics WHERE (event_day BETWEEN '2024-01-01' AND '2024-04-30') IS NOT TRUE
UNION ALL ({cards_sql(first="2024-01-01")})
"""

KPI_UPSERT_SQL = f"""
WITH fresh AS ({KPI_CARDS_SQL}),
stored AS (
    SELECT * FROM app_daily_metrics
    WHERE event_day IS NOT NULL AND app_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_day, app_name
        ORDER BY transactional_bookings DESC NULLS LAST, daily_active_users DESC NULLS LAST,
                 monthly_active_users DESC NULLS LAST, installs DESC NULLS LAST,
                 user_acquisition_spend DESC NULLS LAST, advertising_revenue DESC NULLS LAST
    ) = 1
)
SELECT *, 'kept' AS action FROM stored ANTI JOIN fresh USING (event_day, app_name)
UNION ALL SELECT *, 'updated' FROM fresh SEMI JOIN stored USING (event_day, app_name)
UNION ALL SELECT *, 'inserted' FROM fresh ANTI JOIN stored USING (event_day, app_name)
"""

DAILY_KPI_REPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY c.event_day DESC, c.app_name) AS INT) AS position,
       c.*,
       CAST(c.transactional_bookings + coalesce(c.advertising_revenue, 0) AS DECIMAL(18, 2))
           AS total_revenue,
       b.transactional_bookings AS bookings_week_before,
       b.daily_active_users AS dau_week_before
FROM ({KPI_CARDS_SQL}) c
LEFT JOIN ({cards_sql(first="2024-04-21", last="2024-04-23")}) b
       ON b.app_name = c.app_name AND b.event_day = c.event_day - 7
"""

FIRST_SEEN_MERGE_SQL = """
SELECT app, user_id,
       CAST(min(login_time) AS DATE) AS first_day,
       CAST(max(login_time) AS DATE) AS last_day,
       first(platform ORDER BY login_time, platform NULLS LAST) AS first_platform
FROM player_logins WHERE user_id IS NOT NULL AND login_time IS NOT NULL
GROUP BY app, user_id
"""

AD_REPORT_MERGE_SQL = """
SELECT placement_id, CAST(event_date AS DATE) AS report_day,
       vendor, app, platform, impressions, revenue, loaded_at
FROM ad_revenue WHERE event_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY placement_id, report_day
    ORDER BY loaded_at DESC, revenue DESC NULLS LAST, impressions DESC NULLS LAST,
             vendor DESC NULLS LAST, app DESC NULLS LAST, platform DESC NULLS LAST
) = 1
"""

PURCHASE_EVENT_VALIDATION_SQL = f"""
SELECT event_id, event_day, device_id, raw_amount, amount,
       CASE WHEN event_day IS NULL THEN 'no_day' WHEN device_id IS NULL THEN 'no_device'
            WHEN raw_amount IS NULL THEN 'no_amount' WHEN amount IS NULL THEN 'bad_amount'
            ELSE 'valid' END AS status,
       count(*) AS copies
FROM ({SERVER_PURCHASES_SQL}) GROUP BY ALL
"""

PLAYER_PROFILES_SQL = """
WITH players AS (
    SELECT app, synthetic_id FROM mobile_activity
    UNION SELECT app, synthetic_id FROM app_installs
    UNION SELECT app, synthetic_id FROM payments
),
installed AS (
    SELECT app, synthetic_id, CAST(min(first_seen) AS DATE) AS install_day
    FROM app_installs GROUP BY ALL
),
played AS (
    SELECT app, synthetic_id, min(event_day) AS first_active_day,
           max(event_day) AS last_active_day, count(DISTINCT event_day) AS days
    FROM mobile_activity GROUP BY ALL
),
favourite AS (
    SELECT app, synthetic_id, platform AS main_platform
    FROM mobile_activity WHERE platform IS NOT NULL AND event_day IS NOT NULL
    GROUP BY app, synthetic_id, platform
    QUALIFY row_number() OVER (
        PARTITION BY app, synthetic_id ORDER BY count(DISTINCT event_day) DESC, platform
    ) = 1
),
paid AS (SELECT app, synthetic_id, sum(amount_paid) AS total FROM payments GROUP BY ALL)
SELECT app, synthetic_id, install_day, first_active_day, last_active_day,
       CAST(coalesce(days, 0) AS INT) AS active_days, main_platform,
       CAST(coalesce(total, 0) AS DECIMAL(18, 2)) AS bookings,
       EXISTS (FROM blocklist WHERE hold_back_id = players.synthetic_id) AS blocklisted
FROM players
LEFT JOIN installed USING (app, synthetic_id)
LEFT JOIN played USING (app, synthetic_id)
LEFT JOIN favourite USING (app, synthetic_id)
LEFT JOIN paid USING (app, synthetic_id)
WHERE app IS NOT NULL AND synthetic_id IS NOT NULL
"""

FEED_DAY_LOAD_SQL = """
SELECT source_table, CAST(moment AS DATE) AS source_day, count(*) AS row_count,
       count(*) FILTER (loaded_at > '2024-04-30 09:00:00') AS appended_rows,
       max(loaded_at) AS last_loaded_at
FROM (
    SELECT 'player_logins' AS source_table, login_time AS moment, loaded_at FROM player_logins
    UNION ALL SELECT 'app_installs', first_seen, loaded_at FROM app_installs
    UNION ALL SELECT 'tournament_entries', tourn_close_time, loaded_at FROM tournament_entries
    UNION ALL SELECT 'ad_revenue', event_date, loaded_at FROM ad_revenue
    UNION ALL
    SELECT 'web_events', if(attr1 = 'cash.example', event_time, event_day), loaded_at
    FROM web_events
)
GROUP BY 1, 2
"""
