"""DuckDB reference SQL for user activity and the KPI cards, with one join per metric.

Tests compare the Spark results against these queries, which share no code with the Spark plans.
"""

from __future__ import annotations

ALL_ACTIVITY_SQL = """
SELECT DISTINCT app, event_day, left(id, 80) AS user_id
FROM (
    SELECT app, event_day, synthetic_id AS id FROM mobile_activity
    WHERE app IN ('Casino', 'Solitaire', 'PalaceApp', 'SpinApp', 'Duels')
    UNION ALL
    SELECT CASE attr1 WHEN 'portal.example' THEN 'Portal' WHEN 'cash.example' THEN 'CashGames' END,
           if(attr1 = 'cash.example', CAST(event_time AS DATE), event_day),
           attr4
    FROM web_events WHERE event_name = 'pageview'
    UNION ALL
    SELECT CASE WHEN app IN ('Slots', 'Poker') THEN app
                WHEN app = 'Canvas' AND platform = 'canvas' AND activity = 'casino' THEN app
                WHEN app = 'Bingo' AND platform = 'pc' THEN 'BingoCanvas'
                WHEN app = 'Bingo' AND platform <> 'portal_pc' THEN 'BingoMobile' END,
           CAST(login_time AS DATE),
           CAST(user_id AS VARCHAR)
    FROM player_logins
)
WHERE app IS NOT NULL AND event_day IS NOT NULL
"""

SERVER_PURCHASES_SQL = r"""
SELECT event_id, event_day, attr24 AS device_id, attr9 AS raw_amount,
       CASE WHEN regexp_full_match(attr9, '-?[0-9]{1,12}(\.[0-9]{1,2})?')
            THEN TRY_CAST(attr9 AS DECIMAL(18, 2)) END AS amount,
       coalesce(attr24 NOT IN (SELECT hold_back_id FROM blocklist), false) AS allowed
FROM server_events WHERE event_type_id = 10
"""


def cards_sql(first: str = "2024-04-28", last: str = "2024-04-30") -> str:
    """Return the SQL query for all card rows between the dates `first` and `last`, inclusive."""
    return f"""
    WITH active AS (
        SELECT CASE app WHEN 'PalaceApp' THEN 'Palace' WHEN 'SpinApp' THEN 'SpinSlots' ELSE app END
                   AS app_name, event_day, user_id
        FROM ({ALL_ACTIVITY_SQL})
    ),
    calendar AS (
        SELECT thedate AS event_day FROM dim_date WHERE thedate BETWEEN '{first}' AND '{last}'
    ),
    reports AS (
        SELECT *,
               CASE studio WHEN 'cash' THEN 'CashGames' WHEN 'poker' THEN 'Poker'
                           WHEN 'reels' THEN 'Reels' WHEN 'bingo' THEN
                   CASE WHEN coalesce(platform, 'portal_pc') = 'portal_pc' THEN NULL
                        WHEN app = 'SLOTS' THEN 'Slots' WHEN platform = 'pc' THEN 'BingoCanvas'
                        WHEN platform IN ('kindle', 'kindlep', 'androidp', 'androidap', 'androidt',
                                          'androidat', 'iphone', 'ipad') THEN 'BingoMobile' END
               END AS app_name
        FROM studio_reports
    ),
    reported AS (
        SELECT app_name, event_day,
               sum(CASE studio WHEN 'bingo' THEN new_users WHEN 'poker' THEN previous_day_installs
                               WHEN 'reels' THEN installs END) AS reported_installs,
               sum(daily_active_users) FILTER (studio = 'reels') AS reported_users,
               sum(previous_day_ua_spend) FILTER (studio = 'poker') AS reported_spend,
               sum(advertising_revenue) FILTER (studio = 'poker') AS reported_ads
        FROM reports GROUP BY 1, 2
    ),
    booked AS (
        SELECT app_name, event_day, sum(amount) AS bookings
        FROM (
            SELECT CASE WHEN app IN ('Casino', 'Solitaire') THEN app
                        WHEN app = 'PalaceApp' THEN 'Palace' WHEN device <> 'web' THEN NULL
                        WHEN app = 'Portal' THEN app
                        WHEN app = 'Canvas' AND payment_type_id IN (8, 13) THEN app END AS app_name,
                   event_day, amount_paid AS amount
            FROM payments
            UNION ALL
            SELECT app_name, event_day, CASE studio WHEN 'cash' THEN nar
                   WHEN 'bingo' THEN gross_bookings ELSE transactional_bookings END
            FROM reports
            UNION ALL
            SELECT 'Duels', CAST(tourn_close_time AS DATE), user_revenue
            FROM tournament_entries WHERE game_name IS NOT NULL
            UNION ALL
            SELECT 'SpinSlots', event_day, amount FROM ({SERVER_PURCHASES_SQL}) WHERE allowed
        ) GROUP BY 1, 2
    ),
    installed AS (
        SELECT app_name, CAST(first_seen AS DATE) AS event_day, count(DISTINCT player) AS players
        FROM (
            SELECT if(app = 'PalaceApp', 'Palace', app) AS app_name, first_seen,
                   synthetic_id AS player
            FROM app_installs WHERE app IN ('Casino', 'Solitaire', 'PalaceApp', 'Duels')
            UNION ALL
            SELECT 'SpinSlots', first_seen, synthetic_id FROM app_installs
            WHERE app = 'SpinApp' AND synthetic_id NOT IN (SELECT hold_back_id FROM blocklist)
            UNION ALL
            SELECT app, first_seen, CAST(user_id AS VARCHAR) FROM app_installs
            WHERE app = 'CashGames' OR (app = 'Canvas' AND device = 'web')
            UNION ALL
            SELECT app, min(login_time), CAST(user_id AS VARCHAR) FROM player_logins
            WHERE app = 'Portal' AND platform = 'web' GROUP BY app, user_id
        ) GROUP BY 1, 2
    ),
    advertised AS (
        SELECT app_name, CAST(event_date AS DATE) AS event_day, sum(revenue) AS ads
        FROM (
            SELECT event_date, revenue, unnest(
                CASE WHEN app = 'portal.example' THEN ['Portal']
                     WHEN app = 'solitaire' THEN ['Solitaire']
                     WHEN app = 'casino' AND platform = 'facebook' THEN ['Canvas']
                     WHEN app = 'casino' AND platform IS NOT NULL THEN ['Casino', 'CashGames'] END
            ) AS app_name
            FROM ad_revenue WHERE vendor <> 'OrvelAds'
        ) GROUP BY 1, 2
    ),
    daily AS (SELECT app_name, event_day, count(DISTINCT user_id) AS dau FROM active GROUP BY 1, 2),
    monthly AS (
        SELECT app_name, c.event_day, count(DISTINCT user_id) AS mau
        FROM calendar c JOIN active a ON c.event_day - a.event_day BETWEEN 0 AND 29 GROUP BY 1, 2
    ),
    spine AS (
        SELECT event_day, unnest(['Portal', 'Canvas', 'Casino', 'Solitaire', 'Palace', 'CashGames',
                                  'SpinSlots']) AS app_name
        FROM calendar
        UNION
        SELECT event_day, app_name FROM reported SEMI JOIN calendar USING (event_day)
        UNION
        SELECT event_day, app_name FROM booked
        WHERE app_name = 'Duels' AND event_day BETWEEN '{first}' AND '{last}'
    )
    SELECT event_day, app_name,
           CAST(coalesce(bookings, 0) AS DECIMAL(18, 2)) AS transactional_bookings,
           CAST(coalesce(dau, reported_users, 0) AS BIGINT) AS daily_active_users,
           CASE WHEN app_name <> 'Reels' THEN coalesce(mau, 0) END AS monthly_active_users,
           CAST(coalesce(players, reported_installs, 0) AS BIGINT) AS installs,
           CASE WHEN app_name IN ('Poker', 'Reels')
                THEN CAST(coalesce(reported_spend, 0) AS DECIMAL(18, 2))
           END AS user_acquisition_spend,
           CASE WHEN app_name IN ('Portal', 'Canvas', 'Casino', 'Solitaire', 'CashGames', 'Poker',
                                  'Reels')
                THEN CAST(coalesce(ads, reported_ads, 0) AS DECIMAL(18, 2))
           END AS advertising_revenue
    FROM spine
    LEFT JOIN booked USING (app_name, event_day)
    LEFT JOIN reported USING (app_name, event_day)
    LEFT JOIN installed USING (app_name, event_day)
    LEFT JOIN advertised USING (app_name, event_day)
    LEFT JOIN daily USING (app_name, event_day)
    LEFT JOIN monthly USING (app_name, event_day)
    WHERE app_name IS NOT NULL
    """


def _filtered_cards_sql(*app_names: str) -> str:
    return f"SELECT * FROM ({cards_sql()}) WHERE app_name IN {list(app_names)}"


KPI_CARDS_SQL = cards_sql()
CARD_PORTAL_SQL = _filtered_cards_sql("Portal")
CARD_CANVAS_SQL = _filtered_cards_sql("Canvas")
CARD_MOBILE_APPS_SQL = _filtered_cards_sql("Casino", "Solitaire", "Palace")
CARD_CASH_GAMES_SQL = _filtered_cards_sql("CashGames")
CARD_BINGO_SLOTS_SQL = _filtered_cards_sql("Slots", "BingoCanvas", "BingoMobile")
CARD_POKER_SQL = _filtered_cards_sql("Poker")
CARD_REELS_SQL = _filtered_cards_sql("Reels")
CARD_DUELS_SQL = _filtered_cards_sql("Duels")
CARD_SPIN_SLOTS_SQL = _filtered_cards_sql("SpinSlots")

_CARD_HISTORY = f"""
SELECT *, CAST(transactional_bookings + coalesce(advertising_revenue, 0) AS DECIMAL(18, 2)) AS total
FROM ({cards_sql(first="0001-01-01")})
"""

KPI_MONTHLY_SUMMARY_SQL = f"""
SELECT CAST(date_trunc('month', event_day) AS DATE) AS month_start, app_name, count(*) AS days,
       CAST(sum(transactional_bookings) AS DECIMAL(18, 2)) AS transactional_bookings,
       CAST(sum(advertising_revenue) AS DECIMAL(18, 2)) AS advertising_revenue,
       CAST(sum(user_acquisition_spend) AS DECIMAL(18, 2)) AS user_acquisition_spend,
       CAST(sum(installs) AS BIGINT) AS installs,
       avg(daily_active_users) AS mean_daily_users, max(daily_active_users) AS peak_daily_users,
       last(monthly_active_users ORDER BY event_day) AS closing_monthly_users,
       CAST(sum(total) AS DOUBLE) / nullif(greatest(sum(daily_active_users), 0), 0)
           AS revenue_per_active
FROM ({_CARD_HISTORY}) GROUP BY 1, 2
"""

_DEDUPLICATED_SOURCES = "".join(
    f"{table} AS (SELECT DISTINCT * EXCLUDE (loaded_at) FROM main.{table}), "
    for table in ("payments", "server_events", "tournament_entries", "studio_reports")
)

KPI_REPEAT_INFLATION_SQL = f"""
SELECT event_day, app_name, card.total AS revenue_on_card, once.total AS revenue_once,
       CAST(card.total - once.total AS DECIMAL(18, 2)) AS inflation
FROM ({_CARD_HISTORY}) card
JOIN (
    WITH {_DEDUPLICATED_SOURCES}
    ad_revenue AS (
        SELECT DISTINCT ON (placement_id, CAST(event_date AS DATE)) * FROM main.ad_revenue
        ORDER BY loaded_at DESC, revenue DESC, impressions DESC, vendor DESC, app DESC,
                 platform DESC
    )
    {_CARD_HISTORY}
) once USING (event_day, app_name)
"""
