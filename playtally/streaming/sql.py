"""DuckDB reference queries for tests: each streaming job's expected output after all input."""

from playtally.plans.cards.sql import ALL_ACTIVITY_SQL, SERVER_PURCHASES_SQL

STREAM_ACTIVITY_UNION_SQL = ALL_ACTIVITY_SQL

STREAM_TRAILING_MAU_SQL = """
SELECT app, CAST(login_time AS DATE) + CAST(age AS INT) AS event_day,
       count(DISTINCT user_id) FILTER (age = 0) AS daily_active_users,
       count(DISTINCT user_id) AS monthly_active_users
FROM (SELECT *, unnest(range(30)) AS age FROM player_logins WHERE user_id IS NOT NULL)
WHERE event_day <= '2024-04-30' GROUP BY 1, 2
"""

STREAM_FIRST_SEEN_INSTALLS_SQL = """
SELECT app, first_day, count(*) AS installs
FROM (SELECT app, synthetic_id, min(event_day) AS first_day FROM mobile_activity GROUP BY ALL)
WHERE app IS NOT NULL AND synthetic_id IS NOT NULL AND first_day IS NOT NULL GROUP BY ALL
"""

STREAM_MOBILE_KPIS_SQL = """
SELECT event_day, if(app = 'PalaceApp', 'Palace', app) AS app_name,
       CAST(coalesce(sum(amount_paid), 0) AS DECIMAL(18, 2)) AS transactional_bookings,
       count(DISTINCT left(player, 80)) AS daily_active_users, count(DISTINCT installer) AS installs
FROM (
    SELECT app, event_day, synthetic_id AS player FROM mobile_activity
    UNION ALL BY NAME SELECT app, event_day, amount_paid FROM payments
    UNION ALL BY NAME
    SELECT app, CAST(first_seen AS DATE) AS event_day, synthetic_id AS installer FROM app_installs
)
WHERE app IN ('Casino', 'Solitaire', 'PalaceApp') AND event_day IS NOT NULL GROUP BY 1, 2
"""

STREAM_HOURLY_VISITORS_SQL = """
SELECT attr1 AS site, date_trunc('hour', event_time) AS hour_start,
       count(DISTINCT event_id) AS pageviews, count(DISTINCT left(attr4, 80)) AS visitors
FROM web_events
WHERE event_name = 'pageview' AND attr1 IS NOT NULL
  AND loaded_at BETWEEN event_time AND event_time + INTERVAL 72 HOUR
GROUP BY 1, 2
"""

STREAM_BOOKINGS_ONCE_SQL = """
SELECT app, event_day, count(*) AS payment_count, count(*) FILTER (amount_paid < 0) AS refund_count,
       CAST(sum(amount_paid) AS DECIMAL(18, 2)) AS bookings
FROM (SELECT DISTINCT payment_id, app, event_day, amount_paid FROM payments)
WHERE app IS NOT NULL AND event_day IS NOT NULL AND amount_paid IS NOT NULL GROUP BY 1, 2
"""

STREAM_BLOCKLIST_BOOKINGS_SQL = f"""
SELECT event_day, count(amount) FILTER (allowed) AS booked_rows,
       count(amount) FILTER (NOT allowed) AS held_rows, count(*) - count(amount) AS malformed_rows,
       CAST(coalesce(sum(amount) FILTER (allowed), 0) AS DECIMAL(18, 2)) AS bookings
FROM ({SERVER_PURCHASES_SQL}) WHERE event_day IS NOT NULL GROUP BY event_day
"""

STREAM_INSTALL_PAYMENTS_SQL = """
SELECT DISTINCT app, synthetic_id, first_seen, payment_id, paid_at, amount_paid,
       (epoch_us(paid_at) - epoch_us(first_seen)) // 1000000 AS seconds_to_pay
FROM app_installs JOIN payments USING (app, synthetic_id)
WHERE synthetic_id NOT IN ('', '00000000-0000-0000-0000-000000000000') AND amount_paid > 0
  AND paid_at >= first_seen AND paid_at < first_seen + INTERVAL 168 HOUR
"""

LATE_OR_EARLY_PAGE_VIEWS_SQL = """
SELECT * FROM web_events
WHERE event_name = 'pageview' AND attr1 IS NOT NULL
  AND (loaded_at BETWEEN event_time AND event_time + INTERVAL 72 HOUR) IS NOT TRUE
"""

REJECTED_PAYMENTS_SQL = """
SELECT * FROM payments WHERE app IS NULL OR event_day IS NULL OR amount_paid IS NULL
"""
