"""DuckDB reference queries for testing the quality checks with their default arguments."""

from playtally.plans.cards.sql import SERVER_PURCHASES_SQL

_DAY_COLUMNS = {
    "mobile_activity": "event_day",
    "web_events": "event_day",
    "player_logins": "login_time",
    "payments": "event_day",
    "app_installs": "first_seen",
    "server_events": "event_day",
    "tournament_entries": "tourn_close_time",
    "ad_revenue": "event_date",
    "studio_reports": "event_day",
}
_DATED_ROWS = " UNION ALL BY NAME ".join(
    f"SELECT '{table}' AS source_table, CAST({day} AS DATE) AS d, COLUMNS('loaded_at|studio') "
    f"FROM {table}"
    for table, day in _DAY_COLUMNS.items()
)

SOURCE_READINESS_CHECK_SQL = f"""
WITH arrived AS (
    SELECT coalesce('studio_' || studio, source_table) AS feed, d
    FROM ({_DATED_ROWS}) WHERE loaded_at <= '2024-05-01 09:00:00'
),
expected AS (
    SELECT unnest(['mobile_activity', 'web_events', 'player_logins', 'payments', 'app_installs',
                   'server_events', 'tournament_entries', 'ad_revenue', 'studio_cash',
                   'studio_bingo', 'studio_poker', 'studio_reels']) AS feed,
           DATE '2024-04-28' + CAST(range AS INT) AS event_day
    FROM range(3)
)
SELECT feed, event_day, count(*) FILTER (d = event_day) AS row_count,
       count(*) FILTER (event_day - d IN (7, 14, 21, 28)) / 4 AS usual_count,
       CASE WHEN row_count = 0 THEN 'missing' WHEN 2 * row_count < usual_count THEN 'low'
            ELSE 'ok' END AS status
FROM expected LEFT JOIN arrived USING (feed) GROUP BY 1, 2
"""

SOURCE_QUALITY_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS source_table, count(*) AS row_count,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))
               - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM {table}))
               AS resent_rows,
           count(*) - count(d) AS null_day_rows,
           count(*) FILTER (d > CAST(loaded_at AS DATE)) AS future_rows,
           count(d) FILTER (d NOT IN (SELECT thedate FROM dim_date)) AS off_calendar_rows,
           min(d) AS first_day, max(d) AS last_day
    FROM (SELECT CAST({day} AS DATE) AS d, loaded_at FROM {table})
    """ for table, day in _DAY_COLUMNS.items())

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH lags AS (
    SELECT source_table,
           CAST(loaded_at + INTERVAL 15 HOUR - INTERVAL 1 MICROSECOND AS DATE) - d AS lag
    FROM ({_DATED_ROWS}) WHERE d IS NOT NULL
)
SELECT source_table, CAST(greatest(lag, 1) AS INT) AS lag_days, count(*) AS row_count,
       sum(row_count) OVER (PARTITION BY source_table ORDER BY lag_days)
           / sum(row_count) OVER (PARTITION BY source_table) AS cumulative_share,
       lag_days > 3 AS missed_by_refresh
FROM lags GROUP BY 1, 2
"""

KPI_TABLE_AUDIT_SQL = """
SELECT * FROM (
    SELECT event_day, app_name,
           CASE WHEN event_day IS NULL OR app_name IS NULL THEN 'no_key'
                WHEN event_day >= '2024-05-01' THEN 'future'
                WHEN count(*) > 1 THEN 'conflict'
                WHEN sum(copies) > 1 THEN 'repeated' END AS finding,
           CAST(sum(copies) AS BIGINT) AS stored_rows
    FROM (SELECT *, count(*) AS copies FROM app_daily_metrics GROUP BY ALL) GROUP BY 1, 2
) WHERE finding IS NOT NULL
UNION ALL
SELECT *, 'missing', 0 FROM (
    SELECT thedate, app_name
    FROM dim_date JOIN app_daily_metrics ON thedate BETWEEN event_day AND '2024-04-29'
    WHERE app_name IS NOT NULL
    EXCEPT SELECT event_day, app_name FROM app_daily_metrics
)
"""

LATE_DATA_RESTATEMENT_SQL = """
WITH entries AS (
    SELECT *, loaded_at <= event_day + INTERVAL 81 HOUR AS in_time
    FROM (
        SELECT app, event_day, loaded_at, left(synthetic_id, 80) AS id, 0 AS paid
        FROM mobile_activity
        UNION ALL SELECT app, event_day, loaded_at, NULL, coalesce(amount_paid, 0) FROM payments
    )
    WHERE app IS NOT NULL AND event_day BETWEEN '2024-01-01' AND '2024-04-27'
)
SELECT app, event_day, count(DISTINCT id) FILTER (in_time) AS dau_frozen,
       count(DISTINCT id) AS dau_final,
       CAST(sum(if(in_time, paid, 0)) AS DECIMAL(18, 2)) AS bookings_frozen,
       CAST(sum(paid) AS DECIMAL(18, 2)) AS bookings_final
FROM entries GROUP BY 1, 2 HAVING dau_frozen <> dau_final OR bookings_frozen <> bookings_final
"""

REPORTED_DAU_RECONCILIATION_SQL = """
WITH entries AS (
    SELECT event_day, coalesce(daily_active_users, 0) AS claimed, NULL AS user_id
    FROM studio_reports WHERE studio = 'poker'
    UNION ALL
    SELECT CAST(login_time AS DATE), NULL, user_id FROM player_logins WHERE app = 'Poker'
)
SELECT event_day, CAST(sum(claimed) AS BIGINT) AS reported_users,
       if(count(*) > count(claimed), count(DISTINCT user_id), NULL) AS measured_users,
       reported_users - measured_users AS difference,
       CASE WHEN reported_users IS NULL THEN 'no_report'
            WHEN measured_users IS NULL THEN 'no_logins'
            WHEN 10 * abs(difference) <= measured_users THEN 'close' ELSE 'apart' END AS status
FROM entries WHERE event_day IS NOT NULL GROUP BY event_day
"""

INSTALL_ACTIVITY_RECONCILIATION_SQL = """
WITH players AS (
    SELECT app, synthetic_id, CAST(min(first_seen) AS DATE) AS installed, min(event_day) AS played
    FROM (FROM app_installs UNION ALL BY NAME FROM mobile_activity)
    WHERE app IS NOT NULL AND synthetic_id IS NOT NULL GROUP BY 1, 2
)
SELECT app, CAST(date_trunc('month', coalesce(installed, played)) AS DATE) AS month_start,
       CASE WHEN installed IS NULL THEN 'no_install' WHEN played IS NULL THEN 'no_activity'
            WHEN played = installed THEN 'same_day' WHEN played < installed THEN 'active_first'
            ELSE 'installed_first' END AS status,
       count(*) AS players, CAST(max(abs(played - installed)) AS INT) AS max_gap_days
FROM players WHERE month_start IS NOT NULL GROUP BY 1, 2, 3
"""

CLIENT_SERVER_RECONCILIATION_SQL = f"""
WITH purchases AS (
    SELECT false AS by_client, event_id, event_day, device_id, amount FROM ({SERVER_PURCHASES_SQL})
    UNION
    SELECT true, payment_id, event_day, synthetic_id, amount_paid
    FROM payments WHERE app = 'SpinApp'
)
SELECT event_day, device_id, count(*) FILTER (by_client) AS client_count,
       count(*) FILTER (NOT by_client) AS server_count,
       CAST(sum(if(by_client, amount, 0)) AS DECIMAL(18, 2)) AS client_amount,
       CAST(sum(if(by_client, 0, amount)) AS DECIMAL(18, 2)) AS server_amount,
       CASE 0 WHEN client_count THEN 'server_only' WHEN server_count THEN 'client_only'
              ELSE 'differs' END AS status
FROM purchases WHERE event_day IS NOT NULL AND device_id IS NOT NULL AND amount IS NOT NULL
GROUP BY 1, 2 HAVING client_count <> server_count OR client_amount <> server_amount
"""

ID_TRUNCATION_COLLISIONS_SQL = """
SELECT source_table, left(id, 80) AS cut_id, count(DISTINCT id) AS whole_ids,
       count(*) AS row_count, CAST(max(length(id)) AS INT) AS longest_length
FROM (
    SELECT 'mobile_activity' AS source_table, synthetic_id AS id FROM mobile_activity
    UNION ALL SELECT 'web_events', attr4 FROM web_events
)
GROUP BY 1, 2 HAVING whole_ids > 1
"""

DAU_ANOMALY_FLAGS_SQL = """
WITH daily AS (
    SELECT app, coalesce(country, 'unknown') AS country, event_day AS d,
           count(DISTINCT synthetic_id) AS devices
    FROM mobile_activity WHERE app IS NOT NULL GROUP BY 1, 2, 3
),
compared AS (
    SELECT *, thedate - unnest([0, 7, 14, 21, 28]) AS d
    FROM (SELECT DISTINCT app, country, thedate FROM daily JOIN dim_date ON thedate >= d)
    WHERE thedate BETWEEN '2024-01-29' AND '2024-04-30'
)
SELECT app, country, thedate AS event_day,
       max(coalesce(devices, 0)) FILTER (d = thedate) AS active_devices,
       median(coalesce(devices, 0)) FILTER (d < thedate) AS expected_devices,
       CASE WHEN 2 * active_devices < expected_devices THEN 'drop'
            WHEN 2 * active_devices > 3 * expected_devices THEN 'spike' ELSE 'normal' END AS flag
FROM compared LEFT JOIN daily USING (app, country, d)
GROUP BY 1, 2, 3 HAVING expected_devices >= 5
"""
