"""DuckDB reference SQL for testing the acquisition queries with their default arguments."""

NEW_PLAYERS_SQL = """
SELECT app, synthetic_id, first_seen, CAST(first_seen AS DATE) AS install_day,
       coalesce(channel, 'unknown') AS channel
FROM app_installs WHERE app IS NOT NULL AND synthetic_id IS NOT NULL AND first_seen IS NOT NULL
QUALIFY first_seen >= '2024-01-01' AND row_number() OVER (
    PARTITION BY app, synthetic_id ORDER BY first_seen, coalesce(channel, 'unknown')
) = 1
"""

INSTALLS_FROM_FIRST_LOGIN_SQL = """
WITH firsts AS (
    SELECT app, coalesce(platform, 'unknown') AS platform, user_id,
           CAST(min(login_time) AS DATE) AS first_day
    FROM player_logins WHERE user_id IS NOT NULL AND login_time IS NOT NULL GROUP BY 1, 2, 3
)
SELECT app, platform, first_day, count(*) AS installs,
       count(*) FILTER (NOT EXISTS (
           FROM player_logins l WHERE l.user_id = f.user_id AND l.login_time < f.first_day
       )) AS new_to_publisher,
       CAST(sum(count(*)) OVER (PARTITION BY app, platform ORDER BY first_day) AS BIGINT)
           AS installs_to_date
FROM firsts f GROUP BY 1, 2, 3
"""

INSTALLS_BY_CHANNEL_SQL = """
WITH records AS (
    SELECT app, CAST(first_seen AS DATE) AS install_day, coalesce(channel, 'unknown') AS channel,
           coalesce('device ' || synthetic_id, 'account ' || user_id) AS player,
           install_day > min(install_day) OVER (PARTITION BY app, player) AS again
    FROM app_installs WHERE app IS NOT NULL AND first_seen IS NOT NULL AND player IS NOT NULL
)
SELECT app, install_day, channel, count(DISTINCT player) AS installs,
       count(DISTINCT player) FILTER (NOT again) AS first_installs,
       count(DISTINCT player) FILTER (again) AS reinstalls
FROM records GROUP BY ALL
"""

COHORT_RETENTION_SQL = f"""
SELECT p.app, install_day, age_days, count(DISTINCT p.synthetic_id) AS cohort_size,
       count(DISTINCT a.synthetic_id) AS retained, retained / cohort_size AS retention
FROM (SELECT *, unnest([1, 3, 7, 14, 30]) AS age_days FROM ({NEW_PLAYERS_SQL})) p
LEFT JOIN mobile_activity a
       ON a.app = p.app AND a.synthetic_id = p.synthetic_id AND event_day = install_day + age_days
WHERE install_day + age_days <= '2024-04-30' GROUP BY 1, 2, 3
"""

COHORT_LIFETIME_VALUE_SQL = f"""
SELECT p.app, channel, CAST(date_trunc('week', install_day) AS DATE) AS cohort_week, horizon_days,
       count(DISTINCT p.synthetic_id) AS installs,
       count(DISTINCT p.synthetic_id) FILTER (amount_paid > 0) AS payers,
       CAST(coalesce(sum(amount_paid), 0) AS DECIMAL(18, 2)) AS bookings,
       CAST(bookings AS DOUBLE) / installs AS value_per_install
FROM (SELECT *, unnest([1, 7, 30, 60]) AS horizon_days FROM ({NEW_PLAYERS_SQL})) p
LEFT JOIN payments m
       ON m.app = p.app AND m.synthetic_id = p.synthetic_id
      AND event_day >= install_day AND event_day < install_day + horizon_days
WHERE cohort_week + 5 + horizon_days <= '2024-04-30' GROUP BY 1, 2, 3, 4
"""

INSTALL_PURCHASE_FUNNEL_SQL = f"""
WITH journeys AS (
    SELECT p.app, p.synthetic_id, channel, count(DISTINCT CAST(paid_at AS DATE)) AS buying_days,
           min(epoch_us(paid_at) - epoch_us(first_seen)) / 3.6e9 AS hours
    FROM ({NEW_PLAYERS_SQL}) p
    LEFT JOIN payments m ON m.app = p.app AND m.synthetic_id = p.synthetic_id
                        AND amount_paid > 0 AND paid_at >= first_seen
    GROUP BY ALL
)
SELECT app, channel, count(*) AS installs, count(hours) AS buyers,
       count(*) FILTER (buying_days > 1) AS repeat_buyers, buyers / installs AS conversion,
       median(hours) AS median_hours
FROM journeys GROUP BY 1, 2
"""

BOOKINGS_BY_INSTALL_CHANNEL_SQL = """
WITH channels AS (
    SELECT app, synthetic_id, first_seen AS paid_at, min(coalesce(channel, 'unknown')) AS credit
    FROM app_installs WHERE first_seen IS NOT NULL GROUP BY ALL
),
credited AS (
    FROM payments ASOF LEFT JOIN channels USING (app, synthetic_id, paid_at)
    WHERE app IS NOT NULL AND synthetic_id IS NOT NULL
      AND paid_at IS NOT NULL AND amount_paid IS NOT NULL
)
SELECT app, CAST(date_trunc('month', paid_at) AS DATE) AS month_start,
       coalesce(credit, 'unattributed') AS channel, count(*) AS payment_rows,
       count(DISTINCT synthetic_id) AS payers, CAST(sum(amount_paid) AS DECIMAL(18, 2)) AS bookings
FROM credited GROUP BY ALL
"""

ACQUISITION_EFFICIENCY_SQL = """
WITH reports AS (
    FROM studio_reports WHERE studio = 'poker' AND campaign_id IS NOT NULL AND event_day IS NOT NULL
),
entries AS (
    SELECT campaign_id, event_day AS d, 0 AS gained, 0 AS spent,
           coalesce(transactional_bookings, 0) + coalesce(advertising_revenue, 0) AS earned
    FROM reports
    UNION ALL
    SELECT campaign_id, event_day - 1, coalesce(previous_day_installs, 0),
           coalesce(previous_day_ua_spend, 0), 0
    FROM reports
)
SELECT campaign_id, CAST(date_trunc('week', d) AS DATE) AS week_start,
       CAST(sum(gained) AS BIGINT) AS installs, CAST(sum(spent) AS DECIMAL(18, 2)) AS spend,
       CAST(sum(earned) AS DECIMAL(18, 2)) AS revenue,
       if(installs > 0, CAST(spend AS DOUBLE) / installs, NULL) AS cost_per_install,
       if(spend > 0, CAST(revenue AS DOUBLE) / spend, NULL) AS return_on_spend,
       CAST(sum(revenue - spend) OVER (PARTITION BY campaign_id ORDER BY week_start)
            AS DECIMAL(18, 2)) AS margin_to_date
FROM entries GROUP BY 1, 2
"""
