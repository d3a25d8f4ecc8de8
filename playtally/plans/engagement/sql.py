"""DuckDB reference SQL for testing the engagement queries with their default arguments."""

from playtally.plans.cards.sql import ALL_ACTIVITY_SQL

DAU_BY_APP_DAY_SQL = f"""
SELECT app, event_day, count(DISTINCT user_id) AS daily_active_users,
       bool_or(user_id IS NULL) AS has_unknown_user
FROM ({ALL_ACTIVITY_SQL}) GROUP BY ALL
"""

MAU_FULL_CALENDAR_SQL = f"""
SELECT s.app, thedate AS event_day, count(DISTINCT user_id) AS monthly_active_users
FROM (
    SELECT thedate, unnest(['Casino', 'Solitaire', 'PalaceApp', 'SpinApp', 'Duels', 'Portal',
        'CashGames', 'Slots', 'Poker', 'Canvas', 'BingoCanvas', 'BingoMobile']) AS app
    FROM dim_date
) s
LEFT JOIN ({ALL_ACTIVITY_SQL}) a ON a.app = s.app AND a.event_day BETWEEN thedate - 29 AND thedate
GROUP BY s.app, thedate
"""

STICKINESS_BY_PLATFORM_SQL = """
SELECT app, coalesce(platform, 'unknown') AS platform, thedate AS event_day,
       count(DISTINCT synthetic_id) FILTER (a.event_day = thedate) AS daily_active,
       count(DISTINCT synthetic_id) FILTER (a.event_day >= thedate - 6) AS weekly_active,
       count(DISTINCT synthetic_id) AS monthly_active,
       daily_active / monthly_active AS stickiness
FROM dim_date JOIN mobile_activity a ON a.event_day BETWEEN thedate - 29 AND thedate
WHERE app IS NOT NULL AND synthetic_id IS NOT NULL
GROUP BY 1, 2, 3
"""

ACTIVE_DAYS_HISTOGRAM_SQL = f"""
WITH people AS (
    SELECT app, user_id, CAST(count(*) AS INT) AS active_days FROM ({ALL_ACTIVITY_SQL})
    WHERE user_id IS NOT NULL AND event_day BETWEEN '2024-04-01' AND '2024-04-30' GROUP BY ALL
)
SELECT app, active_days, count(*) AS users,
       (SELECT count(*) FROM people o WHERE o.app = p.app AND o.active_days >= p.active_days)
           AS users_at_least,
       users / (SELECT count(*) FROM people o WHERE o.app = p.app) AS share
FROM people p GROUP BY app, active_days
"""

ACTIVE_USERS_SUBTOTALS_SQL = """
SELECT month_start, app, platform, country, count(DISTINCT synthetic_id) AS active_devices,
       count(DISTINCT (synthetic_id, event_day)) AS device_days
FROM (
    SELECT CAST(date_trunc('month', event_day) AS DATE) AS month_start, synthetic_id, event_day,
           coalesce(app, 'unknown') AS app, coalesce(platform, 'unknown') AS platform,
           coalesce(country, 'unknown') AS country
    FROM mobile_activity WHERE event_day IS NOT NULL AND synthetic_id IS NOT NULL
)
GROUP BY month_start, CUBE (app, platform, country)
"""

AUDIENCE_OVERLAP_SQL = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY month_start, app) AS devices
    FROM (
        SELECT DISTINCT CAST(date_trunc('month', event_day) AS DATE) AS month_start,
               app, synthetic_id
        FROM mobile_activity WHERE synthetic_id IS NOT NULL
    )
)
SELECT month_start, a.app AS app_a, b.app AS app_b, a.devices AS devices_a, b.devices AS devices_b,
       count(*) AS shared_devices, count(*) / (a.devices + b.devices - count(*)) AS jaccard
FROM members a JOIN members b USING (month_start, synthetic_id)
WHERE a.app < b.app GROUP BY 1, 2, 3, 4, 5
"""

GROWTH_ACCOUNTING_SQL = """
WITH weeks AS (
    SELECT *, min(week_start) OVER (PARTITION BY app, user_id) AS first_week
    FROM (
        SELECT DISTINCT app, user_id, CAST(date_trunc('week', login_time) AS DATE) AS week_start
        FROM player_logins WHERE user_id IS NOT NULL AND login_time < '2024-04-29'
    )
),
carried AS (SELECT app, user_id, week_start + 7 AS week_start, true AS was_active FROM weeks)
SELECT app, week_start, count(first_week) AS active_users,
       count(*) FILTER (first_week = week_start) AS new_users,
       count(first_week) FILTER (was_active) AS retained_users,
       count(*) FILTER (first_week < week_start AND was_active IS NULL) AS resurrected_users,
       count(*) FILTER (first_week IS NULL) AS churned_users
FROM weeks FULL JOIN carried USING (app, user_id, week_start)
WHERE week_start < '2024-04-29' GROUP BY 1, 2
"""

ACTIVITY_STREAKS_SQL = """
WITH days AS (
    SELECT DISTINCT app, user_id, CAST(login_time AS DATE) AS d
    FROM player_logins WHERE user_id IS NOT NULL AND login_time < '2024-05-01'
),
starts AS (FROM days EXCEPT SELECT app, user_id, d + 1 FROM days),
stops AS (FROM days EXCEPT SELECT app, user_id, d - 1 FROM days),
runs AS (
    SELECT app, user_id, starts.d AS began, min(stops.d) AS ended, ended - began + 1 AS length,
           lead(began) OVER (PARTITION BY app, user_id ORDER BY began) - ended - 1 AS gap
    FROM starts JOIN stops USING (app, user_id) WHERE stops.d >= starts.d GROUP BY 1, 2, 3
)
SELECT app, user_id, CAST(sum(length) AS INT) AS active_days, CAST(count(*) AS INT) AS streaks,
       CAST(max(length) AS INT) AS longest_streak,
       first(began ORDER BY length DESC, began) AS longest_start,
       CAST(max(if(ended = '2024-04-30', length, 0)) AS INT) AS current_streak,
       CAST(coalesce(max(gap), 0) AS INT) AS longest_gap
FROM runs GROUP BY app, user_id
"""

WEB_SESSIONS_SQL = """
WITH hits AS (
    SELECT DISTINCT attr1 AS site, attr4 AS visitor_id, event_time, event_id, event_name, attr2
    FROM web_events WHERE attr1 IS NOT NULL AND attr4 IS NOT NULL AND event_time IS NOT NULL
),
starts AS (
    SELECT site, visitor_id, event_time AS session_start FROM hits
    QUALIFY (lag(event_time) OVER (PARTITION BY site, visitor_id ORDER BY event_time)
             >= event_time - INTERVAL 30 MINUTE) IS NOT TRUE
)
SELECT h.site, h.visitor_id, session_start, max(event_time) AS session_end,
       count(*) AS event_count, count(*) FILTER (event_name = 'pageview') AS pageviews,
       count(*) FILTER (event_name = 'checkout') > 0 AS checked_out,
       min(attr2) FILTER (event_time = session_start) AS landing_page
FROM hits h ASOF JOIN starts s
  ON s.site = h.site AND s.visitor_id = h.visitor_id AND event_time >= session_start
GROUP BY 1, 2, 3
"""
