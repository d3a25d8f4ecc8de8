"""DuckDB reference SQL that computes the exact values the estimates are tested against."""

from playtally.plans.engagement.sql import DAU_BY_APP_DAY_SQL, MAU_FULL_CALENDAR_SQL

EXACT_ACTIVE_USERS_SQL = f"""
SELECT app, event_day, coalesce(daily_active_users, 0), monthly_active_users
FROM ({MAU_FULL_CALENDAR_SQL}) LEFT JOIN ({DAU_BY_APP_DAY_SQL}) USING (app, event_day)
WHERE monthly_active_users > 0
"""

EXACT_PERIOD_REACH_SQL = """
SELECT period, CAST(date_trunc(period, event_day) AS DATE) AS period_start, attr1,
       count(*), count(DISTINCT left(attr4, 80))
FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS period FROM web_events)
WHERE event_name = 'pageview' AND attr1 IS NOT NULL AND attr4 IS NOT NULL AND event_day IS NOT NULL
GROUP BY period, period_start, ROLLUP (attr1)
"""

EXACT_WEEKLY_RETURN_SQL = """
WITH weeks AS (
    SELECT app, CAST(date_trunc('week', event_day) AS DATE) AS week_start,
           list(DISTINCT synthetic_id) AS devices
    FROM mobile_activity WHERE synthetic_id IS NOT NULL GROUP BY 1, 2
)
SELECT app, a.week_start, (b.week_start - a.week_start) // 7 AS weeks_later, len(a.devices),
       len(list_intersect(a.devices, b.devices)) AS in_both,
       len(a.devices) + len(b.devices) - in_both AS in_either
FROM weeks a JOIN weeks b USING (app) WHERE weeks_later BETWEEN 1 AND 8
"""

EXACT_ID_ROWS_SQL = """
SELECT source_table, id, count(*), CAST(sum(count(*)) OVER (PARTITION BY source_table) AS BIGINT)
FROM (
    SELECT 'mobile_activity' AS source_table, synthetic_id AS id FROM mobile_activity
    UNION ALL SELECT 'web_events', attr4 FROM web_events
    UNION ALL SELECT 'player_logins', CAST(user_id AS VARCHAR) FROM player_logins
)
WHERE id IS NOT NULL GROUP BY 1, 2
"""
