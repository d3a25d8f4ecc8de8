"""DuckDB reference queries for tests: full output of exact models, observed columns of the rest."""

from playtally.plans.acquisition.sql import NEW_PLAYERS_SQL

# One row per eligible player weights each age by its player count.
RETENTION_CURVE_FIT_SQL = f"""
WITH eligible AS (
    SELECT p.app, age,
           avg(if(event_day IS NULL, 0, 1)) OVER (PARTITION BY p.app, age) AS retention
    FROM (SELECT *, CAST(unnest(range(1, 31)) AS INT) AS age FROM ({NEW_PLAYERS_SQL})) p
    LEFT JOIN (SELECT DISTINCT app, synthetic_id, event_day FROM mobile_activity) a
           ON a.app = p.app AND a.synthetic_id = p.synthetic_id AND event_day = install_day + age
    WHERE install_day + age <= '2024-04-30'
),
fitted AS (
    SELECT app, CAST(count(DISTINCT age) AS INT) AS points,
           exp(regr_intercept(ln(retention), ln(age))) AS day1_retention,
           -regr_slope(ln(retention), ln(age)) AS decay
    FROM eligible WHERE retention > 0 GROUP BY app HAVING points >= 3
)
SELECT app, points, day1_retention, decay,
       1 + sum(least(1, day1_retention * pow(age, -decay))) AS expected_active_days
FROM (SELECT *, unnest(range(1, 180)) AS age FROM fitted) GROUP BY ALL
"""

LIFECYCLE_PROJECTION_SQL = """
WITH RECURSIVE logins AS (
    SELECT DISTINCT app, user_id, CAST(login_time AS DATE) AS login_day
    FROM player_logins WHERE user_id IS NOT NULL AND login_time < '2024-05-01'
),
account_days AS (
    SELECT app, user_id, d,
           CASE WHEN d - max(login_day) = 0 THEN 'active' WHEN d - max(login_day) < 7 THEN 'recent'
                WHEN d - max(login_day) < 30 THEN 'lapsing' ELSE 'dormant' END AS state,
           lead(state) OVER (PARTITION BY app, user_id ORDER BY d) AS next_state,
           d = min(login_day) AND d > '2024-03-01' AS is_new
    FROM logins
    JOIN (SELECT DATE '2024-03-01' + CAST(range AS INT) AS d FROM range(61)) ON login_day <= d
    GROUP BY 1, 2, 3
),
states AS (
    SELECT app, unnest(['active', 'recent', 'lapsing', 'dormant']) AS state
    FROM (SELECT DISTINCT app FROM logins)
),
rates AS (
    SELECT app, state, goal,
           if(count(next_state) = 0, CAST(state = goal AS INT),
              count(*) FILTER (next_state = goal) / count(next_state)) AS rate,
           count(*) FILTER (is_new AND goal = 'active') / 60 AS inflow
    FROM states JOIN (SELECT app, state AS goal FROM states) USING (app)
    LEFT JOIN account_days USING (app, state) GROUP BY 1, 2, 3
),
projected AS (
    SELECT app, DATE '2024-04-30' AS event_day, state,
           CAST(count(*) FILTER (d = '2024-04-30') AS DOUBLE) AS expected_users
    FROM states LEFT JOIN account_days USING (app, state) GROUP BY app, state
    UNION ALL
    SELECT app, event_day + 1, goal, sum(expected_users * rate + inflow)
    FROM projected JOIN rates USING (app, state) WHERE event_day < '2024-05-30' GROUP BY 1, 2, 3
)
SELECT * FROM projected WHERE event_day > '2024-04-30'
"""

OBSERVED_CHURN_SQL = """
SELECT app, synthetic_id,
       CAST(DATE '2024-04-16' - max(event_day) FILTER (event_day <= '2024-04-16') AS INT)
           AS idle_days,
       max(event_day) <= '2024-04-16' AS churned
FROM mobile_activity
WHERE app IS NOT NULL AND synthetic_id IS NOT NULL
  AND event_day BETWEEN '2024-04-03' AND '2024-04-30'
GROUP BY 1, 2 HAVING idle_days IS NOT NULL
"""

OBSERVED_INSTALL_VALUE_SQL = f"""
SELECT app, synthetic_id, install_day,
       CAST(coalesce(sum(amount_paid) FILTER (event_day - install_day BETWEEN 0 AND 6), 0)
            AS DECIMAL(18, 2)) AS early_bookings,
       CAST(coalesce(sum(amount_paid) FILTER (event_day - install_day BETWEEN 0 AND 29), 0)
            AS DECIMAL(18, 2)) AS actual_bookings
FROM ({NEW_PLAYERS_SQL}) LEFT JOIN payments USING (app, synthetic_id)
WHERE install_day BETWEEN '2024-03-01' AND '2024-04-01' GROUP BY 1, 2, 3
"""

OBSERVED_DAILY_DEVICES_SQL = """
WITH series AS (
    SELECT app, platform, DATE '2024-04-17' + CAST(unnest(range(14)) AS INT) AS event_day
    FROM mobile_activity a
    WHERE app IS NOT NULL AND platform IS NOT NULL AND synthetic_id IS NOT NULL
      AND a.event_day BETWEEN '2024-01-01' AND '2024-04-16'
    GROUP BY 1, 2 HAVING count(DISTINCT a.event_day) >= 28
)
SELECT app, platform, event_day, count(DISTINCT synthetic_id) AS actual_devices
FROM series LEFT JOIN mobile_activity USING (app, platform, event_day) GROUP BY 1, 2, 3
"""

OBSERVED_BEHAVIOUR_SQL = """
SELECT app, synthetic_id, CAST(count(DISTINCT played) AS INT) AS active_days,
       CAST(DATE '2024-04-30' - max(played) AS INT) AS idle_days,
       CAST(coalesce(sum(amount_paid), 0) AS DECIMAL(18, 2)) AS bookings
FROM (SELECT *, event_day AS played FROM mobile_activity UNION ALL BY NAME FROM payments)
WHERE app IS NOT NULL AND synthetic_id IS NOT NULL
  AND event_day BETWEEN '2024-04-01' AND '2024-04-30'
GROUP BY 1, 2 HAVING active_days > 0
"""
