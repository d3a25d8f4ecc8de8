"""DuckDB SQL equivalents of the revenue queries with default arguments, used by the tests."""

from playtally.plans.cards.sql import SERVER_PURCHASES_SQL

BOOKINGS_BY_APP_DAY_SQL = """
SELECT app, event_day, coalesce(device, 'web') AS device, count(*) AS payment_rows,
       CAST(sum(greatest(amount_paid, 0)) AS DECIMAL(18, 2)) AS gross_bookings,
       CAST(sum(greatest(-amount_paid, 0)) AS DECIMAL(18, 2)) AS refunds,
       CAST(gross_bookings - refunds AS DECIMAL(18, 2)) AS net_bookings,
       CAST(sum(if(payment_type_id IN (8, 13), amount_paid, 0)) AS DECIMAL(18, 2))
           AS canvas_type_bookings
FROM payments WHERE app IS NOT NULL AND event_day IS NOT NULL AND amount_paid IS NOT NULL
GROUP BY 1, 2, 3
"""

REVENUE_TO_DATE_SQL = """
WITH daily AS (
    SELECT app, event_day AS d, sum(amount_paid) AS paid FROM payments
    WHERE app IS NOT NULL AND amount_paid IS NOT NULL GROUP BY ALL
)
SELECT app, thedate AS event_day,
       CAST(sum(if(d = thedate, paid, 0)) AS DECIMAL(18, 2)) AS bookings,
       CAST(sum(if(d > thedate - 7, paid, 0)) AS DECIMAL(18, 2)) AS trailing_week,
       CAST(sum(if(d >= date_trunc('month', thedate), paid, 0)) AS DECIMAL(18, 2)) AS month_to_date,
       CAST(sum(if(d = thedate - 7, paid, 0)) AS DECIMAL(18, 2)) AS week_before,
       CAST(bookings - week_before AS DOUBLE) / abs(nullif(week_before, 0)) AS weekly_change
FROM dim_date JOIN daily ON d <= thedate
WHERE thedate <= '2024-04-30' GROUP BY 1, 2
"""

MONETIZATION_RATIOS_SQL = """
WITH actives AS (
    SELECT app, event_day, count(DISTINCT left(synthetic_id, 80)) AS daily_active_users
    FROM mobile_activity
    WHERE app IS NOT NULL AND event_day IS NOT NULL AND synthetic_id IS NOT NULL GROUP BY ALL
)
SELECT app, event_day, daily_active_users,
       count(DISTINCT left(synthetic_id, 80)) FILTER (amount_paid > 0) AS payers,
       CAST(coalesce(sum(amount_paid), 0) AS DECIMAL(18, 2)) AS bookings,
       CAST(bookings AS DOUBLE) / daily_active_users AS revenue_per_active,
       CAST(bookings AS DOUBLE) / nullif(payers, 0) AS revenue_per_payer,
       payers / daily_active_users AS payer_share
FROM actives LEFT JOIN payments USING (app, event_day) GROUP BY 1, 2, 3
"""

STUDIO_LABEL_ROLLUP_SQL = """
SELECT event_day,
       CASE WHEN coalesce(platform, 'portal_pc') = 'portal_pc' THEN 'excluded'
            WHEN app = 'SLOTS' THEN 'Slots' WHEN platform = 'pc' THEN 'BingoCanvas'
            WHEN platform IN ('kindle', 'kindlep', 'androidp', 'androidap', 'androidt',
                              'androidat', 'iphone', 'ipad') THEN 'BingoMobile'
            ELSE 'BingoOther' END AS label,
       CAST(coalesce(sum(gross_bookings), 0) AS DECIMAL(18, 2)) AS bookings,
       CAST(coalesce(sum(new_users), 0) AS BIGINT) AS installs,
       count(DISTINCT campaign_id) AS campaigns
FROM studio_reports WHERE studio = 'bingo' AND event_day IS NOT NULL GROUP BY 1, 2
"""

CLOSED_ENTRY_REVENUE_SQL = """
SELECT CAST(tourn_close_time AS DATE) AS close_day, game_name,
       CAST(coalesce(sum(user_revenue), 0) AS DECIMAL(18, 2)) AS revenue,
       count(DISTINCT entry_id) AS entries, count(DISTINCT tournament_id) AS tournaments,
       count(DISTINCT device_id) AS players
FROM tournament_entries WHERE close_day IS NOT NULL AND game_name IS NOT NULL GROUP BY 1, 2
"""

BLOCKLIST_IMPACT_SQL = f"""
WITH entries AS (
    SELECT event_day, allowed, amount, NULL AS installer
    FROM ({SERVER_PURCHASES_SQL}) WHERE amount IS NOT NULL
    UNION ALL
    SELECT CAST(first_seen AS DATE),
           coalesce(synthetic_id NOT IN (SELECT hold_back_id FROM blocklist), false),
           0, synthetic_id
    FROM app_installs WHERE app = 'SpinApp' AND synthetic_id IS NOT NULL
)
SELECT event_day,
       CAST(sum(if(allowed, amount, 0)) AS DECIMAL(18, 2)) AS counted_bookings,
       CAST(sum(if(allowed, 0, amount)) AS DECIMAL(18, 2)) AS held_bookings,
       count(DISTINCT installer) FILTER (allowed) AS counted_installs,
       count(DISTINCT installer) FILTER (NOT allowed) AS held_installs
FROM entries WHERE event_day IS NOT NULL GROUP BY event_day
"""

MONTHLY_PAYER_TOTALS_SQL = """
SELECT app, CAST(date_trunc('month', event_day) AS DATE) AS month_start,
       coalesce('d:' || synthetic_id, 'u:' || user_id) AS payer_id,
       CAST(sum(amount_paid) AS DECIMAL(18, 2)) AS bookings
FROM payments WHERE app IS NOT NULL AND event_day IS NOT NULL AND payer_id IS NOT NULL
GROUP BY 1, 2, 3 HAVING bookings > 0
"""

TOP_PAYERS_SQL = f"""
WITH ranked AS (
    SELECT app, month_start,
           row_number() OVER (month ORDER BY bookings DESC, payer_id) AS spend_rank,
           payer_id, bookings, CAST(bookings AS DOUBLE) / sum(bookings) OVER month AS share
    FROM ({MONTHLY_PAYER_TOTALS_SQL}) WINDOW month AS (PARTITION BY app, month_start)
)
SELECT r.*, b.spend_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked b ON b.app = r.app AND b.payer_id = r.payer_id
                  AND b.month_start = r.month_start - INTERVAL 1 MONTH
WHERE r.spend_rank <= 25
"""

SPEND_CONCENTRATION_SQL = """
WITH totals AS (
    SELECT app, coalesce('d:' || synthetic_id, 'u:' || user_id) AS payer, sum(amount_paid) AS total
    FROM payments WHERE app IS NOT NULL AND payer IS NOT NULL GROUP BY 1, 2 HAVING total > 0
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY app ORDER BY total DESC) AS place,
           count(*) OVER (PARTITION BY app) AS everyone, sum(total) OVER (PARTITION BY app) AS whole
    FROM totals
)
SELECT app, top_percent, count(*) AS payers, CAST(sum(total) AS DECIMAL(18, 2)) AS bookings,
       CAST(min(total) AS DECIMAL(18, 2)) AS lowest_total,
       CAST(bookings AS DOUBLE) / min(whole) AS share
FROM (SELECT *, unnest([1, 5, 10, 25, 50, 100]) AS top_percent FROM ranked)
WHERE (place - 1) * 100 < everyone * top_percent GROUP BY 1, 2
"""

BOOKINGS_BRIDGE_SQL = f"""
WITH totals AS (
    SELECT *, min(month_start) OVER (PARTITION BY app, payer_id) AS first_month
    FROM ({MONTHLY_PAYER_TOTALS_SQL})
),
earlier AS (
    SELECT app, payer_id, CAST(month_start + INTERVAL 1 MONTH AS DATE) AS month_start,
           bookings AS previous
    FROM totals
),
movements AS (
    SELECT app, month_start, sum(bookings) FILTER (first_month = month_start) AS new,
           sum(bookings) FILTER (first_month < month_start AND previous IS NULL) AS returned,
           sum(bookings - previous) FILTER (bookings > previous) AS grew,
           sum(previous - bookings) FILTER (bookings < previous) AS shrank,
           sum(previous) FILTER (bookings IS NULL) AS lapsed
    FROM totals FULL JOIN earlier USING (app, payer_id, month_start) GROUP BY 1, 2
),
months AS (
    SELECT app, month_start, sum(net) AS total,
           sum(net) FILTER (payer_id IS NOT NULL AND net < 0) AS refunded,
           sum(net) FILTER (payer_id IS NULL) AS unnamed
    FROM (
        SELECT app, CAST(date_trunc('month', event_day) AS DATE) AS month_start,
               coalesce('d:' || synthetic_id, 'u:' || user_id) AS payer_id, sum(amount_paid) AS net
        FROM payments WHERE app IS NOT NULL AND event_day IS NOT NULL AND amount_paid IS NOT NULL
        GROUP BY 1, 2, 3
    ) GROUP BY 1, 2
),
bridge AS (
    SELECT app, month_start, b.total AS month_before, new, returned, grew, shrank, lapsed,
           ifnull(m.refunded, 0) - ifnull(b.refunded, 0) AS net_refunds,
           ifnull(m.unnamed, 0) - ifnull(b.unnamed, 0) AS without_payer, m.total AS bookings
    FROM months m
    FULL JOIN (
        SELECT * REPLACE (CAST(month_start + INTERVAL 1 MONTH AS DATE) AS month_start) FROM months
    ) b USING (app, month_start)
    LEFT JOIN movements USING (app, month_start)
)
SELECT app, month_start, CAST(ifnull(COLUMNS(* EXCLUDE (app, month_start)), 0) AS DECIMAL(18, 2)),
       month_start < '2024-05-01' AS finished
FROM bridge
"""

AD_REVENUE_ATTRIBUTION_SQL = """
SELECT CAST(event_date AS DATE) AS event_day,
       CASE WHEN coalesce(vendor, 'OrvelAds') = 'OrvelAds' THEN 'excluded'
            WHEN app = 'portal.example' THEN 'Portal' WHEN app = 'solitaire' THEN 'Solitaire'
            WHEN app = 'casino' AND platform = 'facebook' THEN 'Canvas'
            WHEN app = 'casino' AND platform IS NOT NULL THEN 'Casino'
            ELSE 'unassigned' END AS bucket,
       count(*) AS report_rows, CAST(coalesce(sum(r.revenue), 0) AS DECIMAL(18, 2)) AS revenue,
       CAST(coalesce(sum(r.revenue), 0)
            * CASE bucket WHEN 'excluded' THEN 0 WHEN 'unassigned' THEN 0 WHEN 'Casino' THEN 2
                          ELSE 1 END AS DECIMAL(18, 2)) AS booked_revenue
FROM ad_revenue r WHERE event_date IS NOT NULL GROUP BY 1, 2
"""

AD_VENDOR_YIELD_SQL = """
SELECT *,
       if(impressions > 0, 1000 * CAST(revenue AS DOUBLE) / impressions, NULL) AS revenue_per_mille,
       CAST(rank() OVER (PARTITION BY app, week_start ORDER BY revenue DESC) AS INT) AS revenue_rank
FROM (
    SELECT app, CAST(date_trunc('week', event_date) AS DATE) AS week_start,
           coalesce(vendor, 'unknown') AS vendor, count(DISTINCT placement_id) AS placements,
           CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions,
           CAST(coalesce(sum(revenue), 0) AS DECIMAL(18, 2)) AS revenue
    FROM ad_revenue WHERE app IS NOT NULL AND event_date IS NOT NULL GROUP BY 1, 2, 3
)
"""

AD_REVENUE_BY_COUNTRY_SQL = """
WITH pots AS (
    SELECT if(app = 'casino', 'Casino', 'Solitaire') AS app, CAST(event_date AS DATE) AS event_day,
           CAST(sum(revenue) AS DOUBLE) AS pot
    FROM ad_revenue
    WHERE event_date IS NOT NULL AND revenue IS NOT NULL AND vendor <> 'OrvelAds'
      AND (app = 'solitaire' OR (app = 'casino' AND platform <> 'facebook'))
    GROUP BY 1, 2
),
countries AS (
    SELECT app, event_day, coalesce(country, 'unknown') AS country,
           count(DISTINCT synthetic_id) AS active_devices
    FROM mobile_activity WHERE synthetic_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT app, event_day, country, active_devices,
       pot * active_devices / sum(active_devices) OVER (PARTITION BY app, event_day)
           AS allocated_revenue
FROM pots JOIN countries USING (app, event_day)
UNION ALL
SELECT app, event_day, 'unknown', 0, pot FROM pots ANTI JOIN countries USING (app, event_day)
"""
