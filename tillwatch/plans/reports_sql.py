"""DuckDB SQL reference queries for the risk reports."""

from tillwatch.plans.shared_sql import (
    LABELS,
    TRANSACTIONS,
    finite,
    risk_or_default,
    utc_day,
)

CATEGORY_TREND = f"""
WITH {TRANSACTIONS},
days AS (
    SELECT {utc_day("timestamp")} AS day, coalesce(category, 'UNKNOWN') AS category, count(*) AS n,
        count(*) FILTER (flagged) AS hits, avg(coalesce({finite("risk_score")}, 0.1)) AS avg_merchant_risk
    FROM txn LEFT JOIN merchant_profiles USING (merchant_id) GROUP BY 1, 2
)
SELECT day, category, n AS txn_count, hits AS flagged, hits / n AS flag_rate, avg_merchant_risk,
    sum(hits) OVER w / sum(n) OVER w AS flag_rate_7d
FROM days WINDOW w AS (PARTITION BY category ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

LOCATION_TOTALS = f"""
WITH {TRANSACTIONS}
SELECT CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END AS level, country, city,
    count(*) AS txn_count, count(*) FILTER (txn.flagged) AS flagged, avg(txn.flagged::INT) AS flag_rate,
    coalesce(sum(money) FILTER (txn.flagged), 0) AS flagged_amount
FROM txn GROUP BY ROLLUP (country, city)
"""

USER_OVERVIEW = f"""
WITH {TRANSACTIONS}, {LABELS},
activity AS (
    SELECT user_id, count(*) AS n, count(*) FILTER (flagged) AS hits, count(*) FILTER (label = 1) AS frauds,
        sum(money) AS total, max(timestamp) AS newest
    FROM txn LEFT JOIN verdicts USING (transaction_id) GROUP BY user_id
),
past AS (
    SELECT user_id, count(DISTINCT transaction_id) AS raised, max(created_at) AS last_alert FROM alert_log GROUP BY 1
),
everyone AS (SELECT user_id FROM txn UNION SELECT user_id FROM user_profiles UNION SELECT user_id FROM alert_log)
SELECT user_id, {risk_or_default("risk_score")} AS risk_score, coalesce(n, 0) AS txn_count,
    coalesce(hits, 0) AS flagged, coalesce(frauds, 0) AS confirmed, coalesce(total, 0) AS total_amount,
    coalesce(raised, 0) AS past_alerts, newest AS last_transaction, last_alert
FROM everyone LEFT JOIN activity USING (user_id) LEFT JOIN past USING (user_id) LEFT JOIN user_profiles USING (user_id)
WHERE user_id IS NOT NULL
"""

MERCHANT_SCORECARD = f"""
WITH {TRANSACTIONS},
cards AS (
    SELECT merchant_id, coalesce(category, 'UNKNOWN') AS category, {risk_or_default("risk_score")} AS risk_score,
        count(*) AS txn_count, count(*) FILTER (flagged) AS flagged, count(DISTINCT user_id) AS users
    FROM txn LEFT JOIN merchant_profiles USING (merchant_id) GROUP BY 1, 2, 3
)
SELECT *, flagged / txn_count AS flag_rate, flag_rate / nullif(sum(flagged) OVER w / sum(txn_count) OVER w, 0) AS lift,
    rank() OVER (PARTITION BY category ORDER BY flagged DESC) AS category_rank
FROM cards WINDOW w AS (PARTITION BY category)
"""
