"""DuckDB SQL batch equivalents of the stateful streaming jobs' final tables."""

from tillwatch.plans.shared_sql import (
    FIELDS,
    TRAILING_HOUR_WINDOW,
    TRANSACTIONS,
    UNKNOWN_DEVICE,
    finite,
    period_start,
    seconds_between,
)

_TIMESTAMPED_EVENTS = f"""dated AS (
    SELECT *, {finite("amount")} AS money FROM txn_events WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
)"""

FIRST_ARRIVALS = f"WITH {TRANSACTIONS} SELECT message_id, {FIELDS} FROM txn"

RAPID_TUMBLING_WINDOWS = f"""
WITH {_TIMESTAMPED_EVENTS}
SELECT user_id, window_start, window_start + INTERVAL 24 HOURS AS window_end, count(*) AS txn_count,
    sum(money) AS total_amount
FROM (SELECT *, {period_start("timestamp", 86400)} AS window_start FROM dated)
GROUP BY user_id, window_start HAVING count(*) > 3
"""

RAPID_SLIDING_WINDOWS = f"""
WITH {_TIMESTAMPED_EVENTS}
SELECT user_id, window_start, window_start + INTERVAL 24 HOURS AS window_end, count(*) AS txn_count,
    sum(money) AS total_amount, max(money) AS max_amount
FROM (SELECT *, {period_start("timestamp", 43200)} - to_hours(unnest([0, 12])) AS window_start FROM dated)
GROUP BY user_id, window_start HAVING count(*) > 3
"""

RAPID_PAYMENTS = f"""
WITH {TRANSACTIONS}
SELECT transaction_id, user_id, merchant_id, amount, timestamp FROM txn QUALIFY count(*) OVER ({TRAILING_HOUR_WINDOW}) > 3
"""

SESSIONS = f"""
WITH {_TIMESTAMPED_EVENTS},
pauses AS (
    SELECT *, {seconds_between("lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp)", "timestamp")} AS pause
    FROM dated
)
SELECT user_id, min(timestamp) AS first_ts, max(timestamp) AS last_ts, count(*) AS txn_count,
    sum(money) AS total_amount, (count(*) > 3)::INT AS is_rapid
FROM (SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY timestamp) AS episode FROM pauses)
GROUP BY user_id, episode
"""

USER_STATS = """
WITH judged AS (
    SELECT *, count(*) OVER w >= 5 AND min(amount) OVER w < max(amount) OVER w
        AND amount > avg(amount) OVER w + 3 * stddev_samp(amount) OVER w AS outlier
    FROM txn_events WHERE user_id IS NOT NULL AND isfinite(amount)
    WINDOW w AS (PARTITION BY user_id ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT user_id, count(*) AS txn_count, avg(amount) AS avg_amount, stddev_samp(amount) AS std_amount,
    count(*) FILTER (outlier) AS outliers, max(message_id) FILTER (outlier) AS last_outlier_id
FROM judged GROUP BY user_id
"""

NEW_DEVICES = f"""
SELECT user_id, device_type, message_id, transaction_id, country, timestamp
FROM txn_events JOIN user_profiles USING (user_id) WHERE {UNKNOWN_DEVICE}
QUALIFY message_id = min(message_id) OVER (PARTITION BY user_id, device_type)
"""

HIGH_SEVERITY_FEED = """
SELECT alert_id, transaction_id, user_id, merchant_id, fraud_type, amount, created_at
FROM alert_log WHERE severity = 'HIGH'
QUALIFY transaction_id IS NULL OR alert_id = min(alert_id) OVER (PARTITION BY transaction_id)
"""

THROTTLED_NOTICES = """
WITH RECURSIVE severe AS (
    SELECT alert_id, user_id, created_at, row_number() OVER (PARTITION BY user_id ORDER BY alert_id) AS place,
        count(*) OVER (PARTITION BY user_id) AS total
    FROM alert_log WHERE severity = 'HIGH' AND user_id IS NOT NULL AND created_at IS NOT NULL
),
notices AS (
    SELECT * FROM severe WHERE place = 1
    UNION ALL
    SELECT s.* FROM notices n JOIN severe s
        ON s.user_id = n.user_id AND s.place > n.place AND s.created_at >= n.created_at + INTERVAL 1 HOUR
    QUALIFY s.place = min(s.place) OVER (PARTITION BY s.user_id)
)
SELECT alert_id, user_id, created_at,
    lead(place, 1, total + 1) OVER (PARTITION BY user_id ORDER BY place) - place - 1 AS suppressed
FROM notices
"""

HOURLY_METRICS = f"""
SELECT {period_start("timestamp", 3600)} AS hour_start, country, payment_method, count(*) AS txn_count,
    sum({finite("amount")}) AS total_amount, count(*) FILTER (amount > 1200) AS high_amount_count,
    count(*) FILTER ({finite("risk_score")} > 0.7) AS risky_merchant_count
FROM txn_events LEFT JOIN merchant_profiles USING (merchant_id) WHERE timestamp IS NOT NULL GROUP BY 1, 2, 3
"""
