"""DuckDB reference queries for the alert jobs."""

from tillwatch.plans.shared_sql import ALERTS, distinct_sorted, seconds_between, utc_day
from tillwatch.schemas import ALERT_SCHEMA

_SAME_CONTENT = " AND ".join(
    f"a.{name} IS NOT DISTINCT FROM kept.{name}" for name in ALERT_SCHEMA
)

DUPLICATE_ALERTS = f"""
WITH {ALERTS}
SELECT a.alert_id, transaction_id, kept.alert_id AS kept_alert_id, {_SAME_CONTENT} AS identical
FROM alert_log a JOIN alerts kept USING (transaction_id) WHERE a.alert_id > kept.alert_id
"""

DAILY_METRICS = f"""
WITH {ALERTS}
SELECT {utc_day("created_at")} AS day, fraud_type, severity, count(*) AS alerts, count(DISTINCT user_id) AS users,
    count(DISTINCT merchant_id) AS merchants, sum(money) AS total_amount, avg(money) AS avg_amount,
    max(money) AS max_amount
FROM alerts GROUP BY ALL
"""

DRILL_DOWN_CUBE = f"""
WITH {ALERTS}
SELECT grouping(fraud_type, severity, country, payment_method)::INT AS rolled_up,
    fraud_type, severity, country, payment_method,
    count(*) AS alerts, count(DISTINCT user_id) AS users, sum(money) AS total_amount
FROM alerts GROUP BY CUBE (fraud_type, severity, country, payment_method) HAVING count(*) > 0
"""

WEEKLY_TOP_MERCHANTS = f"""
WITH {ALERTS},
weekly AS (
    SELECT date_trunc('week', {utc_day("created_at")})::DATE AS week_start, coalesce(category, 'UNKNOWN') AS category,
        merchant_id, count(*) AS n, count(*) FILTER (severity = 'HIGH') AS high_alerts
    FROM alerts LEFT JOIN merchant_profiles USING (merchant_id)
    WHERE merchant_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2, 3
)
SELECT week_start, category,
    (row_number() OVER (PARTITION BY week_start, category ORDER BY n DESC, high_alerts DESC, merchant_id))::INT
        AS position,
    merchant_id, n AS alerts, high_alerts
FROM weekly QUALIFY position <= 10
"""

CASES = f"""
WITH {ALERTS},
pauses AS (
    SELECT *, {seconds_between("lag(created_at) OVER w", "created_at")} AS pause
    FROM alerts WHERE user_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY created_at, alert_id)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 86400) OVER (PARTITION BY user_id ORDER BY created_at, alert_id) AS episode
    FROM pauses
)
SELECT first(alert_id ORDER BY created_at, alert_id) AS case_id, user_id, min(created_at) AS opened_at,
    max(created_at) AS closed_at, count(*) AS alerts, count(DISTINCT merchant_id) AS merchants,
    sum(money) AS total_amount, {distinct_sorted("fraud_type")} AS fraud_types,
    if(bool_or(severity = 'HIGH'), 'HIGH', 'MEDIUM') AS severity
FROM numbered GROUP BY user_id, episode
"""
