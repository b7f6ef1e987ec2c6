"""DuckDB reference queries for the detection jobs."""

from tillwatch.plans.shared_sql import (
    ALERT_COLUMNS,
    LABELS,
    SCORED_COLUMNS,
    TRAILING_HOUR_WINDOW,
    TRANSACTIONS,
    UNKNOWN_DEVICE,
    finite,
    seconds_between,
    utc_day,
)

SCORED_TRANSACTIONS = f"WITH {TRANSACTIONS} SELECT {SCORED_COLUMNS} FROM txn"

ALERTS = f"WITH {TRANSACTIONS} SELECT {ALERT_COLUMNS} FROM txn WHERE flagged"

VELOCITY = f"""
WITH {TRANSACTIONS}
SELECT transaction_id, user_id, timestamp, count(*) OVER w AS count_1h, sum(money) OVER w AS amount_1h,
    (count_1h > 3)::INT AS is_rapid
FROM txn WINDOW w AS ({TRAILING_HOUR_WINDOW})
"""

AMOUNT_RATIOS = f"""
SELECT message_id, transaction_id,
    CASE WHEN {finite("avg_amount")} > 0 THEN {finite("amount")} / avg_amount END AS amount_ratio,
    (amount_ratio IS NOT NULL AND amount > 4 * avg_amount)::INT AS is_spike
FROM txn_events LEFT JOIN user_profiles USING (user_id)
"""

AMOUNT_Z_SCORES = f"""
SELECT message_id, transaction_id,
    CASE WHEN {finite("std_amount")} > 0 THEN ({finite("amount")} - {finite("avg_amount")}) / std_amount END
        AS amount_z,
    coalesce(amount_z > 3, false)::INT AS is_outlier
FROM txn_events LEFT JOIN user_profiles USING (user_id)
"""

GEO_DEVICE_CHANGES = f"""
SELECT message_id, transaction_id, coalesce(country <> home_country, false)::INT AS geo_changed,
    coalesce({UNKNOWN_DEVICE}, false)::INT AS device_changed, greatest(geo_changed, device_changed) AS is_geo_device
FROM txn_events LEFT JOIN user_profiles USING (user_id)
"""

RISKY_MERCHANT_PAYMENTS = """
SELECT message_id, transaction_id, user_id, merchant_id, amount, category, risk_score
FROM txn_events JOIN merchant_profiles USING (merchant_id) WHERE isfinite(risk_score) AND risk_score > 0.7
"""

PROFILE_ANOMALIES = f"""
WITH {TRANSACTIONS},
judged AS (
    SELECT transaction_id, user_id, merchant_id,
        if({finite("u.avg_amount")} > 0 AND money > 4 * u.avg_amount, ['HIGH_AMOUNT'], [])
        || if(country <> home_country OR {UNKNOWN_DEVICE}, ['GEO_DEVICE_CHANGE'], [])
        || if({finite("m.risk_score")} > 0.7, ['HIGH_RISK_MERCHANT'], []) AS flags
    FROM txn LEFT JOIN user_profiles u USING (user_id) LEFT JOIN merchant_profiles m USING (merchant_id)
)
SELECT *, len(flags)::INT AS flag_count FROM judged WHERE len(flags) > 0
"""

COUNTRY_HOPS = f"""
WITH {TRANSACTIONS}
SELECT transaction_id, user_id, country, lag(transaction_id) OVER w AS previous_transaction_id,
    lag(country) OVER w AS previous_country, {seconds_between("lag(timestamp) OVER w", "timestamp")} AS gap_sec
FROM txn WHERE country IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, transaction_id)
QUALIFY country <> previous_country AND gap_sec <= 3600
"""

POINT_IN_TIME_PROFILE_SCORES = f"""
WITH {TRANSACTIONS},
updates AS (
    SELECT user_id, batch_id, avg(money) AS mean, first(country ORDER BY message_id) AS country
    FROM txn GROUP BY user_id, batch_id HAVING count(device_type) > 0
)
SELECT transaction_id, t.user_id, t.batch_id, s.batch_id AS source_batch,
    if(s.batch_id IS NULL, {finite("avg_amount")}, s.mean) AS profile_avg,
    if(s.batch_id IS NULL, home_country, s.country) AS profile_country,
    if(s.batch_id IS NULL, coalesce({finite("risk_score")}, 0.1), 0.5) AS profile_risk,
    CASE WHEN profile_avg > 0 THEN money / profile_avg END AS amount_ratio,
    coalesce(t.country <> profile_country, false)::INT AS geo_changed
FROM txn t ASOF LEFT JOIN updates s ON t.user_id = s.user_id AND t.batch_id > s.batch_id
LEFT JOIN user_profiles u ON u.user_id = t.user_id
"""

BACKTEST = f"""
WITH {TRANSACTIONS}, {LABELS},
labeled AS (
    SELECT label, high, rapid, flagged, coalesce(country <> home_country, false) AS away,
        coalesce({finite("m.risk_score")} > 0.7, false) AS risky
    FROM txn JOIN verdicts USING (transaction_id)
    LEFT JOIN user_profiles USING (user_id) LEFT JOIN merchant_profiles m USING (merchant_id)
)""" + "UNION ALL".join(
    f"""
SELECT '{rule}' AS rule,
    count(*) FILTER ({flag_col} AND label = 1) AS true_pos, count(*) FILTER ({flag_col} AND label = 0) AS false_pos,
    count(*) FILTER (NOT {flag_col} AND label = 1) AS false_neg, count(*) FILTER (NOT {flag_col} AND label = 0) AS true_neg,
    true_pos / nullif(true_pos + false_pos, 0) AS precision, true_pos / nullif(true_pos + false_neg, 0) AS recall
FROM labeled
"""
    for rule, flag_col in [
        ("HIGH_AMOUNT", "high"),
        ("RAPID_TXN", "rapid"),
        ("EITHER", "flagged"),
        ("GEO_CHANGE", "away"),
        ("HIGH_RISK_MERCHANT", "risky"),
    ]
)

THRESHOLD_SWEEP = f"WITH {TRANSACTIONS}" + "UNION ALL".join(f"""
SELECT {amount} AS amount_limit, {count} AS count_limit,
    count(*) FILTER (in_batch > {count} OR amount > {amount}) AS alerts,
    count(*) FILTER (in_batch > {count}) AS high_severity,
    count(DISTINCT user_id) FILTER (in_batch > {count} OR amount > {amount}) AS alerted_users,
    alerts / nullif(count(*), 0) AS alert_rate
FROM txn
""" for amount in (600, 900, 1200, 1800, 2400) for count in (2, 3, 5, 8))

RAPID_RULE_COMPARISON = f"""
WITH {TRANSACTIONS}
SELECT {utc_day("timestamp")} AS day,
    count(*) FILTER (rapid AND by_time) AS both_rules, count(*) FILTER (rapid AND NOT by_time) AS batch_only,
    count(*) FILTER (NOT rapid AND by_time) AS time_only, count(*) FILTER (NOT rapid AND NOT by_time) AS neither
FROM (SELECT *, count(*) OVER ({TRAILING_HOUR_WINDOW}) > 3 AS by_time FROM txn) GROUP BY 1
"""
