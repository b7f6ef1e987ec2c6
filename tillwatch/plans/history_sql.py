"""DuckDB SQL reference queries for the history jobs."""

from tillwatch.plans.shared_sql import TRANSACTIONS, finite, seconds_between, utc_day


def _preceding_rows_window(partition_by: str, max_rows: int | str = "UNBOUNDED") -> str:
    return f"(PARTITION BY {partition_by} ORDER BY timestamp, transaction_id ROWS BETWEEN {max_rows} PRECEDING AND 1 PRECEDING)"


def _count_preceding_within(window_seconds: int) -> str:
    frame = f"RANGE BETWEEN {window_seconds * 1_000_000} PRECEDING AND 1 PRECEDING"
    return f"""count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(timestamp) {frame})
        + count(*) OVER {_preceding_rows_window("user_id, timestamp")}"""


ROLLING_AMOUNTS = f"""
WITH {TRANSACTIONS}
SELECT transaction_id, user_id, count(money) OVER w AS prior_count, avg(money) OVER w AS rolling_avg,
    list_stddev_samp(list(money) OVER w) AS rolling_std
FROM txn WINDOW w AS {_preceding_rows_window("user_id", 9)}
"""

PREVIOUS_PAYMENTS = f"""
WITH {TRANSACTIONS}
SELECT transaction_id, user_id, coalesce(list(transaction_id) OVER w, []) AS previous_ids,
    coalesce(list(merchant_id) OVER w, []) AS previous_merchants, coalesce(list(amount) OVER w, []) AS previous_amounts
FROM txn WINDOW w AS {_preceding_rows_window("user_id", 5)}
"""

LATEST_MERCHANT_PAYMENTS = f"""
WITH {TRANSACTIONS}
SELECT merchant_id, count(*) AS txn_count, max(timestamp) AS last_transaction,
    list(transaction_id ORDER BY timestamp DESC, transaction_id DESC)[:10] AS recent_ids,
    list(user_id ORDER BY timestamp DESC, transaction_id DESC)[:10] AS recent_users,
    list(amount ORDER BY timestamp DESC, transaction_id DESC)[:10] AS recent_amounts
FROM txn GROUP BY merchant_id
"""

HISTORICAL_RISK = f"""
WITH {TRANSACTIONS}
SELECT transaction_id, user_id, flagged::INT AS is_fraud, count(*) OVER w AS prior_count,
    count(*) FILTER (flagged) OVER w AS prior_flagged, prior_flagged / nullif(prior_count, 0) AS historical_risk
FROM txn WINDOW w AS {_preceding_rows_window("user_id")}
"""

FEATURES = f"""
WITH {TRANSACTIONS}
SELECT transaction_id, money AS amount,
    CASE WHEN {finite("avg_amount")} > 0 THEN money / avg_amount END AS amount_ratio,
    CASE WHEN {finite("std_amount")} > 0 THEN (money - {finite("avg_amount")}) / std_amount END AS amount_z,
    {_count_preceding_within(3600)} AS velocity_1h,
    {_count_preceding_within(86400)} AS velocity_1d,
    {seconds_between("lag(timestamp) OVER w", "timestamp")} AS seconds_since_previous,
    hour(make_timestamp(epoch_us(timestamp)))::INT AS hour_of_day,
    (dayofweek({utc_day("timestamp")}) + 1)::INT AS day_of_week,
    (device_type IS NOT NULL AND count(*) OVER {_preceding_rows_window("user_id, device_type")} = 0)::INT AS is_new_device,
    coalesce(country <> lag(country) OVER w, false)::INT AS geo_changed,
    count(*) OVER {_preceding_rows_window("merchant_id")} AS merchant_count,
    avg(money) OVER {_preceding_rows_window("merchant_id")} AS merchant_avg
FROM txn LEFT JOIN user_profiles USING (user_id)
WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, transaction_id)
"""

MERCHANT_DAILY_VOLUME = f"""
WITH {TRANSACTIONS},
days AS (
    SELECT merchant_id, {utc_day("timestamp")} AS day, count(*) AS n, count(money) AS amounts, sum(money) AS total
    FROM txn GROUP BY ALL
)
SELECT d.merchant_id, d.day, d.n AS txn_count, d.total / d.amounts AS avg_amount,
    coalesce(sum(p.n), 0)::BIGINT AS prior_week_count, sum(p.total) / sum(p.amounts) AS prior_week_avg,
    7 * d.n / sum(p.n) AS surge
FROM days d LEFT JOIN days p ON p.merchant_id = d.merchant_id AND p.day BETWEEN d.day - 7 AND d.day - 1
GROUP BY d.merchant_id, d.day, d.n, d.total, d.amounts
"""
