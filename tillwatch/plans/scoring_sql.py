"""DuckDB SQL reference queries for the scoring job's final tables, computed over the entire topic at once."""

from tillwatch.plans.shared_sql import (
    ALERT_COLUMNS,
    IS_COMPLETE,
    DECODED,
    SCORED_COLUMNS,
    build_transactions_cte,
    distinct_sorted,
    risk_or_default,
)

_TOPIC = f"{DECODED}, {build_transactions_cte('decoded')}"

SCORED_TRANSACTIONS = f"WITH {_TOPIC} SELECT {SCORED_COLUMNS} FROM txn"

SCORED_MINUTE_BATCHES = f"""
WITH {DECODED},
minutes AS (SELECT message_id, epoch_us(received_at) // 60000000 AS batch_id FROM txn_messages),
clocked AS (FROM (SELECT * EXCLUDE batch_id FROM decoded) JOIN minutes USING (message_id)),
{build_transactions_cte("clocked")}
SELECT {SCORED_COLUMNS} FROM txn
"""

ALERTS = f"WITH {_TOPIC} SELECT {ALERT_COLUMNS} FROM txn WHERE flagged"

CURRENT_RISKS = f"""
WITH {_TOPIC}
SELECT transaction_id,
    if(batch_id > min(batch_id) FILTER (device_type IS NOT NULL) OVER (PARTITION BY user_id),
        0.5, {risk_or_default("u.risk_score")}) AS risk_score_user,
    if(batch_id > min(batch_id) OVER (PARTITION BY merchant_id),
        0.5, {risk_or_default("m.risk_score")}) AS risk_score_merchant
FROM txn LEFT JOIN user_profiles u USING (user_id) LEFT JOIN merchant_profiles m USING (merchant_id)
"""

USER_PROFILES = f"""
WITH {_TOPIC},
updated AS (
    SELECT user_id, first(country ORDER BY message_id) AS home_country, avg(money) AS avg_amount,
        stddev_samp(money) AS std_amount, {distinct_sorted("device_type")} AS normal_devices,
        max(timestamp) AS last_transaction, 0.5::DOUBLE AS risk_score
    FROM txn GROUP BY user_id, batch_id HAVING count(device_type) > 0
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY user_id)
)
SELECT * FROM updated UNION ALL SELECT * FROM user_profiles ANTI JOIN updated USING (user_id)
"""

MERCHANT_PROFILES = f"""
WITH {_TOPIC},
batches AS (SELECT merchant_id, batch_id, avg(money) AS mean, count(*) AS n FROM txn GROUP BY ALL)
SELECT merchant_id, last(mean ORDER BY batch_id) AS avg_amount,
    (coalesce(max(txn_count), 0) + sum(n))::BIGINT AS txn_count, 'UNKNOWN' AS category, 0.5::DOUBLE AS risk_score
FROM batches LEFT JOIN merchant_profiles USING (merchant_id) GROUP BY merchant_id
UNION ALL SELECT * FROM merchant_profiles ANTI JOIN batches USING (merchant_id)
"""

RECONCILIATION = f"""
WITH {_TOPIC},
written AS (SELECT merchant_id, count(*) AS n, count(*) FILTER (flagged) AS raised FROM txn GROUP BY ALL)
SELECT merchant_id, coalesce(n, 0) AS transaction_rows, coalesce(raised, 0) AS alert_rows,
    if(n IS NULL, txn_count, coalesce(txn_count, 0) + n) AS txn_count
FROM written FULL JOIN merchant_profiles USING (merchant_id)
"""

BATCH_LEDGER = f"""
WITH {_TOPIC},
batches AS (
    SELECT batch_id, count(*) AS messages, count(*) FILTER (NOT valid) AS invalid,
        count(*) FILTER (valid AND flagged IS NULL) AS duplicates, count(flagged) AS written,
        count(*) FILTER (flagged) AS alerts
    FROM (SELECT message_id, batch_id, {IS_COMPLETE} AS valid FROM decoded)
    LEFT JOIN (SELECT message_id, flagged FROM txn) USING (message_id) GROUP BY batch_id
)
SELECT *, (sum(written) OVER (ORDER BY batch_id))::BIGINT AS table_rows, table_rows > 0 AS has_data FROM batches
"""
