"""DuckDB SQL reference queries for the ingestion jobs."""

from tillwatch.plans.shared_sql import (
    IS_COMPLETE,
    DECODED,
    FIELDS,
    risk_or_default,
    seconds_between,
    utc_day,
)
from tillwatch.schemas import REQUIRED_FIELDS, TRANSACTION_SCHEMA

DECODED_MESSAGES = f"WITH {DECODED} SELECT message_id, {FIELDS} FROM decoded"

_MISSING = ", ".join(
    f"CASE WHEN {field} IS NULL THEN '{field}' END" for field in REQUIRED_FIELDS
)

QUARANTINED_MESSAGES = f"""
WITH {DECODED}
SELECT message_id, batch_id, [name FOR name IN [{_MISSING}] IF name IS NOT NULL] AS bad_fields,
    octet_length(value) AS value_bytes
FROM decoded WHERE NOT ({IS_COMPLETE})
"""

NORMALIZED_AMOUNTS = """
WITH cents AS (
    SELECT *, CASE WHEN amount BETWEEN 10 AND 1e16 THEN amount::VARCHAR::DECIMAL(34, 16) * 100 END AS exact,
        floor(exact)::HUGEINT AS whole,
        whole + (exact - whole > 0.5 OR (exact - whole = 0.5 AND whole % 2 = 1))::INT AS nearest
    FROM txn_events
)
SELECT message_id, transaction_id,
    CASE WHEN NOT isfinite(amount) THEN NULL WHEN amount < 10 THEN 10
        ELSE coalesce((nearest || 'e-2')::DOUBLE, amount) END AS normalized_amount,
    CASE WHEN normalized_amount IS NULL THEN 'missing' WHEN amount < 10 THEN 'floored'
        WHEN normalized_amount <> amount THEN 'rounded' ELSE 'none' END AS adjustment
FROM cents
"""

DOMAIN_VIOLATIONS = """
SELECT message_id, 'currency' AS check_name, transaction_id, currency AS found FROM txn_events
WHERE currency IS DISTINCT FROM 'USD'
UNION ALL
SELECT message_id, 'device_type', transaction_id, device_type FROM txn_events
WHERE (device_type IN ('MOBILE', 'WEB')) IS NOT TRUE
UNION ALL
SELECT message_id, 'payment_method', transaction_id, payment_method FROM txn_events
WHERE (payment_method IN ('CREDIT_CARD', 'DEBIT_CARD', 'UPI')) IS NOT TRUE
UNION ALL
SELECT message_id, 'location', transaction_id, concat_ws(',', country, city) FROM txn_events e
WHERE NOT EXISTS (SELECT 1 FROM country_cities c WHERE c.country = e.country AND c.city = e.city)
"""

DEDUPLICATED_TRANSACTIONS = f"""
WITH complete AS (SELECT * FROM txn_events WHERE {IS_COMPLETE}),
versions AS (SELECT {FIELDS}, count(*) AS n, min(message_id) AS message_id FROM complete GROUP BY ALL),
kept AS (
    SELECT min(message_id) AS message_id, sum(n)::BIGINT AS copies, count(*) > 1 AS conflicting
    FROM versions GROUP BY transaction_id
)
SELECT transaction_id, message_id, batch_id, user_id, merchant_id, amount, timestamp, copies, conflicting
FROM complete JOIN kept USING (message_id)
"""

ENRICHED_TRANSACTIONS = f"""
SELECT message_id, transaction_id, user_id, merchant_id AS merchant, concat_ws(',', country, city) AS location,
    {risk_or_default("u.risk_score")} AS risk_score_user, {risk_or_default("m.risk_score")} AS risk_score_merchant
FROM txn_events LEFT JOIN user_profiles u USING (user_id) LEFT JOIN merchant_profiles m USING (merchant_id)
"""

_BLANK = {
    "string": "regexp_full_match({}, ' *')",
    "double": "NOT isfinite({})",
    "timestamp": "false",
}

DAILY_FIELD_QUALITY = "UNION ALL".join(f"""
SELECT {utc_day("received_at")} AS day, '{field}' AS field, count(*) AS row_count,
    count(*) - count({field}) AS null_count, count(*) FILTER ({_BLANK[data_type].format(field)}) AS blank_count,
    count(DISTINCT {field}) AS distinct_count
FROM txn_events GROUP BY 1
""" for field, data_type in TRANSACTION_SCHEMA.items())

LATE_ARRIVALS = f"""
WITH cutoffs AS (
    SELECT batch_id, max(max(timestamp)) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        - INTERVAL 1 HOUR AS cutoff
    FROM txn_events GROUP BY batch_id
)
SELECT message_id, transaction_id, batch_id, timestamp, cutoff, {seconds_between("timestamp", "cutoff")} AS late_sec
FROM txn_events JOIN cutoffs USING (batch_id) WHERE timestamp < cutoff
"""
