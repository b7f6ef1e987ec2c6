"""DuckDB SQL reference queries for the profile jobs."""

from tillwatch.plans.shared_sql import (
    LABELS,
    TRANSACTIONS,
    distinct_sorted,
    risk_or_default,
)

USER_BATCH_UPDATES = f"""
WITH {TRANSACTIONS}
SELECT batch_id, user_id, first(country ORDER BY message_id) AS home_country, avg(money) AS avg_amount,
    stddev_samp(money) AS std_amount, {distinct_sorted("device_type")} AS normal_devices,
    max(timestamp) AS last_transaction, 0.5::DOUBLE AS risk_score
FROM txn GROUP BY batch_id, user_id
"""

MERCHANT_BATCH_UPDATES = f"""
WITH {TRANSACTIONS}
SELECT batch_id, merchant_id, avg(money) AS avg_amount, count(*) AS txn_count, 'UNKNOWN' AS category,
    0.5::DOUBLE AS risk_score
FROM txn GROUP BY batch_id, merchant_id
"""

_MERGED_USERS = """merged_users AS (
    WITH staged AS (
        SELECT user_id, max(home_country) AS home_country,
            sum(avg_amount * weight) / sum(weight) FILTER (avg_amount IS NOT NULL) AS avg_amount,
            sum(std_amount * weight) / sum(weight) FILTER (std_amount IS NOT NULL) AS std_amount,
            list_sort(list_distinct(flatten(list(normal_devices)))) AS normal_devices,
            max(last_transaction) AS last_transaction,
            sum(risk_score * weight) / sum(weight) FILTER (risk_score IS NOT NULL) AS risk_score,
            count(*) AS staged_rows
        FROM (SELECT *, len(normal_devices) AS weight FROM user_profiles_staging)
        WHERE user_id IS NOT NULL AND weight > 0 GROUP BY user_id
    )
    SELECT * FROM staged UNION ALL SELECT *, 0 FROM user_profiles ANTI JOIN staged USING (user_id)
)"""

_MERGED_MERCHANTS = """merged_merchants AS (
    WITH staged AS (
        SELECT merchant_id, avg(s.avg_amount) AS avg_amount,
            (coalesce(max(p.txn_count), 0) + coalesce(sum(s.txn_count), 0))::BIGINT AS txn_count,
            max(s.category) AS category, avg(s.risk_score) AS risk_score, count(*) AS staged_rows
        FROM merchant_profiles_staging s LEFT JOIN merchant_profiles p USING (merchant_id)
        WHERE merchant_id IS NOT NULL GROUP BY merchant_id
    )
    SELECT * FROM staged UNION ALL SELECT *, 0 FROM merchant_profiles ANTI JOIN staged USING (merchant_id)
)"""

UPSERTED_USER_PROFILES = (
    f"WITH {_MERGED_USERS} SELECT * EXCLUDE (staged_rows) FROM merged_users"
)

UPSERTED_MERCHANT_PROFILES = (
    f"WITH {_MERGED_MERCHANTS} SELECT * EXCLUDE (staged_rows) FROM merged_merchants"
)

MERGE_REPORT = f"""
WITH {_MERGED_USERS}, {_MERGED_MERCHANTS},
merged AS (
    SELECT 'user' AS entity, user_id AS entity_id, user_id IN (SELECT user_id FROM user_profiles) AS was_stored,
        staged_rows, avg_amount, risk_score, NULL::BIGINT AS txn_count
    FROM merged_users
    UNION ALL
    SELECT 'merchant', merchant_id, merchant_id IN (SELECT merchant_id FROM merchant_profiles),
        staged_rows, avg_amount, risk_score, txn_count
    FROM merged_merchants
)
SELECT entity, entity_id,
    CASE WHEN staged_rows = 0 THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END AS action,
    staged_rows, avg_amount, risk_score, txn_count
FROM merged
"""

LIFETIME_USER_PROFILES = f"""
WITH {TRANSACTIONS}
SELECT user_id, count(*) AS txn_count, avg(money) AS avg_amount, stddev_samp(money) AS std_amount,
    {distinct_sorted("device_type")} AS normal_devices, min(timestamp) AS first_transaction,
    max(timestamp) AS last_transaction
FROM txn GROUP BY user_id
"""

LIFETIME_MERCHANT_PROFILES = f"""
WITH {TRANSACTIONS},
additions AS (SELECT merchant_id, count(*) AS added, sum(money) AS total FROM txn WHERE money IS NOT NULL GROUP BY ALL),
weighted AS (
    SELECT *, p.merchant_id IS NULL AS is_new, CASE WHEN txn_count > 0 THEN txn_count ELSE 0 END AS old_count
    FROM additions LEFT JOIN merchant_profiles p USING (merchant_id)
)
SELECT merchant_id,
    CASE WHEN isfinite(avg_amount) THEN (avg_amount * old_count + total) / (old_count + added)
        ELSE total / added END AS avg_amount,
    old_count + added AS txn_count, if(is_new, 'UNKNOWN', category) AS category,
    if(is_new, 0.5, risk_score) AS risk_score, added
FROM weighted
UNION ALL SELECT *, 0 FROM merchant_profiles ANTI JOIN additions USING (merchant_id)
"""

DEVICE_USAGE = f"""
WITH {TRANSACTIONS},
devices AS (
    SELECT user_id, device_type, count(*) AS txn_count, min(timestamp) AS first_seen, max(timestamp) AS last_seen
    FROM txn WHERE device_type IS NOT NULL GROUP BY ALL
)
SELECT user_id, device_type, txn_count, txn_count / sum(txn_count) OVER (PARTITION BY user_id) AS share,
    first_seen, last_seen,
    row_number() OVER (PARTITION BY user_id ORDER BY txn_count DESC, device_type) = 1 AS is_primary,
    coalesce(list_contains(normal_devices, device_type), false) AS in_profile
FROM devices LEFT JOIN user_profiles USING (user_id)
"""

PROFILE_DRIFT = f"""
WITH {TRANSACTIONS},
observed AS (SELECT user_id, count(*) AS txn_count, avg(money) AS observed_avg FROM txn GROUP BY ALL),
usual AS (
    SELECT user_id, country AS observed_country FROM txn WHERE country IS NOT NULL GROUP BY user_id, country
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, country) = 1
)
SELECT user_id, txn_count, observed_avg,
    CASE WHEN isfinite(avg_amount) AND avg_amount > 0 THEN observed_avg / avg_amount END AS avg_ratio,
    home_country, observed_country, coalesce(home_country <> observed_country, false) AS country_moved
FROM observed JOIN user_profiles USING (user_id) LEFT JOIN usual USING (user_id)
"""

PROFILE_COVERAGE = f"WITH {TRANSACTIONS}" + "UNION ALL".join(f"""
SELECT '{entity}' AS entity, {entity}_id AS entity_id,
    CASE WHEN n IS NULL THEN 'dormant' WHEN p.{entity}_id IS NULL THEN 'unprofiled' ELSE 'active' END AS status,
    coalesce(n, 0) AS txn_count, last_seen, coalesce(isnan(risk_score), true) AS default_risk
FROM (SELECT {entity}_id, count(*) AS n, max(timestamp) AS last_seen FROM txn GROUP BY ALL)
FULL JOIN {entity}_profiles p USING ({entity}_id)
""" for entity in ("user", "merchant"))

REFRESHED_RISKS = f"WITH {TRANSACTIONS}, {LABELS}" + "UNION ALL".join(f"""
SELECT '{entity}' AS entity, {entity}_id AS entity_id, count(*) AS txn_count,
    count(*) FILTER (coalesce(label = 1, flagged)) AS suspicious, max({risk_or_default("risk_score")}) AS stored_risk,
    (suspicious + 20 * stored_risk) / (count(*) + 20) AS risk_score
FROM txn LEFT JOIN verdicts USING (transaction_id) LEFT JOIN {entity}_profiles USING ({entity}_id) GROUP BY 2
""" for entity in ("user", "merchant"))

CLIPPED_BASELINES = f"""
WITH RECURSIVE {TRANSACTIONS},
passes AS (
    SELECT user_id, list(money) AS amounts, count(*) AS total, 0 AS done FROM txn WHERE money IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT user_id, [x FOR x IN amounts IF x <= ceiling], total, done + 1
    FROM (SELECT *, list_avg(amounts) + 3 * list_stddev_samp(amounts) AS ceiling FROM passes)
    WHERE list_min(amounts) < list_max(amounts) AND list_max(amounts) > ceiling
)
SELECT user_id, len(amounts) AS kept, total - kept AS removed, done AS rounds, list_avg(amounts) AS avg_amount,
    list_stddev_samp(amounts) AS std_amount
FROM passes QUALIFY done = max(done) OVER (PARTITION BY user_id)
"""
