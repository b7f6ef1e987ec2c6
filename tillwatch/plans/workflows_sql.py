"""DuckDB SQL batch equivalents of the workflow results, computed over the whole topic."""

from tillwatch.plans.shared_sql import (
    ALERT_COLUMNS,
    IS_COMPLETE,
    DECODED,
    build_transactions_cte,
    risk_or_default,
    seconds_between,
    utc_day,
)

_TOPIC = f"{DECODED}, {build_transactions_cte('decoded')}"
_PAUSE_AT = "TIMESTAMPTZ '2025-04-03 00:00:00+00'"

DISTRIBUTED_ALERTS = f"""
WITH {_TOPIC},
raised AS (SELECT message_id AS alert_id, {ALERT_COLUMNS} FROM txn WHERE flagged),
spaced AS (
    SELECT *, lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at, alert_id) AS previous,
        {seconds_between("previous", "created_at")} AS gap
    FROM raised
)
SELECT transaction_id, alert_id, fraud_type, 1::BIGINT AS documents, (severity = 'HIGH')::BIGINT AS published,
    count(*) OVER (PARTITION BY fraud_type, {utc_day("created_at")}) AS day_alerts,
    max(if(gap <= 86400, NULL, created_at)) OVER (PARTITION BY user_id ORDER BY created_at, alert_id) AS case_opened_at
FROM spaced
"""


def _point_in_time_risk(entity: str, update_condition: str) -> str:
    last_update = f"""max(batch_id) FILTER ({update_condition})
        OVER (PARTITION BY {entity}_id ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return f"""CASE
        WHEN batch_id >= pause AND staged_{entity}s.found AND coalesce({last_update} < pause, true)
            THEN {risk_or_default(f"staged_{entity}s.risk")}
        WHEN {last_update} IS NOT NULL THEN 0.5
        ELSE {risk_or_default(f"{entity}_profiles.risk_score")} END AS risk_score_{entity}"""


CORRECTED_RISKS = f"""
WITH {_TOPIC},
staged_users AS (
    SELECT user_id, true AS found, avg(risk_score) AS risk
    FROM (SELECT user_id, risk_score, unnest(normal_devices) FROM user_profiles_staging) GROUP BY user_id
),
staged_merchants AS (
    SELECT merchant_id, true AS found, avg(risk_score) AS risk FROM merchant_profiles_staging GROUP BY merchant_id
)
SELECT transaction_id, batch_id, user_id, merchant_id,
    {_point_in_time_risk("user", "device_type IS NOT NULL")}, {_point_in_time_risk("merchant", "true")}
FROM (SELECT *, (SELECT min(batch_id) FROM txn_messages WHERE received_at >= {_PAUSE_AT}) AS pause FROM txn)
LEFT JOIN user_profiles USING (user_id) LEFT JOIN staged_users USING (user_id)
LEFT JOIN merchant_profiles USING (merchant_id) LEFT JOIN staged_merchants USING (merchant_id)
"""

BACKLOG_PROBES = f"""
WITH {_TOPIC},
runs AS (
    SELECT timestamp,
        if(message_id <= (SELECT max(message_id) FROM txn_messages WHERE received_at < {_PAUSE_AT}), 1, 2) AS run
    FROM txn_messages LEFT JOIN txn USING (message_id)
),
readings AS (
    SELECT probe_no::INT AS probe_no, count(run) AS end_offset, count(*) FILTER (run <= probe_no) AS consumed,
        count(timestamp) FILTER (run <= probe_no) AS stored_rows, max(timestamp) FILTER (run <= probe_no) AS latest_txn
    FROM range(3) probes(probe_no) LEFT JOIN runs ON true GROUP BY probe_no
)
SELECT probe_no, end_offset, nullif(consumed, 0) AS committed, end_offset - consumed AS lag, stored_rows, latest_txn,
    {seconds_between("latest_txn", "TIMESTAMPTZ '2025-04-07 00:00:00+00'")} AS gap_sec,
    coalesce(lag <= 40000 AND gap_sec BETWEEN 0 AND 300, false) AS healthy
FROM readings
"""

RECOVERY_OUTCOMES = rf"""
WITH {_TOPIC},
invalid AS (
    SELECT *, TRY(decode(value)::JSON->>'$.amount') AS amount_text,
        TRY(decode(value)::JSON->>'$.timestamp') AS time_text
    FROM decoded WHERE NOT ({IS_COMPLETE})
),
mended AS (
    SELECT message_id, batch_id, transaction_id, user_id, merchant_id,
        coalesce(amount, if(regexp_full_match(amount_text, '-?\d+(\.\d+)?'), TRY_CAST(amount_text AS DOUBLE), NULL))
            AS amount,
        if(regexp_full_match(time_text, '\d{{4}}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?Z?'),
            TRY_CAST(rtrim(time_text, 'Z') || '+00' AS TIMESTAMPTZ), NULL) AS timestamp
    FROM invalid
),
repairable AS (SELECT * FROM mended WHERE {IS_COMPLETE}),
recovered AS (
    SELECT * FROM repairable ANTI JOIN txn USING (transaction_id)
    QUALIFY message_id = min(message_id) OVER (PARTITION BY transaction_id)
),
flags AS (
    SELECT message_id, (amount > 1200 OR count(*) OVER (PARTITION BY user_id, batch_id) > 3)::INT AS is_fraud
    FROM (SELECT message_id, batch_id, user_id, amount FROM recovered
        UNION ALL SELECT message_id, batch_id, user_id, amount FROM txn)
)
SELECT message_id,
    CASE WHEN transaction_id IS NULL THEN 'unusable' WHEN is_fraud IS NULL THEN 'duplicate' ELSE 'recovered' END
        AS outcome,
    transaction_id, amount, timestamp, is_fraud
FROM (SELECT message_id FROM invalid) LEFT JOIN repairable USING (message_id) LEFT JOIN flags USING (message_id)
"""
