"""DuckDB SQL fragments shared by the reference queries. They favor readability over performance."""

IS_COMPLETE = """transaction_id IS NOT NULL AND user_id IS NOT NULL AND merchant_id IS NOT NULL
    AND amount IS NOT NULL AND timestamp IS NOT NULL"""

FIELDS = """transaction_id, user_id, merchant_id, amount, currency, country, city, device_type, ip_address,
    payment_method, timestamp"""

SCORED_COLUMNS = """transaction_id, user_id, amount, currency, merchant_id AS merchant,
    concat_ws(',', country, city) AS location, flagged::INT AS is_fraud, timestamp, high::INT AS fraud_high_amount,
    rapid::INT AS fraud_rapid_txn, merchant_id, country, city, device_type, ip_address, payment_method"""

ALERT_COLUMNS = """transaction_id, user_id, merchant_id,
    CASE WHEN NOT rapid THEN 'HIGH_AMOUNT' WHEN NOT high THEN 'RAPID_TXN' ELSE 'HIGH_AMOUNT + RAPID_TXN' END
        AS fraud_type,
    if(rapid, 'HIGH', 'MEDIUM') AS severity, amount, timestamp AS created_at, country, city, device_type,
    0::DOUBLE AS model_score, payment_method"""


def finite(column: str) -> str:
    """Return a SQL expression that replaces NaN and infinite values with null."""
    return f"(CASE WHEN isfinite({column}) THEN {column} END)"


def utc_day(column: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({column}))::DATE"


def period_start(column: str, period_seconds: int) -> str:
    """Return a SQL expression that floors a timestamp to the start of its epoch-aligned period."""
    period_us = period_seconds * 1_000_000
    return f"({column} - to_microseconds((epoch_us({column}) % {period_us} + {period_us}) % {period_us}))"


def seconds_between(start: str, end: str) -> str:
    """Return a SQL expression for the seconds elapsed from ``start`` to ``end``."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def distinct_sorted(column: str) -> str:
    """Return a SQL aggregate that collects distinct non-null values in ascending order."""
    return f"list_sort(list_distinct(list({column})))"


def risk_or_default(column: str) -> str:
    """Return a SQL expression that defaults a null or NaN risk score to 0.1."""
    return f"(CASE WHEN NOT isnan({column}) THEN {column} ELSE 0.1 END)"


def build_transactions_cte(source_table: str) -> str:
    """Build the ``txn`` CTE: the first complete record per transaction, with its finite amount and rule flags."""
    return f"""txn AS (
    SELECT *, {finite("amount")} AS money, count(*) OVER (PARTITION BY user_id, batch_id) AS in_batch,
        amount > 1200 AS high, in_batch > 3 AS rapid, high OR rapid AS flagged
    FROM (
        SELECT * FROM {source_table} WHERE {IS_COMPLETE}
        QUALIFY message_id = min(message_id) OVER (PARTITION BY transaction_id)
    )
)"""


TRANSACTIONS = build_transactions_cte("txn_events")

DECODED = r"""decoded AS (
    SELECT message_id, batch_id, value,
        doc->>'$.transaction_id' AS transaction_id, doc->>'$.user_id' AS user_id,
        doc->>'$.merchant_id' AS merchant_id,
        CASE WHEN json_type(doc, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc->>'$.amount' AS DOUBLE) END AS amount,
        doc->>'$.currency' AS currency, doc->>'$.country' AS country, doc->>'$.city' AS city,
        doc->>'$.device_type' AS device_type, doc->>'$.ip_address' AS ip_address,
        doc->>'$.payment_method' AS payment_method,
        CASE WHEN regexp_full_match(doc->>'$.timestamp', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{1,6}')
            THEN TRY_CAST((doc->>'$.timestamp') || '+00' AS TIMESTAMPTZ) END AS timestamp
    FROM (
        SELECT *, CASE WHEN json_valid(body) THEN body END AS doc
        FROM (SELECT *, TRY(decode(value)) AS body FROM txn_messages)
    )
)"""

ALERTS = f"""alerts AS (
    SELECT *, {finite("amount")} AS money FROM alert_log
    QUALIFY transaction_id IS NULL OR alert_id = min(alert_id) OVER (PARTITION BY transaction_id)
)"""

LABELS = """verdicts AS (
    SELECT transaction_id, max(confirmed_fraud) AS label FROM txn_labels WHERE confirmed_fraud IN (0, 1) GROUP BY ALL
)"""

TRAILING_HOUR_WINDOW = "PARTITION BY user_id ORDER BY epoch_us(timestamp) RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW"

UNKNOWN_DEVICE = "(device_type IS NOT NULL AND NOT list_contains(list_distinct(normal_devices), device_type))"
