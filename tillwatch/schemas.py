"""Schemas of the tables that the jobs read and write."""

TRANSACTION_SCHEMA = {
    "transaction_id": "string",
    "user_id": "string",
    "merchant_id": "string",
    "amount": "double",
    "currency": "string",
    "country": "string",
    "city": "string",
    "device_type": "string",
    "ip_address": "string",
    "payment_method": "string",
    "timestamp": "timestamp",
}

# A transaction cannot be stored without these fields.
REQUIRED_FIELDS = ("transaction_id", "user_id", "merchant_id", "amount", "timestamp")

# Sort order for a user's or merchant's payments; transaction_id is the tiebreaker.
PAYMENT_ORDER = ("timestamp", "transaction_id")

# Ingestion metadata: the message's position in the stream, its batch ID and the broker timestamp.
ENVELOPE_SCHEMA = {
    "message_id": "bigint",
    "batch_id": "bigint",
    "received_at": "timestamp",
}
MESSAGE_SCHEMA = {**ENVELOPE_SCHEMA, "value": "binary"}
EVENT_SCHEMA = {**ENVELOPE_SCHEMA, **TRANSACTION_SCHEMA}

USER_PROFILE_SCHEMA = {
    "user_id": "string",
    "home_country": "string",
    "avg_amount": "double",
    "std_amount": "double",
    "normal_devices": "array<string>",
    "last_transaction": "timestamp",
    "risk_score": "double",
}

MERCHANT_PROFILE_SCHEMA = {
    "merchant_id": "string",
    "avg_amount": "double",
    "txn_count": "bigint",
    "category": "string",
    "risk_score": "double",
}

# Metadata the scoring job stores with each profile: the batch that last updated it, the risk score before that update,
# and the commit version in which the row last changed.
PROFILE_METADATA_SCHEMA = {
    "_batch": "bigint",
    "_risk_before": "double",
    "_version": "bigint",
}

MOMENTS_TYPE = "struct<n bigint, mean double, m2 double, low double, high double>"

USER_TOTALS_SCHEMA = {
    "user_id": "string",
    "txn_count": "bigint",
    "amounts": MOMENTS_TYPE,
    "normal_devices": "array<string>",
    "first_transaction": "timestamp",
    "last_transaction": "timestamp",
}

SCORED_TRANSACTION_SCHEMA = {
    "transaction_id": "string",
    "user_id": "string",
    "amount": "double",
    "currency": "string",
    "merchant": "string",
    "location": "string",
    "is_fraud": "int",
    "timestamp": "timestamp",
    "fraud_high_amount": "int",
    "fraud_rapid_txn": "int",
    "merchant_id": "string",
    "country": "string",
    "city": "string",
    "device_type": "string",
    "ip_address": "string",
    "payment_method": "string",
}

ALERT_SCHEMA = {
    "transaction_id": "string",
    "user_id": "string",
    "merchant_id": "string",
    "fraud_type": "string",
    "severity": "string",
    "amount": "double",
    "created_at": "timestamp",
    "country": "string",
    "city": "string",
    "device_type": "string",
    "model_score": "double",
    "payment_method": "string",
}

ALERT_LOG_SCHEMA = {"alert_id": "bigint", **ALERT_SCHEMA}

FRAUD_LABEL = {
    "transaction_id": "string",
    "confirmed_fraud": "int",
    "labeled_at": "timestamp",
}

HEALTH_PROBE = {
    "probe_id": "bigint",
    "topic": "string",
    "check_ts": "timestamp",
    "stored_rows": "bigint",
    "latest_txn": "timestamp",
    "restart_failed": "int",
}

TOPIC_OFFSET = {
    "probe_id": "bigint",
    "partition_no": "int",
    "end_offset": "bigint",
    "committed": "bigint",
}

INPUT_TABLES = {
    "txn_messages": MESSAGE_SCHEMA,
    "txn_events": EVENT_SCHEMA,
    "txn_labels": FRAUD_LABEL,
    "user_profiles": USER_PROFILE_SCHEMA,
    "user_profiles_staging": USER_PROFILE_SCHEMA,
    "merchant_profiles": MERCHANT_PROFILE_SCHEMA,
    "merchant_profiles_staging": MERCHANT_PROFILE_SCHEMA,
    "alert_log": ALERT_LOG_SCHEMA,
    "health_probes": HEALTH_PROBE,
    "topic_offsets": TOPIC_OFFSET,
    "country_cities": {"country": "string", "city": "string"},
}


def to_ddl(schema: dict[str, str]) -> str:
    """Convert a schema to the DDL string that Spark's readers accept."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def select_fields(schema: dict[str, str], *names: str) -> dict[str, str]:
    """Return a schema with only the named fields, in the given order."""
    return {name: schema[name] for name in names}
