"""Builders for small test tables. All users, payments and addresses are synthetic."""

import json
import math
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillwatch.schemas import (
    ENVELOPE_SCHEMA,
    EVENT_SCHEMA,
    INPUT_TABLES,
    REQUIRED_FIELDS,
    TRANSACTION_SCHEMA,
)

START = datetime(2025, 3, 22, tzinfo=UTC)

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def event(message_id: int, **fields) -> dict:
    """Build a valid payment event, with ``fields`` overriding the defaults."""
    defaults = {
        "message_id": message_id,
        "batch_id": 1,
        "received_at": timestamp_at(message_id),
        "transaction_id": f"t{message_id}",
        "user_id": "u1",
        "merchant_id": "m1",
        "amount": 100.0,
        "currency": "USD",
        "country": "XA",
        "city": "Alder",
        "device_type": "MOBILE",
        "ip_address": "192.0.2.1",
        "payment_method": "UPI",
        "timestamp": timestamp_at(message_id),
    }
    return defaults | fields


def message(row: dict, **changes) -> dict:
    """Serialize an event as a topic message, with ``changes`` overriding its columns."""
    fields = {name: row[name] for name in TRANSACTION_SCHEMA}
    fields["amount"] = finite_or_none(row["amount"])
    fields["timestamp"] = row["timestamp"] and row["timestamp"].strftime(
        "%Y-%m-%dT%H:%M:%S.%f"
    )
    return (
        {name: row[name] for name in ENVELOPE_SCHEMA}
        | {"value": json.dumps(fields).encode()}
        | changes
    )


def finite_or_none(number: float | None) -> float | None:
    """Return the number, or ``None`` if it is NaN or infinite."""
    return number if number is not None and math.isfinite(number) else None


def expected_accepted_events(events: Iterable[dict]) -> list[dict]:
    """Return the first event with all required fields for each transaction, computed in plain Python."""
    first_by_transaction = {}
    for row in sorted(events, key=lambda row: row["message_id"]):
        if all(row[name] is not None for name in REQUIRED_FIELDS):
            first_by_transaction.setdefault(row["transaction_id"], row)
    return list(first_by_transaction.values())


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: dict[str, str] = EVENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from the rows, filling missing fields with null."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def write_parquet_file(
    path: Path, rows: Iterable[dict], schema: dict[str, str]
) -> None:
    """Write a single Parquet file atomically."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(_to_arrow_table(rows, schema), temp_path)
    temp_path.rename(path)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``data_dir``. Omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        write_parquet_file(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def _to_arrow_table(rows: Iterable[dict], schema: dict[str, str]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )
