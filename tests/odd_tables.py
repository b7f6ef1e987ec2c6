"""A small edge-case dataset covering all input tables. All rows, including corrupted ones, are synthetic.

The data is skewed: one user, one merchant, one batch and one topic each account for about a third of the rows,
and one transaction is retried many times. Timestamps fall on half-hour boundaries or a microsecond off them, to
produce ties and hit window boundaries. Every nullable column contains at least one null.
"""

import math
from random import Random

from tests.builders import timestamp_at, event, message
from tillwatch.schemas import ALERT_SCHEMA, TRANSACTION_SCHEMA

# The last two IDs sort differently by code point and by UTF-16 code unit.
USERS = (
    ["guest"] * 8 + [f"u{i}" for i in range(10)] + ["U1", "u1 ", "", "Ａ", "\U0001f600"]
)
MERCHANTS = ["mall"] * 7 + [f"m{i}" for i in range(13)] + [""]
COUNTRIES = ["XA"] * 5 + ["XB", "XB", "xa", ""]
CITIES = [
    "Alder",
    "Alder",
    "Birch, North",
    "Cédar",
    "Cédar",
    "  ",
    'a"b\\c\n',
    "x" * 300,
]
DEVICES = ["MOBILE"] * 4 + ["WEB"] * 3 + ["web", ""]
DEVICE_LISTS = [["MOBILE"], ["WEB", "MOBILE"], ["WEB", "WEB", None], [None], [], None]
ADDRESSES = [f"192.0.2.{i}" for i in range(200)] + [
    "",
    "0.0.0.0",
    "192.0.2.1, 192.0.2.2",
] * 10
EDGE_CASE_NUMBERS = [math.nan, math.inf, -math.inf, 0.0, -5.0]
EDGE_CASE_AMOUNTS = [
    *EDGE_CASE_NUMBERS,
    9.999,
    10.0,
    20.125,
    20.135,
    600.0,
    1200.0,
    1200.01,
    2500.0,
    1e7,
]
RISKS = [0.1, 0.3, 0.7, 0.71, 0.9, 1.5, math.nan]
FRAUD_TYPES = ["HIGH_AMOUNT", "RAPID_TXN", "HIGH_AMOUNT + RAPID_TXN"]
BROKEN_PAYLOADS = [
    None,
    b"",
    b"garbage",
    b'{"transaction_id": "cut',
    b"[1, 2]",
    b"\xff\xfe{}",
    b'{"amount": "12.5"}',
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    events = _make_events(rng)
    probes, offsets = _make_probes(rng)
    staged_users = [
        _make_user(rng, rng.choice([*USERS, "new", None])) for _ in range(40)
    ]
    staged_merchants = [
        _make_merchant(rng, rng.choice([*MERCHANTS, "new", None])) for _ in range(25)
    ]
    return {
        "txn_events": events,
        "txn_messages": [
            (
                message(row, value=rng.choice(BROKEN_PAYLOADS))
                if rng.random() < 0.08
                else message(row)
            )
            for row in events
        ],
        "txn_labels": [
            _make_fraud_label(rng, row) for row in rng.choices(events, k=300)
        ],
        "user_profiles": [
            _make_user(rng, user_id)
            for user_id in sorted({*USERS, "dormant"} - {"u2", "U1"})
        ],
        "user_profiles_staging": staged_users + staged_users[:5],
        "merchant_profiles": [
            _make_merchant(rng, merchant_id)
            for merchant_id in sorted({*MERCHANTS, "dormant"} - {"m2"})
        ],
        "merchant_profiles_staging": staged_merchants + staged_merchants[:5],
        "alert_log": _make_alerts(rng, events),
        "health_probes": probes,
        "topic_offsets": offsets,
        "country_cities": [
            {"country": "XA", "city": "Alder"},
            {"country": "XB", "city": "Cédar"},
        ],
    }


def _with_nulls(rng: Random, fields: dict, null_rate: float = 0.04) -> dict:
    return {
        name: None if rng.random() < null_rate else value
        for name, value in fields.items()
    }


def _make_events(rng: Random) -> list[dict]:
    events = []
    for i in range(400):
        lateness = rng.choice([0] * 8 + [1, 2, 3, 48, 100, -1])
        fields = {
            "transaction_id": f"t{rng.randrange(10**6)}",
            "user_id": rng.choice(USERS),
            "merchant_id": rng.choice(MERCHANTS),
            "amount": (
                rng.choice(EDGE_CASE_AMOUNTS)
                if rng.random() < 0.2
                else round(rng.uniform(20, 300), 2)
            ),
            "currency": rng.choice(["USD"] * 9 + ["usd"]),
            "country": rng.choice(COUNTRIES),
            "city": rng.choice(CITIES),
            "device_type": rng.choice(DEVICES),
            "ip_address": rng.choice(ADDRESSES),
            "payment_method": rng.choice(["CREDIT_CARD", "DEBIT_CARD", "UPI", "CASH"]),
            "timestamp": timestamp_at(
                1800 * (i // 3 - lateness) + rng.choice([0, 0, 0, 1e-6, -1e-6])
            ),
        }
        if fields["user_id"] == "u3":
            fields["amount"] = 0.1
        if events and rng.random() < 0.15:
            original_event = rng.choice([events[0], rng.choice(events)])
            fields = {
                name: original_event[name] for name in TRANSACTION_SCHEMA
            } | rng.choice([{}, {}, {"amount": 77.0}])
        batch_id = 13 if 130 <= i < 260 else i // 10
        received_at = timestamp_at(1800 * (i // 3) + i % 3 * 0.5)
        events.append(
            event(
                3 * i + 1,
                batch_id=batch_id,
                received_at=received_at,
                **_with_nulls(rng, fields),
            )
        )
    events[5].update(dict.fromkeys(TRANSACTION_SCHEMA))
    events[6].update(timestamp=timestamp_at(-2e9))
    rng.shuffle(events)
    return events


def _make_fraud_label(rng: Random, row: dict) -> dict:
    return {
        "transaction_id": row["transaction_id"] or "unknown",
        "confirmed_fraud": rng.choice([0, 0, 0, 1, None]),
        "labeled_at": rng.choice(
            [timestamp_at(200 * row["message_id"] + 3600)] * 9 + [None]
        ),
    }


def _make_user(rng: Random, user_id: str | None) -> dict:
    fields = {
        "home_country": rng.choice(COUNTRIES),
        "avg_amount": rng.choice([25.0, 150.0, 300.0] * 6 + EDGE_CASE_NUMBERS),
        "std_amount": rng.choice([10.0, 150.0] * 6 + EDGE_CASE_NUMBERS),
        "normal_devices": rng.choice(DEVICE_LISTS),
        "last_transaction": timestamp_at(rng.randrange(-(10**6), 10**6)),
        "risk_score": rng.choice(RISKS),
    }
    return {"user_id": user_id, **_with_nulls(rng, fields, 0.1)}


def _make_merchant(rng: Random, merchant_id: str | None) -> dict:
    fields = {
        "avg_amount": rng.choice([80.0, 120.0] * 4 + EDGE_CASE_NUMBERS),
        "txn_count": rng.choice([0, 3, 40, -2, 2**31 - 1]),
        "category": rng.choice(["ECOM"] * 5 + ["TRAVEL", "ecom", "UNKNOWN"]),
        "risk_score": rng.choice(RISKS),
    }
    return {"merchant_id": merchant_id, **_with_nulls(rng, fields, 0.1)}


def _make_alerts(rng: Random, events: list[dict]) -> list[dict]:
    alerts = []
    for row in events[:250]:
        classification = {
            "fraud_type": rng.choice(FRAUD_TYPES),
            "severity": rng.choice(["HIGH"] * 4 + ["MEDIUM", "high"]),
        }
        fields = row | _with_nulls(
            rng, classification | {"created_at": row["timestamp"], "model_score": 0.0}
        )
        alerts.append(
            {"alert_id": row["message_id"]}
            | {name: fields[name] for name in ALERT_SCHEMA}
        )
    return alerts + [
        alert | {"alert_id": alert["alert_id"] + 301} for alert in alerts[:30]
    ]


def _make_probes(rng: Random) -> tuple[list[dict], list[dict]]:
    probes, offsets = [], []
    for i, probe_id in enumerate(rng.sample(range(1000), 150)):
        topic = rng.choice(["payments"] * 3 + ["refunds", "Refunds", "payouts", "gone"])
        check_time = 600 * (i // 4)
        staleness = rng.choice([0, 12.5, 300, 300.000001, -1, None])
        metrics = {
            "stored_rows": rng.randrange(1000),
            "restart_failed": rng.choice([1, 1, 1, 0]),
        }
        timestamps = {
            "check_ts": timestamp_at(check_time),
            "latest_txn": (
                None if staleness is None else timestamp_at(check_time - staleness)
            ),
        }
        probes.append(
            {
                "probe_id": probe_id,
                "topic": topic,
                **timestamps,
                **_with_nulls(rng, metrics, 0.1),
            }
        )
        for partition in range(0 if topic == "gone" else rng.randrange(4)):
            end_offset = rng.choice([500, 2**33])
            lag = rng.choice([0, 0, 1, -3, 20_000, 40_000])
            commit_fields = _with_nulls(rng, {"committed": end_offset - lag})
            offsets.append(
                {
                    "probe_id": probe_id,
                    "partition_no": partition,
                    "end_offset": end_offset,
                    **commit_fields,
                }
            )
    return probes, [*offsets, *offsets[:20], offsets[0] | {"probe_id": 5000}]
