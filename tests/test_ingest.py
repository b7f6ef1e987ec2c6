"""Tests for decoding, encoding, quarantine, and deduplication by transaction ID."""

import json
import math

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    timestamp_at,
    event,
    finite_or_none,
    make_df,
    message,
    write_tables,
)
from tests.compare import assert_same_rows, collect_by_key, collect_tuples
from tillwatch.operators import dedup, ingest
from tillwatch.plans import ingest as jobs
from tillwatch.schemas import MESSAGE_SCHEMA, REQUIRED_FIELDS, TRANSACTION_SCHEMA
from tillwatch.session import overridden
from tillwatch.sources.store import Store

# Synthetic payloads, many deliberately malformed, paired with their expected non-null decoded fields.
PAYLOADS = [
    (None, {}),
    (b"", {}),
    (b"garbage", {}),
    (b"null", {}),
    (b'"text"', {}),
    (b'[{"user_id": "u"}]', {}),
    (b'{"user_id": "u", "city": "cut', {}),
    (b'{"user_id": "u"', {}),
    (b'{"user_id": "u"} trailing', {}),
    (b'{"user_id": "u"}, {"user_id": "v"}', {}),
    (b'{"user_id": "u"}, {"transaction_id": 0}]', {}),
    (b"{'user_id': 'u'}", {}),
    (b'{"user_id": "\xff"}', {}),
    (b'{"user_id": "u", "amount": NaN}', {}),
    (
        b'\n{ "city" :\t" Ald\\u00e9r\\n" ,\r\n"user_id":"" }\n',
        {"city": " Aldér\n", "user_id": ""},
    ),
    (b'{"User_Id": "u", "extra": {"user_id": "v"}, "country": null}', {}),
    (b'{"transaction_id": 5, "amount": 7}', {"transaction_id": "5", "amount": 7.0}),
    (b'{"amount": -1.5e2}', {"amount": -150.0}),
    (b'{"amount": "12.5", "user_id": "u"}', {"user_id": "u"}),
    (b'{"amount": "NaN", "user_id": "u"}', {"user_id": "u"}),
    (b'{"amount": "", "user_id": "u"}', {"user_id": "u"}),
    (b'{"amount": true, "user_id": "u"}', {"user_id": "u"}),
    (b'{"amount": {"amount": 1}, "user_id": "u"}', {"user_id": "u"}),
    (b'{"amount": [1], "user_id": "u"}', {"user_id": "u"}),
    (
        b'{"timestamp": "2025-03-22T00:00:01.000002"}',
        {"timestamp": timestamp_at(1.000002)},
    ),
    (b'{"timestamp": "2025-03-22T00:00:01.5"}', {"timestamp": timestamp_at(1.5)}),
    (b'{"timestamp": "2025-03-22T00:00:01"}', {}),
    (b'{"timestamp": "2025-03-22T00:00:01.1234567"}', {}),
    (b'{"timestamp": "2025-03-22T00:00:01.5Z"}', {}),
    (b'{"timestamp": "2025-03-22T00:00:01.5\\n"}', {}),
    (b'{"timestamp": "2025-03-22 00:00:01.5"}', {}),
    (b'{"timestamp": "2025-02-30T00:00:01.5"}', {}),
    (b'{"timestamp": "2025-03-22T24:00:00.0"}', {}),
    (b'{"timestamp": 1742601600}', {}),
]


@pytest.fixture(scope="module")
def decoded(spark):
    messages = [
        {"message_id": i, "value": value} for i, (value, _) in enumerate(PAYLOADS)
    ]
    return collect_by_key(
        ingest.decode(make_df(spark, messages, MESSAGE_SCHEMA)), "message_id"
    )


@pytest.mark.parametrize(
    "number", range(len(PAYLOADS)), ids=lambda number: repr(PAYLOADS[number][0])
)
def test_decode_extracts_only_parseable_fields(decoded, number):
    parsed_fields = {
        name: decoded[number][name]
        for name in TRANSACTION_SCHEMA
        if decoded[number][name] is not None
    }
    assert parsed_fields == PAYLOADS[number][1]


def test_encode_decode_round_trip(spark, odd, odd_dir, output):
    with overridden(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        payloads_df = jobs.encode_transactions(spark, odd_dir, output)
        encoded = collect_by_key(payloads_df, "message_id")
        decoded = collect_by_key(
            ingest.decode(
                payloads_df.withColumn("value", F.col("payload").cast("binary"))
            ),
            "message_id",
        )

    assert len(encoded) == len(odd["txn_events"])
    for row in odd["txn_events"]:
        encoded_row = encoded[row["message_id"]]
        expected_payload = json.loads(message(row)["value"])
        assert list(json.loads(encoded_row["payload"]).items()) == list(
            expected_payload.items()
        )
        assert encoded_row["timestamp_text"] == expected_payload["timestamp"]
        expected_row = row | {"amount": finite_or_none(row["amount"])}
        assert all(
            decoded[row["message_id"]][name] == expected_row[name]
            for name in TRANSACTION_SCHEMA
        )
    assert_same_rows(
        collect_tuples(spark.read.text(output)),
        [(row["payload"],) for row in encoded.values()],
    )


def test_each_message_is_either_clean_or_quarantined_with_raw_payload(
    spark, odd, odd_dir, output
):
    jobs.quarantine_messages(spark, odd_dir, output)
    store = Store(spark, output)
    quarantined = collect_by_key(store.read("quarantine"), "message_id", "value")
    clean = collect_by_key(store.read("clean"), "message_id")

    raw_payloads = {row["message_id"]: row["value"] for row in odd["txn_messages"]}
    assert sorted([*quarantined, *clean]) == sorted(raw_payloads)
    assert quarantined.items() <= raw_payloads.items()
    assert all(
        row[name] is not None for row in clean.values() for name in REQUIRED_FIELDS
    )


def test_amount_normalization_rounds_half_to_even_and_is_idempotent(spark):
    cases = [
        (20.125, 20.12, "rounded"),
        (20.135, 20.14, "rounded"),
        (10.0, 10.0, "none"),
        (9.999, 10.0, "floored"),
        (-3.0, 10.0, "floored"),
        (1e300, 1e300, "none"),
        (math.nan, None, "missing"),
        (None, None, "missing"),
    ]
    events_df = make_df(
        spark, [event(i, amount=case[0]) for i, case in enumerate(cases)]
    )
    normalized_df = ingest.with_normalized_amount(events_df).orderBy("message_id")
    renormalized_df = ingest.with_normalized_amount(
        normalized_df.withColumn("amount", F.col("normalized_amount"))
    )

    assert collect_tuples(normalized_df.select("normalized_amount", "adjustment")) == [
        case[1:] for case in cases
    ]
    assert collect_tuples(renormalized_df.select("normalized_amount")) == [
        case[1:2] for case in cases
    ]


def test_deduplication_keeps_valid_retry_after_invalid_first_attempt(
    spark, tmp_path, output
):
    events = [
        event(1, transaction_id="a", amount=None),
        event(
            2, transaction_id="a", amount=math.nan, city=None, timestamp=timestamp_at(0)
        ),
        event(
            3, transaction_id="a", amount=math.nan, city=None, timestamp=timestamp_at(0)
        ),
        event(4, transaction_id="b", timestamp=timestamp_at(0)),
        event(5, transaction_id="b", timestamp=timestamp_at(0), city=None),
        event(6, transaction_id="c"),
    ]
    accepted_df = jobs.reject_duplicate_transactions(
        spark, write_tables(tmp_path, txn_events=events), output
    )
    store = Store(spark, output)

    expected = [(2, 2, False), (4, 2, True), (6, 1, False)]
    assert_same_rows(
        collect_tuples(accepted_df.select("message_id", "copies", "conflicting")),
        expected,
    )
    assert_same_rows(
        collect_tuples(store.read("duplicates")),
        [tuple(events[i].values()) for i in (2, 4)],
    )
    assert (
        dedup.flag_duplicates(store.read("accepted").drop("copies"))
        .filter("NOT is_first")
        .isEmpty()
    )


def test_encoding_reruns_add_new_rows_without_duplicates(spark, landing, output):
    for i in (1, 2):
        landing.send("txn_events", [event(1) | {"message_id": i}])
        for _ in range(2):
            jobs.encode_transactions(spark, landing.data_dir, output)
        assert spark.read.text(output).count() == i
