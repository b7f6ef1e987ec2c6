"""Tests that sketches stay within their error bounds of exact results, using enough rows to force approximation."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest

from tests.builders import (
    expected_accepted_events,
    timestamp_at,
    event,
    finite_or_none,
    write_parquet_file,
    write_tables,
)
from tests.compare import collect_by_key, collect_dicts
from tillwatch.operators.sketches import QUANTILES
from tillwatch.plans import estimates
from tillwatch.schemas import EVENT_SCHEMA


@pytest.fixture(scope="module")
def events(odd):
    rng = Random(3)
    bulk_events = [
        event(
            message_id,
            user_id="guest" if message_id % 3 == 0 else f"c{rng.randrange(500_000)}",
            merchant_id=f"m{rng.randrange(30)}" if message_id % 10 == 0 else "mall",
            ip_address=f"a{int(rng.paretovariate(0.3))}",
            amount=rng.lognormvariate(4, 1),
            received_at=timestamp_at(12 * message_id),
            timestamp=timestamp_at(12 * message_id - rng.expovariate(1)),
        )
        for message_id in range(2000, 62_000)
    ]
    return (
        odd["txn_events"]
        + bulk_events
        + [event(62_000, merchant_id="unseen", user_id=None, ip_address=None)]
    )


@pytest.fixture(scope="module")
def data_dir(events, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("crowd")
    for part in range(4):
        write_parquet_file(
            base_dir / "txn_events.parquet" / f"{part}.parquet",
            events[part::4],
            EVENT_SCHEMA,
        )
    return str(base_dir)


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def assert_quantiles(estimated: dict, values: list[float]) -> None:
    values, count = sorted(values), len(values)
    for name, quantile in QUANTILES.items():
        min_rank = max(math.floor((quantile - 0.002) * count), 1)
        max_rank = min(math.ceil((quantile + 0.002) * count) + 1, count)
        assert values[min_rank - 1] <= estimated[name] <= values[max_rank - 1]


def assert_approx_distinct_count(estimate: int, values) -> None:
    assert estimate == pytest.approx(len(set(values) - {None}), rel=0.03)


def test_amount_percentiles(spark, events, data_dir):
    valid_events = [
        row
        for row in expected_accepted_events(events)
        if finite_or_none(row["amount"]) is not None
    ]
    amounts_by_merchant = group_by_key(
        (row["merchant_id"], row["amount"]) for row in valid_events
    )
    estimated = collect_by_key(
        estimates.approx_amount_percentiles(spark, data_dir), "merchant_id"
    )

    assert estimated.keys() == amounts_by_merchant.keys()
    for merchant_id, amounts in amounts_by_merchant.items():
        assert estimated[merchant_id]["txn_count"] == len(amounts)
        assert_quantiles(estimated[merchant_id], amounts)


def test_latency_percentiles(spark, events, data_dir):
    timestamp_pairs = [
        (row["received_at"], row["timestamp"]) for row in events if row["timestamp"]
    ]
    latencies_by_day = group_by_key(
        (received_at.date(), (received_at - event_time).total_seconds())
        for received_at, event_time in timestamp_pairs
    )
    estimated = collect_by_key(
        estimates.approx_latency_percentiles(spark, data_dir), "day"
    )

    assert estimated.keys() == latencies_by_day.keys()
    for day, latencies in latencies_by_day.items():
        assert estimated[day]["row_count"] == len(latencies)
        assert estimated[day]["under_1s"] == sum(
            0 <= latency < 1 for latency in latencies
        )
        assert_quantiles(estimated[day], latencies)


def test_merchant_reach(spark, events, data_dir):
    events_by_merchant = group_by_key(
        (row["merchant_id"], row) for row in events if row["merchant_id"] is not None
    )
    estimated = collect_by_key(
        estimates.approx_merchant_reach(spark, data_dir), "merchant_id"
    )

    assert estimated.keys() == events_by_merchant.keys()
    for merchant_id, rows in events_by_merchant.items():
        assert estimated[merchant_id]["row_count"] == len(rows)
        assert_approx_distinct_count(
            estimated[merchant_id]["users"], (row["user_id"] for row in rows)
        )
        assert_approx_distinct_count(
            estimated[merchant_id]["addresses"], (row["ip_address"] for row in rows)
        )


def test_rolling_active_users(spark, events, data_dir):
    valid_events = [
        row for row in events if row["timestamp"] and row["user_id"] is not None
    ]
    users_by_day_country = group_by_key(
        ((row["timestamp"].date(), row["country"]), row["user_id"])
        for row in valid_events
    )
    estimated = collect_dicts(estimates.approx_rolling_active_users(spark, data_dir))

    assert Counter((row["day"], row["country"]) for row in estimated) == Counter(
        users_by_day_country.keys()
    )
    for row in estimated:
        daily_users = [
            users_by_day_country.get(
                (row["day"] - timedelta(days_ago), row["country"]), []
            )
            for days_ago in range(7)
        ]
        assert row["row_count"] == len(daily_users[0])
        assert_approx_distinct_count(row["users_1d"], daily_users[0])
        assert_approx_distinct_count(
            row["users_7d"],
            (user_id for user_ids in daily_users for user_id in user_ids),
        )


def test_heavy_hitters(spark, events, data_dir):
    fields = ("user_id", "merchant_id", "ip_address")
    exact_counts = Counter(
        (field, row[field])
        for row in events
        for field in fields
        if row[field] is not None
    )
    heavy_hitters = collect_dicts(estimates.approx_heavy_hitters(spark, data_dir))
    estimated_counts = {
        (row["field"], row["item"]): row["estimated_rows"] for row in heavy_hitters
    }

    assert len(estimated_counts) == len(heavy_hitters)
    assert {
        item for item, count in exact_counts.items() if count >= 0.005 * len(events)
    } <= estimated_counts.keys()
    for item, count in estimated_counts.items():
        assert exact_counts[item] >= 0.004 * len(events)
        assert abs(count - exact_counts[item]) <= 0.001 * len(events)


@pytest.mark.parametrize(
    "name", [name for name in vars(estimates) if name.startswith("approx_")]
)
def test_empty_input_returns_no_estimates(spark, tmp_path, name):
    assert collect_dicts(getattr(estimates, name)(spark, write_tables(tmp_path))) == []
