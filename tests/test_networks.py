"""Tests for ring detection and risk propagation against reference connected components and a direct linear solve."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from tests.builders import expected_accepted_events, event, write_tables
from tests.compare import assert_same_rows, collect_tuples
from tillwatch.plans import reports


def expected_rings(events: list[dict]) -> list[tuple]:
    users = {row["user_id"] for row in events} - {None}
    users_by_ip = defaultdict(set)
    for row in events:
        if row["user_id"] is not None and row["ip_address"] not in (
            None,
            "",
            "0.0.0.0",
        ):
            users_by_ip[row["ip_address"]].add(row["user_id"])

    rings = [{user} for user in users]
    for group in users_by_ip.values():
        rings = [ring for ring in rings if not ring & group] + [
            group.union(*(ring for ring in rings if ring & group))
        ]
    return [
        (
            user,
            min(ring),
            len(ring),
            sum(len(group & ring) > 1 for group in users_by_ip.values()),
        )
        for ring in rings
        for user in ring
    ]


def expected_risks(tables: dict[str, list[dict]]) -> list[tuple]:
    edges = [
        (("user", row["user_id"]), ("merchant", row["merchant_id"]))
        for row in expected_accepted_events(tables["txn_events"])
    ]
    nodes = sorted({node for edge in edges for node in edge})
    stored_risks = {
        (entity, row[f"{entity}_id"]): row["risk_score"]
        for entity in ("user", "merchant")
        for row in tables[f"{entity}_profiles"]
        if row["risk_score"] is not None and 0 <= row["risk_score"] <= 1
    }
    base_risk = np.array([stored_risks.get(node, 0.1) for node in nodes])
    adjacency = np.zeros((len(nodes), len(nodes)))
    for user, merchant in edges:
        adjacency[nodes.index(user), nodes.index(merchant)] += 1
    adjacency += adjacency.T
    risk = np.linalg.solve(
        np.eye(len(nodes)) - 0.5 * adjacency / adjacency.sum(axis=1, keepdims=True),
        0.5 * base_risk,
    )
    return [
        (*node, *scores)
        for node, *scores in zip(nodes, base_risk.tolist(), risk.tolist())
    ]


def test_ring_detection_handles_long_chains_and_high_degree_ips(
    spark, odd, tmp_path, as_at_scale
):
    chain_ids = Random(1).sample(range(40), 40)
    chain_edges = [
        (f"link{chain_id}", f"hop{i + offset}")
        for i, chain_id in enumerate(chain_ids)
        for offset in (0, 1)
    ]
    gateway_edges = [(f"visitor{i}", "gateway") for i in range(250)]
    isolated_edges = [
        ("loner1", "0.0.0.0"),
        ("loner2", "0.0.0.0"),
        ("loner3", None),
        ("loner4", "home"),
        ("loner4", "home"),
    ]
    extra_edges = enumerate(chain_edges + gateway_edges + isolated_edges, start=2000)
    events = odd["txn_events"] + [
        event(i, user_id=user, ip_address=address) for i, (user, address) in extra_edges
    ]

    rings_df = reports.shared_address_rings(
        spark, write_tables(tmp_path, txn_events=events)
    )
    assert_same_rows(collect_tuples(rings_df), expected_rings(events))


def test_risk_propagation_matches_direct_linear_solution(
    spark, odd, tmp_path, as_at_scale
):
    chain_events = [
        event(2000 + i, user_id=f"c{i // 2}", merchant_id=f"m{12 + (i + 1) // 2}")
        for i in range(20)
    ]
    tables = odd | {"txn_events": odd["txn_events"] + chain_events}
    assert_same_rows(
        collect_tuples(
            reports.risk_propagation(spark, write_tables(tmp_path, **tables))
        ),
        expected_risks(tables),
    )


@pytest.mark.parametrize(
    "job", [reports.shared_address_rings, reports.risk_propagation]
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert collect_tuples(job(spark, write_tables(tmp_path))) == []
