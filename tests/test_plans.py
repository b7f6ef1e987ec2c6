"""Tests for physical plan properties that determine job performance on large tables."""

import re

import pytest
from pyspark.sql import DataFrame

from tillwatch.plans import detection, ingest, reports
from tillwatch.sources.tables import Tables


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_messages_are_parsed_once_without_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(
        ingest.decode_messages(spark, sample_dir).filter(
            "amount > 0 AND user_id IS NOT NULL"
        )
    )
    assert plan.count("from_json") == 1
    assert count_plan_nodes(plan, "Exchange") == 0


def test_retries_are_partially_deduplicated_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(Tables(spark, sample_dir).transactions)
    assert "row_number(), 1, Partial" in plan
    assert re.search(r"PushedFilters: .*IsNotNull\(amount\)", plan)


def test_rule_prunes_columns_and_avoids_shuffle_for_small_profile_tables(
    spark, sample_dir, plan_of
):
    plan = plan_of(detection.rule_amount_ratio(spark, sample_dir))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "message_id:bigint,transaction_id:string,user_id:string,amount:double",
        "user_id:string,avg_amount:double",
    ]
    assert count_plan_nodes(plan, "Exchange") == 0


def test_large_profile_tables_are_not_broadcast(
    spark, sample_dir, plan_of, as_at_scale
):
    assert (
        count_plan_nodes(
            plan_of(ingest.enrich_transactions(spark, sample_dir)), "BroadcastExchange"
        )
        == 0
    )


def test_location_aggregation_levels_share_one_payment_scan(spark, sample_dir, plan_of):
    assert (
        plan_of(reports.fraud_by_location(spark, sample_dir)).count(
            "txn_events.parquet"
        )
        <= 1
    )
