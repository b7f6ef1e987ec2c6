"""Tests that skew-aware operators match standard joins and windows while spreading hot keys across partitions."""

import pytest
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_tuples
from tillwatch.functions.measures import (
    count_measure,
    max_measure,
    running_moments_measure,
    sum_measure,
)
from tillwatch.functions.moments import sample_std
from tillwatch.operators import sequences, skew
from tillwatch.session import overridden
from tillwatch.sources.scratch import materialize

ROWS = 3000
PARTITIONS = 16
ORDER = ["time", "id"]


@pytest.fixture(autouse=True)
def many_partitions(spark, as_at_scale):
    conf = {
        "spark.sql.shuffle.partitions": str(PARTITIONS),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, conf):
        yield


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed data: a third of the rows share one hot key across three timestamps, and a third have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, "hot").when(
        row_id % 3 == 1, (row_id % 200).cast("string")
    )
    seconds = F.when(row_id % 3 == 0, row_id % 9).otherwise(row_id * 7919 % 600)
    value = F.when(row_id % 11 > 0, 1e6 + row_id * 31 % 97)
    return materialize(
        spark.range(ROWS).withColumns(
            {"key": key, "time": F.timestamp_seconds(seconds), "value": value}
        )
    )


def ordered_window() -> WindowSpec:
    return Window.partitionBy("key").orderBy(*ORDER)


def assert_balanced_and_equal(actual: DataFrame, expected: DataFrame) -> None:
    rows_with_partition = collect_tuples(
        actual.select(*expected.columns, F.spark_partition_id())
    )
    assert_same_rows(
        [row[:-1] for row in rows_with_partition], collect_tuples(expected)
    )
    partition_ids = [row[-1] for row in rows_with_partition]
    assert max(map(partition_ids.count, set(partition_ids))) < ROWS / 5


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_matches_standard_join(rows, how):
    lookup_df = materialize(
        rows.filter(F.col("id") < 300).groupBy("key").agg(F.min("id").alias("detail"))
    )
    assert_balanced_and_equal(
        skew.lookup(rows, lookup_df, ["key"], ["id"], how),
        rows.join(lookup_df, "key", how),
    )


def test_repeated_lookup_shuffles_only_lookup_table(rows):
    lookup_df = materialize(rows.groupBy("key").agg(F.min("id").alias("detail")))
    with skew.repeated_lookup(rows, ["key"], ["id"]) as join_with:
        joined_df = join_with(lookup_df)
        assert_balanced_and_equal(joined_df, rows.join(lookup_df, "key"))
        assert (
            joined_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("ENSURE_REQUIREMENTS")
            == 1
        )


def test_group_aggregates_match_window(rows):
    window = Window.partitionBy("key")
    expected = rows.withColumns(
        {"rows": F.count("*").over(window), "total": F.sum("value").over(window)}
    )
    assert_balanced_and_equal(
        skew.with_group_aggregates(
            rows, ["key"], ["id"], rows=count_measure(), total=sum_measure("value")
        ),
        expected,
    )


def test_running_aggregates_match_window(rows):
    preceding = ordered_window().rowsBetween(Window.unboundedPreceding, -1)
    following = ordered_window().rowsBetween(1, Window.unboundedFollowing)
    expected = rows.withColumns(
        {
            "rows": F.count("*").over(preceding),
            "std": F.stddev("value").over(preceding),
            "top": F.max("value").over(following),
        }
    )
    preceding_aggs = {
        "rows": count_measure(),
        "moments": running_moments_measure("value"),
    }
    actual = sequences.with_running_aggregates(
        rows, ["key"], ORDER, preceding_aggs, after={"top": max_measure("value")}
    )
    assert_balanced_and_equal(actual.withColumn("std", sample_std("moments")), expected)


def test_running_count_without_partition_keys(rows):
    expected = rows.withColumn("rows", F.col("id"))
    assert_balanced_and_equal(
        sequences.with_running_aggregates(
            rows, [], ["id"], before={"rows": count_measure()}
        ),
        expected,
    )


def test_lookback_spans_multiple_chunks(rows):
    def collect_previous_ids(window):
        return {"previous": F.collect_list("id").over(window.rowsBetween(-30, -1))}

    actual = sequences.with_lookback(rows, ["key"], ORDER, 30, collect_previous_ids)
    assert_balanced_and_equal(
        actual, rows.withColumns(collect_previous_ids(ordered_window()))
    )


def test_trailing_aggregates_match_range_window(rows):
    def build_measures(is_included):
        return {
            "rows": count_measure(is_included),
            "total": sum_measure(F.when(is_included, F.col("value"))),
        }

    window = (
        Window.partitionBy("key").orderBy(F.unix_seconds("time")).rangeBetween(-60, 0)
    )
    expected = rows.withColumns(
        {"rows": F.count("*").over(window), "total": F.sum("value").over(window)}
    )
    assert_balanced_and_equal(
        sequences.with_trailing_aggregates(
            rows, ["key"], "time", "id", 60, build_measures
        ),
        expected,
    )


def test_hot_key_sample_size_is_bounded(spark):
    hot_keys = skew.sample_hot_keys(
        spark.range(200_000).withColumn("key", F.lit("hot")), ["key"], ["id"]
    )
    assert [len(samples) for samples in hot_keys.values()] == [16 * PARTITIONS]


def test_uniform_distribution_has_no_hot_keys(spark):
    assert (
        skew.sample_hot_keys(
            spark.range(5000).withColumn("key", F.col("id") % 2500), ["key"], ["id"]
        )
        == {}
    )
