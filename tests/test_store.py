"""Tests for the output store and the shared scratch directory."""

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from tests.compare import collect_by_key
from tillwatch.session import run_concurrently
from tillwatch.sources import scratch
from tillwatch.sources.keyed import KeyedTable
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.store import Store, publish_table, run_transaction

LAYOUT = {"key": "string", "value": "int"}


@pytest.fixture
def pairs(spark):
    return lambda **values: create_literal_df(spark, LAYOUT, values.items())


def collect_key_values(df) -> dict:
    return collect_by_key(df, "key", "value")


def test_commits_are_atomic_and_readers_have_snapshot_isolation(spark, output, pairs):
    writer = Store(spark, output)
    writer.replace(left=pairs(a=1), right=pairs(b=1))
    assert Store(spark, output).read("left", LAYOUT).isEmpty()
    writer.commit()

    reader = Store(spark, output)
    writer.replace(left=pairs(a=2))
    writer.commit()
    assert reader.names == ["left", "right"]
    assert collect_key_values(reader.read("left")) == {"a": 1}
    assert collect_key_values(Store(spark, output).read("left")) == {"a": 2}


def test_rejects_conflicting_commit(spark, output, pairs):
    first_writer = Store(spark, output)
    second_writer = Store(spark, output)
    first_writer.append("rows", pairs(a=1))
    second_writer.append("rows", pairs(b=2))
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()
    assert collect_key_values(Store(spark, output).read("rows")) == {"a": 1}


def test_transaction_retries_after_commit_conflict(spark, output, pairs):
    def append_with_conflict(store: Store) -> None:
        store.append("rows", pairs(mine=store.version))
        if not store.version:
            publish_table(pairs(theirs=0), output, "rows")

    assert collect_key_values(
        run_transaction(spark, output, append_with_conflict).read("rows")
    ) == {"theirs": 0, "mine": 1}


def test_store_opens_at_latest_version(spark, output):
    for version in range(20):
        store = Store(spark, output)
        assert store.version == version
        store.commit()


def test_upsert_rewrites_only_affected_partitions(spark, output, pairs):
    store = Store(spark, output)
    table = KeyedTable(
        store, "rows", LAYOUT, ["key"], F.length("key"), initial=pairs(a=0, zzz=0)
    )
    table.upsert(pairs(a=1, b=1, cc=1), set())
    old_paths = store.partitions("rows")
    updates_df = pairs(b=2, d=2)
    table.upsert(updates_df, table.touched_by(updates_df))

    assert collect_key_values(store.read("rows")) == {
        "a": 1,
        "b": 2,
        "cc": 1,
        "d": 2,
        "zzz": 0,
    }
    assert [
        partition
        for partition, path in store.partitions("rows").items()
        if path != old_paths[partition]
    ] == [1]
    table.write(pairs(), {2})
    assert collect_key_values(store.read("rows", only={2, 3})) == {"zzz": 0}
    with pytest.raises(ValueError, match="were to be kept"):
        table.write(pairs(e=5), {3})


def test_metadata_columns_are_hidden_unless_requested(spark, output, pairs):
    published_df = publish_table(
        pairs(a=1).withColumn("_note", F.lit(7)), output, "rows"
    )
    assert published_df.columns == list(LAYOUT)
    assert collect_by_key(
        Store(spark, output).read("rows", {"key": "string", "_note": "int"}),
        "key",
        "_note",
    ) == {"a": 7}


def test_materialize_writes_to_shared_checkpoint_dir(spark, pairs):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_DIR)
    written_files = scratch.materialize(pairs(a=1)).inputFiles()
    assert written_files and all(checkpoint_dir in path for path in written_files)


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_DIR", "spark.tillwatch.unset")
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda _: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors can reach"):
        scratch.new_scratch_path(spark, "step")


def test_concurrent_steps_inherit_caller_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "mine")
    try:
        assert run_concurrently(
            spark, lambda: 1, lambda: sc.getLocalProperty("spark.jobGroup.id")
        ) == [1, "mine"]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
