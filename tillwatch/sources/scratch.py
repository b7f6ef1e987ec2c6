"""Intermediate results: cached, or written to the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

_MAX_BROADCAST_KEYS = 1_000_000


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path accessible to all executors, under a per-application parent directory."""
    app_dir = f"{_get_scratch_root(spark).rstrip('/')}/tillwatch/{spark.sparkContext.applicationId}"
    return f"{app_dir}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss, lets each reader prune columns independently,
    and gives Spark accurate size statistics for choosing a join strategy.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Return the result of :func:`materialize` along with aggregate metrics observed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, observation.get


def materialize_keys(keys: DataFrame) -> DataFrame:
    """Materialize filter keys, broadcasting them if there are at most a million to avoid shuffling the filtered table."""
    materialized_df = materialize(keys)
    return (
        materialized_df.hint("broadcast")
        if materialized_df.count() <= _MAX_BROADCAST_KEYS
        else materialized_df
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost cache blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir():
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwatch-"))
    return sc.getCheckpointDir()
