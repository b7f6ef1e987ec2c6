"""Health probes that run outside the scoring job, so they still work when it is stalled or down."""

import json
from collections.abc import Mapping
from contextlib import closing
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.schemas import HEALTH_PROBE, TOPIC_OFFSET, select_fields
from tillwatch.sources import files
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.store import Store
from tillwatch.sources.tables import Tables

_OFFSET_SCHEMA = select_fields(TOPIC_OFFSET, "partition_no", "end_offset", "committed")
_BYTE_ARRAY_DESERIALIZER = "org.apache.kafka.common.serialization.ByteArrayDeserializer"


def get_table_offsets(
    scoring_store: Store, messages: DataFrame, after: int | None = None
) -> DataFrame:
    """Return a job's end and committed offsets for a message table, treated as a single partition.

    ``after`` is the job's starting message ID (exclusive). No payloads are read: the end offset comes from Parquet
    row counts, and the backlog is counted from the IDs in row groups that extend past the job's position.
    """
    end_offset = messages.count()
    last_message_id = scoring_store.notes.get("last_message", after)
    committed = (
        None
        if last_message_id is None
        else end_offset - messages.filter(F.col("message_id") > last_message_id).count()
    )
    return create_literal_df(
        scoring_store.spark, _OFFSET_SCHEMA, [(0, end_offset, committed)]
    )


def get_kafka_offsets(
    scoring_store: Store, checkpoint_dir: str, topic: str, ends: Mapping[int, int]
) -> DataFrame:
    """Return end and committed offsets per Kafka partition, given ``ends`` from :func:`fetch_kafka_end_offsets`.

    Spark does not commit offsets to the broker, so they are read from the job's ``checkpoint_dir``.
    """
    committed = read_checkpoint_offsets(scoring_store, checkpoint_dir).get(topic, {})
    return create_literal_df(
        scoring_store.spark,
        _OFFSET_SCHEMA,
        [
            (partition, end, committed.get(str(partition)))
            for partition, end in ends.items()
        ],
    )


def fetch_kafka_end_offsets(
    spark: SparkSession, servers: str, topic: str, options: Mapping[str, str]
) -> dict[int, int]:
    """Fetch each partition's end offset. Requires Spark's Kafka connector and accepts its ``kafka.`` options."""
    kafka = spark._jvm.org.apache.kafka
    properties = spark._jvm.java.util.Properties()
    overrides = {
        name.removeprefix("kafka."): value
        for name, value in options.items()
        if name.startswith("kafka.")
    }
    properties.putAll(
        {
            "bootstrap.servers": servers,
            "key.deserializer": _BYTE_ARRAY_DESERIALIZER,
            "value.deserializer": _BYTE_ARRAY_DESERIALIZER,
        }
    )
    properties.putAll(overrides)
    with closing(kafka.clients.consumer.KafkaConsumer(properties)) as consumer:
        partitions = [
            kafka.common.TopicPartition(topic, info.partition())
            for info in consumer.partitionsFor(topic)
        ]
        return {
            entry.getKey().partition(): entry.getValue()
            for entry in consumer.endOffsets(partitions).entrySet()
        }


def read_checkpoint_offsets(scoring_store: Store, checkpoint_dir: str) -> dict:
    """Read the source offsets as of the job's last commit; for Kafka, the next offset by topic and partition."""
    if "trigger" not in scoring_store.notes:
        return {}
    return json.loads(
        files.read_text(
            scoring_store.spark,
            f"{checkpoint_dir}/offsets/{scoring_store.notes['trigger']}",
        ).splitlines()[-1]
    )


def record_probe(
    health_tables: Tables,
    topic: str,
    scoring_store: Store,
    offsets: DataFrame,
    as_of: datetime | None = None,
    restart_failed: bool = False,
    probe_id: int | None = None,
) -> int:
    """Append a probe timestamped ``as_of`` (default: now) to ``topic_offsets`` and then ``health_probes``.

    Returns the probe ID, which defaults to the current epoch time in microseconds.
    """
    now = datetime.now(UTC)
    probe_id = int(now.timestamp() * 1e6) if probe_id is None else probe_id
    metadata = {
        "probe_id": probe_id,
        "topic": topic,
        "check_ts": as_of or now,
        "restart_failed": int(restart_failed),
    }
    transactions = scoring_store.read("transactions", {"timestamp": "timestamp"})
    metrics = transactions.agg(
        F.count("*").alias("stored_rows"), F.max("timestamp").alias("latest_txn")
    )
    for name, df, schema in (
        ("topic_offsets", offsets, TOPIC_OFFSET),
        ("health_probes", metrics, HEALTH_PROBE),
    ):
        enriched_df = df.withColumns(
            {column: F.lit(value) for column, value in metadata.items()}
        )
        health_tables.append(
            name,
            enriched_df.select(
                *(F.col(column).cast(dtype) for column, dtype in schema.items())
            ),
        )
    return probe_id
