"""Streaming message sources: a Kafka topic or a landing directory of Parquet files."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.schemas import MESSAGE_SCHEMA, to_ddl
from tillwatch.sources import files

# Session config for the maximum file bytes read per trigger. If unset, each trigger reads all new files.
TRIGGER_BYTES_CONF = "spark.tillwatch.triggerBytes"

# For Kafka records, message_id = offset * MAX_TOPIC_PARTITIONS + partition.
MAX_TOPIC_PARTITIONS = 2**16


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Stream the Parquet files at a path, reading each file once. ``options`` are passed to Spark's file source."""
    max_bytes = spark.conf.get(TRIGGER_BYTES_CONF, None)
    # By default, Spark ignores files modified more than a week before the newest file.
    defaults = {"maxFileAge": "36500d"} | (
        {"maxBytesPerTrigger": max_bytes} if max_bytes else {}
    )
    return spark.readStream.schema(schema).options(**defaults | options).parquet(path)


def read_folder_stream(
    spark: SparkSession, folder: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Stream all files under a directory recursively, using :func:`read_file_stream`."""
    return read_file_stream(
        spark, folder, schema, recursiveFileLookup="true", **options
    )


def read_message_stream(
    spark: SparkSession, folder: str, after: int | None = None, **options: str
) -> DataFrame:
    """Stream a directory like a live topic: one batch per trigger, with file modification time as ``received_at``.

    Messages with IDs up to and including ``after`` are skipped.
    """
    messages = read_folder_stream(spark, folder, to_ddl(MESSAGE_SCHEMA), **options)
    stream = messages.withColumns(
        {"batch_id": _trigger_id(), "received_at": _file_modification_time()}
    )
    return stream if after is None else stream.filter(F.col("message_id") > after)


def read_folder_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Batch-read all messages currently under a directory."""
    return (
        spark.read.schema(to_ddl(MESSAGE_SCHEMA))
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def get_or_create_start_id(
    spark: SparkSession, folder: str, checkpoint_dir: str
) -> int | None:
    """Return the highest message ID as of the job's first start. It is persisted so restarts skip no new messages."""
    max_id_df = read_folder_messages(spark, folder).agg(F.max("message_id"))
    return files.load_or_create_json(
        spark, f"{checkpoint_dir}/starting-point", lambda: max_id_df.first()[0]
    )


def read_kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a Kafka topic. Requires Spark's Kafka connector; ``starting_offsets`` applies only to the first run."""
    reader_options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        **(options or {}),
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**reader_options).load()
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the message schema, with one batch ID per trigger."""
    return records.select(
        (F.col("offset") * MAX_TOPIC_PARTITIONS + F.col("partition")).alias(
            "message_id"
        ),
        _trigger_id().alias("batch_id"),
        F.col("timestamp").alias("received_at"),
        "value",
    )


def _trigger_id() -> Column:
    """Return the trigger timestamp in milliseconds. Spark checkpoints it, so a replayed trigger gets the same ID."""
    return F.unix_millis(F.current_timestamp())


def _file_modification_time() -> Column:
    return F.col("_metadata.file_modification_time")
