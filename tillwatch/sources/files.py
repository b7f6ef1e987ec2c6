"""File utilities built on the Hadoop FileSystem API, so they work with any path Spark can read."""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a directory's files and subdirectories, non-recursively."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. Raises ``FileExistsError`` if it already exists."""
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    fs, hadoop_temp_path = _resolve_path(spark, temp_path)
    stream = fs.create(hadoop_temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    _, target = _resolve_path(spark, path)
    if fs.exists(target) or not fs.rename(hadoop_temp_path, target):
        raise FileExistsError(path)


def load_or_create_json(
    spark: SparkSession, path: str, default_factory: Callable[[], object]
):
    """Load a small JSON file, first creating it from ``default_factory()`` if it does not exist."""
    if not exists(spark, path):
        create_text_file(spark, path, json.dumps(default_factory()))
    return json.loads(read_text(spark, path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
