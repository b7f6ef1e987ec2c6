"""Input tables, read from a Parquet file or directory at ``<data_dir>/<table>.parquet`` or another job's output."""

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.dedup import (
    deduplicate_transactions,
    deduplicate_alerts,
    resolve_labels,
)
from tillwatch.schemas import INPUT_TABLES, to_ddl
from tillwatch.sources import files
from tillwatch.sources.feeds import read_file_stream
from tillwatch.sources.store import Store

# Maps input table names to the names the scoring job publishes them under.
TABLE_ALIASES = {"alert_log": "alerts", "txn_events": "transactions"}


class Tables:
    """Provides access by name to the tables in a directory: ``Tables(spark, data_dir)["txn_events"]``.

    Tables that a job has published in the directory take precedence, and are all read from the same commit.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def __getitem__(self, name: str) -> DataFrame:
        if published_name := self._published(name):
            return self._store.read(published_name, INPUT_TABLES[name])
        return self._spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
            self._path(name)
        )

    def stream(self, name: str) -> DataFrame:
        """Stream a table's files in place. For a published table, only the current snapshot is streamed."""
        # The file source accepts a directory or a glob, but not a list of paths or a single file name.
        if published_name := self._published(name):
            schema = INPUT_TABLES[name]
            path = self._any_of(*self._store.folders(published_name))
            stream_df = read_file_stream(
                self._spark, path, to_ddl(schema | self._store.identity(published_name))
            )
            return self._store.without_withdrawn(published_name, stream_df).select(
                *schema
            )
        is_single_file = files.is_file(self._spark, self._path(name))
        return self._stream_of(
            name,
            self._any_of(f"{name}.parquet") if is_single_file else self._path(name),
        )

    def growing_streams(
        self, name: str, column: str, boundaries: Sequence[int]
    ) -> list[DataFrame]:
        """Return cumulative streams for successive runs of a job: the rows below each boundary, then all rows.

        Each range between boundaries is a separate source with its own log of processed files, and matches no files
        until its run. A run can therefore end partway through a file, and a late-arriving file still reaches every
        range. A job's boundaries must never change.
        """
        range_index = sum(
            ((F.col(column) >= boundary).cast("int") for boundary in boundaries),
            F.lit(0),
        )
        indices = range(len(boundaries) + 1)

        def read_range(index: int, is_active: bool) -> DataFrame:
            return (
                self.stream(name)
                if is_active
                else self._stream_of(name, self._any_of())
            ).filter(range_index == index)

        return [
            reduce(
                DataFrame.union, (read_range(index, index <= run) for index in indices)
            )
            for run in indices
        ]

    def even_cuts(self, name: str, column: str, num_ranges: int) -> list[int]:
        """Return the boundaries that split an integer column into equal-width ranges."""
        min_value, max_value = (
            value or 0 for value in self[name].agg(F.min(column), F.max(column)).first()
        )
        return [
            min_value + (max_value + 1 - min_value) * index // num_ranges
            for index in range(1, num_ranges)
        ]

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, which must either be a directory or not exist yet."""
        df.write.mode("append").parquet(self._path(name))

    @property
    def transactions(self) -> DataFrame:
        """The complete, deduplicated transactions in the archive."""
        return deduplicate_transactions(self["txn_events"])

    @property
    def alerts(self) -> DataFrame:
        """The stored alerts, with replayed duplicates removed."""
        return deduplicate_alerts(self["alert_log"])

    @property
    def labels(self) -> DataFrame:
        """One resolved label for each transaction with a known outcome."""
        return resolve_labels(self["txn_labels"])

    @property
    def profiles(self) -> tuple[DataFrame, DataFrame]:
        """The stored user profiles and merchant profiles."""
        return self["user_profiles"], self["merchant_profiles"]

    @cached_property
    def _store(self) -> Store:
        return Store(self._spark, self._data_dir)

    def _published(self, name: str) -> str | None:
        return next(
            (
                candidate
                for candidate in (name, TABLE_ALIASES.get(name))
                if candidate in self._store
            ),
            None,
        )

    def _path(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"

    def _any_of(self, *paths: str) -> str:
        return f"{self._data_dir}/{{{','.join(paths) or '_nothing'}}}"

    def _stream_of(self, name: str, path: str) -> DataFrame:
        return read_file_stream(self._spark, path, to_ddl(INPUT_TABLES[name]))
