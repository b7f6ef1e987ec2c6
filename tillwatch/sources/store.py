"""Partitioned Parquet storage for a job's output tables, with atomic multi-table commits.

Parquet has no transactions, and a job writes several tables per batch. Each write therefore goes to a new directory
under the root and becomes visible only when the latest manifest in ``<root>/commits`` references it. At worst, a
crash leaves orphaned directories. Files are never overwritten or deleted.
"""

import copy
import json
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.schemas import to_ddl
from tillwatch.session import run_concurrently
from tillwatch.sources import files
from tillwatch.sources.literals import create_empty_df
from tillwatch.sources.scratch import materialize_keys, new_scratch_path

# In versioned tables, the version of the commit that wrote each row.
ROW_VERSION = {"_version": "bigint"}


class CommitConflict(FileExistsError):
    """Raised when another writer has committed since the store was opened."""


class Store:
    """The tables under ``root`` as of the latest commit, plus this instance's uncommitted writes.

    A table has one directory per numbered partition. Writes become visible to other readers after :meth:`commit`.
    Threads may write different tables concurrently. ``notes`` holds small JSON metadata committed with the tables.
    Columns prefixed with an underscore are internal and are read only if an explicit schema includes them.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_scratch_path(spark, "output")
        self.version = self._newest_version() if root else 0
        manifest = (
            json.loads(files.read_text(spark, self._commit_file(self.version)))
            if self.version
            else {}
        )
        self.notes: dict = manifest.get("notes", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        """The table names, sorted."""
        return sorted(self._tables)

    def snapshot(self) -> Self:
        """Return a snapshot of the current tables, isolated from this instance's later writes."""
        view = copy.copy(self)
        view._tables = copy.deepcopy(dict(self._tables))
        return view

    def partitions(self, name: str) -> dict[int, str]:
        """Map each partition ID of a table to its directory, relative to the root."""
        return dict(self._tables[name]["partitions"]) if name in self else {}

    def folders(self, name: str, only: Collection[int] | None = None) -> dict[str, int]:
        """Map each data directory of a table, including those added by :meth:`amend`, to its partition ID."""
        return self._listed(name, "partitions", only) | self._listed(
            name, "added", only
        )

    def folders_in_use(self, name: str) -> set[str]:
        """Return all data and tombstone directories needed to read a table."""
        return {*self.folders(name), *self._listed(name, "withdrawn", None)}

    def read(
        self,
        name: str,
        schema: dict[str, str] | None = None,
        only: Collection[int] | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table, optionally limited to the partitions in ``only`` and the keys in ``among``.

        If ``schema`` is given, the result has those columns: missing columns are null, and a missing table is empty.
        """
        if name not in self and schema is not None:
            return create_empty_df(self.spark, schema)
        read_schema = (
            StructType.fromJson(self._tables[name]["schema"])
            if schema is None
            else to_ddl(schema)
        )
        df = self._scan(self.folders(name, only), read_schema)
        if not self._listed(name, "withdrawn", only):
            return _filter_by_keys(df, among)
        keyed_df = self._scan(
            self.folders(name, only), to_ddl(dict(df.dtypes) | self.identity(name))
        )
        return self.without_withdrawn(
            name, _filter_by_keys(keyed_df, among), only, among
        ).select(*df.columns)

    def rows_written(self, name: str, only: Collection[int] | None = None) -> int:
        """Count the rows in a table's :meth:`folders`, including tombstoned rows, without reading any column."""
        return self._scan(self.folders(name, only), to_ddl(ROW_VERSION)).count()

    def identity(self, name: str) -> dict[str, str]:
        """Return the schema of the key and version columns that :meth:`without_withdrawn` joins on."""
        return self._tables[name].get("key", {}) | ROW_VERSION

    def without_withdrawn(
        self,
        name: str,
        df: DataFrame,
        only: Collection[int] | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Drop rows tombstoned by a later :meth:`amend` from a batch or streaming read of a table's :meth:`folders`."""
        if not (tombstone_dirs := self._listed(name, "withdrawn", only)):
            return df
        key_schema = self._tables[name]["key"]
        tombstones_df = self._scan(tombstone_dirs, to_ddl(self.identity(name)))
        if among is not None:
            tombstones_df = materialize_keys(_filter_by_keys(tombstones_df, among))
        is_newer = tombstones_df["_version"] > F.coalesce(df["_version"], F.lit(0))
        return df.join(
            tombstones_df,
            [is_newer, *(df[key] == tombstones_df[key] for key in key_schema)],
            "left_anti",
        )

    def versioned(self, df: DataFrame) -> DataFrame:
        """Add the next commit's version as ``_version``. Required for any table that may be amended."""
        return df.withColumn("_version", F.lit(self.version + 1).cast("bigint"))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table as a new partition, and return them read back from storage."""
        existing = self.partitions(name)
        directory = self._write(name, df)
        self._point(
            name, df.schema, existing | {max(existing, default=0) + 1: directory}
        )
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{directory}")

    def replace(self, **tables: DataFrame) -> None:
        """Replace the full contents of the given tables, writing them concurrently."""
        directories = run_concurrently(
            self.spark, *(partial(self._write, name, df) for name, df in tables.items())
        )
        for (name, df), directory in zip(tables.items(), directories):
            self._point(name, df.schema, {0: directory})

    def overwrite(
        self,
        name: str,
        df: DataFrame,
        partition: Column,
        only: Collection[int] | None = None,
        max_tasks: int | None = None,
    ) -> None:
        """Overwrite a table, or just the partitions in ``only``, with rows partitioned by ``partition``.

        Rows are shuffled by partition. If ``max_tasks`` is set, they are coalesced to at most that many tasks instead.
        """
        retained = (
            {}
            if only is None
            else {
                key: path
                for key, path in self.partitions(name).items()
                if key not in only
            }
        )
        written = self._write_partitions(name, df, partition, max_tasks)
        if conflicts := retained.keys() & written.keys():
            raise ValueError(
                f"rows of {name} fall into the partitions {sorted(conflicts)}, which were to be kept"
            )
        self._point(name, df.schema, retained | written)

    def amend(
        self,
        name: str,
        df: DataFrame,
        partition: Column,
        deletes_df: DataFrame,
        max_tasks: int,
    ) -> DataFrame:
        """Add :meth:`versioned` rows without rewriting their partitions, and return them read back from storage.

        The keys in ``deletes_df`` are written as tombstones, which hide matching rows from earlier commits
        (merge-on-read). The key columns must be the same on every call and include every column passed to
        :meth:`read` in ``among``. See :meth:`overwrite` for ``max_tasks``.
        """
        added_dirs = self._write_partitions(name, df, partition, max_tasks)
        tombstone_dirs = self._write_partitions(
            f"{name}-withdrawn", self.versioned(deletes_df), partition, max_tasks
        )
        existing = self.partitions(name)
        self._point(name, df.schema, added_dirs | existing)
        metadata = self._tables[name]
        metadata["key"] = dict(deletes_df.dtypes)
        metadata.setdefault("added", []).extend(
            entry for entry in added_dirs.items() if entry[0] in existing
        )
        metadata.setdefault("withdrawn", []).extend(
            entry for entry in tombstone_dirs.items() if entry[0] in existing
        )
        return self._scan(added_dirs.values(), df.schema)

    def split(
        self, df: DataFrame, table_col: Column, /, **table_columns: Sequence[str]
    ) -> None:
        """Replace several tables in one pass, routing rows by ``table_col`` and projecting to ``table_columns``."""
        directory = self._write(
            "+".join(table_columns), df.withColumn("table", table_col), "table"
        )
        for name, columns in table_columns.items():
            files.make_folder(self.spark, f"{self.root}/{directory}/table={name}")
            self._point(
                name, df.select(*columns).schema, {0: f"{directory}/table={name}"}
            )

    def commit(self) -> None:
        """Publish all writes and notes atomically. Raises :class:`CommitConflict` if another writer committed first."""
        manifest_json = json.dumps({"notes": self.notes, "tables": self._tables})
        try:
            files.create_text_file(
                self.spark, self._commit_file(self.version + 1), manifest_json
            )
        except FileExistsError as exc:
            raise CommitConflict(*exc.args) from None
        self.version += 1

    def _write(self, name: str, df: DataFrame, partition_by: str | None = None) -> str:
        directory = f"{name}/{self.version + 1}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(f"{self.root}/{directory}", partitionBy=partition_by)
        return directory

    def _write_partitions(
        self, name: str, df: DataFrame, partition: Column, max_tasks: int | None
    ) -> dict[int, str]:
        df = df.withColumn("partition", partition)
        path = self._write(
            name,
            df.coalesce(max_tasks) if max_tasks else df.hint("rebalance", "partition"),
            "partition",
        )
        children = files.list_folder(self.spark, f"{self.root}/{path}")
        return {
            int(child.partition("=")[2]): f"{path}/{child}"
            for child in children
            if "=" in child
        }

    def _scan(self, directories: Iterable[str], schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{directory}" for directory in directories)
        )

    def _listed(
        self, name: str, entry_type: str, only: Collection[int] | None
    ) -> dict[str, int]:
        entries = self._tables.get(name, {}).get(entry_type, [])
        return {
            directory: partition_id
            for partition_id, directory in entries
            if only is None or partition_id in only
        }

    def _point(self, name: str, fields: Iterable, partitions: dict[int, str]) -> None:
        """Update a table's manifest entry, retaining amendments only for partitions whose directory is unchanged."""
        public_schema = StructType(
            [field for field in fields if not field.name.startswith("_")]
        )
        unchanged = dict(self.partitions(name).items() & partitions.items())
        metadata = self._tables.get(name, {}) | {
            "schema": public_schema.jsonValue(),
            "partitions": sorted(partitions.items()),
        }
        for entry_type in metadata.keys() & {"added", "withdrawn"}:
            metadata[entry_type] = [
                entry for entry in metadata[entry_type] if entry[0] in unchanged
            ]
        self._tables[name] = metadata

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/commits/{version:012d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""
        version, step = 0, 1
        while step:
            found = files.exists(self.spark, self._commit_file(version + step))
            version, step = (
                (version + step, 2 * step) if found else (version, step // 2)
            )
        return version


def _filter_by_keys(df: DataFrame, keys_df: DataFrame | None) -> DataFrame:
    return (
        df
        if keys_df is None
        else df.join(keys_df, keys_df.columns, "left_semi").select(*df.columns)
    )


def run_transaction(
    spark: SparkSession, root: str | None, apply_changes: Callable[[Store], object]
) -> Store:
    """Apply changes and commit them, retrying against the latest version on a commit conflict."""
    while True:
        store = Store(spark, root)
        apply_changes(store)
        try:
            store.commit()
        except CommitConflict:
            continue
        return store


def publish_table(df: DataFrame, root: str | None, name: str) -> DataFrame:
    """Replace and commit one table of a store, and return it read back from storage."""
    return run_transaction(
        df.sparkSession, root, lambda store: store.replace(**{name: df})
    ).read(name)
