"""JDBC reads and writes for relational databases. The caller always supplies the URL and credentials."""

import uuid
from collections.abc import Iterable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.store import Store

# Maps each scoring job table to its target database table and merge key.
MIRRORED_TABLES = {
    "transactions": ("fraud_transactions", "transaction_id"),
    "alerts": ("fraud_alerts", "transaction_id"),
    "user_profiles": ("user_profiles", "user_id"),
    "merchant_profiles": ("merchant_profiles", "merchant_id"),
}


@dataclass(frozen=True)
class Database:
    """A JDBC client configured with a URL, connection properties and a limit on concurrent connections."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(self, table: str, split_by: str) -> DataFrame:
        """Read a table in parallel, partitioned by an integer SQL expression modulo the connection count.

        For a text key in PostgreSQL, ``split_by`` could be ``hashtext(user_id)``.
        """
        bucket_expr = f"COALESCE(ABS(MOD({split_by}, {self.connections})), 0)"
        predicates = [f"{bucket_expr} = {index}" for index in range(self.connections)]
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=dict(self.properties)
        )

    def upsert(self, changes: Mapping[str, tuple[DataFrame, str]]) -> None:
        """Atomically upsert into existing tables. ``changes`` maps each table to a DataFrame and its merge key.

        Executors load new staging tables in parallel, using only columns present in the target. A single transaction
        then deduplicates and merges the rows, so task retries and repeated calls are idempotent. Columns that exist
        only in the database, such as a generated ID, keep their values.
        """
        statements = []
        with ExitStack() as cleanup:
            for table, (df, key) in changes.items():
                columns = self._shared_columns(table, df)
                columns_sql = ", ".join(columns)
                raw_table, deduped_table = (
                    f"{table}_{uuid.uuid4().hex[:12]}" for _ in range(2)
                )
                for staging_table in (raw_table, deduped_table):
                    self.execute(
                        [
                            f"CREATE TABLE {staging_table} AS SELECT {columns_sql} FROM {table} WITH NO DATA"
                        ]
                    )
                    cleanup.callback(self.execute, [f"DROP TABLE {staging_table}"])
                writer = df.select(*columns).write.option(
                    "numPartitions", self.connections
                )
                writer.jdbc(self.url, raw_table, "append", dict(self.properties))
                set_clause = ", ".join(
                    f"{name} = s.{name}" for name in columns if name != key
                )
                statements += [
                    f"INSERT INTO {deduped_table} SELECT DISTINCT {columns_sql} FROM {raw_table}",
                    f"MERGE INTO {table} t USING {deduped_table} s ON t.{key} = s.{key}"
                    + (set_clause and f" WHEN MATCHED THEN UPDATE SET {set_clause}")
                    + f" WHEN NOT MATCHED THEN INSERT ({columns_sql}) VALUES ({', '.join(f's.{name}' for name in columns)})",
                ]
            self.execute(statements)

    def execute(self, statements: Iterable[str]) -> None:
        """Run SQL statements in one transaction. The JDBC driver JAR must be on the application's classpath."""
        java = self.spark._jvm.java
        java_properties = java.util.Properties()
        for name, value in self.properties.items():
            java_properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, java_properties)
        with ExitStack() as cleanup:
            cleanup.callback(connection.close)
            connection.setAutoCommit(False)
            cleanup.callback(connection.rollback)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    def _shared_columns(self, table: str, df: DataFrame) -> list[str]:
        target_df = self.spark.read.jdbc(
            self.url, table, properties=dict(self.properties)
        )
        return [
            name for name in map(str.lower, target_df.columns) if name in df.columns
        ]


def sync_to_database(
    store: Store,
    database: Database,
    checkpoint_dir: str,
    tables: Mapping[str, tuple[str, str]] = MIRRORED_TABLES,
) -> list[str]:
    """Incrementally sync database tables to the store's latest commit and return the names of the updated tables.

    Reads only partitions written since the version recorded in ``checkpoint_dir``; for profiles, only changed rows
    are sent. After a failure before the checkpoint is saved, the next run upserts the same rows, which is idempotent.
    The database generates its own alert IDs, and rows are never deleted from it.
    """
    checkpoint = Store(store.spark, checkpoint_dir)
    synced_version = checkpoint.notes.get("version", 0)
    synced_folders = set(checkpoint.notes.get("folders", []))
    changes = {}
    for name, (target, key) in tables.items():
        if changed_partitions := {
            partition_id
            for folder, partition_id in store.folders(name).items()
            if folder not in synced_folders
        }:
            schema = dict(store.read(name, only=[]).drop("alert_id").dtypes) | {
                "_version": "bigint"
            }
            changes[target] = (
                store.read(name, schema, changed_partitions).filter(
                    f"_version IS NULL OR _version > {synced_version}"
                ),
                key,
            )
    if changes:
        database.upsert(changes)
        folders = [folder for name in tables for folder in store.folders(name)]
        checkpoint.notes.update(version=store.version, folders=folders)
        checkpoint.commit()
    return list(changes)
