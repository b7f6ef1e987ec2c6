"""Updates to a store's profile tables from outside the stream. The caller commits both tables together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators import profiles
from tillwatch.schemas import INPUT_TABLES, PROFILE_METADATA_SCHEMA
from tillwatch.session import run_concurrently
from tillwatch.sources.keyed import KeyedTable
from tillwatch.sources.store import Store

_FILE_METADATA_SCHEMA = {
    "file_path": "string",
    "file_size": "bigint",
    "file_modification_time": "timestamp",
}
_MERGE_REPORT_SCHEMA = {"_action": "string", "_staged_rows": "bigint"}


def get_profile_table(
    store: Store, entity: str, initial: DataFrame | None = None
) -> KeyedTable:
    """Return the store's ``user`` or ``merchant`` profile table, seeded with ``initial``."""
    name = f"{entity}_profiles"
    return KeyedTable(
        store,
        name,
        INPUT_TABLES[name] | PROFILE_METADATA_SCHEMA,
        [f"{entity}_id"],
        initial=initial,
    )


def merge_staged(
    store: Store, entity: str, staged: DataFrame, initial: DataFrame | None
) -> DataFrame:
    """Upsert unprocessed staging files into the profiles and return the written profiles with their merge actions.

    Files are identified by path, size and modification time, recorded in the same commit as the merge. This makes the
    load idempotent: a file's counts are added exactly once, regardless of reruns or other files in the directory.
    """
    table = get_profile_table(store, entity, initial)
    processed_files_table = f"merged_{entity}_files"
    updates = staged.select(
        "*", *(f"_metadata.{name}" for name in _FILE_METADATA_SCHEMA)
    )
    if processed_files_table in store:
        updates = updates.join(
            store.read(processed_files_table), list(_FILE_METADATA_SCHEMA), "left_anti"
        )
    if entity == "user":
        merged = profiles.upsert_users(
            table.read(), profiles.compact_user_updates(updates)
        )
    else:
        merged = profiles.upsert_merchants(
            table.read(), profiles.compact_merchant_updates(updates)
        )
    output = merged.drop("_version").withColumnsRenamed(
        {name[1:]: name for name in _MERGE_REPORT_SCHEMA}
    )
    run_concurrently(
        store.spark,
        lambda: table.write(output),
        lambda: store.append(
            processed_files_table, updates.select(*_FILE_METADATA_SCHEMA).distinct()
        ),
    )
    written = store.read(
        f"{entity}_profiles", INPUT_TABLES[f"{entity}_profiles"] | _MERGE_REPORT_SCHEMA
    )
    return written.withColumnsRenamed({name: name[1:] for name in _MERGE_REPORT_SCHEMA})


def update_risk_scores(store: Store, entity: str, risk_scores: DataFrame) -> None:
    """Update the ``risk_score`` of stored profiles from ``risk_scores``. Unknown IDs and null scores are ignored."""
    key = f"{entity}_id"
    table = get_profile_table(store, entity)
    corrections = (
        risk_scores.filter(F.isnotnull("risk_score"))
        .groupBy(key)
        .agg(F.max("risk_score").alias("corrected"))
    )
    affected = table.touched_by(corrections)
    updated_cols = {
        "risk_score": F.coalesce("corrected", "risk_score"),
        "_version": F.when(F.isnull("corrected"), F.col("_version")).otherwise(
            store.version + 1
        ),
    }
    if affected:
        table.write(
            table.read(affected)
            .join(corrections, key, "left")
            .withColumns(updated_cols)
            .drop("corrected"),
            affected,
        )
