"""Reprocessing of quarantined messages, so that malformed payments do not bypass fraud screening."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.dedup import deduplicate_transactions, is_complete
from tillwatch.operators.ingest import repair_quarantined_messages
from tillwatch.schemas import EVENT_SCHEMA, select_fields
from tillwatch.sources.store import Store, run_transaction
from tillwatch.streaming.scoring import ScoringJob

_REPAIR_SCHEMA = select_fields(
    EVENT_SCHEMA, "message_id", "transaction_id", "amount", "timestamp"
)


def recover(job: ScoringJob) -> Store:
    """Move repairable messages from ``quarantine`` to ``repairs`` and score the new transactions.

    Recovered transactions are added to their original batches, which may flag existing rows as rapid transactions.
    All changes are committed atomically, so recovery is idempotent and safe to run concurrently with the job.
    """

    def reprocess_quarantine(store: Store) -> None:
        if "quarantine" not in store:
            return
        quarantine_df = store.read("quarantine")
        repairable_df = repair_quarantined_messages(quarantine_df).filter(is_complete())
        if repairable_df.isEmpty():
            return
        repairs_df = store.append("repairs", repairable_df)
        store.replace(
            quarantine=quarantine_df.join(repairs_df, "message_id", "left_anti")
        )
        existing_ids_df = store.read(
            "transactions", select_fields(EVENT_SCHEMA, "transaction_id")
        )
        job.add(
            deduplicate_transactions(repairs_df).join(
                existing_ids_df, "transaction_id", "left_anti"
            ),
            store,
        )

    return run_transaction(job.spark, job.output, reprocess_quarantine)


def get_recovery_outcomes(store: Store) -> DataFrame:
    """Label every message ever quarantined as ``unusable``, ``duplicate`` or ``recovered``, with any parsed fields."""
    scored_df = store.read("transactions", {"message_id": "bigint", "is_fraud": "int"})
    outcome = (
        F.when(F.isnull("is_fraud"), "duplicate")
        .otherwise("recovered")
        .alias("outcome")
    )
    repairs_df = store.read("repairs", _REPAIR_SCHEMA).join(
        scored_df, "message_id", "left"
    )
    unusable_df = store.read(
        "quarantine", select_fields(EVENT_SCHEMA, "message_id")
    ).withColumn("outcome", F.lit("unusable"))
    outcomes_df = repairs_df.select(
        "message_id", outcome, "transaction_id", "amount", "timestamp", "is_fraud"
    )
    return outcomes_df.unionByName(unusable_df, allowMissingColumns=True)
