"""Main scoring job: consumes the payment topic and writes transactions, alerts and profiles."""

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.config import Rules
from tillwatch.functions.measures import sum_measure
from tillwatch.functions.values import fill_null
from tillwatch.operators import enrich, ingest, profiles, scoring
from tillwatch.operators.profile_loads import get_profile_table
from tillwatch.operators.sequences import with_running_aggregates
from tillwatch.operators.skew import lookup
from tillwatch.schemas import (
    ENVELOPE_SCHEMA,
    EVENT_SCHEMA,
    INPUT_TABLES,
    SCORED_TRANSACTION_SCHEMA,
)
from tillwatch.session import run_concurrently
from tillwatch.sources.jdbc import Database, sync_to_database
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.scratch import materialize
from tillwatch.sources.store import Store, run_transaction
from tillwatch.streaming.batches import BatchScoringJob, RescoringScope

log = logging.getLogger(__name__)

RUN_SCHEMA = {
    "run": "bigint",
    "checked_at": "timestamp",
    "table_rows": "bigint",
    "has_data": "boolean",
}


class ScoringJob(BatchScoringJob):
    """Decodes messages and maintains ``transactions``, ``alerts``, ``user_profiles`` and ``merchant_profiles``.

    ``users`` and ``merchants`` seed the profile tables. A profile table that has no seed data and is not already in
    the output is skipped and contributes no risk score. Every micro-batch reads the latest profiles, so updates that
    another job merges into the same output take effect in the next batch.

    All tables are updated in one atomic commit per micro-batch, so readers always see a consistent snapshot. If
    ``database`` is set, each commit is replicated to it in a single transaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        progress: str | None = None,
        rules: Rules = Rules(),
        users: DataFrame | None = None,
        merchants: DataFrame | None = None,
        by_trigger: bool = False,
        database: Database | None = None,
    ):
        super().__init__(spark, output, progress, rules, by_trigger)
        self.database = database
        self._initial = {"user": users, "merchant": merchants}

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return super().plan(ingest.decode(stream_df))

    def handle(self, batch_df: DataFrame, trigger_id: int) -> None:
        super().handle(batch_df, trigger_id)
        if self.database:
            sync_to_database(self.tables(), self.database, f"{self.output}/mirror")

    def write(self, batch_df: DataFrame, store: Store) -> None:
        if "repairs" in store:
            # A valid message supersedes a recovered transaction, but streaming state does not track recovered ones.
            batch_bounds = F.min("batch_id").alias("low"), F.max("batch_id").alias(
                "high"
            )
            repaired_df = (
                store.read("repairs").groupBy("transaction_id").agg(*batch_bounds)
            )
            updated_cols = {
                "displaces": F.col("displaces")
                | (F.col("is_new") & F.isnotnull("low")),
                "low_batch": F.least("low_batch", "low"),
                "high_batch": F.greatest("high_batch", "high"),
            }
            batch_df = (
                batch_df.join(repaired_df, "transaction_id", "left")
                .withColumns(updated_cols)
                .select(*batch_df.columns)
            )
        super().write(batch_df, store)

    def figures(self, store: Store, is_new: Column) -> dict[str, Column]:
        buckets = {
            entity: get_profile_table(store, entity).partition
            for entity in self._entities(store)
        }
        return {
            f"{entity}_buckets": F.collect_set(F.when(is_new, bucket))
            for entity, bucket in buckets.items()
        }

    def score(self, scope: RescoringScope) -> None:
        stored_profiles, update_tasks = {}, []
        for entity in self._entities(scope.store):
            table = get_profile_table(scope.store, entity, self._initial[entity])
            partitions = set(scope.summary[f"{entity}_buckets"])
            if scope.displaced is not None:
                partitions |= table.touched_by(scope.displaced)
            stored_profiles[entity] = table.read(partitions)
            update_tasks.append(
                partial(
                    self._update_profiles,
                    scope,
                    entity,
                    stored_profiles[entity],
                    partitions,
                )
            )
        self.perform(
            partial(self._write_transactions, scope, stored_profiles), *update_tasks
        )

    def perform(
        self,
        write_transactions: Callable[[], None],
        *update_profiles: Callable[[], None],
    ) -> None:
        """Run a micro-batch's independent writes concurrently."""
        run_concurrently(self.spark, write_transactions, *update_profiles)

    def result(self) -> DataFrame:
        return self.tables().read("transactions", SCORED_TRANSACTION_SCHEMA)

    def profiles(self, name: str, store: Store | None = None) -> DataFrame:
        """Return the current contents of ``user_profiles`` or ``merchant_profiles``."""
        entity = name.removesuffix("_profiles")
        return (
            get_profile_table(store or self.tables(), entity, self._initial[entity])
            .read()
            .select(*INPUT_TABLES[name])
        )

    def run_and_check(
        self,
        messages_df: DataFrame,
        every: str | None = None,
        stop_after: float | None = None,
    ) -> bool:
        """Score new messages in one scheduled run and return whether the transactions table is non-empty.

        The check result is recorded and available from :meth:`runs`.
        """
        self.run(messages_df, every, stop_after)
        row_count = self.result().count()
        log.log(
            logging.INFO if row_count else logging.ERROR,
            "the transactions table in %s has %d rows",
            self.output,
            row_count,
        )

        def record_check(store: Store) -> None:
            check_row = (
                store.version + 1,
                F.current_timestamp(),
                row_count,
                row_count > 0,
            )
            store.append("runs", create_literal_df(self.spark, RUN_SCHEMA, [check_row]))

        run_transaction(self.spark, f"{self.output}/checks", record_check)
        return row_count > 0

    def runs(self) -> DataFrame:
        """Return the row count check result for each scheduled run."""
        return Store(self.spark, f"{self.output}/checks").read("runs", RUN_SCHEMA)

    def ledger(self, messages_df: DataFrame) -> DataFrame:
        """Reconcile consumed messages with output row counts per batch. Messages in no table count as duplicates."""
        store = self.tables()
        tables = {
            "invalid": "quarantine",
            "written": "transactions",
            "alerts": "alerts",
        }
        output_dfs = {
            name: store.read(table, {"batch_id": "bigint"})
            for name, table in tables.items()
        }
        counts_df = materialize(
            count_rows_by_key(
                "batch_id",
                messages=messages_df.select(*ENVELOPE_SCHEMA).distinct(),
                **output_dfs,
            )
        )
        table_rows = fill_null("written_before", 0) + F.col("written")
        return with_running_aggregates(
            counts_df,
            [],
            ["batch_id"],
            before={"written_before": sum_measure("written")},
        ).select(
            "batch_id",
            "messages",
            "invalid",
            (F.col("messages") - F.col("invalid") - F.col("written")).alias(
                "duplicates"
            ),
            "written",
            "alerts",
            table_rows.alias("table_rows"),
            (table_rows > 0).alias("has_data"),
        )

    def _entities(self, store: Store) -> list[str]:
        return [
            entity
            for entity, seed_df in self._initial.items()
            if seed_df is not None or f"{entity}_profiles" in store
        ]

    def _write_transactions(
        self, scope: RescoringScope, stored_profiles: dict[str, DataFrame]
    ) -> None:
        transactions_df = scope.fresh
        for entity, profiles_df in stored_profiles.items():
            transactions_df = enrich.with_current_risk(
                transactions_df, profiles_df, entity, scope.fresh
            )
        if scope.stored is not None:
            transactions_df = transactions_df.unionByName(
                scope.stored, allowMissingColumns=True
            )
        scored_df = scoring.score_with_batch_totals(
            transactions_df, scope.whole(scope.fresh), self.rules
        )
        risk_cols = (f"risk_score_{entity}" for entity in stored_profiles)
        scope.write(
            "transactions",
            scored_df.select(*SCORED_TRANSACTION_SCHEMA, *ENVELOPE_SCHEMA, *risk_cols),
        )
        scope.write("alerts", scoring.raise_alerts(scope.written("transactions")))

    def _update_profiles(
        self,
        scope: RescoringScope,
        entity: str,
        profiles_df: DataFrame,
        partitions: set[int],
    ) -> None:
        def with_change_flags(
            df: DataFrame, is_new: bool, is_changed: bool
        ) -> DataFrame:
            return df.selectExpr(
                *EVENT_SCHEMA, f"{is_new} AS is_new", f"{is_changed} AS changed"
            )

        key = f"{entity}_id"
        batches_df = with_change_flags(scope.fresh, True, True)
        unchanged_df = scope.beside(key)
        if scope.displaced is not None:
            # A profile may be derived from a superseded row, so recompute it from its initial state.
            reset_keys_df = scope.displaced.select(key).distinct()
            profiles_df = profiles.roll_back_profiles(
                profiles_df, self._initial[entity], scope.displaced, entity
            )
            replay_df = lookup(
                scope.history, reset_keys_df, [key], ["transaction_id"], "inner"
            )
            batches_df = batches_df.union(with_change_flags(replay_df, False, True))
            unchanged_df = unchanged_df.join(reset_keys_df, key, "left_anti")
        if unchanged_df is not None:
            batches_df = batches_df.union(with_change_flags(unchanged_df, False, False))
        updated_df = profiles.apply_batch_updates(
            profiles_df, batches_df, entity, scope.store.version + 1
        )
        get_profile_table(scope.store, entity).write(updated_df, partitions)


def count_rows_by_key(key: str, /, **tables: DataFrame) -> DataFrame:
    """Count rows grouped by ``key``, with one count column per table."""
    union_df = reduce(
        DataFrame.union,
        (df.select(key, F.lit(name).alias("source")) for name, df in tables.items()),
    )
    return union_df.groupBy(key).agg(
        *(F.count_if(F.col("source") == name).alias(name) for name in tables)
    )
