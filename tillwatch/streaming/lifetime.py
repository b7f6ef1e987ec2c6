"""Lifetime user profiles aggregated across incremental loads."""

from pyspark.sql import DataFrame

from tillwatch.operators import profiles
from tillwatch.operators.dedup import is_complete
from tillwatch.operators.skew import lookup
from tillwatch.schemas import USER_TOTALS_SCHEMA
from tillwatch.sources.keyed import KeyedTable
from tillwatch.sources.store import Store
from tillwatch.streaming.arrivals import deduplicate_stream, append_first_arrivals
from tillwatch.streaming.job import StreamJob


class LifetimeProfilesJob(StreamJob):
    """Aggregates each load's new transactions into ``user_totals`` and records them in ``counted``.

    Each load reads only new files, and transactions are deduplicated across loads. If a later load contains an
    earlier copy of a transaction, the affected user's totals are recomputed.
    """

    def plan(self, stream_df: DataFrame) -> DataFrame:
        required_cols = (
            "message_id",
            "transaction_id",
            "user_id",
            "amount",
            "device_type",
            "timestamp",
        )
        return deduplicate_stream(
            stream_df.filter(is_complete()).select(*required_cols),
            ["transaction_id"],
            "message_id",
        )

    def write(self, batch_df: DataFrame, store: Store) -> None:
        table = KeyedTable(store, "user_totals", USER_TOTALS_SCHEMA, ["user_id"])
        added_df, superseded_df = append_first_arrivals(
            store, "counted", batch_df, ["transaction_id"]
        )
        partitions = table.touched_by(added_df)
        table.upsert(
            profiles.merge_user_totals(
                table.read(partitions), profiles.user_totals(added_df)
            ),
            partitions,
        )
        if superseded_df is not None:
            user_ids_df = superseded_df.select("user_id").distinct()
            partitions = table.touched_by(superseded_df)
            recomputed_df = profiles.user_totals(
                lookup(
                    store.read("counted"),
                    user_ids_df,
                    ["user_id"],
                    ["transaction_id"],
                    "inner",
                )
            )
            table.write(
                table.read(partitions)
                .join(user_ids_df, "user_id", "left_anti")
                .unionByName(recomputed_df),
                partitions,
            )

    def result(self) -> DataFrame:
        return profiles.build_lifetime_user_profiles(
            self.tables().read("user_totals", USER_TOTALS_SCHEMA)
        )
