"""Throttled user notifications."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.measures import count_measure, max_measure
from tillwatch.functions.times import seconds_between
from tillwatch.functions.values import floor_div, fill_null
from tillwatch.operators.sequences import with_running_aggregates
from tillwatch.operators.skew import prune_by_keys
from tillwatch.sources.keyed import KeyedTable
from tillwatch.sources.scratch import cached
from tillwatch.sources.store import Store
from tillwatch.streaming.ordered import OrderedJob


class ThrottledNoticesJob(OrderedJob):
    """Appends notifications for high-severity alerts to ``outbox``, at most one per user every ``cooldown_seconds``.

    Each notification depends on the previous one, so selection is sequential; the remaining work is parallel. An
    alert is a candidate only if it is newer than all of its user's preceding alerts. Candidates are grouped by chunks
    of ``stretch_size`` alerts. Each pass skips chunks within the cooldown and scans the next ones for all users in
    parallel, up to ``stretch_size`` candidates per user. Passes repeat until no chunks remain: typical users need
    one pass, and a hot key needs at most one per notification.
    """

    LOG, KEY, ORDER = "severe_alerts", "user_id", "alert_id"
    OUTBOX = {
        "alert_id": "bigint",
        "user_id": "string",
        "created_at": "timestamp",
        "alerts_before": "bigint",
    }
    THROTTLE = {
        "user_id": "string",
        "alerts_seen": "bigint",
        "last_notice": "timestamp",
    }

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        progress: str | None = None,
        cooldown_seconds: int = 3600,
        stretch_size: int = 50_000,
    ):
        super().__init__(spark, output, progress)
        self.pause_seconds = cooldown_seconds
        self.stretch_size = stretch_size

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter(F.col("severity") == "HIGH")
            .select("alert_id", "user_id", "created_at")
            .dropna()
        )

    def advance(
        self, batch_df: DataFrame, reset_keys_df: DataFrame | None, store: Store
    ) -> None:
        self.forget(reset_keys_df, store, "outbox")
        table = KeyedTable(store, "throttle", self.THROTTLE, [self.KEY])
        partitions = table.touched_by(batch_df)
        state_df = prune_by_keys(
            self.without(table.read(partitions), reset_keys_df), batch_df, "user_id"
        )
        with cached(self._candidates(batch_df)) as flagged_df, cached(
            self._stretches(flagged_df, state_df)
        ) as chunks_df:
            notice_dfs = self._raise_notices(
                flagged_df.filter("candidate"), chunks_df.filter("size > 0"), store
            )
            table.upsert(self._advanced(chunks_df, notice_dfs), partitions)

    def result(self) -> DataFrame:
        store = self.tables()
        next_position = F.lead("alerts_before").over(
            Window.partitionBy("user_id").orderBy("alerts_before")
        )
        suppressed_count = (
            F.coalesce(next_position, "alerts_seen") - F.col("alerts_before") - 1
        )
        return (
            store.read("outbox", self.OUTBOX)
            .join(store.read("throttle", self.THROTTLE), "user_id")
            .select(
                "alert_id",
                "user_id",
                "created_at",
                suppressed_count.alias("suppressed"),
            )
        )

    def _candidates(self, alerts_df: DataFrame) -> DataFrame:
        """Add the ``candidate`` flag. Non-candidates are retained so that chunk counts include them."""
        running_aggs = {
            "position": count_measure(),
            "newest": max_measure("created_at"),
        }
        return with_running_aggregates(
            alerts_df, ["user_id"], ["alert_id"], before=running_aggs
        ).select(
            *alerts_df.columns,
            "position",
            floor_div(F.col("position"), self.stretch_size).alias("stretch"),
            fill_null(F.col("created_at") > F.col("newest"), True).alias("candidate"),
        )

    def _stretches(self, flagged_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Summarize each chunk with its user's throttle state and cumulative ``count`` of new alerts."""
        chunk_aggs = F.max("created_at").alias("reach"), F.count_if("candidate").alias(
            "size"
        )
        chunks_df = flagged_df.groupBy("user_id", "stretch").agg(
            *chunk_aggs, (F.max("position") + 1).alias("count")
        )
        return chunks_df.join(state_df, "user_id", "left").fillna({"alerts_seen": 0})

    def _raise_notices(
        self, candidates_df: DataFrame, chunks_df: DataFrame, store: Store
    ) -> list[DataFrame]:
        within_limit = (
            F.sum("size").over(Window.partitionBy("user_id").orderBy("stretch"))
            <= self.stretch_size
        )
        pending_df, notice_dfs = chunks_df, []
        while True:
            due_df = pending_df.filter(
                self._is_due(F.col("last_notice"), F.col("reach"))
            )
            with cached(due_df.withColumn("fits", within_limit)) as due_df:
                notices_df = self._walk(
                    candidates_df.join(due_df.filter("fits"), ["user_id", "stretch"])
                )
                notice_dfs.append(store.append("outbox", notices_df))
                if due_df.filter("NOT fits").isEmpty():
                    return notice_dfs
            last_notice_df = (
                notice_dfs[-1]
                .groupBy("user_id")
                .agg(F.max("created_at").alias("last_notice"))
            )
            pending_df = last_notice_df.join(chunks_df.drop("last_notice"), "user_id")

    def _walk(self, candidates_df: DataFrame) -> DataFrame:
        def append_if_due(acc: Column, alert: Column) -> Column:
            last_notice = F.coalesce(
                F.try_element_at(acc, F.lit(-1))["created_at"], "last_notice"
            )
            return F.when(
                self._is_due(last_notice, alert["created_at"]),
                F.array_append(acc, alert),
            ).otherwise(acc)

        sorted_alerts = F.sort_array(
            F.collect_list(F.struct("position", "alert_id", "created_at"))
        )
        return (
            candidates_df.groupBy(*self.THROTTLE)
            .agg(sorted_alerts.alias("alerts"))
            .select(
                "user_id",
                "alerts_seen",
                F.inline(F.aggregate("alerts", F.slice("alerts", 1, 0), append_if_due)),
            )
            .withColumn("alerts_before", F.col("alerts_seen") + F.col("position"))
            .select(*self.OUTBOX)
        )

    def _advanced(self, chunks_df: DataFrame, notice_dfs: list[DataFrame]) -> DataFrame:
        updates_df = chunks_df.withColumn(
            "alerts_seen", F.col("alerts_seen") + F.col("count")
        ).select(*self.THROTTLE)
        for notices_df in notice_dfs:
            notice_times_df = notices_df.select(
                "user_id", F.col("created_at").alias("last_notice")
            )
            updates_df = updates_df.unionByName(
                notice_times_df, allowMissingColumns=True
            )
        return updates_df.groupBy("user_id").agg(
            *(F.max(name).alias(name) for name in ("alerts_seen", "last_notice"))
        )

    def _is_due(self, last_notice: Column, created_at: Column) -> Column:
        return fill_null(
            seconds_between(last_notice, created_at) >= self.pause_seconds, True
        )
