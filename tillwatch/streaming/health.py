"""Incremental health checks, for a monitor that runs every minute and must not reprocess its full history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.config import HealthLimits
from tillwatch.operators import health
from tillwatch.schemas import HEALTH_PROBE, select_fields
from tillwatch.session import run_concurrently
from tillwatch.sources.keyed import KeyedTable
from tillwatch.sources.store import Store
from tillwatch.sources.tables import Tables
from tillwatch.streaming.ordered import OrderedJob


class HealthJob(OrderedJob):
    """Evaluates probes as they arrive, and tracks each topic's failed restart count in ``restart_counters``.

    Appends to ``health_checks``, ``health_notices``, ``restart_requests`` and ``critical_notices``. A probe's
    offsets must already be in ``input_tables["topic_offsets"]`` when the probe arrives.
    """

    LOG, KEY, ORDER = "probes", "topic", "check_micros"
    FOLLOW_UPS = {
        "health_notices": health.health_notices,
        "restart_requests": health.restart_requests,
        "critical_notices": health.trip_notices,
    }
    COUNTER = {"topic": "string", "failed_restarts": "bigint"}
    LAYOUT = {
        **select_fields(HEALTH_PROBE, "probe_id", "topic", "check_ts"),
        "lag": "bigint",
        "gap_sec": "double",
        "issues": "string",
        "healthy": "boolean",
        "failed_restarts": "bigint",
        "tripped": "boolean",
        "newly_tripped": "boolean",
    }

    def __init__(
        self,
        spark: SparkSession,
        input_tables: Tables,
        output: str | None = None,
        progress: str | None = None,
        limits: HealthLimits = HealthLimits(),
    ):
        super().__init__(spark, output, progress)
        self.readings = input_tables
        self.limits = limits

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            *HEALTH_PROBE, F.unix_micros("check_ts").alias(self.ORDER)
        )

    def advance(
        self, probes_df: DataFrame, reset_keys_df: DataFrame | None, store: Store
    ) -> None:
        self.forget(reset_keys_df, store, "health_checks", *self.FOLLOW_UPS)
        counters = KeyedTable(store, "restart_counters", self.COUNTER, [self.KEY])
        partitions = counters.touched_by(probes_df)
        min_probe_id, max_probe_id = probes_df.agg(
            F.min("probe_id"), F.max("probe_id")
        ).first()
        offsets_df = self.readings["topic_offsets"].filter(
            F.col("probe_id").between(min_probe_id, max_probe_id)
        )
        evaluated_df = health.evaluate_probes(probes_df, offsets_df, self.limits)
        with health.breaker_states(
            evaluated_df,
            self.limits,
            self.without(counters.read(partitions), reset_keys_df),
        ) as states_df:
            checks_df = store.append("health_checks", states_df.select(*self.LAYOUT))
        latest_count = F.max_by("failed_restarts", F.struct(*health.PROBE_ORDER)).alias(
            "failed_restarts"
        )
        run_concurrently(
            self.spark,
            partial(
                counters.upsert,
                checks_df.groupBy("topic").agg(latest_count),
                partitions,
            ),
            *(
                partial(store.append, name, transform(checks_df))
                for name, transform in self.FOLLOW_UPS.items()
            ),
        )

    def result(self) -> DataFrame:
        return self.tables().read("health_checks", self.LAYOUT)
