"""Base class for jobs with order-dependent per-key state, where late rows cannot be applied incrementally."""

from abc import abstractmethod

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillwatch.operators.skew import lookup
from tillwatch.sources.scratch import cached
from tillwatch.sources.store import Store
from tillwatch.streaming.job import StreamJob


class OrderedJob(StreamJob):
    """Appends its input to ``LOG`` and processes the rows of each ``KEY`` ordered by the integer column ``ORDER``.

    Logged history is not scanned while rows arrive in order. A key that receives an out-of-order row is reset and
    replayed from the log, so results are independent of file arrival order. Redelivered rows are deduplicated.
    """

    LOG: str
    KEY: str
    ORDER: str

    @abstractmethod
    def advance(
        self, batch_df: DataFrame, reset_keys_df: DataFrame | None, store: Store
    ) -> None:
        """Update per-key state from ``batch_df``, which includes the full history of the keys in ``reset_keys_df``."""

    def write(self, batch_df: DataFrame, store: Store) -> None:
        history_df = store.read(self.LOG) if self.LOG in store else None
        bounds = Observation()
        order_col = F.col(self.ORDER)
        added_df = store.append(
            self.LOG,
            batch_df.observe(
                bounds, F.min(order_col).alias("first"), F.max(order_col).alias("last")
            ),
        )
        batch_min = bounds.get["first"]
        batch_max = bounds.get["last"]
        if batch_min is None:
            return
        high_water_mark = store.notes.get("reached", batch_min - 1)
        store.notes["reached"] = max(high_water_mark, batch_max)
        if batch_min > high_water_mark:
            self.advance(added_df, None, store)
            return
        overlap_df = history_df.filter(order_col >= batch_min)
        with cached(added_df.subtract(overlap_df)) as new_df:
            history_max_df = overlap_df.groupBy(self.KEY).agg(
                F.max(order_col).alias("end")
            )
            new_min_df = new_df.groupBy(self.KEY).agg(F.min(order_col).alias("start"))
            with cached(
                new_min_df.join(history_max_df, self.KEY)
                .filter("start <= end")
                .select(self.KEY)
            ) as reset_keys_df:
                if reset_keys_df.count():
                    replay_df = lookup(
                        history_df,
                        reset_keys_df,
                        [self.KEY],
                        history_df.columns,
                        "inner",
                    ).distinct()
                    self.advance(new_df.unionByName(replay_df), reset_keys_df, store)
                elif new_df.count():
                    self.advance(new_df, None, store)

    def without(self, df: DataFrame, reset_keys_df: DataFrame | None) -> DataFrame:
        """Filter out rows whose key is in ``reset_keys_df``."""
        return (
            df
            if reset_keys_df is None
            else df.join(reset_keys_df, self.KEY, "left_anti").select(*df.columns)
        )

    def forget(
        self, reset_keys_df: DataFrame | None, store: Store, *table_names: str
    ) -> None:
        """Delete the reset keys' rows from tables that are otherwise append-only."""
        if reset_keys_df is not None:
            store.replace(
                **{
                    name: self.without(store.read(name), reset_keys_df)
                    for name in table_names
                }
            )
