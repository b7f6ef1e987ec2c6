"""Tables that support upserts by key, reading and rewriting only the affected partitions."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.dedup import get_first_per_key
from tillwatch.sources.store import Store

# Session config for the number of hash buckets in a new output. Defaults to the number of shuffle partitions.
NUM_BUCKETS_CONF = "spark.tillwatch.buckets"


class KeyedTable:
    """A store table partitioned by an integer derived from the key (its hash bucket by default).

    Until the first write, reads return all of the ``initial`` rows, regardless of the partitions requested.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: dict[str, str],
        key: Sequence[str],
        partition: Column | None = None,
        initial: DataFrame | None = None,
    ):
        self._store = store
        self._name = name
        self._layout = schema
        self._key = key
        self._initial = initial
        if partition is None:
            num_buckets = store.spark.conf.get(
                NUM_BUCKETS_CONF, None
            ) or store.spark.conf.get("spark.sql.shuffle.partitions")
            partition = F.pmod(
                F.xxhash64(*key),
                F.lit(store.notes.setdefault("buckets", int(num_buckets))),
            )
        self.partition = partition

    def touched_by(self, df: DataFrame) -> set[int]:
        """Return the partitions that may contain the keys in ``df``."""
        if self._name not in self._store:
            return set()
        return {
            partition_id
            for (partition_id,) in df.select(self.partition).distinct().collect()
        }

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        df = self._store.read(self._name, self._layout, partitions)
        if self._name in self._store or self._initial is None:
            return df
        return (
            df.limit(0)
            .unionByName(self._initial, allowMissingColumns=True)
            .select(*self._layout)
        )

    def write(self, df: DataFrame, partitions: Collection[int] | None = None) -> None:
        """Overwrite the given partitions with ``df``, replacing all rows that :meth:`read` returns for them."""
        self._store.overwrite(self._name, df, self.partition, partitions)

    def upsert(self, changes: DataFrame, partitions: Collection[int]) -> None:
        """Upsert rows by key. ``partitions`` must include every partition that the changes affect."""
        df = changes.select(*self._layout)
        if self._name in self._store or self._initial is not None:
            combined_df = df.withColumn("_age", F.lit(0)).union(
                self.read(partitions).withColumn("_age", F.lit(1))
            )
            df = get_first_per_key(combined_df, self._key, ["_age"]).drop("_age")
        self.write(df, partitions)
