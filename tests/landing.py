"""Simulate a producer that writes files of synthetic rows to a table's directory, one at a time."""

from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.builders import write_parquet_file
from tillwatch.schemas import INPUT_TABLES
from tillwatch.sources.tables import Tables


class LandingZone:
    """A data directory with one subdirectory per table, each seeded with the given rows or left empty."""

    def __init__(self, spark: SparkSession, data_dir: Path, **tables: Iterable[dict]):
        self.spark = spark
        self.folder = data_dir
        self.data_dir = str(data_dir)
        for table_name in INPUT_TABLES:
            (data_dir / f"{table_name}.parquet").mkdir(parents=True)
        for table_name, rows in tables.items():
            self.send(table_name, rows)

    def send(self, table_name: str, rows: Iterable[dict]) -> Path:
        """Append the rows to a table as a new Parquet file."""
        table_dir = self.folder / f"{table_name}.parquet"
        path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        write_parquet_file(path, rows, INPUT_TABLES[table_name])
        return path

    def stream(self, table_name: str) -> DataFrame:
        return Tables(self.spark, self.data_dir).stream(table_name)

    def deliveries(
        self, table_name: str, batches: Iterable[list[dict]]
    ) -> Iterator[DataFrame]:
        """Write one batch at a time, yielding the table's streaming DataFrame after each write."""
        for batch in batches:
            self.send(table_name, batch)
            yield self.stream(table_name)


def split_rows(
    rows: Sequence[dict], order_col: str, bounds: Sequence
) -> list[list[dict]]:
    """Range-partition rows by ``order_col``. A value equal to a bound goes into the later batch."""
    return [
        [row for row in rows if sum(row[order_col] >= bound for bound in bounds) == i]
        for i in range(len(bounds) + 1)
    ]
