"""DataFrames built from literals in the query plan rather than read from a source."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_empty_df(spark: SparkSession, schema: dict[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).selectExpr(
        *(f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items())
    )


def create_literal_df(
    spark: SparkSession, schema: dict[str, str], rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame from literals. Unlike ``createDataFrame``, evaluating it starts no Python workers."""
    structs = [
        F.struct(
            *(
                F.lit(value).cast(dtype).alias(name)
                for value, (name, dtype) in zip(row, schema.items())
            )
        )
        for row in rows
    ]
    if not structs:
        return create_empty_df(spark, schema)
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
