"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string"}

# Null, empty, blank, non-alphabetic, multi-byte and very long texts. The last one is a single word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "1234 !?",
    "É ñ 漢字 🙂\x00x",
    "long text " * 15_000,
    "x" * 140_000,
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame from (id, text) pairs. Each extra column holds its own name as a literal."""
    docs = make_df(
        spark, (dict(zip(DOCUMENT_SCHEMA, row)) for row in rows), DOCUMENT_SCHEMA
    )
    return docs.select("*", *(F.lit(name).alias(name) for name in extra_columns))


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple]:
    """Enumerate ``texts`` and the edge-case texts, then append two duplicates of the first row, one with a null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, rows[0][1])]


def random_words(
    seed: object, count: int, syllables: str = "ba de ki lo mu ra se ti vo zu"
) -> list[str]:
    """Generate ``count`` random words from the given syllables."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def to_arrow_block(texts: Iterable[str]) -> pa.Array:
    """Encode texts as the binary Arrow array that a Spark task receives."""
    return pa.array([text.encode() for text in texts], pa.binary())
