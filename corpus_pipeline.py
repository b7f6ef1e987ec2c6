"""Five-stage pipeline that turns raw documents into training sequences. Each stage reads the previous one's output.

Every stage takes a session, the documents and the data directory. All but the last preserve the input columns,
regardless of their names. Edge cases are handled as documented by each operator, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.jobs import PACKING_TOKENIZER, train_language_model, read_table
from tillwatch.llm.language import identify_languages
from tillwatch.llm.near_duplicates import drop_near_duplicates
from tillwatch.llm.packing import pack_related
from tillwatch.llm.secret_scan import find_secrets
from tillwatch.llm.vocabularies import get_tokenizer_path
from tillwatch.sources.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5
# The penalty per foreign word is at most 2.3, so a few names or keys are never enough to reject a text.
MIN_LANGUAGE_EVIDENCE = -12.0


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not confidently identified as a known language.

    Confidence is too low if the top language is less likely than all others combined, or if no language fits.
    The model is trained on the documents' own labels, so every document is dropped if there are no labels.
    """
    scored_df = identify_languages(_wrap_rows(docs), train_language_model(docs))
    is_confident = (F.col("lang_score") >= MIN_LANGUAGE_SCORE) & (
        F.col("lang_evidence") >= MIN_LANGUAGE_EVIDENCE
    )
    return scored_df.filter(is_confident).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each group. Texts without words are all retained."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from those below the contamination threshold."""
    contamination_df = find_contamination(
        _wrap_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unwrap_with_text(
        contamination_df.filter(~F.col("contaminated")), "clean_text"
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No document is dropped, and a null text stays null."""
    return _unwrap_with_text(find_secrets(_wrap_rows(docs)), "redacted_text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences, returning each segment with its token ids and their checksum."""
    return pack_related(docs, get_tokenizer_path(PACKING_TOKENIZER)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", remove_benchmark_text),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest all original columns in a ``row`` struct to avoid name collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _unwrap_with_text(wrapped_df: DataFrame, text_col: str) -> DataFrame:
    """Flatten ``row``, replacing its text with ``text_col``. Recompute ``n_chars``, if present, for changed texts."""
    row = F.col("row").withField("text", F.col(text_col))
    row_schema = wrapped_df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length(text_col).cast(row_schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.col(text_col) != F.col("text"), length).otherwise(
                F.col("row.n_chars")
            ),
        )
    return wrapped_df.select(row.alias("row")).select("row.*")
