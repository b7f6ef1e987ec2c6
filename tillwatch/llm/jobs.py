"""Predefined corpus jobs. Each takes a SparkSession and a data directory, and applies one operator to a whole table.

The input tables are ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text), ``labels`` (doc_id, toxic) and
``embeddings`` (vec_id, embedding). Tokenizer files are loaded from the directory set by ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.language import LanguageModel, identify_languages, train_languages
from tillwatch.llm.licenses import find_licenses
from tillwatch.llm.near_duplicates import find_near_duplicates
from tillwatch.llm.packing import pack_related
from tillwatch.llm.repeats import remove_repeats
from tillwatch.llm.sampling import held_out
from tillwatch.llm.search import quantize, top_k
from tillwatch.llm.secret_scan import GENERIC_RULES, find_secrets
from tillwatch.llm.token_counts import count_tokens
from tillwatch.llm.toxicity import score_toxicity, train_toxicity
from tillwatch.llm.vocabularies import (
    load_tiktoken_vocab,
    get_tokenizer_path,
    load_wordpiece_vocab,
)

PACKING_TOKENIZER = "byte_bpe_50k.json"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_PIECE_VOCABULARY = "piece_bpe_32k.model"

PASSAGE_WORDS = 51
TOXICITY_THRESHOLD = 0.3
QUERY_STRIDE = 100


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on the labelled documents, excluding the 25% held-out split."""
    return train_languages(
        docs.filter(~held_out()),
        load_tiktoken_vocab(get_tokenizer_path(LANGUAGE_VOCABULARY)),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and hash the matching item ids."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's generic secrets, plus the spans of all its secrets."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on repeated spans of at least 400 bytes, and a digest of the remaining text.

    Also count the words in repeats of over 50 words, regardless of byte length, and flag documents with either kind.
    """
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_words=PASSAGE_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "n_repeated_words",
        ((F.col("n_removed") > 0) | (F.col("n_repeated_words") > 0)).alias(
            "has_repeat"
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% held-out split."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    predicted = (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        predicted.alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% held-out split."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = identify_languages(docs, train_language_model(docs))
    score_cols = F.col("lang_score").alias("score"), F.col("lang_evidence").alias(
        "evidence"
    )
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", *score_cols
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours by inner product for every hundredth embedding, excluding self-matches."""
    vectors_df = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors_df.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors_df)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and token id checksum."""
    chunks_df = pack_related(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(PACKING_TOKENIZER)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, WordPiece tokens and unknown words in each document."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        load_wordpiece_vocab(get_tokenizer_path(WORD_PIECE_VOCABULARY)),
    )
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates, and flag the one to keep in each group."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and a comma-separated list of the licences it matches or declares."""
    licenses_df = find_licenses(read_table(spark, data_dir, "documents"))
    return licenses_df.withColumn("licenses", F.array_join("licenses", ","))
