"""Tests for the corpus pipeline, with a synthetic case for each stage. The credential is fake test data."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.builders import write_parquet_file
from tests.compare import collect_dicts, collect_tuples
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    random_words,
    with_edge_case_rows,
)
from tillwatch.llm.jobs import PACKING_TOKENIZER, read_table
from tillwatch.llm.vocabularies import get_tokenizer_path

PASSAGE = " ".join(random_words("item", 20))
CLEAN = [" ".join(random_words(seed, 500)) for seed in range(12)]
TEXTS = [
    *CLEAN[:10],
    f"{CLEAN[10]} {PASSAGE}",
    f"{CLEAN[11]} password=XXXXXXXXXXXXXXXX",
    "12345",
    None,
    CLEAN[0],
    f"{CLEAN[1]} and more",
    f"Question: {PASSAGE}",
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "xa", "n_chars": len(text or "")}
        for doc_id, text in enumerate(TEXTS)
    ]
    write_parquet_file(
        corpus_dir / "documents.parquet",
        rows,
        {**DOCUMENT_SCHEMA, "lang": "string", "n_chars": "bigint"},
    )
    write_parquet_file(
        corpus_dir / "benchmark.parquet",
        [{"item_id": 1, "text": PASSAGE}],
        {"item_id": "bigint", "text": "string"},
    )
    return str(corpus_dir)


def test_packed_sequences_reflect_every_stage(spark, folder):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    token_ids_by_doc = {}
    for segment in collect_dicts(corpus_pipeline.run(spark, folder).orderBy("start")):
        token_ids_by_doc.setdefault(segment["doc_id"], []).extend(
            np.frombuffer(segment["ids"], "<u4").tolist()
        )
    expected = [*CLEAN[:10], f"{CLEAN[10]} \n", f"{CLEAN[11]} <REDACTED>"]
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == dict(enumerate(expected))


def test_language_filter_drops_only_unknown_languages(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    unknown_lang_rows = [
        (-1, " ".join(random_words(1, 40, "жа ту мо ры"))),
        (-2, " ".join(random_words(2, 40, "qz xk wj vq"))),
    ]
    unlabeled_df = documents(spark, unknown_lang_rows).withColumn(
        "lang", F.lit(None).cast("string")
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, docs_df.union(unlabeled_df), sample_dir
    )
    assert sorted(collect_tuples(filtered_df.select("doc_id"))) == sorted(
        collect_tuples(docs_df.select("doc_id"))
    )


def test_mask_secrets_updates_n_chars(spark, folder):
    masked_df = corpus_pipeline.mask_secrets(
        spark, read_table(spark, folder, "documents"), folder
    )
    assert all(
        n_chars == len(text or "")
        for text, n_chars in collect_tuples(masked_df.select("text", "n_chars"))
    )


@pytest.mark.parametrize(
    "name, stage",
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_case_rows_column_collisions_and_empty_input(
    spark, folder, name, stage
):
    rows = with_edge_case_rows(CLEAN[:3])
    extra_cols = [
        "lang",
        "row",
        "lang_score",
        "kept",
        "contaminated",
        "clean_text",
        "secrets",
        "ids",
        "a.b",
    ]
    docs_df = documents(spark, rows, *extra_cols)
    result_df = stage(spark, docs_df, folder)

    if name == "packing":
        assert {doc_id for doc_id, *_ in collect_tuples(result_df)} == {
            doc_id for doc_id, _ in rows
        }
    else:
        expected_rows = [
            row
            for row in rows
            if name != "language_id" or any(map(str.isalpha, row[1] or ""))
        ]
        assert result_df.dtypes == docs_df.dtypes
        assert sorted(collect_tuples(result_df), key=repr) == sorted(
            ((*row, *extra_cols) for row in expected_rows), key=repr
        )
    assert stage(spark, documents(spark, [], *extra_cols), folder).isEmpty()
