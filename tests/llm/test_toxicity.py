"""Tests for toxicity scoring on held-out documents. The insults are nonsense words invented for the tests."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import collect_by_key, collect_dicts, collect_tuples
from tests.llm.corpus import documents, random_words, with_edge_case_rows
from tillwatch.llm import jobs
from tillwatch.llm.sampling import held_out
from tillwatch.llm.toxicity import score_toxicity, train_toxicity

INSULTS = ["grumphwit", "snarfly", "clonkhead"]


def make_text(seed: object, *insults: str, length: int = 80) -> str:
    words = random_words(seed, length)
    return " ".join([*words[:-3], *insults, *words[-3:]])


def labels(spark, labels_by_doc: dict):
    rows = (
        {"doc_id": doc_id, "toxic": label} for doc_id, label in labels_by_doc.items()
    )
    return make_df(spark, rows, {"doc_id": "bigint", "toxic": "int"})


@pytest.fixture(scope="module")
def model(spark):
    toxic_texts = [make_text(seed, INSULTS[seed % 3]) for seed in range(60)]
    near_duplicates = [
        f"copy{i} {make_text('copied', INSULTS[0], 'bystander')}" for i in range(30)
    ]
    texts = [
        *toxic_texts,
        *near_duplicates,
        *(make_text(seed) for seed in range(60, 400)),
        None,
    ]
    labels_by_doc = {doc_id: int(doc_id < 90) for doc_id in range(len(texts))} | {
        200: None
    }
    return train_toxicity(
        documents(spark, enumerate(texts), "label", "toxic"),
        labels(spark, labels_by_doc),
    )


def test_detects_single_insult_at_end_of_long_text(spark, model):
    texts = [
        make_text("new", "Snarfly!", length=30_000),
        make_text("new", length=30_000),
        make_text("copied", "bystander"),
    ]
    scores = collect_by_key(
        score_toxicity(documents(spark, enumerate(texts)), model), "doc_id", "toxicity"
    )
    assert scores[0] > 0.7 and scores[1] < 0.1 and scores[2] < 0.1


def test_handles_edge_case_rows_and_empty_input(spark, model):
    rows = with_edge_case_rows([make_text("odd", INSULTS[0])])
    scored_rows = collect_dicts(
        score_toxicity(documents(spark, rows, "toxicity", "toxic_saving"), model)
    )

    assert len(scored_rows) == len(rows)
    assert [row["toxicity"] > 0.3 for row in scored_rows] == [
        row["doc_id"] in (0, None) for row in scored_rows
    ]
    assert {row["toxicity"] for row in scored_rows if not row["text"]} == {
        min(row["toxicity"] for row in scored_rows)
    }
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "marks, score", [({}, 0.0), ({0: 0}, 0.0), ({0: 1, 1: 1}, 0.75)]
)
def test_scores_are_constant_when_training_data_lacks_a_class(spark, marks, score):
    docs_df = documents(spark, [(0, "one text"), (1, None)])
    scores = collect_tuples(
        score_toxicity(docs_df, train_toxicity(docs_df, labels(spark, marks))).select(
            "toxicity"
        )
    )
    assert scores == [(pytest.approx(score),)] * 2


def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, sample_dir, tmp_path
):
    data_dir = os.path.join(os.path.dirname(sample_dir), "sf0.01")
    labels_df = jobs.read_table(spark, data_dir, "labels")
    flipped_labels_df = labels_df.withColumn(
        "toxic", F.when(held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    jobs.read_table(spark, data_dir, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    scores = [
        sorted(collect_tuples(jobs.toxicity_scores(spark, input_dir)))
        for input_dir in (data_dir, str(tmp_path))
    ]
    assert scores[0] == scores[1]


def test_job_is_accurate_on_held_out_labels(spark, sample_dir):
    data_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    scores_df = jobs.toxicity_scores(spark, data_dir).join(
        jobs.read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_tuples(scores_df.filter("held_out").select("toxic", "predicted"))
    )
    assert confusion_matrix[1, 1] > 5
    assert (
        confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 50 * confusion_matrix[0, 1]
    )
