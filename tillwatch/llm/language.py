"""Language identification using one unigram model per language over a shared, fixed byte-level subword vocabulary.

A word's likelihood is summed over all its segmentations, so no tokenizer is needed. An additional background model
with uniform piece probabilities represents languages not seen in training.
"""

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.lattice import Lattice, PieceTrie, split_into_chunks
from tillwatch.llm.sampling import sample_per_label, label_counts, limit_bytes_per_label
from tillwatch.llm.tasks import (
    annotate,
    arrow_layout,
    block_ranges,
    record_batch,
    reduce_segments,
    text_as_utf8,
)
from tillwatch.llm.words import LOWER_LETTERS, WordCache, split_words

UNDETERMINED = "und"

_OUTPUT_SCHEMA = "lang_pred string, lang_score double, lang_evidence double"
_MODEL_SCHEMA = "label string, log_probabilities array<float>"
# Additive smoothing: a pseudocount for every piece, so that no text has zero probability.
_SMOOTHING = 0.01
# Assumed fraction of out-of-language words, such as names, code and keys. Caps the penalty from any single word.
_FOREIGN_SHARE = 0.1
# Both budgets are shared across languages, so memory use does not grow with the number of languages.
_LATTICE_BYTES, _CACHE_BYTES = 256 << 10, 48 << 20


class LanguageModel(NamedTuple):
    """Sorted language labels, their log priors, and one column of piece log probabilities per language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    trie: PieceTrie


def train_languages(
    docs: DataFrame,
    pieces: Iterable[bytes],
    sample_rows: int = 2000,
    sample_bytes: int = 2 << 20,
    n_iterations: int = 3,
) -> LanguageModel:
    """Fit piece probabilities from ``text`` and ``lang`` with ``n_iterations`` of expectation-maximisation (EM).

    Each language is fitted as its own group, on a deterministic sample of at most ``sample_rows`` distinct texts and
    about ``sample_bytes``. Rows with a null ``lang`` are ignored, as is a language whose sample has no letters.
    """
    trie = PieceTrie(pieces)
    arrow_schema = arrow_layout(_MODEL_SCHEMA)
    examples_df = docs.select(F.col("lang").cast("string").alias("label"), "text")
    counts = label_counts(examples_df)
    sample_df = limit_bytes_per_label(
        sample_per_label(examples_df, "text", counts, sample_rows).withColumn(
            "text", text_as_utf8()
        ),
        sample_bytes,
    )

    def fit_language(texts: pa.Table) -> pa.Table:
        log_probabilities = _fit(trie, texts["text"].combine_chunks(), n_iterations)
        columns = (
            [[], []]
            if log_probabilities is None
            else [[texts["label"][0].as_py()], [log_probabilities]]
        )
        return pa.table(record_batch(arrow_schema, columns))

    fitted_models = (
        sample_df.groupBy("label")
        .applyInArrow(fit_language, _MODEL_SCHEMA)
        .toArrow()
        .sort_by("label")
    )
    languages = fitted_models["label"].to_pylist()
    log_prob_matrix = (
        pc.list_flatten(fitted_models["log_probabilities"])
        .to_numpy()
        .reshape(len(languages), len(trie.pieces))
    )
    return LanguageModel(
        languages,
        np.log([counts[language] for language in languages]),
        log_prob_matrix.T.copy(),
        trie,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each text's most likely language as ``lang_pred`` and its posterior probability as ``lang_score``.

    The posterior is normalised over the trained languages. ``lang_evidence`` indicates whether the text is in any of
    them: it is the log-likelihood ratio of the predicted language to the uniform background model.

    Every word is scored, and no shuffle is needed. Null texts and texts without letters get ``und`` with score and
    evidence 0, as do all texts if the model has no languages. Ties go to the language that sorts first. Identical texts
    get identical results, empty input gives empty output, and existing columns with these names are overwritten.
    """
    if not model.languages:
        default_cols = {
            "lang_pred": F.lit(UNDETERMINED),
            "lang_score": F.lit(0.0),
            "lang_evidence": F.lit(0.0),
        }
        return docs.withColumns(default_cols)
    likelihoods = WordCache(
        partial(_word_log_likelihoods, model),
        _CACHE_BYTES // max(4, len(model.languages)),
    )
    return annotate(docs, _OUTPUT_SCHEMA, partial(_identify_block, model, likelihoods))


def _identify_block(
    model: LanguageModel, likelihoods: WordCache, texts: pa.Array
) -> tuple[np.ndarray, ...]:
    words, bounds = split_words(texts, LOWER_LETTERS)
    word_scores, word_indices = likelihoods.encode(words)
    doc_scores = np.column_stack(
        [
            reduce_segments(np.add, column[word_indices].astype(float), bounds)
            for column in word_scores.T
        ]
    )
    log_joint = doc_scores[:, :-1] + model.log_priors
    background_scores = doc_scores[:, -1]
    has_letters = background_scores < 0
    best_indices = np.where(has_letters, log_joint.argmax(axis=1), -1)
    posteriors = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
        axis=1
    )
    labels = np.array([*model.languages, UNDETERMINED], object)
    return (
        labels[best_indices],
        np.where(has_letters, posteriors, 0.0),
        doc_scores[np.arange(len(doc_scores)), best_indices] - background_scores,
    )


def _word_log_likelihoods(model: LanguageModel, words: pa.Array) -> np.ndarray:
    """Return word log-likelihoods per language, with the background model last. Words without letters score 0."""
    log_probabilities = np.column_stack(
        [model.log_probabilities, _uniform_log_probabilities(model.trie)]
    )
    n_models = log_probabilities.shape[1]
    word_scores = np.zeros((len(words), n_models), np.float32)
    word_indices, normalized_words = _to_vocabulary_form(words)
    chunks, bounds = split_into_chunks(normalized_words)
    chunk_scores = np.zeros((len(chunks), n_models), np.float32)
    for start, count in block_ranges(chunks, _LATTICE_BYTES // n_models):
        lattice = Lattice(model.trie, chunks.slice(start, count))
        chunk_scores[start : start + count] = lattice.log_likelihoods(log_probabilities)
    chunk_scores[:, :-1] = np.logaddexp(
        chunk_scores[:, :-1] + np.log1p(-_FOREIGN_SHARE),
        chunk_scores[:, -1:] + np.log(_FOREIGN_SHARE),
    )
    word_scores[word_indices] = reduce_segments(np.add, chunk_scores, bounds)
    return word_scores


def _fit(trie: PieceTrie, texts: pa.Array, n_iterations: int) -> np.ndarray | None:
    words, counts = pc.value_counts(split_words(texts, LOWER_LETTERS)[0]).flatten()
    word_indices, normalized_words = _to_vocabulary_form(words)
    if not len(word_indices):
        return None
    chunks, bounds = split_into_chunks(normalized_words)
    counts = np.repeat(counts.to_numpy()[word_indices], np.diff(bounds))
    log_probabilities = _uniform_log_probabilities(trie)
    for _ in range(n_iterations):
        piece_counts = np.full(len(trie.pieces), _SMOOTHING)
        for start, count in block_ranges(chunks, _LATTICE_BYTES):
            lattice = Lattice(trie, chunks.slice(start, count))
            piece_counts += lattice.expected_counts(
                log_probabilities, counts[start : start + count]
            )
        log_probabilities = np.log(piece_counts / piece_counts.sum()).astype(np.float32)
    return log_probabilities


def _uniform_log_probabilities(trie: PieceTrie) -> np.ndarray:
    return np.full(len(trie.pieces), -np.log(len(trie.pieces)), np.float32)


def _to_vocabulary_form(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the indices of words containing a letter, and their vocabulary form: lowercase with a leading space."""
    words = words.cast(pa.string())
    word_indices = np.flatnonzero(
        pc.match_substring_regex(words, r"\pL").to_numpy(zero_copy_only=False)
    )
    return word_indices, pc.binary_join_element_wise(
        " ", pc.utf8_lower(words.take(word_indices)), ""
    )
