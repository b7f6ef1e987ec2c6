"""Score toxicity by comparing a window's compressed size under toxic and non-toxic dictionaries.

Toxic documents are mostly non-toxic text, with the signal in a few words. In a wide window, chance matches on the
other words outweigh that signal. Each window is therefore a single word with its surrounding spaces, a document takes
the maximum score of its windows, and each zstandard dictionary is trained on the discriminative windows of its class.
"""

import math
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from functools import partial
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.sampling import sample_per_label, label_counts, limit_bytes_per_label
from tillwatch.llm.tasks import annotate, reduce_segments, text_as_utf8
from tillwatch.llm.words import LOWER_ALPHANUMERICS, WordCache, split_words

_DICTIONARY_BYTES = 110 << 10
# Frames that barely compress are stored raw. This padding always compresses, so every saved byte is measurable.
_WINDOW_PADDING = bytes(24)
_MINING_STEPS = 10
_SHORTEST_STEM, _LONGEST_STEM = 4, 16
# Minimum log-likelihood ratio for a stem. About one stem in 100,000 reaches it by chance.
_MIN_EVIDENCE = 9.0
# Minimum ratio of a stem's frequency in toxic text to its frequency in non-toxic text.
_MIN_LIFT = 9.0
# A stem is redundant if it shares at least this fraction of its documents with a stronger stem.
_NEARLY_ALL = 0.9


class ToxicityModel(NamedTuple):
    """Two compression dictionaries and the logistic curve that maps bytes saved to a probability."""

    toxic: bytes
    ordinary: bytes
    slope: float
    intercept: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 3000,
    sample_bytes: int = 6 << 20,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Uses a deterministic sample of at most ``sample_rows`` documents and about ``sample_bytes`` per class. The logistic
    curve is fitted on a held-out third of the sample, using dictionaries trained on the rest and with the classes
    reweighted to their true proportions. Null labels are ignored and texts are deduplicated. If a class is missing,
    the model predicts the smoothed fraction of toxic labels for every text, or 0 if there are no toxic labels.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).filter(
        "label IN (0, 1)"
    )
    counts = label_counts(labels)
    sampled_labels = F.broadcast(
        sample_per_label(labels, "doc_id", counts, sample_rows)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("label", text_as_utf8().alias("text"))
    )
    sample = sorted(
        limit_bytes_per_label(texts.distinct(), sample_bytes)
        .select(F.xxhash64("text"), "label", "text")
        .collect()
    )
    non_toxic, toxic = (
        [bytes(text) for _, label, text in sample if label == target]
        for target in (0, 1)
    )
    prior = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    if not toxic or not non_toxic:
        return ToxicityModel(
            b"", b"", 0.0, math.log(prior / (1 - prior)) if 1 in counts else -math.inf
        )

    calibration_dictionaries = _train_dictionaries(
        toxic[1::3] + toxic[2::3], non_toxic[1::3] + non_toxic[2::3]
    )
    savings_cache = WordCache(partial(_compression_savings, *calibration_dictionaries))
    savings = (
        _max_compression_savings(savings_cache, pa.array(texts[::3], pa.binary()))
        for texts in (toxic, non_toxic)
    )
    return ToxicityModel(
        *_train_dictionaries(toxic, non_toxic), *_fit_platt_scaling(*savings, prior)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxic_saving`` (the maximum bytes the toxic dictionary saves on any window) and ``toxicity`` (0 to 1).

    Every word of every text is scored as a window, with no shuffle. Null or empty texts save 0 bytes and get the
    lowest score. Identical texts get identical scores, empty input gives empty output, and existing columns with the
    output names are overwritten.
    """
    savings_cache = WordCache(
        partial(_compression_savings, model.toxic, model.ordinary)
    )
    savings_df = annotate(
        docs,
        "toxic_saving int",
        lambda texts: [_max_compression_savings(savings_cache, texts)],
    )
    return savings_df.withColumn(
        "toxicity",
        1 / (1 + F.exp(-model.intercept - model.slope * F.col("toxic_saving"))),
    )


def _max_compression_savings(savings_cache: WordCache, texts: pa.Array) -> np.ndarray:
    words, bounds = split_words(texts, LOWER_ALPHANUMERICS)
    return reduce_segments(np.maximum, savings_cache(words), bounds)


def _compression_savings(toxic: bytes, ordinary: bytes, words: pa.Array) -> np.ndarray:
    """Return the bytes the toxic dictionary saves over the non-toxic one on each word's window, floored at 0."""
    windows = list(map(_window, words.to_pylist()))
    return np.maximum(
        _compressed_lengths(ordinary, windows) - _compressed_lengths(toxic, windows), 0
    )


def _window(word: bytes) -> bytes:
    """Encode a space-padded word as a running hash of its bytes, anchoring matches to the start of the word.

    Otherwise a non-toxic word would compress well against any toxic word that it contains or shares a suffix with.
    """
    prefix_hash = 0
    return bytes(
        [prefix_hash := (prefix_hash * 157 + byte) & 255 for byte in b" %b " % word]
    )


def _compressed_lengths(dictionary: bytes, windows: Sequence[bytes]) -> np.ndarray:
    # Load the dictionary as raw content so that savings come only from matches, not from its entropy tables.
    raw_dictionary = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        min_match=4,
        search_log=5,
        hash_log=15,
        chain_log=15,
        window_log=17,
    )
    compress = zstandard.ZstdCompressor(
        dict_data=raw_dictionary, compression_params=params
    ).compress
    return np.array(
        [len(compress(window + _WINDOW_PADDING)) for window in windows], np.int32
    )


def _train_dictionaries(
    toxic: Sequence[bytes], ordinary: Sequence[bytes]
) -> tuple[bytes, bytes]:
    """Train one dictionary on discriminative toxic words and another on the non-toxic words most similar to them.

    The second uses hard negative mining: each step adds the non-toxic words on which the first still saves the most.
    """
    postings = defaultdict(list)
    for doc_idx, text in enumerate(toxic):
        for word in set(text.translate(LOWER_ALPHANUMERICS).split()):
            postings[word].append(doc_idx)
    non_toxic_freqs = Counter(
        chain.from_iterable(
            set(text.translate(LOWER_ALPHANUMERICS).split()) for text in ordinary
        )
    )

    toxic_dictionary = _train_zstd_dictionary(
        map(_window, _find_discriminative_words(postings, non_toxic_freqs))
    )
    non_toxic_dictionary, hard_negatives, candidates = (
        b"",
        [],
        sorted(map(_window, non_toxic_freqs), key=zlib.crc32),
    )
    toxic_lengths = _compressed_lengths(toxic_dictionary, candidates)
    for step in range(_MINING_STEPS):
        savings = _compressed_lengths(non_toxic_dictionary, candidates) - toxic_lengths
        ranked_indices = np.argsort(-savings, kind="stable")[
            : np.count_nonzero(savings > 1)
        ]
        candidates, toxic_lengths = [
            candidates[i] for i in ranked_indices
        ], toxic_lengths[ranked_indices]
        hard_negatives += candidates[: 8 << step]
        non_toxic_dictionary = _train_zstd_dictionary(dict.fromkeys(hard_negatives))
    return toxic_dictionary, non_toxic_dictionary


def _train_zstd_dictionary(windows: Iterable[bytes]) -> bytes:
    """Train a zstandard dictionary on the windows, using segments long enough that few windows are split."""
    text = b"".join(windows)
    if not text:
        return b""
    # The trainer requires at least five samples of sufficient length.
    samples = [text.center(64 + len(text))] * 8
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, samples, k=min(len(samples[0]), 16 << 10), d=8
    ).as_bytes()


def _find_discriminative_words(
    postings: dict[bytes, list[int]], non_toxic_freqs: Counter
) -> list[bytes]:
    """Return the words in toxic documents that start with a stem that is rare in non-toxic documents.

    A stem may include a word's trailing space. Duplicates of one toxic document would make all of its words look
    discriminative, so a stem must also meet the lift threshold without the documents it shares with any single
    stronger stem.
    """
    toxic = _StemCounts(
        {word: len(doc_indices) for word, doc_indices in postings.items()}
    )
    non_toxic = _StemCounts(non_toxic_freqs)
    prior = (toxic.total + 1) / (toxic.total + non_toxic.total + 2)

    def meets_min_lift(positives: float, stem: bytes) -> bool:
        return positives / prior >= _MIN_LIFT * non_toxic.count(stem) / (1 - prior)

    llr_by_stem = {}
    for stem in {
        word[:size]
        for word in toxic.words
        for size in range(_SHORTEST_STEM, _LONGEST_STEM + 1)
    }:
        positives = toxic.count(stem)
        if positives * -math.log(prior) >= _MIN_EVIDENCE and meets_min_lift(
            positives, stem
        ):
            negatives = non_toxic.count(stem)
            precision = positives / (positives + negatives)
            llr = positives * math.log(precision / prior) + (
                negatives and negatives * math.log((1 - precision) / (1 - prior))
            )
            if llr >= _MIN_EVIDENCE:
                llr_by_stem[stem] = llr

    discriminative_words, covered_doc_sets = set(), []
    for stem in sorted(
        llr_by_stem, key=lambda stem: (-llr_by_stem[stem], -len(stem), stem)
    ):
        words = [word[:-1] for word in toxic.words[slice(*toxic.range(stem))]]
        stem_docs = set(chain.from_iterable(postings[word] for word in words))
        max_overlap = max(
            (len(stem_docs & doc_set) for doc_set in covered_doc_sets), default=0
        ) / len(stem_docs)
        if max_overlap < _NEARLY_ALL and meets_min_lift(
            (1 - max_overlap) * toxic.count(stem), stem
        ):
            covered_doc_sets.append(stem_docs)
            discriminative_words.update(
                word for word in words if non_toxic_freqs[word] < len(postings[word])
            )
    return sorted(discriminative_words)


class _StemCounts:
    """Cumulative word counts for looking up the total count of all words that start with a stem."""

    def __init__(self, counts: dict[bytes, int]):
        self.words = sorted(word + b" " for word in counts)
        self._before = [0, *accumulate(counts[word[:-1]] for word in self.words)]
        self.total = self._before[-1]

    def range(self, stem: bytes) -> tuple[int, int]:
        return bisect_left(self.words, stem), bisect_left(self.words, stem + b"\xff")

    def count(self, stem: bytes) -> int:
        start, end = self.range(stem)
        return self._before[end] - self._before[start]


def _fit_platt_scaling(
    toxic: np.ndarray, ordinary: np.ndarray, prior: float
) -> tuple[float, float]:
    """Grid-search the slope and intercept of an increasing logistic fit to the savings, with Platt's smoothed targets."""
    slopes, midpoints = np.meshgrid(np.geomspace(0.02, 6, 60), np.arange(-8, 24, 0.1))
    loss = np.zeros_like(slopes)
    for savings, weight, sign in ((toxic, prior, 1), (ordinary, 1 - prior, -1)):
        smoothing = 1 / (len(savings) + 2)
        for saving, count in zip(*np.unique(savings, return_counts=True)):
            margin = sign * slopes * (saving - midpoints)
            loss += (
                weight
                * count
                / len(savings)
                * (np.logaddexp(0, -margin) + smoothing * margin)
            )
    best_idx = loss.argmin()
    return float(slopes.flat[best_idx]), float(
        -slopes.flat[best_idx] * midpoints.flat[best_idx]
    )
