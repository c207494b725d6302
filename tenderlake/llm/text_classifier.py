"""A document quality classifier trained on labelled text.

The model is a logistic regression on text statistics, such as the fractions of uppercase letters,
each punctuation mark and repeated words, and on the text's strongest *marker*. A marker is a word
or word prefix that occurs almost exclusively in bad training documents. A single insult therefore
has the same weight in a long text as in a short one. Words too rare to be reliable markers are
*hints*, which count only when they co-occur: one may appear by chance, but three rarely do.
"""

import heapq
import math
import operator
import string
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    broadcast,
    col,
    count,
    count_if,
    when,
    xxhash64,
)

from tenderlake.sources.folders import materialize, scratch_scope

LogOdds = dict[bytes, float]

MAX_EXAMPLES = 20_000

# Assume one term in 1,000 is a marker, and this fraction of the documents containing it are bad.
_MARKER_PRIOR = math.log(0.001)
_MARKER_PRECISION = 0.97

# Log-odds bounds for scaling three features to [0, 1]: a text's strongest marker, and its second
# and third strongest hints.
_NO_LOG_ODDS = np.array([0, -4, -4])
_FULL_LOG_ODDS = np.array([6, 2, 2])
_RANKS = len(_NO_LOG_ODDS)

# An example's terms use more memory than its text, so they are extracted in small chunks.
_CHUNK_EXAMPLES = 256

_RIDGE_PENALTY = 0.02
_SKETCH_SIZE = 16
_STEM = operator.itemgetter(slice(6))

# Character classes for the frequency features. All other bytes fall into one extra class.
_CHAR_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
]
_CHAR_CLASSES += string.punctuation
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (index for index, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def _tokenize(text: bytes) -> list[bytes]:
    return (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_PUNCTUATION_TO_SPACE)
        .split()
    )


def _extract_terms(distinct_words: set[bytes]) -> set[bytes]:
    return distinct_words.union(map(_STEM, distinct_words))


def _extract_raw_features(text: bytes, markers: LogOdds, hints: LogOdds) -> np.ndarray:
    """Return the log-odds of the top marker and runner-up hints, followed by text statistics."""
    words = _tokenize(text)
    distinct_words = set(words)
    word_count = len(words) or 1
    top_marker = max(
        map(markers.get, markers.keys() & _extract_terms(distinct_words)),
        default=-math.inf,
    )
    hint_log_odds = [
        *map(hints.get, hints.keys() & distinct_words),
        *[-math.inf] * _RANKS,
    ]
    runner_up_hints = heapq.nlargest(_RANKS, hint_log_odds)[1:]
    char_classes = np.frombuffer(text.translate(_BYTE_TO_CHAR_CLASS), np.uint8)
    char_freqs = np.bincount(char_classes, minlength=len(_CHAR_CLASSES) + 1) / (
        len(text) or 1
    )
    repeat_rate = sum(map(operator.eq, words, words[1:])) / word_count
    word_stats = [
        repeat_rate,
        len(distinct_words) / word_count,
        word_count**-0.5,
        math.log1p(len(text) / word_count),
    ]
    return np.concatenate(
        [[top_marker], runner_up_hints, word_stats, np.sqrt(char_freqs)]
    )


def _build_design_matrix(raw_features: np.ndarray) -> np.ndarray:
    log_odds, text_stats = np.hsplit(raw_features, [_RANKS])
    scaled_log_odds = np.clip(
        (log_odds - _NO_LOG_ODDS) / (_FULL_LOG_ODDS - _NO_LOG_ODDS), 0, 1
    )
    return np.column_stack([np.ones(len(raw_features)), scaled_log_odds, text_stats])


def _extract_raw_feature_matrix(
    texts: pa.Array, markers: LogOdds, hints: LogOdds
) -> np.ndarray:
    return _as_matrix(
        [_extract_raw_features(text.as_py() or b"", markers, hints) for text in texts]
    )


def _as_matrix(raw_features: list) -> np.ndarray:
    return np.array(raw_features).reshape(-1, len(_extract_raw_features(b"", {}, {})))


def _fit_logistic_regression(
    features: np.ndarray, is_good: np.ndarray, offset: float
) -> np.ndarray:
    """Fit a ridge logistic regression using Newton's method with backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        margins = np.where(is_good, 1, -1) * (features @ weights + offset)
        return np.logaddexp(0, -margins).sum() + _RIDGE_PENALTY * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    while True:
        probabilities = np.exp(-np.logaddexp(0, -(features @ weights + offset)))
        gradient = features.T @ (probabilities - is_good) + _RIDGE_PENALTY * weights
        hessian = (features.T * (probabilities * (1 - probabilities))) @ features
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
        if gradient @ step < 1e-6:
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step


@dataclass(frozen=True)
class TextClassifier:
    """A fitted model. `good_rate` is the smoothed fraction of good training examples."""

    markers: LogOdds
    hints: LogOdds
    weights: np.ndarray
    good_rate: float

    def evidence(self, spark: SparkSession, text: Column) -> Column:
        """Return the log-likelihood ratio of good versus bad for the full text."""
        broadcast_model = spark.sparkContext.broadcast(
            (self.markers, self.hints, self.weights)
        )

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            markers, hints, weights = broadcast_model.value
            return pa.array(
                (
                    _build_design_matrix(
                        _extract_raw_feature_matrix(texts, markers, hints)
                    )
                    * weights
                ).sum(axis=1)
            )

        return score_texts(text.cast("binary"))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return `text` and `good` for up to `max_examples` labelled ids, sampled by id hash."""
    valid_labels = (
        labels.select("doc_id", "good")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    resolved_labels = valid_labels.groupBy("doc_id").agg(bool_and("good").alias("good"))
    sampled_labels = materialize(
        resolved_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    return (
        docs.select("doc_id", col("text").cast("binary"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "good")
        .agg(F.max("text").alias("text"))
    )


def _minhash_sketch(text: bytes) -> list[int]:
    """Return a bottom-k MinHash sketch of word trigrams. Near-duplicates share most hashes."""
    words = _tokenize(text)
    trigrams = map(b" ".join, zip(words, words[1:], words[2:]))
    return heapq.nsmallest(_SKETCH_SIZE, set(map(zlib.crc32, trigrams)))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop examples that are near-duplicates of an earlier retained example.

    Otherwise, twenty copies of a bad document would turn each of its rare words into a marker.
    """

    @arrow_udf("array<bigint>")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_minhash_sketch(text.as_py() or b"") for text in texts],
            pa.list_(pa.int64()),
        )

    rows = sorted(examples.select("doc_id", compute_sketches("text")).collect())
    hash_counts = Counter(chain.from_iterable(sketch for _, sketch in rows))
    sketches_by_hash = defaultdict(list)
    duplicate_ids = []
    for doc_id, sketch in rows:
        # Prefix filter: a match on over half of a sketch must include a hash from its rarer half.
        rare_hashes = sorted(sketch, key=hash_counts.get)[: (len(sketch) + 1) // 2]
        shared_hashes = {value for value in sketch if hash_counts[value] > 1}
        candidates = chain.from_iterable(
            sketches_by_hash[value] for value in shared_hashes.intersection(rare_hashes)
        )
        if any(
            2 * len(shared_hashes & candidate) > len(sketch) for candidate in candidates
        ):
            duplicate_ids.append(f"{doc_id:d}")
            continue
        for value in shared_hashes:
            sketches_by_hash[value].append(shared_hashes)
    return (
        examples.filter(f"doc_id NOT IN ({', '.join(duplicate_ids)})")
        if duplicate_ids
        else examples
    )


def _count_terms_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency in good and bad examples, one chunk at a time."""
    for batch in batches:
        for start in range(0, len(batch), _CHUNK_EXAMPLES):
            chunk = batch[start : start + _CHUNK_EXAMPLES]
            word_sets = (
                set(_tokenize(text or b"")) for text in chunk["text"].to_pylist()
            )
            terms_per_doc = [
                pa.array(_extract_terms(words), pa.binary()) for words in word_sets
            ]
            is_good = np.repeat(
                chunk["good"].to_pylist(), list(map(len, terms_per_doc))
            )
            terms = pa.concat_arrays(terms_per_doc).dictionary_encode()
            good_counts, bad_counts = (
                np.bincount(
                    terms.indices.to_numpy()[mask], minlength=len(terms.dictionary)
                )
                for mask in (is_good, ~is_good)
            )
            yield pa.record_batch(
                {"term": terms.dictionary, "good": good_counts, "bad": bad_counts}
            )


def _find_markers(
    examples: DataFrame, good_weight: float, bad_weight: float
) -> tuple[LogOdds, LogOdds]:
    """Return marker and hint log-odds, including terms that qualify with one example left out."""
    log_odds = _MARKER_PRIOR + F.sum("good") * good_weight + F.sum("bad") * bad_weight
    max_log_odds = log_odds - when(F.sum("good") > 0, good_weight).otherwise(0)
    informative_terms = (
        examples.select("good", "text")
        .mapInArrow(_count_terms_by_label, "term binary, good bigint, bad bigint")
        .groupBy("term")
        .agg(log_odds.alias("log_odds"), max_log_odds.alias("at_best"))
        .filter(col("at_best") > int(_NO_LOG_ODDS.min()))
    )
    hints = [row for row in informative_terms.collect() if row.term]
    markers = [row for row in hints if row.at_best > 0]
    return tuple(
        {bytes(row.term): row.log_odds for row in rows} for rows in (markers, hints)
    )


def fit_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> TextClassifier:
    """Train on the documents listed in `labels`, a table of `doc_id` and boolean `good`.

    Training uses a deterministic sample of up to `max_examples` documents, drops near-duplicates,
    and keeps every informative term. Labels with a null or an unknown id are ignored. An id with
    conflicting labels is treated as bad, and an id with several texts uses the lexicographically
    greatest. Unless both classes are present, the model's `evidence` is zero for every text.
    """
    with scratch_scope():
        examples = materialize(_sample_examples(docs, labels, max_examples))
        total_count, good_count = examples.agg(count("*"), count_if("good")).first()
        # Smooth the rate so that the prior favours good when there are no examples.
        good_rate = (good_count + 2) / (total_count + 3)
        if good_count in (0, total_count):
            return TextClassifier(
                {},
                {},
                np.zeros(_build_design_matrix(_as_matrix([])).shape[1]),
                good_rate,
            )

        precision = max(_MARKER_PRECISION, 1 - good_rate / 2)
        good_weight = math.log((1 - precision) / good_rate)
        bad_weight = math.log(precision / (1 - good_rate))
        examples = _deduplicate_examples(examples)
        markers, hints = _find_markers(examples, good_weight, bad_weight)

        @arrow_udf("array<double>")
        def extract_features(texts: pa.Array) -> pa.Array:
            return pa.array(
                list(_extract_raw_feature_matrix(texts, markers, hints)),
                pa.list_(pa.float64()),
            )

        rows = sorted(
            examples.select("doc_id", "good", extract_features("text")).collect()
        )
    _, is_good, raw_features = map(np.array, zip(*rows))
    # Leave-one-out: subtract each example's contribution to its log-odds to avoid target leakage.
    raw_features[:, :_RANKS] -= np.where(is_good, good_weight, bad_weight)[:, None]
    weights = _fit_logistic_regression(
        _build_design_matrix(raw_features),
        is_good,
        math.log(good_rate / (1 - good_rate)),
    )
    return TextClassifier(markers, hints, weights, good_rate)
