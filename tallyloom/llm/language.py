"""Language identification by kernel ridge regression on a string kernel.

The kernel of two texts is the number of distinct byte n-grams of length one to four that they
share, divided by the geometric mean of their n-gram counts (Ionescu et al., "Can Characters Reveal
Your Native Language?", 2014). A one-vs-rest regression is fitted for each language in the span of
a few landmark texts (the Nystroem method; Williams and Seeger, 2001). N-grams are compared
exactly, without hashing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit, xxhash64

from tallyloom.llm.arrays import from_blobs, concat_ranges, find_run_offsets
from tallyloom.llm.texts import (
    BLOCK_BYTES,
    apply_text_udf,
    sanitize_text,
    with_text_columns,
)
from tallyloom.operators.ranking import top_per_group
from tallyloom.storage import materialize_lookup_table, materialize, short_lived_scratch

UNDETERMINED = "und"
MAX_NGRAM_BYTES = 4


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and one row of weights per language over the landmarks' sorted n-grams.

    Scores are (texts x landmarks') x coefficients. The weights are the precomputed product of
    the last two factors, which avoids comparing each text with every landmark.
    """

    languages: Sequence[str]
    vocabulary: np.ndarray
    weights: np.ndarray


def _deduplicate_sorted(sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values[np.append(True, sorted_values[1:] != sorted_values[:-1])]


def _extract_longest_ngrams(column: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct four-byte n-grams. Shorter n-grams are their prefixes."""
    for text in pc.utf8_lower(column).cast(pa.binary()).fill_null(b"").to_pylist():
        padded = b" " + text + b" " * (MAX_NGRAM_BYTES - 1)
        ngrams = np.ndarray(len(text) + 1, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        ngrams.sort()
        yield _deduplicate_sorted(ngrams)


def _with_prefixes(longest: np.ndarray) -> np.ndarray:
    # A leading 1 bit prevents collisions between n-grams of different lengths.
    ngrams_by_length = [longest.astype(np.int64) + 256**MAX_NGRAM_BYTES]
    while len(ngrams_by_length) < MAX_NGRAM_BYTES:
        ngrams_by_length.insert(0, _deduplicate_sorted(ngrams_by_length[0] >> 8))
    return np.concatenate(ngrams_by_length)


def extract_distinct_ngrams(column: pa.Array) -> Iterator[np.ndarray]:
    """Return each text's distinct n-grams, encoded as sorted integers."""
    return map(_with_prefixes, _extract_longest_ngrams(column))


def _pack_ngrams(column: pa.Array) -> pa.Array:
    return pa.array(
        [ngrams.tobytes() for ngrams in _extract_longest_ngrams(column)], pa.binary()
    )


def _unpack_ngrams(column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    ngrams, offsets = from_blobs(column, np.uint32)
    return (_with_prefixes(ngrams[start:stop]) for start, stop in pairwise(offsets))


def _find_vocabulary_indices(vocabulary: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    """Return the indices of n-grams in a sorted vocabulary, skipping out-of-vocabulary n-grams."""
    indices = np.searchsorted(vocabulary, ngrams)
    indices = indices[indices < len(vocabulary)]
    return indices[vocabulary[indices] == ngrams[: len(indices)]]


class Landmarks:
    """An inverted index from each n-gram in `vocabulary` to the landmark texts containing it."""

    def __init__(self, text_ngrams: Sequence[np.ndarray]):
        self._sizes = np.array([len(ngrams) for ngrams in text_ngrams])
        ngrams = np.concatenate(text_ngrams)
        order = np.argsort(ngrams)
        self._holders = np.arange(len(text_ngrams), dtype=np.int32).repeat(self._sizes)[
            order
        ]
        self._offsets = find_run_offsets(ngrams[order])
        self.vocabulary = ngrams[order[self._offsets[:-1]]]

    def kernel(self, text_ngrams: Iterable[np.ndarray]) -> np.ndarray:
        """Compute the kernel matrix between the given texts and the landmarks."""
        rows = []
        for ngrams in text_ngrams:
            indices = _find_vocabulary_indices(self.vocabulary, ngrams)
            starts = self._offsets[indices]
            landmark_ids = self._holders[
                concat_ranges(starts, self._offsets[indices + 1] - starts)
            ]
            shared_counts = np.bincount(landmark_ids, minlength=len(self._sizes))
            rows.append(shared_counts / np.sqrt(len(ngrams) * self._sizes))
        return np.reshape(rows, (len(rows), len(self._sizes)))


def _normal_equations(
    landmarks: Broadcast, languages: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial sum of K'[K Y], for kernel rows K and one-vs-rest targets Y."""
    total = 0
    for batch in batches:
        kernel = landmarks.value.kernel(_unpack_ngrams(batch["grams"]))
        targets = np.eye(len(languages))[
            pc.index_in(batch["lang"], pa.array(languages))
        ]
        total = total + kernel.T @ np.hstack([kernel, targets])
    if np.ndim(total):
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _sample_training_texts(
    labelled_docs: DataFrame, texts_per_language: int, max_languages: int
) -> DataFrame:
    """Materialise a sample with `lang`, rank within the language (`place`) and packed `grams`."""
    valid_docs = labelled_docs.filter(col("lang").isNotNull() & _has_letter()).select(
        col("lang").cast("string"), "text", xxhash64("text").alias("draw")
    )
    text_hashes = materialize(valid_docs.select("lang", "draw").distinct(), "draws")
    top_languages = (
        text_hashes.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(max_languages)
    )
    # Hashes are uniformly distributed, so only about twice the sample size needs to be sorted.
    expected_rank = (col("draw") / 2.0**64 + 0.5) * col("count")
    candidates = text_hashes.join(broadcast(top_languages), "lang").filter(
        expected_rank <= 2 * texts_per_language + 20
    )
    sampled_hashes = top_per_group(candidates, ["lang"], ["draw"], texts_per_language)
    sample = valid_docs.join(
        materialize_lookup_table(sampled_hashes, "drawn"), ["lang", "draw"]
    ).select(
        "lang",
        "place",
        apply_text_udf(_pack_ngrams, "binary", sanitize_text()).alias("grams"),
    )
    return materialize(sample.distinct(), "sample")


def fit_languages(
    labelled_docs: DataFrame,
    texts_per_language: int = 1000,
    max_languages: int = 128,
    landmarks: int = 384,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a language classifier on `text` and `lang`, ignoring rows with no label or no letters.

    Training uses a hash-based sample of up to `texts_per_language` distinct full texts from each
    of the `max_languages` most frequent languages. Landmarks are selected round-robin by language.
    Executors compute the kernel rows and return only partial sums of the normal equations.
    """
    with short_lived_scratch(labelled_docs.sparkSession):
        sample = _sample_training_texts(
            labelled_docs, texts_per_language, min(max_languages, landmarks)
        )
        landmark_rows = sample.orderBy("place", "lang").limit(landmarks).toArrow()
        languages = sorted(set(landmark_rows["lang"].to_pylist()))
        if not languages:
            return LanguageModel(
                [UNDETERMINED], np.zeros(0, np.int64), np.zeros((1, 0))
            )
        landmark_ngrams = list(_unpack_ngrams(landmark_rows["grams"]))
        index = Landmarks(landmark_ngrams)
        broadcast_index = labelled_docs.sparkSession.sparkContext.broadcast(index)
        sums = (
            sample.mapInArrow(
                partial(_normal_equations, broadcast_index, languages),
                "cell long, value double",
            )
            .groupBy("cell")
            .agg(F.sum("value").alias("value"))
            .toArrow()
            .sort_by("cell")
        )
    gram_matrix, moments = np.hsplit(
        sums["value"].to_numpy().reshape(len(landmark_ngrams), -1),
        [len(landmark_ngrams)],
    )
    # Diagonal jitter keeps the system non-singular when two landmarks have the same n-grams.
    regularizer = ridge * index.kernel(landmark_ngrams) + 1e-6 * np.eye(
        len(landmark_ngrams)
    )
    coefficients = np.linalg.solve(gram_matrix + regularizer, moments)
    weights = np.zeros((len(languages), len(index.vocabulary)), np.float32)
    for ngrams, coefficient_row in zip(landmark_ngrams, coefficients, strict=True):
        weights[
            :, _find_vocabulary_indices(index.vocabulary, ngrams)
        ] += coefficient_row[:, None] / np.sqrt(len(ngrams))
    return LanguageModel(languages, index.vocabulary, weights)


def _scores(model: LanguageModel, ngrams: np.ndarray) -> np.ndarray:
    matched_weights = model.weights.take(
        _find_vocabulary_indices(model.vocabulary, ngrams), axis=1
    )
    return matched_weights.sum(axis=1, dtype=np.float64) / np.sqrt(len(ngrams))


def _predict(model: Broadcast, column: pa.Array, has_letter: pa.Array) -> dict:
    scores = np.array(
        [_scores(model.value, ngrams) for ngrams in extract_distinct_ngrams(column)]
    )
    predictions = pa.array(model.value.languages).take(scores.argmax(axis=1))
    return {
        "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED),
        "score": pc.if_else(has_letter, scores.max(axis=1).clip(0, 1).round(4), 0.0),
    }


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score` to every row, computed from its full `text` without a shuffle.

    The score is the highest regression output, clipped to [0, 1]; ties go to the language that
    sorts first. Null texts and texts without letters get `und` and 0, as do all texts if the model
    had no valid training data. Duplicate rows are preserved, and empty input returns no rows.
    Existing `lang_pred` and `score` columns are overwritten; all other columns are kept.
    """
    predict = partial(_predict, docs.sparkSession.sparkContext.broadcast(model))
    return with_text_columns(
        docs, predict, "lang_pred string, score double", _has_letter()
    )
