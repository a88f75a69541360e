"""Grade document toxicity with cumulative-link ordinal regression.

A single weight vector over sparse word features gives each document a latent score, and ordered
thresholds map it to grades: P(grade > k) = sigmoid(score - threshold[k]). See McCullagh,
"Regression Models for Ordinal Data" (1980). Weights are non-negative, so harmless words never
offset abuse. Features that also occur in clean texts are down-weighted in documents long enough to
contain them by chance; otherwise any book-length document would score as toxic.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    lit,
    ln,
    octet_length,
    when,
    xxhash64,
)

from tallyloom.llm.arrays import (
    from_lists,
    row_sums,
    offsets_to_row_indices,
    find_run_offsets,
    to_lists,
)
from tallyloom.llm.texts import (
    BLOCK_BYTES,
    ByteSpans,
    split_batches,
    extract_terms,
    sanitize_text,
    with_text_columns,
)
from tallyloom.storage import materialize

# Prefix lengths used as stem features, so that a word matches its inflections and compounds.
STEM_BYTES = (4, 6)
MIN_LIFT = 4
MIN_EXAMPLES_PER_FEATURE = 3
FIT_STEPS = 300
THRESHOLD_DECAY = 1e-3

SCORE_SCHEMA = """severity double, grade int, toxic_probability double, is_toxic boolean,
    n_offending_words long"""


@dataclass(frozen=True)
class SeverityModel:
    """Word and stem features, their weights, and the ascending thresholds between grades.

    `features` maps each feature hash to the odds, per byte of text, that it occurs by chance.
    """

    features: pd.Series
    weights: np.ndarray
    thresholds: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _feature_hashes(words: ByteSpans) -> np.ndarray:
    """Return a hash matrix with one row for whole words and one row per stem length."""
    return np.array(
        [words.hashes(), *(words.hashes(size) + size for size in STEM_BYTES)]
    )


def _count_index_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row, column) pairs and their counts."""
    pairs = np.sort(rows << 32 | columns, axis=None)
    offsets = find_run_offsets(pairs)
    return pairs[offsets[:-1]] >> 32, pairs[offsets[:-1]] & 0xFFFFFFFF, np.diff(offsets)


def _extract_sparse_features(features: pd.Series, column: pa.Array) -> dict:
    """Return each text's feature indices, chance-adjusted counts and number of matching words."""
    words = extract_terms(column)
    hashes = _feature_hashes(words)
    feature_indices = features.index.get_indexer(hashes.ravel()).reshape(hashes.shape)
    is_known = feature_indices >= 0
    rows, columns, counts = _count_index_pairs(
        words.rows[np.nonzero(is_known)[1]], feature_indices[is_known]
    )
    offsets = np.searchsorted(rows, np.arange(len(column) + 1))
    text_bytes = pc.binary_length(column).fill_null(0).to_numpy()
    chance_odds = features.to_numpy()[columns] * text_bytes[rows]
    return {
        "columns": to_lists(columns, offsets),
        "values": to_lists(counts / (1 + chance_odds), offsets),
        "hits": row_sums(is_known.any(axis=0), words.offsets),
    }


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in split_batches(batches, 2 * BLOCK_BYTES):
        words = extract_terms(block["text"])
        hashes = _feature_hashes(words)
        codes, distinct = pd.factorize(hashes.ravel())
        rows, columns, _ = _count_index_pairs(words.rows, codes.reshape(hashes.shape))
        is_toxic = block["grade"].to_numpy()[rows] > 0
        yield pa.record_batch(
            {
                "feature": distinct.view(np.int64),
                "toxic": np.bincount(columns[is_toxic], minlength=len(distinct)),
                "clean": np.bincount(columns[~is_toxic], minlength=len(distinct)),
            }
        )


def _compute_example_totals(examples: DataFrame) -> Row:
    is_toxic = col("grade") > 0
    return examples.agg(
        F.max("grade").alias("top_grade"),
        F.count("*").alias("examples"),
        count_if(is_toxic).alias("toxic"),
        F.sum(when(~is_toxic, octet_length("text"))).alias("clean_bytes"),
    ).first()


def _select_features(examples: DataFrame, totals: Row, max_features: int) -> pd.Series:
    """Select features with high lift in toxic examples, ranked by log-likelihood ratio."""
    toxic = col("toxic")
    clean = col("clean")
    toxic_rate = totals.toxic / totals.examples
    chance_odds = (clean / (totals.clean_bytes or 1)) / (toxic / totals.toxic)

    def llr_term(observed: Column, prior: float) -> Column:
        return when(
            observed > 0, observed * ln(observed / (toxic + clean) / prior)
        ).otherwise(0)

    selected = (
        examples.mapInArrow(_count_features, "feature long, toxic long, clean long")
        .groupBy("feature")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .where(toxic >= MIN_EXAMPLES_PER_FEATURE)
        .where(toxic * (1 - toxic_rate) > MIN_LIFT * toxic_rate * clean)
        .orderBy(
            -llr_term(toxic, toxic_rate) - llr_term(clean, 1 - toxic_rate), "feature"
        )
        .limit(max_features)
        .select("feature", chance_odds.alias("chance_odds"))
        .toArrow()
    )
    return pd.Series(
        selected["chance_odds"].to_numpy(),
        selected["feature"].to_numpy().view(np.uint64),
    )


def maximize_likelihood(
    patterns: pa.Table, feature_count: int, max_grade: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds with resilient propagation (Rprop; Riedmiller and Braun, 1993).

    The parameters are the weights, the first threshold and the gaps between consecutive thresholds.
    Lower bounds keep the weights non-negative and the thresholds ordered.
    """
    columns, offsets = from_lists(patterns["columns"])
    rows = offsets_to_row_indices(offsets)
    values = from_lists(patterns["values"])[0]
    grades = patterns["grade"].to_numpy()
    counts = patterns["count"].to_numpy()

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights, gaps = np.split(parameters, [feature_count])
        cutpoints = np.concatenate([[-np.inf], gaps.cumsum(), [np.inf]])
        scores = row_sums(weights[columns] * values, offsets)
        # The probability of a grade is (1 - p_below) * (1 - p_above) * (1 - exp(-gap)).
        p_below = _sigmoid(cutpoints[grades] - scores)
        p_above = _sigmoid(scores - cutpoints[grades + 1])
        gap_term = 1 / np.expm1(np.diff(cutpoints).clip(max=700))[grades]
        cutpoint_grad = np.bincount(
            grades, counts * (p_below + gap_term), max_grade + 2
        )
        cutpoint_grad -= np.bincount(
            grades + 1, counts * (p_above + gap_term), max_grade + 2
        )
        weight_grad = np.bincount(
            columns, (counts * (p_above - p_below))[rows] * values, feature_count
        )
        gap_grad = cutpoint_grad[-2:0:-1].cumsum()[::-1] + THRESHOLD_DECAY * gaps
        return np.concatenate([weight_grad + penalty, gap_grad])

    lower_bounds = np.concatenate(
        [np.zeros(feature_count), [-np.inf], np.full(max_grade - 1, 1e-3)]
    )
    parameters = np.concatenate([np.zeros(feature_count), np.ones(max_grade)])
    step_sizes = np.full(len(parameters), 0.1)
    prev_signs = np.zeros(len(parameters))
    for _ in range(FIT_STEPS):
        signs = np.sign(compute_gradient(parameters))
        sign_changed = signs * prev_signs < 0
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_changed, signs * prev_signs > 0], [0.5, 1.2], 1),
            0.5,
        )
        prev_signs = np.where(sign_changed, 0, signs)
        parameters = np.maximum(parameters - prev_signs * step_sizes, lower_bounds)
    return parameters[:feature_count], parameters[feature_count:].cumsum()


def build_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_labels: int = 50_000
) -> DataFrame:
    """Join documents to labels on `doc_id` and materialize `text` and `grade` (0 is clean).

    At most `max_labels` documents are sampled by a hash of their id. Labels with a null or negative
    grade and documents with null text are dropped. Examples are deduplicated by text, keeping the
    highest grade when labels conflict.
    """
    sampled_labels = (
        labels.where((col("grade") >= 0) & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    examples = (
        docs.select("doc_id", "text").dropna().join(broadcast(sampled_labels), "doc_id")
    )
    return materialize(
        examples.groupBy("text").agg(F.max("grade").alias("grade")), "examples"
    )


def fit_severity(
    examples: DataFrame, max_features: int = 4096, penalty: float = 0.5
) -> SeverityModel:
    """Fit a model to the output of `build_labelled_examples`, with an L1 `penalty` on the weights.

    Spark counts features across all examples and selects the top `max_features`. The optimizer uses
    only the distinct sparse rows over those features. If there are no toxic examples, the model
    classifies every document as clean.
    """
    examples = examples.select(sanitize_text(), "grade")
    totals = _compute_example_totals(examples)
    if not totals.toxic:
        empty_features = pd.Series(np.zeros(0), np.zeros(0, np.uint64))
        return SeverityModel(empty_features, np.zeros(0), np.array([np.inf]))
    features = _select_features(examples, totals, max_features)
    extract_features = partial(_extract_sparse_features, features)
    patterns = (
        with_text_columns(
            examples, extract_features, "columns array<long>, values array<double>"
        )
        .groupBy("grade", "columns", "values")
        .count()
        .withColumn("order", xxhash64("grade", "columns", "values"))
        .toArrow()
        .sort_by("order")
    )
    weights, thresholds = maximize_likelihood(
        patterns, len(features), totals.top_grade, penalty
    )
    return SeverityModel(features[weights > 0], weights[weights > 0], thresholds)


def derive_grades_from_flags(
    examples: DataFrame, word_counts: Sequence[int] = (5, 10)
) -> DataFrame:
    """Convert binary toxicity labels to ordinal grades.

    An initial model fitted to the binary labels identifies offending words. Each flagged text gets
    grade 1, plus 1 for each threshold in `word_counts` that its offending word count reaches.
    """
    flagged = examples.select("text", (col("grade") > 0).alias("is_flagged"))
    thresholds_met = (
        (col("n_offending_words") >= count).cast("int") for count in word_counts
    )
    grade = when(col("is_flagged"), sum(thresholds_met, lit(1))).otherwise(0)
    scored = score_severity(flagged, fit_severity(examples))
    return materialize(scored.select("text", grade.alias("grade")), "graded")


def _score(model: SeverityModel, cutoff: float, column: pa.Array) -> dict:
    sparse = _extract_sparse_features(model.features, column)
    (columns, offsets), (values, _) = from_lists(sparse["columns"]), from_lists(
        sparse["values"]
    )
    scores = row_sums(model.weights[columns] * values, offsets)
    p_above = _sigmoid(scores[:, None] - model.thresholds)
    return {
        "severity": p_above.sum(axis=1),
        "grade": (p_above > 0.5).sum(axis=1, dtype=np.int32),
        "toxic_probability": p_above[:, 0],
        "is_toxic": p_above[:, 0] > cutoff,
        "n_offending_words": sparse["hits"],
    }


def score_severity(
    docs: DataFrame, model: SeverityModel, cutoff: float = 0.5
) -> DataFrame:
    """Add the `SCORE_SCHEMA` columns, computed over each row's full `text` without a shuffle.

    `severity` is the expected grade and `grade` is the median. `is_toxic` is true when P(grade > 0)
    exceeds `cutoff`. Null or empty text has no offending words and gets the model's minimum
    severity. Duplicate rows are preserved, and empty input produces empty output. Existing columns
    with the same names are overwritten; other columns are preserved.
    """
    return with_text_columns(docs, partial(_score, model, cutoff), SCORE_SCHEMA)
