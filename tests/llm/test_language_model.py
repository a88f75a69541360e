"""Test frequency filter error bounds, and the n-gram model against a dictionary-based reference."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tallyloom.llm import frequency_filter, language_model
from tallyloom.llm.frequency_filter import quantize
from tallyloom.session import settings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_other_columns_preserved,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows

END = " "
SCORE_COLUMNS = ("n_tokens", "n_known", "base_score", "score")


def generate_markov_text(seed):
    """Generate text from a Markov chain in which each word has three possible successors."""
    rng, state, words = random.Random(seed), seed, []
    for _ in range(60):
        state = (7 * state + rng.randrange(3)) % 50
        words.append(rng.choice("wW") + str(state))
    return " ".join(words)


def shuffle_words(text):
    return " ".join(random.Random(0).sample(text.split(), 60))


TRAINING_RECORDS = [
    (n, generate_markov_text(n), "en", "a") for n in range(150)
] + EDGE_CASE_ROWS[:-2]
HELD_OUT_RECORDS = [
    (500, generate_markov_text(500), None, None),
    (501, shuffle_words(generate_markov_text(500)), None, None),
]


class ReferenceModel:
    def __init__(self, records, order):
        self.order, self.counts = order, Counter()
        for record in records:
            self.counts.update(
                ngram for ngrams in self.grams(record[1]) for ngram in ngrams
            )
        self.total = (
            sum(n + 1 for ngram, n in self.counts.items() if len(ngram) == 1) + 1
        )
        self.continued = Counter()
        self.followers = Counter()
        for ngram, n in self.counts.items():
            self.continued[ngram[:-1]] += n - 1
            self.followers[ngram[:-1]] += 1

    def grams(self, text):
        tokens = (END, *split_words(ascii_lower(text)), END)
        for end in range(2, len(tokens) + 1):
            yield [tokens[end - n : end] for n in range(1, min(self.order, end) + 1)]

    def chance(self, ngrams, rounded=quantize):
        probability = (self.counts[ngrams[0]] + 1) / self.total
        for ngram in ngrams[1:]:
            if self.continued[ngram[:-1]]:
                counts = (
                    self.counts[ngram] - 1,
                    self.continued[ngram[:-1]],
                    self.followers[ngram[:-1]],
                )
                repeats, context_repeats, num_successors = rounded(
                    np.maximum(counts, 0)
                )
                probability = (repeats + num_successors * probability) / (
                    context_repeats + num_successors
                )
        return probability

    def scores(self, text):
        ngrams_per_token = list(self.grams(text))
        return (
            len(ngrams_per_token),
            sum(ngrams[0] in self.counts for ngrams in ngrams_per_token),
            sum(math.log10(self.chance(ngrams[:1])) for ngrams in ngrams_per_token),
            sum(math.log10(self.chance(ngrams)) for ngrams in ngrams_per_token),
        )


def test_frequency_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 60_000, np.uint64)
    counts = rng.zipf(1.5, len(keys)).clip(max=10**12) * (rng.random(len(keys)) < 0.5)
    cells = frequency_filter.build_filter(keys, counts)
    offsets = np.zeros(len(keys), int)
    sizes = np.full(len(keys), len(cells))
    estimates = frequency_filter.estimate_counts(cells, offsets, sizes, keys)
    assert (estimates >= quantize(counts)).all() and np.mean(
        estimates > quantize(counts)
    ) < 0.01
    assert quantize(counts) == pytest.approx(counts, rel=0.25)


def test_smoothed_probabilities_sum_to_one():
    reference = ReferenceModel(TRAINING_RECORDS, 3)
    words = [ngram[0] for ngram in reference.counts if len(ngram) == 1] + ["unknown"]
    probabilities = (
        reference.chance([(w,), ("w7", w), ("w1", "w7", w)], rounded=tuple)
        for w in words
    )
    assert sum(probabilities) == pytest.approx(1)


@pytest.mark.parametrize("order", [2, 3])
def test_broadcast_and_shuffle_scores_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "TEXT_BYTES_PER_SHARD", 10_000)
    monkeypatch.setattr(language_model, "COUNTING_BLOCK_BYTES", 200_000)
    monkeypatch.setattr(language_model, "MAX_UNMERGED_RECORDS", 1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        model = language_model.fit_ngram_model(
            documents(spark, TRAINING_RECORDS), order
        )
    reference = ReferenceModel(TRAINING_RECORDS, order)
    assert (
        model.shard_count > 1
        and model.tokens + model.distinct_tokens + 1 == reference.total
    )

    docs_df = with_conflicting_columns(
        documents(spark, TRAINING_RECORDS + HELD_OUT_RECORDS + EDGE_CASE_ROWS[-2:])
    )
    broadcast_df = language_model.score_texts(docs_df, model)
    actual = rows(broadcast_df, "doc_id", "text", *SCORE_COLUMNS)
    relative_errors = []
    assert actual.total() == len(TRAINING_RECORDS) + 4
    for _, text, *scores in actual:
        expected = reference.scores(text)
        assert scores[:3] == pytest.approx(expected[:3], rel=1e-9)
        relative_errors.append(abs(scores[3] / expected[3] - 1))
    assert np.median(relative_errors) < 1e-3 and max(relative_errors) < 0.1

    fluent, scrambled = sorted(
        (row[0], *row[-2:]) for row in actual if row[0] in (500, 501)
    )
    assert (
        fluent[2] > fluent[1] == pytest.approx(scrambled[1])
        and scrambled[1] > scrambled[2]
    )

    shuffle_df = language_model.score_texts(docs_df, model, max_broadcast_bytes=0)
    assert rows(shuffle_df, "doc_id", "text", *SCORE_COLUMNS) == actual
    for result_df in (broadcast_df, shuffle_df):
        assert_other_columns_preserved(result_df, SCORE_COLUMNS)


@pytest.mark.parametrize("max_broadcast_bytes", [-1, 2**20])
def test_empty_tables(spark, max_broadcast_bytes):
    model = language_model.fit_ngram_model(documents(spark, []))
    for records, expected in (([], {}), (EDGE_CASE_ROWS[:2], {(1, 0, 0.0, 0.0): 2})):
        scored_df = language_model.score_texts(
            documents(spark, records), model, max_broadcast_bytes
        )
        assert rows(scored_df, *SCORE_COLUMNS) == expected
