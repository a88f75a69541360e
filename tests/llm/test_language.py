"""Test language identification on held-out data, and its kernel against exact n-gram sets."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.llm import language
from tests.llm.support import (
    LANGUAGES,
    EDGE_CASE_ROWS,
    assert_other_columns_preserved,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import rows


def corpus(seeds):
    return [
        (s, generate_prose(s, 4 + s % 60, lang), lang, "a")
        for lang in LANGUAGES
        for s in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    mislabelled_duplicates = [(0, generate_prose("copied", lang="de"), "en", "a")] * 150
    train_df = documents(
        spark, corpus(range(80)) + mislabelled_duplicates + EDGE_CASE_ROWS
    )
    return language.fit_languages(with_conflicting_columns(train_df), 60, landmarks=30)


def test_kernel_matches_cosine_similarity_of_ngram_sets():
    texts = [
        generate_prose(1, 30),
        generate_prose(2, 30),
        generate_prose(1, 30, "de"),
        generate_prose(3, 50_000),
        "",
        "a\0\0\0\0",
    ]
    padded = [b" " + text.lower().encode() + b"   " for text in texts]
    ngram_sets = [
        {p[i : i + n] for n in (1, 2, 3, 4) for i in range(len(p) - 3)} for p in padded
    ]
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets] for a in ngram_sets
    ]
    ngrams = list(language.extract_distinct_ngrams(pa.array(texts)))
    assert language.Landmarks(ngrams).kernel(ngrams) == pytest.approx(
        np.array(expected)
    )
    assert language.Landmarks(ngrams[:2]).kernel(ngrams) == pytest.approx(
        np.array(expected)[:, :2]
    )


def test_long_text_is_scored_only_on_ngrams_it_contains(spark):
    # Synthetic noise with far more distinct n-grams than any prose.
    noise = "".join(
        map(chr, np.random.default_rng(1).integers(0x4E00, 0x9FFF, 100_000))
    )
    padded = [
        b" " + text.lower().encode() + b"   " for text in (generate_prose(1), noise)
    ]
    a, b = (
        {p[i : i + n] for n in (1, 2, 3, 4) for i in range(len(p) - 3)} for p in padded
    )
    model = language.fit_languages(
        documents(spark, [(1, generate_prose(1), "en", "a")])
    )
    result_df = language.identify_languages(
        documents(spark, [(2, noise, None, "a")]), model
    )
    assert result_df.first().score == pytest.approx(
        len(a & b) / (len(a) * len(b)) ** 0.5, abs=1e-4
    )


def test_identifies_held_out_texts_without_label_column(spark, model):
    held_out_df = documents(spark, corpus(range(100, 200))).selectExpr(
        "text", "lang AS truth"
    )
    predictions = language.identify_languages(held_out_df, model).collect()
    assert np.mean([row.lang_pred == row.truth for row in predictions]) > 0.98
    assert all(0 <= row.score <= 1 for row in predictions)


def test_texts_without_letters_are_undetermined(spark, model):
    records = [r for r in EDGE_CASE_ROWS if r[0] not in (9003, 9004)] + [
        (1, "12 ½ 😀", "en", "a")
    ]
    result_df = language.identify_languages(
        with_conflicting_columns(documents(spark, records)), model
    )
    expected = [
        (r[0], r[2] if any(map(str.isalpha, r[1] or "")) else "und") for r in records
    ]
    assert rows(result_df, "doc_id", "lang_pred") == Counter(expected)
    assert set(rows(result_df.filter("lang_pred = 'und'"), "score")) == {(0.0,)}
    assert_other_columns_preserved(result_df, ["score"])


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = documents(spark, [])
    model = language.fit_languages(empty_df)
    assert language.identify_languages(empty_df, model).count() == 0
    result_df = language.identify_languages(documents(spark, corpus([1])), model)
    assert rows(result_df, "lang_pred", "score") == {("und", 0.0): 3}
