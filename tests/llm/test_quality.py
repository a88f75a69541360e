"""Test quality signals against a reference implementation, and filtering on synthetic junk."""

from collections import Counter

import numpy as np
import pytest

from tallyloom.llm import quality
from tests.llm.support import (
    LANGUAGES,
    EDGE_CASE_ROWS,
    assert_other_columns_preserved,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows

CLEAN = [
    (100 * lang_index + seed, generate_prose(seed, 50 + 9 * seed, lang), lang, "a")
    for lang_index, lang in enumerate(LANGUAGES)
    for seed in range(40)
]
WORDS = generate_prose("junk", 900).split()
# Deliberately low-quality texts.
JUNK = {
    1000: " ".join(word + "$$$" for word in WORDS),
    1001: " ".join(WORDS).upper(),
    1002: " ".join(w for w in WORDS if w.lower().strip(".") not in LANGUAGES["en"][0]),
}
SPECIAL = [
    (2000, generate_prose("unlabelled", 400, "de"), None, "a"),
    (2001, generate_prose("mislabelled", 400, "ru"), "en", "a"),
    (2002, JUNK[1001], "rare", "a"),
    (2003, "a b c\n\n \na b c\n \na b c \na b c\r\n<x|y> x x x x", "en", "a"),
    (2004, " ".join(["x"] * 25 + WORDS[:25]), "rare", "a"),
    (2005, " ".join(["x"] * 26 + WORDS[:24]), "rare", "a"),
    (2006, " ".join(WORDS[:49]), "en", "a"),
]
DUPLICATES = [(3000, JUNK[1000], "en", "a")] * 70
RECORDS = (
    CLEAN
    + [(*junk, "en", "a") for junk in JUNK.items()]
    + SPECIAL
    + DUPLICATES
    + EDGE_CASE_ROWS
)


def reference_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_positions = {
        i + offset
        for i, t in enumerate(trigrams)
        if counts[t] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeat_positions),
        len(words) < 50 or 100 * len(repeat_positions) > 50 * len(words),
    )


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(documents(spark, RECORDS))


@pytest.fixture(scope="module")
def references(docs):
    return quality.fit_language_references(docs)


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    counts = np.array([[2, 2, 0], [0, 0, 5], [1, 0, 1]])
    assert quality.jensen_shannon_distance(counts, [1, 1, 0]) == pytest.approx(
        [0, 1, 0.5**0.5]
    )


def test_references_are_robust_to_one_third_duplicated_junk(references):
    assert set(references) == {*LANGUAGES, quality.POOLED_LANGUAGE}
    for lang, (common_words, _) in LANGUAGES.items():
        assert set(common_words) <= set(references[lang].common_words)
        assert sum(references[lang].word_shares) == pytest.approx(1, abs=0.01)
        assert references[lang].char_shares[-1] < 0.001


def test_signals_match_reference_implementation(docs, references):
    scored_df = quality.add_quality_signals(docs, references)
    signal_cols = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    assert rows(scored_df, "doc_id", *signal_cols) == Counter(
        (r[0], *reference_signals(r[1])) for r in RECORDS
    )
    assert_other_columns_preserved(scored_df, ["kept", "n_words"])


def test_keeps_clean_texts_and_rejects_junk(docs, references):
    rows_by_id = {
        r.doc_id: r
        for r in quality.add_quality_signals(docs, references).drop("text").collect()
    }
    assert all(rows_by_id[record[0]].kept for record in CLEAN)
    assert not any(
        rows_by_id[doc_id].kept or rows_by_id[doc_id].base_failed for doc_id in JUNK
    )
    actual = [
        (rows_by_id[doc_id].kept, rows_by_id[doc_id].reference_lang)
        for doc_id in (2000, 2001, 2002)
    ]
    assert actual == [(True, "de"), (True, "ru"), (False, None)]
    assert (
        rows_by_id[0].word_distance is None and rows_by_id[0].char_distance is not None
    )
    assert (rows_by_id[9000].kept, rows_by_id[9000].char_distance) == (False, None)


def test_languages_without_reference_fall_back_to_char_distance(spark, references):
    clean = [(doc_id, text, f"rare{doc_id}", "a") for doc_id, text, *_ in CLEAN]
    junk = [
        (doc_id, JUNK[doc_id], lang, "a")
        for doc_id in (1000, 1001)
        for lang in ("rare", None)
    ]
    docs = documents(spark, clean + junk)
    expected = Counter((record[0], record in clean, None) for record in clean + junk)
    for lang_references in (references, quality.fit_language_references(docs)):
        scored_df = quality.add_quality_signals(docs, lang_references)
        actual_df = scored_df.selectExpr(
            "doc_id", "kept", "nvl2(lang, word_distance, NULL) AS words"
        )
        assert rows(actual_df, "doc_id", "kept", "words") == expected


def test_rejects_unlabelled_junk_by_words_despite_pooled_reference(spark, references):
    docs = documents(spark, [(1002, JUNK[1002], None, "a")])
    assert rows(quality.add_quality_signals(docs, references), "kept") == {(False,): 1}


def test_fits_reference_for_every_language_with_enough_texts(spark):
    langs = [f"lang{i}" for i in range(300)]
    docs = documents(
        spark,
        [(0, generate_prose(seed), lang, "a") for seed in range(10) for lang in langs],
    )
    assert set(langs) <= set(quality.fit_language_references(docs))


def test_empty_input_returns_no_references_and_no_rows(spark, docs):
    empty_df = documents(spark, [])
    assert quality.fit_language_references(empty_df) == {}
    assert quality.add_quality_signals(empty_df, {}).count() == 0
    assert (
        quality.add_quality_signals(docs, {}).filter("kept = base_failed").count() == 0
    )
