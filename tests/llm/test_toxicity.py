"""Test ordinal regression on synthetic texts with made-up insults injected."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.llm import toxicity
from tallyloom.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_other_columns_preserved,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import rows

INSULTS = {
    1: ["dullard", "nitwit"],
    2: ["wretch", "cretin"],
    3: ["vermin", "blackguard"],
}
GRADES = {doc_id: max(0, doc_id % 8 - 4) for doc_id in range(640)}


def make_document_with_insults(doc_id, insults):
    words = generate_prose(doc_id, 60).split() + insults
    random.Random(doc_id).shuffle(words)
    return doc_id, " ".join(words), "en", "a"


def graded(doc_id):
    grade = GRADES[doc_id]
    return make_document_with_insults(
        doc_id, random.Random(doc_id).choices(INSULTS[grade], k=2) if grade else []
    )


def labels(spark, records):
    return create_local_df(spark, records, "doc_id long, grade int")


@pytest.fixture(scope="module")
def docs(spark):
    padded_doc = (
        8000,
        generate_prose("padding", 50_000) + " VERMIN, vermin!",
        "en",
        "a",
    )
    return with_conflicting_columns(
        documents(spark, [*map(graded, GRADES), padded_doc, *EDGE_CASE_ROWS])
    )


@pytest.fixture(scope="module")
def model(spark, docs):
    train_labels = [
        *list(GRADES.items())[:400],
        (7, 0),
        (500, None),
        (None, 3),
        (9000, 3),
        (-5, 1),
    ]
    return toxicity.fit_severity(
        toxicity.build_labelled_examples(docs, labels(spark, train_labels))
    )


def test_predicts_grades_for_held_out_documents(docs, model):
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    predictions = (
        toxicity.score_severity(docs, model)
        .filter("doc_id BETWEEN 400 AND 639")
        .collect()
    )
    assert all(row.is_toxic == (GRADES[row.doc_id] > 0) for row in predictions)
    assert np.mean([row.grade == GRADES[row.doc_id] for row in predictions]) > 0.97
    assert (
        np.mean([abs(row.severity - GRADES[row.doc_id]) for row in predictions]) < 0.15
    )


def test_edge_case_rows_are_clean_and_padding_does_not_mask_toxicity(docs, model):
    scored_df = toxicity.score_severity(
        docs.filter("doc_id IS NULL OR doc_id >= 8000"), model
    )
    assert rows(scored_df, "is_toxic", "grade") == {
        (False, 0): len(EDGE_CASE_ROWS),
        (True, 3): 1,
    }
    assert_other_columns_preserved(scored_df, ["severity", "grade"])


def test_long_text_is_not_flagged_for_words_also_found_in_clean_texts(spark):
    # Toxic texts contain "swine" three times. One text in fifty is clean but uses it once, for the animal.
    term_counts = {n: 3 if n % 5 == 0 else int(n % 50 == 1) for n in range(500)}
    train_docs = [
        make_document_with_insults(n, ["swine"] * count)
        for n, count in term_counts.items()
    ]
    flags_df = labels(spark, [(n, int(count == 3)) for n, count in term_counts.items()])
    model = toxicity.fit_severity(
        toxicity.build_labelled_examples(documents(spark, train_docs), flags_df)
    )

    long_doc = (
        1000,
        " ".join(text for n, text, *_ in train_docs if term_counts[n] < 3),
        "en",
        "a",
    )
    test_df = documents(
        spark, [long_doc, make_document_with_insults(1001, ["swine"] * 3)]
    )
    predictions = rows(toxicity.score_severity(test_df, model), "doc_id", "is_toxic")
    assert predictions == {(1000, False): 1, (1001, True): 1}


def test_maximum_likelihood_recovers_true_parameters():
    true_weight = 1.3
    true_thresholds = np.array([0.5, 2.0])
    patterns = []
    for value in range(4):
        tail_probs = np.concatenate(
            [[1], 1 / (1 + np.exp(true_thresholds - true_weight * value)), [0]]
        )
        for grade, prob in enumerate(-np.diff(tail_probs)):
            sparse_features = {"columns": [0], "values": [float(value)]}
            patterns.append(
                {"grade": grade, **sparse_features, "count": round(1e6 * prob)}
            )
    weights, thresholds = toxicity.maximize_likelihood(
        pa.Table.from_pylist(patterns), 1, 2, 0
    )
    assert [*weights, *thresholds] == pytest.approx(
        [true_weight, *true_thresholds], abs=1e-3
    )


def test_derives_grades_from_flags_by_toxic_word_count(spark):
    counts = {doc_id: [0, 0, 0, 2, 6, 12][doc_id % 6] for doc_id in range(120)}
    docs = documents(
        spark,
        [
            make_document_with_insults(doc_id, ["nitwit"] * n)
            for doc_id, n in counts.items()
        ],
    )
    flags_df = labels(spark, [(doc_id, int(n > 0)) for doc_id, n in counts.items()])
    examples_df = toxicity.derive_grades_from_flags(
        toxicity.build_labelled_examples(docs, flags_df)
    )
    assert rows(examples_df, "grade") == {(0,): 60, (1,): 20, (2,): 20, (3,): 20}
    assert toxicity.build_labelled_examples(docs, flags_df, max_labels=7).count() == 7


@pytest.mark.parametrize(
    "known, is_toxic", [([], False), ([(0, 0)], False), ([(7, 1)], True)]
)
def test_single_class_or_empty_labels_give_constant_prediction(
    spark, docs, known, is_toxic
):
    model = toxicity.fit_severity(
        toxicity.build_labelled_examples(docs, labels(spark, known))
    )
    assert set(rows(toxicity.score_severity(docs, model), "is_toxic")) == {(is_toxic,)}
    assert toxicity.score_severity(documents(spark, []), model).count() == 0
