"""Test the built-in corpus queries and the corpus pipeline."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyloom.llm import plans, stages, toxicity
from tallyloom.session import create_local_df
from tallyloom.sources.tables import read_table
from tallyloom.storage import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, rows, run_sql

LABELS = "doc_id long, quality int, toxic int"
SQL_BY_PLAN = {
    plans.near_copy_groups: plans.NEAR_COPY_GROUPS_SQL,
    plans.nearest_embeddings: plans.NEAREST_EMBEDDINGS_SQL,
}


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def beside_the_truth(spark, data_dir):
    def run_and_join_labels(plan):
        docs, labels = (
            pq.read_table(f"{data_dir}/{t}.parquet") for t in ("documents", "labels")
        )
        ground_truth = docs.join(labels, "doc_id").to_pandas()
        result = plan(spark, data_dir).toArrow().to_pandas()
        assert sorted(result.doc_id) == sorted(ground_truth.doc_id)
        return ground_truth.merge(result, on="doc_id")

    return run_and_join_labels


@pytest.mark.parametrize("plan", SQL_BY_PLAN, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(spark, data_dir, plan):
    assert_same_rows(
        plan(spark, data_dir).toArrow(), run_sql(data_dir, SQL_BY_PLAN[plan])
    )


def test_quality_verdicts_match_labels(beside_the_truth):
    result = beside_the_truth(plans.quality_verdicts).query("not base_failed")
    assert result.kept[result.quality == 1].mean() > 0.98
    assert result.kept[result.quality == 0].mean() < 0.1


def test_toxicity_grades_match_labels(beside_the_truth):
    result = beside_the_truth(plans.toxicity_grades)
    assert result.is_toxic[result.toxic == 1].mean() > 0.9
    assert result.is_toxic[result.toxic == 0].mean() < 0.02


def test_detects_toxicity_in_held_out_texts(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_filter = "crc32(text) % 4 = 0"
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = stages.train_severity_model(
        spark, docs_df.where(f"NOT {held_out_filter}"), data_dir
    )
    scored_df = toxicity.score_severity(docs_df.where(held_out_filter), model).join(
        labels_df, "doc_id"
    )
    result = scored_df.select("toxic", "is_toxic").toArrow().to_pandas()
    assert result.is_toxic[result.toxic == 1].mean() > 0.85
    assert result.is_toxic[result.toxic == 0].mean() < 0.01


def test_predicts_languages_of_held_out_documents(beside_the_truth):
    result = beside_the_truth(plans.predicted_languages)
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in result.doc_id
    ]
    assert (result.lang == result.lang_pred)[result.held_out].mean() > 0.97


def test_ngram_model_beats_unigram_baseline_on_held_out_documents(beside_the_truth):
    result = beside_the_truth(plans.language_model_scores)
    assert list(result.n_tokens) == [len(split_words(text)) + 1 for text in result.text]
    assert set(result.train_tokens) == {result.n_tokens[~result.held_out].sum()}
    assert (
        result.score[result.held_out].sum() > result.base_score[result.held_out].sum()
    )


def test_token_counts_match_encoded_lengths(beside_the_truth):
    encoded = beside_the_truth(plans.encoded_documents).set_index("doc_id")
    counts = beside_the_truth(plans.document_token_counts).set_index("doc_id")
    assert encoded.round_trip.all() and dict(encoded.n_tokens) == dict(
        counts.n_merged_tokens
    )
    assert counts.n_tokens.sum() == pytest.approx(
        counts.n_merged_tokens.sum(), rel=0.03
    )


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, stored_as):
    # The toxic examples are synthetic, and the low-quality document is deliberately corrupted.
    texts = {
        n: generate_prose(n) + " nitwit" * (3 if n % 10 == 0 else 0) for n in range(200)
    }
    texts |= {
        300: generate_prose("junk").replace(" ", "### "),
        301: texts[1],
        302: f"{texts[2]} more",
    }
    records = [
        (doc_id, text, "en", "src0") for doc_id, text in texts.items()
    ] + EDGE_CASE_ROWS
    labels = [(n, 1, int(n % 10 == 0)) for n in range(100)] + [
        (None, None, 1),
        (101, 1, None),
    ]
    data_dir = stored_as("labels", create_local_df(spark, labels, LABELS))

    outputs = [with_conflicting_columns(documents(spark, records))]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], data_dir), name))
    assert all(output.columns == outputs[0].columns for output in outputs[:-1])
    raw, non_toxic, high_quality, deduped, sampled, encoded = (
        Counter(doc_id for (doc_id,) in rows(output, "doc_id").elements())
        for output in outputs
    )
    assert set(raw - non_toxic) == set(range(0, 200, 10))
    assert set(non_toxic - high_quality) == {
        300,
        9000,
        9001,
        9002,
        9003,
        9004,
        9008,
        None,
    }
    assert high_quality - deduped == Counter([301, 302, 9005])
    assert set(sampled) <= set(deduped) and sampled != deduped and encoded == sampled
    assert outputs[-1].where("n_tokens = size(token_ids)").count() == sampled.total()


def test_pipeline_runs_on_empty_tables(spark, stored_as):
    stored_as("labels", create_local_df(spark, [], LABELS))
    assert (
        corpus_pipeline.run(spark, stored_as("documents", documents(spark, []))).count()
        == 0
    )
