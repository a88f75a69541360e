"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from tallyloom.llm import jaccard, set_families, set_index, shingles
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows
from tests.test_lost_work import lose_data_before


def brute_force(records, threshold=Fraction(4, 5), shingle_words=5):
    shingle_sets = []
    for record in records:
        words = split_words(ascii_lower(record[1]))
        starts = range(max(len(words) - shingle_words + 1, min(len(words), 1)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_words]) for start in starts}
        )
    degrees = Counter()
    components = [{row} for row in range(len(records))]
    for a, b in combinations(range(len(records)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees.update((a, b))
            if components[a] is not components[b]:
                for row in (merged := components[a] | components[b]):
                    components[row] = merged
    component_ids = [
        min({records[row][0] for row in c} - {None}, default=None) for c in components
    ]
    return Counter(
        (r[0], len(shingle_sets[i]), component_ids[i], degrees[i])
        for i, r in enumerate(records)
    )


def numbered(texts):
    ids = random.Random(1).sample(range(-50, 5_000), len(texts))
    return [(doc_id, text, "en", "a") for doc_id, text in zip(ids, texts)]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["x", "y", ""])
    return " ".join(words)


def make_edge_case_texts():
    rng = random.Random(2)
    vocabulary = [f"w{n}" for n in range(400)]
    passage = generate_prose("passage", 100)
    return [
        *(
            apply_random_edits(generate_prose("crowd", 150), rng.randint(0, 5), rng)
            for _ in range(200)
        ),
        *(" ".join(vocabulary[start : start + 100]) for start in range(0, 300, 8)),
        *(f"{passage} {generate_prose(n, rng.randint(1, 40))}" for n in range(80)),
        *(
            apply_random_edits(generate_prose(n // 3, 60), n % 3, rng)
            for n in range(300, 390)
        ),
        *[generate_prose("copied")] * 40,
        generate_prose("copied").upper().replace(" ", "\n\t"),
        *(" ".join(f"e{n}" for n in range(size + 4)) for size in (100, 80, 79)),
        *("a b", "A  B", "b a", "a b c", "é", "É", "a a a a a", "a a a a a a a"),
    ]


@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(4, 9), st.integers(1, 12)), min_size=1
    )
)
@settings(deadline=None)
def test_block_skipping_preserves_all_candidate_pairs(entries):
    batches = set_index.probe_posting_lists(*np.array(entries).T)
    actual = sorted(tuple(sorted(pair)) for batch in batches for pair in zip(*batch))
    assert actual == [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(entries), 2)
        if a[0] == b[0] and a[1] <= b[2] and b[1] <= a[2]
    ]


def test_links_and_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(set_families, "SETS_PER_PACK", 16)
    monkeypatch.setattr(shingles, "MAX_HOT_SHINGLES", 120)
    monkeypatch.setattr(set_index, "LANE_BITS", 3)
    records = numbered(make_edge_case_texts()) + EDGE_CASE_ROWS
    result_df = jaccard.find_near_duplicates(
        with_conflicting_columns(documents(spark, records))
    )
    assert rows(result_df) == brute_force(records)


def test_low_threshold_on_small_vocabulary_matches_brute_force_after_data_loss(
    spark, monkeypatch
):
    lose_data_before(spark, monkeypatch, DataFrameWriter, "parquet")
    rng = random.Random(3)
    sizes = [rng.randint(1, 14) for _ in range(350)]
    records = numbered([" ".join(rng.choices("abcde", k=size)) for size in sizes])
    result_df = jaccard.find_near_duplicates(
        documents(spark, records), 0.6, shingle_words=2
    )
    assert rows(result_df) == brute_force(records, Fraction(3, 5), 2)


def test_links_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    def fail_on_comparison(*_):
        raise AssertionError("two packs were compared")

    monkeypatch.setattr(set_families, "_overlaps", fail_on_comparison)
    words = generate_prose("crowd", 300).split()
    texts = [
        " ".join([*words[: n % 300], f"own{n}", *words[n % 300 + 1 :]])
        for n in range(1_500)
    ]
    result_df = jaccard.find_near_duplicates(documents(spark, numbered(texts)))
    min_doc_id = min(record[0] for record in numbered(texts))
    assert rows(result_df, "component_id", "n_links") == {(min_doc_id, 1_499): 1_500}


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_prose("kept", 200)
    other_text = generate_prose("nameless", 200)
    records = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} else"),
        (4, text),
        (None, text),
    ]
    records += [
        (None, other_text),
        (None, f"{other_text} more"),
        (4, generate_prose("unrelated")),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(*r, "en", "a") for r in records] + EDGE_CASE_ROWS)
    )
    deduped_df = jaccard.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = Counter(record[:1] for record in set(EDGE_CASE_ROWS)) + Counter(
        [(2,), (None,), (4,)]
    )
    assert rows(deduped_df, "doc_id") == expected


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert jaccard.drop_near_duplicates(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        jaccard.find_near_duplicates(documents(spark, []), 0)
