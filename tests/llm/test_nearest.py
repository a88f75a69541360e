"""Test top-k vector search against brute-force scoring of all pairs."""

import math
from collections import Counter

import numpy as np
from pyspark.sql.functions import col, lit

from tallyloom.llm import nearest
from tallyloom.session import create_local_df
from tests.support import rows


def vectors(spark, records):
    df = create_local_df(spark, records, "vec_id long, vector array<long>")
    return df.withColumns(
        dict.fromkeys(["score", "rank", "annulus", "row"], lit("mine"))
    )


def brute_force(records, queries, k):
    def filter_valid(entries):
        return [
            (i, v)
            for i, v in entries
            if i is not None and v is not None and None not in v
        ]

    expected = Counter()
    for query_id, query in filter_valid(queries):
        scores = [
            (i, sum(map(math.prod, zip(query, v)))) for i, v in filter_valid(records)
        ]
        scores = [
            (i, max(-(2**63), min(s, 2**63 - 1))) for i, s in scores if i != query_id
        ]
        top_k = sorted(scores, key=lambda match: (-match[1], match[0]))[:k]
        expected.update((query_id, rank, *match) for rank, match in enumerate(top_k, 1))
    return expected


def test_search_on_clustered_vectors_is_exact_and_prunes_most_annuli(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    centroids = rng.normal(0, 200, (16, 12))
    points = centroids[rng.integers(0, 16, 1_200)] + rng.normal(0, 8, (1_200, 12))
    records = list(enumerate(points.astype(int).tolist()))
    original_visit, visit_counts = nearest._visit, []

    def visit_spy(index, planned_df, *args):
        visit_counts.append(planned_df.count())
        return original_visit(index, planned_df, *args)

    monkeypatch.setattr(nearest, "_visit", visit_spy)
    index = nearest.build_index(vectors(spark, records), pivots=32, sample_rows=400)
    result_df = nearest.search_top_k(index, vectors(spark, records[::20]))
    assert rows(result_df) == brute_force(records, records[::20], 5)
    assert sum(visit_counts) < len(records[::20]) * len(index.annuli.keys) / 4


def test_ties_duplicates_and_edge_cases_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(1)
    scaled = rng.integers(-3, 4, (200, 5)) * rng.integers(1, 30, (200, 1))
    records = list(enumerate(scaled.tolist() + [[60, 60, 60, 60, 60]] * 100))
    edge_cases = [
        (500, None),
        (501, [1, None]),
        (None, [9] * 5),
        (502, []),
        (503, [0] * 5),
        (504, [70]),
    ]
    edge_cases += [
        (505, [1] * 7),
        (-1, [90] * 5),
        (-1, [90] * 5),
        (506, [2**40 + 1]),
        (507, [-(2**55)]),
    ]
    queries = records[::7] + edge_cases + [(900, [1] * 9)]
    index = nearest.build_index(vectors(spark, records + edge_cases), pivots=3, rings=2)
    result_df = nearest.search_top_k(index, vectors(spark, queries), k=4)
    assert rows(result_df) == brute_force(records + edge_cases, queries, 4)


def test_few_or_no_candidates(spark):
    records = [(1, [1, 0]), (2, [-5, 1]), (3, [0, 0])]
    small_df = vectors(spark, records)
    empty_df = vectors(spark, [])
    index = nearest.build_index(small_df)
    assert rows(nearest.search_top_k(index, small_df)) == brute_force(
        records, records, 5
    )
    assert nearest.search_top_k(index, empty_df).count() == 0
    assert nearest.search_top_k(nearest.build_index(empty_df), small_df).count() == 0


def test_quantization_rounds_down_and_returns_null_for_non_finite_values(spark):
    embeddings = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = create_local_df(
        spark, [(values,) for values in embeddings], "embedding array<float>"
    )
    actual = df.select(nearest.quantize_embedding(col("embedding"))).collect()
    assert [vector for (vector,) in actual] == [[128, -1], [], None, None, None, None]
