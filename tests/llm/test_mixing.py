"""Test token budgets against exact fractions, and sampling against a per-leaf reference sort."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, xxhash64

from tallyloom.llm import mixing
from tallyloom.llm.mixing import LEVELS, MixtureConfig
from tallyloom.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_other_columns_preserved,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows

RECIPE = MixtureConfig(
    domains={"a": "web", "b": "web", "c": "books", "spam": "web"},
    weights={
        "domain": {"web": 3, "books": 2},
        "lang": {"en": 2, "books/en": 0.5},
        "source": {"spam": 0},
    },
    tokens=30_000,
    max_epochs=3,
    seed=11,
)


def weight(config, path):
    weights = config.weights.get(LEVELS[len(path) - 1], {})
    return Fraction(
        weights.get("/".join(path), weights.get(path[-1], config.default_weight))
    )


def reference_budgets(token_counts, config, budget, node=()):
    """Allocate the budget by weight, redistributing any excess until every child is within capacity."""
    if len(node) == len(LEVELS):
        return {node: budget}
    capacity = Counter()
    for leaf, count in token_counts.items():
        if leaf[: len(node)] == node and all(
            weight(config, leaf[:n]) for n in (1, 2, 3)
        ):
            capacity[leaf[: len(node) + 1]] += count * config.max_epochs
    allocated = {}
    while pending := [child for child in capacity if child not in allocated]:
        unit_share = (budget - sum(allocated.values())) / sum(
            weight(config, child) for child in pending
        )
        shares = {child: unit_share * weight(config, child) for child in pending}
        allocated |= {
            c: capacity[c] for c in pending if capacity[c] < shares[c]
        } or shares
    subtree_budgets = (
        reference_budgets(token_counts, config, share, child)
        for child, share in allocated.items()
    )
    return {
        leaf: share for budgets in subtree_budgets for leaf, share in budgets.items()
    }


def compute_allocations(spark, token_counts, config, budget):
    schema = "domain string, lang string, source string, supply long"
    leaves_df = create_local_df(
        spark, [(*leaf, count) for leaf, count in token_counts.items()], schema
    )
    allocations = rows(
        mixing.allocate_budgets(leaves_df, config, budget), *LEVELS, "budget"
    )
    return {row[:3]: row[3] for row in allocations}


def test_redistributes_unused_budget_to_siblings_before_higher_levels(spark):
    leaves = [
        ("web", "en", "a"),
        ("web", "en", "b"),
        ("web", "de", "a"),
        ("books", "en", "c"),
    ]
    token_counts = dict(zip(leaves, (10, 100, 1_000, 1_000)))
    assert compute_allocations(spark, token_counts, MixtureConfig(), 400) == dict(
        zip(leaves, (10, 90, 100, 200))
    )
    assert compute_allocations(spark, token_counts, MixtureConfig(), 800) == dict(
        zip(leaves, (10, 100, 290, 400))
    )
    assert (
        compute_allocations(spark, token_counts, MixtureConfig(), 9_999) == token_counts
    )


def test_large_tree_budgets_match_reference_within_rounding_error(spark):
    rng = random.Random(4)
    level_values = (
        ["web", "books", "code"],
        ["en", "de", "ru"],
        ["a", "b", "c", "d", "spam"],
    )
    token_counts = {
        tuple(map(rng.choice, level_values)): 10 ** rng.randint(9, 13)
        for _ in range(40)
    }
    budget = sum(token_counts.values()) + 7
    actual = compute_allocations(spark, token_counts, RECIPE, budget)
    expected = reference_budgets(token_counts, RECIPE, budget)
    assert sum(actual.values()) == budget
    assert all(
        abs(actual[leaf] - expected.get(leaf, 0)) < len(LEVELS) for leaf in token_counts
    )


def test_each_leaf_samples_prefix_ordered_by_epoch_and_seeded_hash(spark):
    rng = random.Random(5)
    sources = ["a"] * 8 + ["b", "c", "spam", None]
    langs = ["en"] * 5 + ["de", None]
    records = [
        (n, "w " * rng.randint(1, 40), rng.choice(langs), rng.choice(sources))
        for n in range(1_500)
    ]
    records += EDGE_CASE_ROWS
    docs_by_leaf = defaultdict(list)
    for doc_id, text, lang, source in records:
        if size := len(split_words(text)):
            path = RECIPE.domains.get(source), lang, source
            docs_by_leaf[tuple(name or "unknown" for name in path)].append(
                (doc_id, size)
            )
    keys = [
        (11, epoch, *doc)
        for docs in docs_by_leaf.values()
        for doc in docs
        for epoch in range(3)
    ]
    keys_df = create_local_df(
        spark, keys, "seed long, epoch long, doc_id long, size long"
    )
    hashes = {row[1:4]: row[4] for row in rows(keys_df, "*", xxhash64("*"))}

    token_counts = {
        leaf: sum(size for _, size in docs) for leaf, docs in docs_by_leaf.items()
    }
    expected = Counter()
    for leaf, remaining in compute_allocations(
        spark, token_counts, RECIPE, RECIPE.tokens
    ).items():
        candidates = Counter(
            (epoch, *doc) for epoch in range(3) for doc in docs_by_leaf[leaf]
        )
        for epoch, doc_id, size in sorted(
            candidates, key=lambda key: (key[0], hashes[key])
        ):
            if remaining > 0:
                expected[doc_id, leaf[0], epoch, size] += candidates[
                    epoch, doc_id, size
                ]
                remaining -= size * candidates[epoch, doc_id, size]

    sampled_df = mixing.sample_mixture(
        with_conflicting_columns(documents(spark, records)), RECIPE
    )
    assert rows(sampled_df, "doc_id", "domain", "epoch", "n_tokens") == expected
    assert {row[2] for row in expected} == {0, 1, 2}
    assert_other_columns_preserved(sampled_df, ["n_tokens", "epoch"])


def test_accepts_custom_token_count_column(spark):
    docs_df = spark.range(5_000).selectExpr(
        "id AS doc_id", "'en' AS lang", "'a' AS source", "4 AS n"
    )
    sampled_df = mixing.sample_mixture(docs_df, MixtureConfig(share=0.25), col("n"))
    assert rows(sampled_df, "epoch", "n_tokens") == {(0, 4): 1_250}


def test_handles_empty_input_and_rejects_invalid_configs(spark):
    assert mixing.sample_mixture(documents(spark, []), RECIPE).count() == 0
    for overrides in (
        {"max_epochs": 0},
        {"weights": {"lang": {"en": -1}}},
        {"weights": {"x": {}}},
    ):
        with pytest.raises(ValueError):
            replace(RECIPE, **overrides)
