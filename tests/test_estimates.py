"""Test approximate queries against exact results, on inputs that exceed sketch capacity."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from tallyloom.ml.features import FEATURES
from tallyloom.plans import evaluation, standings, words
from tallyloom.session import create_local_df
from tests.support import timestamp_at, events, rows


def is_within_rank_error(values, estimate, percentile, tolerance):
    pct_at_or_below = 100 * sum(value <= estimate for value in values) / len(values)
    pct_below = 100 * sum(value < estimate for value in values) / len(values)
    return (
        estimate in values
        and pct_at_or_below >= percentile - tolerance
        and pct_below <= percentile + tolerance
    )


def test_distinct_user_estimates_are_within_tolerance_at_every_grain(spark, stored_as):
    event_rows = [
        (i, f"u{i % 9_000}", f"t{i % 2}", 1, timestamp_at(i % 7 * 900), timestamp_at(0))
        for i in range(30_000)
    ]
    event_rows += [
        (0, "", "*", None, timestamp_at(0), timestamp_at(0)),
        (0, None, "t0", 1, timestamp_at(0), timestamp_at(0)),
    ]
    users_by_group = defaultdict(list)
    for _, user, team, _, event_time, _ in event_rows[:-1]:
        hour = f"{event_time:%Y-%m-%d %H}:00:00.000"
        users_by_group["team_hour", team, hour].append(user)
        users_by_group["team", team, "*"].append(user)
        users_by_group["hour", "*", hour].append(user)
        users_by_group["all", "*", "*"].append(user)
    data_dir = stored_as("game_events", events(spark, event_rows))
    estimates = rows(standings.active_users_approx(spark, data_dir))
    assert {row[:3] for row in estimates} == set(users_by_group)
    for *group, count, estimate in estimates:
        assert count == len(users_by_group[*group])
        assert estimate == pytest.approx(len(set(users_by_group[*group])), rel=0.05)


def test_delay_percentiles_are_observed_values_within_rank_error(spark, stored_as):
    rng = random.Random(5)
    long_tailed_delays = [int(rng.paretovariate(1) * 100) for _ in range(20_000)]
    delays_by_window = {0: [*long_tailed_delays, -(10**10)], 600: [7]}
    event_rows = [
        (0, "u", "t", 1, timestamp_at(start - delay / 1000), timestamp_at(start))
        for start, values in delays_by_window.items()
        for delay in values
    ]
    df = events(
        spark, [*event_rows, (0, "u", "t", 1, None, timestamp_at(0))]
    ).repartition(5)
    data_dir = stored_as("game_events", df)
    estimates = rows(standings.arrival_delay_quantiles_approx(spark, data_dir))
    assert len(estimates) == 6
    for start, percentile, count, estimate in estimates:
        values = delays_by_window[(start - timestamp_at(0)).seconds]
        assert count == len(values) and is_within_rank_error(
            values, estimate, percentile, 0.5
        )


def test_feature_percentiles_ignore_null_and_non_finite_values(spark, stored_as):
    rng = random.Random(6)
    values = [rng.expovariate(1) for _ in range(30_000)]
    invalid_values = [None, float("nan"), float("inf"), float("-inf")]
    df = create_local_df(
        spark, [(value,) for value in values + invalid_values], "value double"
    ).repartition(4)
    patients_df = df.select(
        *(when(lit(name == "bmi"), col("value")).alias(name) for name in FEATURES)
    )
    data_dir = stored_as("patient_records", patients_df)
    estimates = rows(evaluation.feature_quantiles_approx(spark, data_dir))
    assert len(estimates) == 5
    for feature, percentile, count, estimate in estimates:
        assert (feature, count) == ("bmi", len(values))
        assert is_within_rank_error(values, estimate, percentile, 0.1)


def test_finds_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark, stored_as):
    counts = Counter({f"rare{i}": 1 for i in range(120_000)})
    counts.update({f"common{i}": 10 * i for i in range(1, 60)})
    all_words = list(counts.elements())
    random.Random(7).shuffle(all_words)
    total = len(all_words)
    lines = [(" ".join(all_words[i : i + 50]),) for i in range(0, total, 50)] + [("",)]
    df = create_local_df(spark, lines, "line string").repartition(3)
    estimates = rows(words.frequent_words_approx(spark, stored_as("text_lines", df)))
    assert {total_words for _, _, total_words in estimates} == {total}
    estimated_counts = {word: count for word, count, _ in estimates}
    assert set(estimated_counts) >= {
        word for word, count in counts.items() if count >= total / 1_000
    }
    for word, estimate in estimated_counts.items():
        assert (
            counts[word] >= total / 2_000
            and abs(estimate - counts[word]) <= total / 5_000
        )
