"""Test reports on small inputs against results computed by hand or in plain Python."""

import json
import math
from itertools import product

import numpy as np
import pytest

from tallyloom.ml.store import ModelStore
from tallyloom.plans import activity, evaluation, fans, standings
from tallyloom.session import create_local_df
from tests.odd_rows import reading
from tests.support import (
    SCORING_REQUEST_FIELDS,
    arrow_table,
    timestamp_at,
    events,
    rows,
)
from tests.test_ml import (
    INVALID_RECORDS,
    to_dataframe,
    make_small_weight_network,
    numbered,
    patients,
)

HOUR = 3_600


@pytest.fixture
def report(spark, stored_as):
    """Return a report runner for (user, team, score, event second[, arrival second]) tuples."""

    def run(plan, *game_events):
        records = [
            (n, *event[:3], timestamp_at(event[3]), timestamp_at(event[-1]))
            for n, event in enumerate(game_events)
        ]
        row_counts = rows(plan(spark, stored_as("game_events", events(spark, records))))
        assert set(row_counts.values()) == {1}
        return set(row_counts)

    return run


def test_late_events_change_prize_winners(report):
    on_time = [("u", team, score, 0, 299) for team, score in zip("abcd", (9, 5, 5, 1))]
    late = [("u", "d", 7, 0, 300), ("u", "e", 8, 0, 899), ("u", "c", 99, 0, 900)]
    assert report(standings.team_prizes, *on_time, *late, ("u", "a", None, 300)) == {
        (timestamp_at(0), 1, "a", 9, 9, 1, False),
        (timestamp_at(0), 2, "d", 8, 1, 4, True),
        (timestamp_at(0), 3, "e", 8, None, None, True),
    }


def test_rank_changes_compare_only_consecutive_hours(report):
    hourly_scores = [
        ("a", 5, 0),
        ("b", 5, 0),
        ("c", 1, 0),
        ("c", 9, 1),
        ("a", 2, 1),
        ("b", 4, 2),
    ]
    actual = report(
        standings.team_rank_changes,
        *(("u", t, s, h * HOUR) for t, s, h in hourly_scores),
    )
    assert actual == {
        ("a", timestamp_at(0), 5, 5, 1, None),
        ("b", timestamp_at(0), 5, 5, 1, None),
        ("c", timestamp_at(0), 1, 1, 3, None),
        ("c", timestamp_at(HOUR), 9, 10, 1, 2),
        ("a", timestamp_at(HOUR), 2, 7, 2, -1),
        ("b", timestamp_at(2 * HOUR), 4, 9, 1, None),
    }


def test_bot_detection_requires_more_than_five_times_the_mean(report):
    human_events = [(f"p{n}", "a", 1, hour * HOUR) for n in range(5) for hour in (0, 1)]
    bot_events = (
        [("bot", "a", 10, 0)] * 25
        + [("bot", "b", 10, 0)]
        + [("bot", "a", 10, HOUR)] * 25
    )
    assert report(standings.team_scores_without_robots, *human_events, *bot_events) == {
        ("a", timestamp_at(0), 255, 5, 1),
        ("b", timestamp_at(0), 10, 0, 1),
        ("a", timestamp_at(HOUR), 255, 255, 0),
    }


def test_rejoining_team_starts_new_membership_period(report):
    user_events = [("a", 1, 0), ("a", None, 5), ("b", 2, 5), (None, 9, 6), ("a", 4, 7)]
    assert report(
        standings.team_membership_history, *(("u", *event) for event in user_events)
    ) == {
        ("u", 1, "a", timestamp_at(0), timestamp_at(5), 2, 1),
        ("u", 2, "b", timestamp_at(5), timestamp_at(7), 1, 2),
        ("u", 3, "a", timestamp_at(7), None, 1, 4),
    }


def test_retention_counts_players_returning_after_inactivity(report):
    visits = [
        ("u", 0),
        ("u", 1),
        ("", HOUR - 1),
        ("", 2 * HOUR),
        ("v", HOUR),
        (None, 0),
    ]
    assert report(
        standings.player_retention, *((u, None, None, s) for u, s in visits)
    ) == {
        (timestamp_at(0), 0, 2, 2, 1.0),
        (timestamp_at(0), 2, 2, 1, 0.5),
        (timestamp_at(HOUR), 0, 1, 1, 1.0),
    }


def test_labels_are_forward_filled_for_at_most_two_minutes(spark, stored_as):
    lines = [
        reading(0, gt="null"),
        reading(0),
        reading(0, gt="walk"),
        reading(120, gt="null"),
    ]
    lines += [reading(121, gt="null"), reading(5, gt="null", User="v")]
    filled_df = activity.activity_label_fill(
        spark, stored_as("activity_lines", numbered(spark, lines))
    )
    assert sorted(rows(filled_df, "line_id", "activity", "labelled_at").elements()) == [
        (0, "walk", timestamp_at(0)),
        (3, "walk", timestamp_at(0)),
        (4, None, None),
        (5, None, None),
    ]


def test_salary_column_is_resolved_from_each_file_header(spark, stored_as):
    files = [
        ["club,salary", "ÉTOILE,10", " étoile ,10", "étoile,NaN", ",5", "other"],
        ["salary,salary, club", "1,30,Étoile", "1,70,étoile", '1,"41,500.00",other'],
    ]
    lines = [
        (file_id, *line)
        for file_id, file in enumerate(files)
        for line in enumerate(file, 1)
    ]
    lines_df = create_local_df(spark, lines, "file_id bigint, line_no int, line string")
    actual = rows(fans.club_salary_stats(spark, stored_as("fan_lines", lines_df)))
    assert sorted(actual.elements()) == [
        ("other", 2, 0, None, None),
        ("étoile", 5, 4, 30.0, 20.0),
    ]


def test_drift_is_smoothed_psi_over_training_deciles(spark, stored_as):
    data = patients(37)
    data[:, 1] = data[:, 1].round(-1)
    serving_values = [90, 100, 100, 120, 120.5, 500]
    body = json.dumps([{"pgc": value, "age": None} for value in serving_values])
    requests = arrow_table(
        [(1, timestamp_at(0), "other", body)] * 2, SCORING_REQUEST_FIELDS
    )
    stored_as("scoring_requests", spark.createDataFrame(requests))
    data_dir = stored_as(
        "patient_records", to_dataframe(spark, np.concatenate([data, INVALID_RECORDS]))
    )

    bin_edges = [sorted(data[:, 1])[math.ceil(k * 37 / 10) - 1] for k in range(1, 10)]

    def compute_smoothed_proportions(values):
        bins = [sum(edge < value for edge in bin_edges) for value in values]
        return [
            (bins.count(bin_index) + 1) / (len(values) + 10) for bin_index in range(10)
        ]

    expected_psi = sum(
        (s - t) * math.log(s / t)
        for s, t in zip(
            compute_smoothed_proportions(serving_values),
            compute_smoothed_proportions(data[:, 1]),
        )
    )
    actual = list(rows(evaluation.feature_drift(spark, data_dir)))
    assert actual == [(timestamp_at(0).date(), "pgc", 6, pytest.approx(expected_psi))]


def test_auc_matches_pairwise_comparison_with_ties_as_half(spark, stored_as):
    data = patients(60)
    network = make_small_weight_network()
    data[:20, :8] = data[0, :8]
    data_dir = stored_as(
        "patient_records", to_dataframe(spark, np.concatenate([data, INVALID_RECORDS]))
    )
    ModelStore(spark, f"{data_dir}/saved_models.parquet").save(network)
    negatives, positives = (
        network.probabilities(data[data[:, 8] == label, :8]) for label in (0, 1)
    )
    expected_auc = np.mean(
        [(p > n) + (p == n) / 2 for p, n in product(positives, negatives)]
    )
    actual = list(rows(evaluation.model_roc_auc(spark, data_dir)))
    assert actual == [(1, len(positives), len(negatives), pytest.approx(expected_auc))]
