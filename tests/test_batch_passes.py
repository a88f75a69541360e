"""Test that the pane jobs avoid redundant scans of a micro-batch. All input is synthetic."""

from collections import Counter, defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from tallyloom.jobs.common import get_late_events_path
from tallyloom.jobs.leaderboards import leaderboard_panes
from tallyloom.jobs.live_boards import ARRIVAL_ORDER, EVENT_SCHEMA, team_pane_log
from tallyloom.operators.panes import TriggerPolicy
from tallyloom.sinks.parts import PartFolder
from tallyloom.sources.files import stream_files
from tallyloom.streaming.gates import ArrivalClock
from tallyloom.streaming.runner import StreamingJob, StreamOptions
from tallyloom.streaming.triggers import running_panes
from tests.support import (
    EVENT_FIELDS,
    timestamp_at,
    add_text_file,
    add_parquet_file,
    millis,
    rows,
)

EVERY_EVENT_RULE = TriggerPolicy(60, 60, early_every=1, late_every=1)


@pytest.fixture
def rows_scanned_for(monkeypatch):
    """Spy on writes to a directory, returning a list that records the rows scanned from files per part."""
    scan_counts, original_write = {}, PartFolder.write

    def spy_write(sink, df, part):
        if sink.path in scan_counts:
            df.collect()
            scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
            scan_counts[sink.path].append(scan.metrics().apply("numOutputRows").value())
        original_write(sink, df, part)

    monkeypatch.setattr(PartFolder, "write", spy_write)
    return lambda output_dir: scan_counts.setdefault(output_dir, [])


@pytest.fixture
def fetched(spark, monkeypatch):
    """Return a list that records every DataFrame on which `count` or `collect` is called."""
    dfs, df_class = [], type(spark.range(0))
    for action_name in ("count", "collect"):

        def spy_action(df, action=getattr(df_class, action_name)):
            dfs.append(df)
            return action(df)

        monkeypatch.setattr(df_class, action_name, spy_action)
    return dfs


@pytest.fixture
def log_panes(spark, path):
    """Return a function that writes event files and runs the pane log job, one file per micro-batch."""

    def run(*batches):
        for records in batches:
            add_parquet_file(path("events"), records, EVENT_FIELDS)
        paths = map(path, ("events", "panes", "checkpoint"))
        return team_pane_log(
            spark, *paths, EVERY_EVENT_RULE, StreamOptions(files_per_batch=1)
        )

    return run


@pytest.fixture
def build_boards(spark, path):
    """Return a function that writes log files and builds both leaderboards, one file per micro-batch."""

    def run(*batches, stamped=False):
        for lines in batches:
            add_text_file(path("logs"), lines)
        paths = map(path, ("logs", "teams", "users", "rejects", "checkpoint"))
        options = StreamOptions(files_per_batch=1)
        return leaderboard_panes(spark, *paths, EVERY_EVENT_RULE, 1, stamped, options)

    return run


def test_writing_late_events_scans_only_dropped_rows(log_panes, path, rows_scanned_for):
    scan_counts = rows_scanned_for(get_late_events_path(path("panes")))
    report = log_panes(
        [
            (second, "u", "red", 1, timestamp_at(0), timestamp_at(second))
            for second in range(123)
        ]
    )
    assert report.figures == {"dropped_rows": 3, "overtaken_rows": 0}
    assert scan_counts == [3]


def test_arrival_clock_advances_without_rescanning_batch(log_panes, fetched):
    report = log_panes(
        [(1, "u", "red", 1, timestamp_at(0), timestamp_at(30))],
        [(2, "u", "red", 1, timestamp_at(0), timestamp_at(29))],
    )
    assert report.figures == {"dropped_rows": 0, "overtaken_rows": 1}
    assert not any("shared-rows" in file for df in fetched for file in df.inputFiles())


def test_storing_batch_preserves_session_config(spark, log_panes):
    original_conf = spark.conf.getAll
    log_panes([(1, "u", "red", 1, timestamp_at(0), timestamp_at(1))])
    assert spark.conf.getAll == original_conf


def test_batch_stored_before_crash_still_advances_arrival_clock(log_panes, monkeypatch):
    def crash(*_, **__):
        raise RuntimeError("lost after storing")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patched.setattr(ArrivalClock, "record", crash)
        log_panes(
            [
                (1, "u", "red", 5, timestamp_at(0), timestamp_at(1)),
                (2, "u", "red", 7, timestamp_at(0), timestamp_at(500)),
            ]
        )
    report = log_panes([(3, "u", "red", 9, timestamp_at(0), timestamp_at(2))])
    assert report.figures == {"dropped_rows": 2, "overtaken_rows": 1}
    assert rows(report["panes"], "timing", "total_score") == Counter(
        [("EARLY", 5), ("ON_TIME", 5)]
    )


def test_late_event_filter_handles_empty_batches_nulls_and_duplicate_ids(
    spark, log_panes, path
):
    invalid = [
        (1, "u", None, 1, timestamp_at(0), timestamp_at(900)),
        (2, "u", "", None, timestamp_at(0), timestamp_at(900)),
    ]
    null_timestamps = [
        (3, "u", "", 1, None, timestamp_at(10)),
        (4, "u", "", 1, timestamp_at(0), None),
    ]
    # Once clamped to the arrival clock, these tie on arrival time and ID, so input order applies.
    tied = [
        (5, None, "", score, timestamp_at(0), timestamp_at(second))
        for score, second in ((1, 9), (2, 10), (4, 8))
    ]
    report = log_panes([], invalid, null_timestamps, [], tied)
    expected_panes = [
        (0, "EARLY", 1, 1),
        (1, "EARLY", 2, 3),
        (2, "EARLY", 3, 7),
        (3, "ON_TIME", 3, 7),
    ]
    assert rows(report["panes"]) == Counter(
        ("", timestamp_at(0), *pane) for pane in expected_panes
    )
    late_df = spark.read.parquet(get_late_events_path(path("panes")))
    assert late_df.columns == [
        *EVENT_FIELDS.names,
        "place_in_batch",
        *ArrivalClock.flags,
        "part",
    ]
    assert rows(late_df, "event_id", *ArrivalClock.flags) == {
        (4, True, False): 1,
        (5, False, True): 2,
    }


def test_writing_rejects_scans_only_rejected_rows(build_boards, path, rows_scanned_for):
    scan_counts = rows_scanned_for(path("rejects"))
    valid_lines = [f"u,red,1,{millis(0)}"] * 50
    report = build_boards(["cut", *valid_lines, "u,red,x,0", *valid_lines], valid_lines)
    assert report.figures["num_parse_errors"] == 2
    assert scan_counts == [2, 0]


def test_empty_files_empty_names_and_duplicate_lines_are_processed_in_order(
    spark, build_boards, path
):
    mixed_lines = [",,1,0", "cut", ",,4,0", ",,1,0", "cut"]
    report = build_boards([], ["", "u,red,1,-1"], mixed_lines, [])
    expected_panes = [(0, 1), (1, 5), (2, 6)]
    assert rows(report["users"], "user", "pane_index", "total_score") == Counter(
        ("", *pane) for pane in expected_panes
    )
    assert rows(report["teams"], "pane_index", "total_score") == Counter(
        [*expected_panes, (3, 6)]
    )
    rejected_rows = rows(spark.read.parquet(path("rejects")), "line", "reason")
    assert rejected_rows == {
        ("", "short"): 1,
        ("u,red,1,-1", "bad_time"): 1,
        ("cut", "short"): 2,
    }


def get_running_total_plans(dfs):
    plans = (df._jdf.queryExecution().optimizedPlan().toString() for df in dfs)
    return [plan for plan in plans if "_is_total" in plan]


def test_batch_without_hot_keys_is_counted_once_and_not_sampled(build_boards, fetched):
    build_boards([f"0\t{n}\tu{n},t{n},1,0" for n in range(200)], stamped=True)
    plans = get_running_total_plans(fetched)
    assert len(plans) == 2 and not any("Sample" in plan for plan in plans)


def test_only_leaderboard_with_hot_key_is_sampled(build_boards, fetched):
    users = ["hot" if n % 5 == 0 else f"u{n}" for n in range(200)]
    lines = [f"0\t{n}\t{user},t{n},1,0" for n, user in enumerate(users)]
    report = build_boards(lines, stamped=True)
    (sampling_plan,) = (
        plan for plan in get_running_total_plans(fetched) if "Sample" in plan
    )
    assert "xxhash64(user_name" in sampling_plan
    hot_key_rows = rows(
        report["users"].filter("`user` = 'hot'"), "pane_index", "total_score"
    )
    assert hot_key_rows == Counter((index, index + 1) for index in range(40))


@pytest.mark.parametrize("teams", [2, 40])
def test_running_totals_handle_null_keys_null_scores_and_duplicate_ids(
    spark, path, teams
):
    team_names = [None, "", *map(str, range(teams - 2))]
    event_rows = [
        (n // 100, "u", team_names[n % teams], n % 7 or None, None, timestamp_at(0))
        for n in range(240)
    ]
    for records in (event_rows[:120], [], event_rows[120:]):
        add_parquet_file(path("events"), records, EVENT_FIELDS)
    events_df = stream_files(spark, path("events"), "parquet", EVENT_SCHEMA, 1)
    sink = PartFolder(
        spark, path("panes"), "team string, event_count bigint, total_score bigint"
    )
    panes = running_panes(events_df, "team", ARRIVAL_ORDER, every=1)
    StreamingJob(spark, path("checkpoint")).add("panes", panes, sink.write).run()
    expected = Counter()
    scores_by_team = defaultdict(list)
    for _, _, team, score, _, _ in event_rows:
        scores_by_team[team].append(score or 0)
        expected[team, len(scores_by_team[team]), sum(scores_by_team[team])] += 1
    assert rows(sink.read()) == expected
