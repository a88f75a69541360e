"""Test streaming jobs across restarts against per-event Python reference implementations."""

import json
import os
import random
import threading
import time
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.errors import StreamingQueryException

from tallyloom.jobs import live_boards
from tallyloom.jobs.activity import activity_files
from tallyloom.jobs.common import get_late_events_path
from tallyloom.jobs.live_windows import live_team_windows
from tallyloom.operators.panes import TriggerPolicy
from tallyloom.operators.scores import sum_scores
from tallyloom.sinks.parts import PartFolder
from tallyloom.sources.files import stream_files
from tallyloom.streaming import triggers, windows
from tallyloom.streaming.runner import StreamingJob, StreamOptions
from tests.odd_rows import reading
from tests.support import (
    EVENT_FIELDS,
    timestamp_at,
    add_text_file,
    add_parquet_file,
    millis,
    rows,
    read_output_lines,
)


def make_events():
    """Generate 20 minutes of events in arrival order, with a hot key, delays, duplicates and clock skew."""
    rng = random.Random(8)
    events = []
    for event_id in range(240):
        arrival = event_id * 5 // 10 * 10
        delay = rng.choice([0, 0, 10, 20, 60, 130, 400])
        user = rng.choice(["hot", "hot", "ann", "bo", ""])
        team = rng.choice(["red", "red", "red", "blue" if event_id < 60 else "green"])
        event = (
            event_id,
            user,
            team,
            rng.randint(-3, 9),
            timestamp_at(arrival - delay),
            timestamp_at(arrival),
        )
        events += [event] * (30 if event_id == 100 else 1)
    return [(-1, "fast", "red", 1, timestamp_at(10**7), timestamp_at(0)), *events]


EVENTS = make_events()
EVENT_BATCHES = [EVENTS[:50], EVENTS[50:115], EVENTS[115:]]


def floor(timestamp, seconds):
    return timestamp_at(
        (timestamp - timestamp_at(0)).total_seconds() // seconds * seconds
    )


def add_seconds(timestamp, seconds):
    return timestamp + timedelta(seconds=seconds)


@pytest.fixture
def run_with_restart(spark, path):
    """Run a job on the first batch until idle, then restart it and process the rest to completion."""

    def run(job, *outputs, **job_kwargs):
        paths = [path(name) for name in ("events", *outputs, "checkpoint")]
        for batches, until in ((EVENT_BATCHES[:1], "idle"), (EVENT_BATCHES[1:], "end")):
            for records in batches:
                add_parquet_file(path("events"), records[::-1], EVENT_FIELDS)
            report = job(spark, *paths, **job_kwargs, options=StreamOptions(until, 1))
        return report

    return run


@pytest.fixture
def run_backwards(spark, path):
    """Run a job on input files in reverse order, so the earliest rows are read last."""

    def run(job, *outputs, **job_kwargs):
        for records in reversed(EVENT_BATCHES):
            add_parquet_file(path("events"), records, EVENT_FIELDS)
        paths = [path(name) for name in ("events", *outputs, "checkpoint")]
        return job(
            spark, *paths, **job_kwargs, options=StreamOptions(files_per_batch=1)
        )

    return run


@pytest.fixture(params=["run_with_restart", "run_backwards"])
def run_in_any_order(request):
    return request.getfixturevalue(request.param)


def compute_window_totals(window_seconds, is_accepted):
    scores = defaultdict(list)
    for _, _, team, score, event_time, arrival in EVENTS:
        if is_accepted(
            add_seconds(floor(event_time, window_seconds), window_seconds), arrival
        ):
            scores[team, floor(event_time, window_seconds)].append(score)
    return Counter((*key, len(values), sum(values)) for key, values in scores.items())


def test_window_panes(spark, path, run_with_restart):
    early, late = defaultdict(list), defaultdict(list)
    for _, _, team, score, event_time, arrival in EVENTS:
        start = floor(event_time, 60)
        if arrival < add_seconds(start, 60 + 120):
            (early if arrival < add_seconds(start, 60) else late)[team, start].append(
                score
            )
    expected = Counter()
    for key in {*early, *late}:
        on_time_count, scores = len(early[key]), early[key] + late[key]
        panes = [("EARLY", count) for count in range(3, on_time_count + 1, 3)]
        panes += [("ON_TIME", on_time_count)] * (on_time_count > 0)
        panes += [
            ("LATE", min(count + 2, len(scores)))
            for count in range(on_time_count, len(scores), 2)
        ]
        for index, (timing, count) in enumerate(panes):
            expected[*key, index, timing, count, sum(scores[:count])] += 1

    report = run_with_restart(
        live_boards.team_pane_log, "panes", rule=TriggerPolicy(60, 120, 3, 2)
    )
    assert rows(report["panes"]) == expected
    state_df = spark.read.format("statestore").load(path("checkpoint/by_count"))
    assert min(rows(state_df, "key.closes_at"))[0] >= EVENT_BATCHES[1][-5][5]


def test_running_user_panes(run_with_restart):
    expected, scores = Counter(), defaultdict(list)
    for _, user, _, score, _, arrival in EVENTS:
        scores[user].append(score)
        if len(scores[user]) % 4 == 0:
            count = len(scores[user])
            expected[user, count // 4 - 1, count, sum(scores[user]), arrival] += 1
    report = run_with_restart(live_boards.running_user_scores, "panes", every=4)
    assert rows(report["panes"]) == expected


def test_late_event_counts_only_in_open_sliding_windows(run_in_any_order):
    scores = defaultdict(list)
    for _, user, _, score, event_time, arrival in EVENTS:
        for start in (
            add_seconds(floor(event_time, 20), -offset) for offset in (0, 20, 40)
        ):
            if arrival < add_seconds(start, 60 + 30):
                scores[user, start].append(score)
    job_kwargs = {"window_seconds": 60, "step_seconds": 20, "lateness_seconds": 30}
    report = run_in_any_order(live_boards.sliding_user_scores, "totals", **job_kwargs)
    assert rows(report["totals"]) == Counter(
        (*k, len(v), sum(v)) for k, v in scores.items()
    )


def test_dropped_and_accepted_counts_sum_to_input_count(run_in_any_order):
    report = run_in_any_order(
        live_boards.audited_team_board,
        "board",
        "dropped",
        window_seconds=60,
        lateness_seconds=30,
    )
    expected = compute_window_totals(
        60, lambda end, arrival: arrival < add_seconds(end, 30)
    )
    assert rows(report["board"]) == expected
    assert (
        report.figures["dropped_rows"]
        == len(EVENTS) - sum(row[2] for row in expected)
        > 0
    )


def test_event_time_watermark_survives_restart_and_ignores_future_timestamps(
    run_with_restart,
):
    def is_accepted(end, arrival):
        prior_event_times = [e[4] for e in EVENTS if e[4] <= e[5] < floor(arrival, 100)]
        return not prior_event_times or max(prior_event_times) < add_seconds(end, 30)

    job_kwargs = {"window_seconds": 60, "lateness_seconds": 30, "period_seconds": 100}
    report = run_with_restart(live_boards.event_time_team_board, "board", **job_kwargs)
    expected = compute_window_totals(60, is_accepted)
    assert rows(report["board"]) == expected
    assert (
        report.figures["dropped_rows"]
        == len(EVENTS) - sum(row[2] for row in expected)
        > 0
    )


def test_periodic_leaderboards_include_idle_teams(run_with_restart):
    expected = Counter()
    for end in {add_seconds(floor(event[5], 100), 100) for event in EVENTS}:
        totals = Counter()
        for _, _, team, score, _, arrival in EVENTS:
            if arrival < end:
                totals[team] += score
        top_teams = sorted(totals.items(), key=lambda entry: (-entry[1], entry[0]))[:2]
        expected.update((end, rank, *entry) for rank, entry in enumerate(top_teams, 1))
    report = run_with_restart(
        live_boards.top_team_boards, "boards", period_seconds=100, places=2
    )
    assert rows(report["boards"]) == expected


def test_late_events_extend_and_merge_sessions(run_with_restart):
    accepted_events = sorted(
        (e[1], e[4], e[3]) for e in EVENTS if e[5] < add_seconds(e[4], 200)
    )
    sessions = []
    for user, event_time, score in accepted_events:
        if (
            sessions
            and sessions[-1][0] == user
            and event_time <= add_seconds(sessions[-1][2], 30)
        ):
            _, start, _, count, total = sessions.pop()
            sessions.append((user, start, event_time, count + 1, total + score))
        else:
            sessions.append((user, event_time, event_time, 1, score))
    job_kwargs = {"gap_seconds": 30, "lateness_seconds": 200}
    report = run_with_restart(live_boards.user_sessions, "sessions", **job_kwargs)
    assert rows(report["sessions"]) == Counter(sessions)


def test_disorder_seconds_keeps_windows_open_for_out_of_order_files(spark, path):
    for records in (EVENT_BATCHES[2], EVENT_BATCHES[1], EVENT_BATCHES[0]):
        add_parquet_file(path("events"), records, EVENT_FIELDS)
    paths = map(path, ("events", "board", "checkpoint"))
    options = StreamOptions(files_per_batch=1, disorder_seconds=1_200)
    report = live_boards.current_team_board(spark, *paths, 60, 30, options)
    expected = compute_window_totals(
        60, lambda end, arrival: arrival < add_seconds(end, 30)
    )
    assert rows(report["board"].drop("last_arrival")) == expected


def test_out_of_order_events_are_counted_and_saved_as_late_events(
    spark, path, run_backwards
):
    report = run_backwards(live_boards.current_team_board, "board")
    accepted_count = sum(
        count for (count,) in rows(report["board"], "event_count").elements()
    )
    late_events_df = spark.read.parquet(get_late_events_path(path("board")))
    assert report.figures["overtaken_rows"] == len(EVENT_BATCHES[0] + EVENT_BATCHES[1])
    assert late_events_df.filter("is_dropped").count() == report.figures["dropped_rows"]
    assert report.figures["dropped_rows"] == len(EVENTS) - accepted_count


def test_out_of_order_events_count_in_current_period(run_backwards):
    report = run_backwards(
        live_boards.periodic_user_scores, "totals", period_seconds=100
    )
    assert sum(n for (n,) in rows(report["totals"], "new_events").elements()) == len(
        EVENTS
    )


@pytest.mark.parametrize("is_backlog", [False, True])
def test_file_windows_close_on_watermark_from_earlier_batches(spark, path, is_backlog):
    # The first batch has a future timestamp; the second has an event for a closed window.
    batches = {600: (0, 29, 30, 1_300), 1_200: (5, 59), 1_800: (45, 1_320)}
    for end, seconds in batches.items():
        file = add_text_file(
            path("in"), [f"u,red,1,{millis(s)}" for s in seconds] + ["cut"]
        )
        os.utime(file, (timestamp_at(end - 1).timestamp(),) * 2)
        if end == 1_800 or not is_backlog:
            report = live_team_windows(
                spark, *map(path, ("in", "out", "rejects", "checkpoint"))
            )
    closed_windows = [(0, 2, 600), (30, 3, 1_800), (1_290, 1, 1_800)]
    assert rows(report["windows"]) == Counter(
        ("red", timestamp_at(s), n, timestamp_at(end)) for s, n, end in closed_windows
    )
    assert report.figures == {"num_parse_errors": 3, "dropped_rows": 1}
    assert spark.read.format("statestore").load(path("checkpoint/windows")).count() == 1


def test_partial_totals_are_written_while_file_stream_is_running(spark, path, tmp_path):
    add_text_file(path("in"), [reading(), reading()])
    job_args = (
        spark,
        *map(path, ("in", "out", "rejects", "state")),
        120,
        StreamOptions("stopped"),
    )
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(activity_files, *job_args)
        deadline = time.monotonic() + 120
        while time.monotonic() < deadline and not list(tmp_path.glob("out/*/_SUCCESS")):
            time.sleep(0.2)
        output_lines = read_output_lines(path("out"))
        for query in spark.streams.active:
            query.stop()
        job_future.result(60)
    assert [json.loads(line)["activity_count"] for line in output_lines] == [2]


def read_event_stream(spark, folder):
    return stream_files(spark, folder, "parquet", live_boards.EVENT_SCHEMA, 1)


def test_crash_between_write_and_commit_does_not_duplicate_rows(spark, path):
    for records in EVENT_BATCHES[:2]:
        add_parquet_file(path("events"), records, EVENT_FIELDS)
    sink = PartFolder(spark, path("panes"), "team string, total_score bigint")

    def crash(_, part):
        if part.batch_id == 1:
            raise RuntimeError("lost before the commit")

    def run(*writers):
        order_by = live_boards.ARRIVAL_ORDER
        panes = triggers.running_panes(
            read_event_stream(spark, path("events")), "team", order_by, every=1
        )
        StreamingJob(spark, path("checkpoint")).add("panes", panes, *writers).run()

    with pytest.raises(StreamingQueryException, match="lost before the commit"):
        run(sink.write, crash)
    run(sink.write)
    red_scores = [
        event[3] for event in EVENT_BATCHES[0] + EVENT_BATCHES[1] if event[2] == "red"
    ]
    assert rows(sink.read().filter("team = 'red'")) == Counter(
        ("red", t) for t in accumulate(red_scores)
    )


def test_shared_stream_delivers_exactly_once_to_each_query_after_crash(
    spark, path, tmp_path
):
    for start in range(0, len(EVENTS), 25):
        add_parquet_file(path("events"), EVENTS[start : start + 25], EVENT_FIELDS)
    sinks = [
        PartFolder(spark, path(name), "event_id bigint") for name in ("first", "second")
    ]

    def crash(_, part):
        if part.batch_id == 3:
            raise RuntimeError("lost before writing")

    def run(*pre_write_hooks):
        job = StreamingJob(spark, path("checkpoint"))
        shared_stream = job.share(read_event_stream(spark, path("events")))
        job.add("first", shared_stream, sinks[0].write)
        job.add("second", shared_stream, *pre_write_hooks, sinks[1].write).run()

    with pytest.raises(StreamingQueryException, match="lost before writing"):
        run(crash)
    run()
    assert all(
        rows(sink.read()) == Counter(event[:1] for event in EVENTS) for sink in sinks
    )
    assert len(list(tmp_path.glob("checkpoint/shared-rows/part=*"))) == 2
    assert not spark.streams.active


def test_new_data_after_end_of_input_replaces_final_results(spark, path):
    sink = PartFolder(spark, path("totals"), "team string, event_count bigint")
    for records in (EVENT_BATCHES[0], EVENT_BATCHES[1] + EVENT_BATCHES[2], None):
        if records:
            add_parquet_file(path("events"), records, EVENT_FIELDS)
        totals = windows.emit_at_end_of_input(
            sum_scores(read_event_stream(spark, path("events")), "team")
        )
        StreamingJob(spark, path("checkpoint")).add("totals", totals, sink.write).run()
    assert rows(sink.read()) == Counter(Counter(event[2] for event in EVENTS).items())


def test_running_job_processes_new_files_until_stopped(spark, path):
    add_parquet_file(path("events"), EVENT_BATCHES[0], EVENT_FIELDS)
    sink = PartFolder(spark, path("ids"), "event_id bigint")
    job = StreamingJob(spark, path("checkpoint"), "stopped")
    job.add("ids", read_event_stream(spark, path("events")), sink.write)
    job_thread = threading.Thread(target=job.run, daemon=True)
    job_thread.start()

    def wait_for_parts(count):
        deadline = time.monotonic() + 120
        while len(sink.names()) < count and time.monotonic() < deadline:
            time.sleep(0.2)

    wait_for_parts(1)
    add_parquet_file(path("events"), EVENT_BATCHES[1], EVENT_FIELDS)
    wait_for_parts(2)
    for query in spark.streams.active:
        query.processAllAvailable()
        query.stop()
    job_thread.join(60)
    assert not job_thread.is_alive()
    assert sink.read().count() == len(EVENT_BATCHES[0] + EVENT_BATCHES[1])


def test_job_leaves_session_config_unchanged(spark, path, tmp_path):
    (tmp_path / "events").mkdir()
    original_conf = spark.conf.getAll
    report = live_boards.team_pane_log(
        spark, path("events"), path("panes"), path("checkpoint")
    )
    assert report["panes"].count() == 0
    assert spark.conf.getAll == original_conf
