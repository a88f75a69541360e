"""However runs of a streaming job follow each other, together they equal a single run."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from inspect import signature

import pytest

from tallyloom.jobs import activity, leaderboards, live_boards, serving, topics, words
from tallyloom.sources.topics import FolderTopic
from tallyloom.streaming.runner import StreamOptions
from tests.odd_rows import reading
from tests.support import (
    EVENT_FIELDS,
    MESSAGE_FIELDS,
    SCORING_REQUEST_FIELDS,
    timestamp_at,
    add_text_file,
    add_parquet_file,
    millis,
    rows,
)

# The seconds at which something arrives, in three deliveries.
DELIVERIES = [range(start, start + 600, 20) for start in (0, 600, 1_200)]


def game_line(second):
    delay = 400 if second % 140 == 0 else 0
    return (
        f"u{second % 3},t{second % 40},{second},{millis(second - delay)}"
        if second
        else "cut"
    )


def stamped_line(second):
    return f"{millis(second) * 1_000}\t{second}\t{game_line(second)}"


def make_line_writer(make):
    return lambda folder, seconds: add_text_file(folder, map(make, seconds))


def make_row_writer(make, fields):
    return lambda folder, seconds: add_parquet_file(folder, map(make, seconds), fields)


def as_messages(make):
    return make_row_writer(
        lambda s: (s, "game", timestamp_at(s), make(s).encode()), MESSAGE_FIELDS
    )


EVENT_WRITER = make_row_writer(
    lambda s: (
        s,
        f"u{s % 3}",
        f"t{s % 40}",
        s,
        timestamp_at(s - s % 140),
        timestamp_at(s),
    ),
    EVENT_FIELDS,
)
REQUEST_WRITER = make_row_writer(
    lambda s: (s % 1_000, timestamp_at(s % 1_000), "mlp", "[{}]"),
    SCORING_REQUEST_FIELDS,
)

# Each job, how its input is delivered, and the arguments that are not paths.
JOBS = {
    leaderboards.leaderboard_panes: (make_line_writer(stamped_line), {"stamped": True}),
    leaderboards.leaderboard_plain: (make_line_writer(game_line), {}),
    leaderboards.leaderboard_topics: (as_messages(game_line), {}),
    leaderboards.leaderboard_tables: (as_messages(game_line), {}),
    leaderboards.team_totals: (as_messages(game_line), {}),
    live_boards.tumbling_team_scores: (EVENT_WRITER, {}),
    live_boards.current_team_board: (EVENT_WRITER, {}),
    live_boards.audited_team_board: (EVENT_WRITER, {"lateness_seconds": 0}),
    live_boards.event_time_team_board: (EVENT_WRITER, {}),
    live_boards.team_pane_log: (EVENT_WRITER, {}),
    live_boards.top_team_boards: (EVENT_WRITER, {}),
    live_boards.sliding_user_scores: (EVENT_WRITER, {}),
    live_boards.running_user_scores: (EVENT_WRITER, {}),
    live_boards.periodic_user_scores: (EVENT_WRITER, {"period_seconds": 500}),
    live_boards.user_sessions: (EVENT_WRITER, {"gap_seconds": 100}),
    activity.activity_files: (make_line_writer(reading), {"window_seconds": 500}),
    activity.activity_topics: (as_messages(reading), {"every": 7}),
    words.word_count_topics: (as_messages(game_line), {}),
    topics.files_to_topic: (make_line_writer(game_line), {}),
    topics.drain_topics: (as_messages(game_line), {}),
    topics.watch_topics: (as_messages(game_line), {}),
    serving.score_requests: (REQUEST_WRITER, {}),
    serving.score_with_model_updates: (REQUEST_WRITER, {}),
    serving.monitor_scoring: (REQUEST_WRITER, {}),
}
CATALOG_JOBS = (leaderboards.leaderboard_tables, topics.drain_topics)


def run_in_steps(spark, job, folder, model, steps):
    """What the job's outputs hold after each step, which is some deliveries and a way to stop."""
    deliver, given = JOBS[job]
    parameters = signature(job).parameters
    source = str(folder / "source")
    required = [
        name
        for name, p in parameters.items()
        if p.default is p.empty and name != "spark"
    ]
    arguments = {
        n: model if n == "model" else str(folder / n) for n in required
    } | given
    if "subscription" in required:
        topics.create_subscription(spark, arguments["subscription"], source)
    elif "subscription" in parameters:
        arguments["topic"] = source
    if job in CATALOG_JOBS:
        arguments["table"] = f"{job.__name__}_{folder.name}"
    for deliveries, until in steps:
        for seconds in deliveries:
            deliver(source, seconds)
        report = job(spark, **arguments, options=StreamOptions(until))
        varying = "processing_time", "mean_probability"
        if {"team_topic", "output_topic"} & set(
            parameters
        ) or job is topics.files_to_topic:
            varying = "message_id", "published_at"
        yield report.figures, [
            rows(output.drop(*varying)) for output in report.outputs.values()
        ]


@pytest.fixture(scope="module")
def histories(spark, data_root, tmp_path_factory, request):
    """Runs the selected jobs a few at a time, as each leaves most cores idle."""
    model = str(data_root / "sf0.001/saved_models.parquet")
    root = tmp_path_factory.mktemp("runs")
    first, second, third = ([delivery] for delivery in DELIVERIES)
    plans = {
        "once": [(DELIVERIES, "end")],
        "often": [
            (first, "idle"),
            (second, "end"),
            ([], "end"),
            (third, "idle"),
            ([], "end"),
        ],
    }

    def run(job):
        return [
            list(run_in_steps(spark, job, root / job.__name__ / name, model, steps))
            for name, steps in plans.items()
        ]

    tests = (item for item in request.session.items if "histories" in item.fixturenames)
    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(run, job)
            for job in (t.callspec.params["job"] for t in tests)
        }
        pool.shutdown(cancel_futures=True)


def collect_payloads(report):
    return sorted(
        payload for (payload,) in rows(report["messages"], "payload").elements()
    )


def test_two_folders_and_an_old_file_all_reach_one_topic(spark, path):
    def load(name):
        return topics.files_to_topic(
            spark, path(name), path("topic"), path(f"{name}-checkpoint")
        )

    for name in ("first", "second"):
        add_text_file(path(name), [name])
        load(name)
    add_text_file(path("first"), ["old"], age_days=4_000)
    report = load("first")
    assert collect_payloads(report) == [b"first", b"old", b"second"]
    assert len(rows(report["messages"], "message_id")) == 3


def test_word_windows_wait_for_messages_that_are_read_out_of_order(spark, path):
    def run(until, *seconds):
        for second in seconds:
            as_messages(lambda s: f"w{s // 300}")(path("log"), [second])
        places = path("topic"), path("kept"), path("log")
        return words.word_count_topics(spark, *places, options=StreamOptions(until, 1))

    assert collect_payloads(run("idle", 10, 900, 600, 300, 0)) == [
        b"w0: 2",
        b"w1: 1",
        b"w2: 1",
    ]
    report = run("end", 20)
    assert collect_payloads(report) == [
        b"w0: 2",
        b"w0: 3",
        b"w1: 1",
        b"w2: 1",
        b"w3: 1",
    ]
    assert rows(report["counts"], "word_count") == Counter({(3,): 1, (1,): 3})


def test_a_close_that_was_interrupted_is_finished_by_the_next_run(
    spark, path, monkeypatch
):
    def run(second):
        as_messages(lambda s: f"w{s}")(path("log"), [second])
        places = path("topic"), path("kept"), path("log")
        return words.word_count_topics(spark, *places, options=StreamOptions("end"))

    def crash(*_):
        raise RuntimeError("lost before publishing")

    with monkeypatch.context() as patched, pytest.raises(
        RuntimeError, match="lost before"
    ):
        patched.setattr(FolderTopic, "publish", crash)
        run(0)
    assert collect_payloads(run(300)) == [b"w0: 1", b"w300: 1"]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_nothing_is_lost_or_repeated(job, histories):
    (once,), (_, ended, ended_again, idle, final) = histories[job].result()
    assert all(once[1]) and final == once and ended_again == ended
    assert all(sofar <= whole for sofar, whole in zip(idle[1], once[1], strict=True))
