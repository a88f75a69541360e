"""End-to-end tests for file and topic jobs, covering plain-file input, reruns and the CLI."""

import json
import os
from collections import Counter
from datetime import date

import pytest

from tallyloom import cli
from tallyloom.jobs import (
    activity,
    backfill,
    leaderboards,
    quarantine,
    split,
    topics,
    words,
)
from tallyloom.jobs.live_boards import audited_team_board
from tallyloom.session import create_local_df
from tallyloom.sinks.keyed_table import KeyedTable
from tallyloom.streaming.runner import StreamOptions
from tests.odd_rows import reading
from tests.support import (
    EVENT_FIELDS,
    MESSAGE_FIELDS,
    timestamp_at,
    add_text_file,
    add_parquet_file,
    millis,
    rows,
    read_output_lines,
)


@pytest.fixture
def run_command(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "get_session", lambda name: spark)

    def run(*args):
        cli.main(args)
        return json.loads(capsys.readouterr().out)

    return run


def test_every_job_has_cli_help(capsys):
    parser = cli.build_parser()
    assert len(cli.find_jobs()) > 40
    for name in cli.find_jobs():
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0 and name in capsys.readouterr().out


def test_run_query_command_writes_output(run_command, path, data_root):
    io_args = [
        f"--data-dir={data_root / 'sf0.001'}",
        f"--output={path('out')}",
        "--file-format=csv",
    ]
    assert run_command(
        "run-query", "--query=standings.lateness_tradeoff", *io_args
    ) == {"rows": 5}
    assert len(read_output_lines(path("out"))) == 5


def test_word_count_rerun_overwrites_output(run_command, path):
    add_text_file(path("in"), ["It's a_b", "", "It's é"])
    command = ["word-count", "--source", path("in/*.txt"), "--output", path("out")]
    run_command(*command)
    assert sorted(read_output_lines(path("out"))) == ["It's: 2", "a_b: 1", "é: 1"]
    run_command(*command, "--ascii-only")
    assert sorted(read_output_lines(path("out"))) == ["It's: 2", "a: 1", "b: 1"]


def test_directory_with_unrelated_files_is_not_overwritten(spark, path):
    file = add_text_file(path("in"), ["keep me"])
    with pytest.raises(FileExistsError):
        words.word_count(spark, path("in"), path("in"))
    assert file.exists()


def test_ingest_reports_and_quarantines_rejected_lines(spark, run_command, path):
    # The last line is intentionally truncated.
    add_text_file(path("in"), [reading(), reading(gt="null"), '{"User":'])
    metrics = run_command(
        "ingest-activity-lines", "--lines", path("in"), "--output", path("out")
    )
    assert metrics == {"num_parse_errors": 1}
    assert spark.read.parquet(path("out/outcome=accepted")).count() == 1
    quarantined = rows(
        spark.read.parquet(path("out/outcome=rejected")), "line", "status"
    )
    assert list(quarantined) == [('{"User":', "bad_json")]


def test_train_test_split_preserves_every_line(spark, path):
    add_text_file(path("in"), ["1", "2", "2", "", ' "é",\\'])
    split.split_train_test(spark, path("in"), path("out"), (0, 1))
    split.split_train_test(spark, path("in"), path("out"))
    assert sorted(read_output_lines(path("out/split=train"))) == [' "é",\\', "1"]
    assert sorted(read_output_lines(path("out/split=test"))) == ["", "2", "2"]
    with pytest.raises(ValueError, match="one distinct output per part"):
        split.split_train_test(spark, path("in"), path("out"), (7, 2, 1))


def test_daily_load_is_idempotent_and_order_independent(spark, path):
    def load(day, line):
        lines_df = create_local_df(spark, [(line,)], "line string")
        return words.load_word_counts(
            spark, lines_df, date(2025, 3, day), path("table")
        )["counts"]

    load(2, "a a b")
    load(1, "a")
    assert set(rows(load(2, "a a b"))) == {
        ("a", 3, date(2025, 3, 1), date(2025, 3, 2), 2),
        ("b", 1, date(2025, 3, 2), date(2025, 3, 2), 1),
    }


def test_plain_log_files_are_processed_in_file_and_line_order(run_command, path):
    command = [
        "leaderboard-panes",
        "--source",
        path("in"),
        "--user-every=2",
        "--early-every=3",
    ]
    for name in ("team-output", "user-output", "rejects", "checkpoint"):
        command += [f"--{name}", path(name)]
    add_text_file(
        path("in"), [f"ann,red,{score},{millis(9)}" for score in (100, 1, 10)] + ["cut"]
    )
    os.utime(path("in/0000.txt"))
    run_command(*command, "--until", "idle")
    add_text_file(
        path("in"), [f"ann,red,{score},{millis(5)}" for score in (5_000, 1_000)]
    )
    assert run_command(*command) == {"num_parse_errors": 1, "dropped_rows": 0}

    users = [json.loads(line) for line in read_output_lines(path("user-output"))]
    assert sorted((u["user"], u["total_score"]) for u in users) == [
        ("ann", total) for total in (101, 5_111, 6_111)
    ]
    teams = [json.loads(line) for line in read_output_lines(path("team-output"))]
    panes = sorted((team["timing"], team["total_score"]) for team in teams)
    assert panes == [("EARLY", 111), ("ON_TIME", 6_111)]
    assert {team["window_start"] for team in teams} == {"2025-03-14 22:00:00.000"}
    assert all(team["processing_time"].endswith(".000") for team in teams)


def test_files_published_to_topic_update_running_counts(spark, path):
    topics.create_subscription(spark, path("subscription"), path("readings"))
    for count in (5, 2):
        add_text_file(path("in"), [reading()] * count + [""])
        topics.files_to_topic(spark, path("in"), path("readings"), path("checkpoint"))
        report = activity.activity_topics(
            spark,
            path("counts"),
            path("rejects"),
            subscription=path("subscription"),
            every=2,
        )
    assert rows(report["messages"], "payload") == Counter(
        (b"u_sit: %d" % n,) for n in (2, 4, 6)
    )
    assert report.figures == {"num_parse_errors": 2}


def test_messages_are_deduplicated_across_restarts(spark, path):
    message = (1, "game", timestamp_at(0), b"ann,red,5,1000\n")
    # These bytes are intentionally invalid UTF-8.
    deliveries = [
        [message, (1, "other", timestamp_at(0), b"\xff")],
        [message, message, (2, *message[1:])],
        [],
    ]
    topics.create_subscription(spark, path("drain"), path("log"))
    topics.create_subscription(spark, path("sums"), path("log") + "#game")
    for batch in deliveries:
        if batch:
            add_parquet_file(path("log"), batch, MESSAGE_FIELDS)
        landed_df = topics.drain_topics(spark, path("drain"), "landed_messages")[
            "messages"
        ]
        report = leaderboards.team_totals(
            spark, path("t"), path("bad"), subscription=path("sums")
        )
    assert sorted(
        rows(landed_df, "topic", "message_id", "payload", "message").elements()
    ) == [
        ("game", 1, message[3], "ann,red,5,1000"),
        ("game", 2, message[3], "ann,red,5,1000"),
        ("other", 1, b"\xff", None),
    ]
    assert list(rows(report["totals"])) == [("red", 2, 10, 2)]


@pytest.mark.parametrize("by_clock", [False, True])
def test_windowed_word_counts_are_published_once_across_restarts(spark, path, by_clock):
    topics.create_subscription(spark, path("subscription"), path("log"))

    def run(until, *messages):
        records = [
            (seconds, "words", timestamp_at(seconds), text)
            for seconds, text in messages
        ]
        add_parquet_file(path("log"), records, MESSAGE_FIELDS)
        read_kwargs = {
            "subscription": path("subscription"),
            "options": StreamOptions(until),
        }
        outputs = path("out"), path("kept")
        report = words.word_count_topics(
            spark, *outputs, close_by_clock=by_clock, **read_kwargs
        )
        return sorted(
            payload for (payload,) in rows(report["messages"], "payload").elements()
        )

    assert run("idle", (0, b"a a"), (300, b"b")) == [b"a: 2"]
    assert run("end", (599, b"b b")) == [b"a: 2", b"b: 3"]


def test_backfill_upserts_late_events_idempotently(spark, path):
    events = [
        (1, "u", "red", 5, timestamp_at(0), timestamp_at(1)),
        (2, "u", "green", 2, timestamp_at(0), timestamp_at(2)),
    ]
    events += [
        (3, "u", "red", 0, timestamp_at(0), timestamp_at(900)),
        (4, "u", "blue", 7, timestamp_at(0), timestamp_at(901)),
    ]
    add_parquet_file(path("events"), events, EVENT_FIELDS)
    live_report = audited_team_board(
        spark, *map(path, ("events", "board", "late", "checkpoint"))
    )
    for _ in range(2):
        report = backfill.backfill_team_board(
            spark, live_report["dropped"], path("board"), "night"
        )
    assert set(rows(report["board"].drop("window_start"))) == {
        ("red", 5, 2, 5, "updated"),
        ("green", 2, 1, 2, "unchanged"),
        ("blue", None, 1, 7, "inserted"),
    }


def test_replay_recovers_each_line_exactly_once_after_partial_failure(
    spark, path, monkeypatch
):
    # All lines but the first are intentionally malformed; the last three are unrecoverable.
    suffixes = [
        f"1,{millis(0)}",
        *[f" 10.00 ,{millis(1)}"] * 2,
        "100,-1,2025-03-14 22:04:59.999",
    ]
    suffixes += ["7.5,0", "7,x,2025-02-30 22:00:00.000", "7,x,1969-12-31 23:59:59.999"]
    lines_df = create_local_df(
        spark, [(f"ann,red,{suffix}",) for suffix in suffixes], "line string"
    )
    assert quarantine.load_boards(spark, lines_df, path("s"), "day").figures == {
        "still_rejected": 6
    }
    original_increase = KeyedTable.increase

    def fail_on_user_table(table, *args):
        if table.keys == ["user_name"]:
            raise RuntimeError("lost between two tables")
        original_increase(table, *args)

    with monkeypatch.context() as patched, pytest.raises(
        RuntimeError, match="lost between"
    ):
        patched.setattr(KeyedTable, "increase", fail_on_user_table)
        quarantine.replay_rejected(spark, path("s"))
    for recovered in (3, 0):
        report = quarantine.replay_rejected(spark, path("s"))
        assert report.figures == {"recovered_lines": recovered, "still_rejected": 3}
        assert list(rows(report["teams"])) == [("red", timestamp_at(0), 4, 121, 3, 120)]
        assert list(rows(report["users"])) == [("ann", 4, 121, 3, 120)]
