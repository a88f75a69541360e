"""Team and user leaderboards from raw game logs and game messages."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, when

from tallyloom.functions.text import key_value_line
from tallyloom.functions.times import MINUTE, time_text
from tallyloom.jobs.common import StreamIngestor, Report, get_late_events_path
from tallyloom.operators import scores
from tallyloom.operators.ingest import (
    accepted,
    decode_messages,
    parse_game_lines,
    rejected,
)
from tallyloom.operators.panes import TriggerPolicy
from tallyloom.session import cached, run_concurrently
from tallyloom.sinks.files import write_records
from tallyloom.sinks.keyed_table import KeyedTable
from tallyloom.sinks.parts import PartFolder, PartTable, conform_to_schema
from tallyloom.sources.files import Paths, read_lines, read_records, stream_lines
from tallyloom.sources.topics import open_input, open_topic
from tallyloom.streaming import triggers, windows
from tallyloom.streaming.gates import ArrivalClock
from tallyloom.streaming.outputs import StatefulStream, Sink
from tallyloom.streaming.runner import (
    BATCH_POSITION,
    UNTIL_IDLE,
    StreamingJob,
    StreamOptions,
)

TEAM_SCHEMA = (
    "team string, total_score bigint, window_start string, processing_time string"
)
USER_SCHEMA = "`user` string, total_score bigint"

# File output is unordered, so panes written to files also include their index.
TEAM_PANE_SCHEMA = (
    f"{TEAM_SCHEMA}, pane_index bigint, timing string, event_count bigint"
)
USER_PANE_SCHEMA = f"{USER_SCHEMA}, pane_index bigint"
USER_WINDOW_SCHEMA = f"{USER_SCHEMA}, window_start string"
EXACT_TOTAL_SCHEMA = (
    "team string, event_count bigint, total_score bigint, repeats_ignored bigint"
)

_ARRIVAL_ORDER = ("arrived_at", "line_id", BATCH_POSITION)


def _init_streaming_job(
    lines: DataFrame,
    checkpoint: str,
    rejects: str,
    options: StreamOptions,
    deadline: Column | None = None,
) -> tuple[StreamingJob, StreamIngestor]:
    """Create the job and ingestor. Team events that miss `deadline` are stored under `rejects`."""
    spark = lines.sparkSession
    late_events_path = get_late_events_path(rejects)
    job = StreamingJob(spark, checkpoint, options.until)
    clock = None
    if deadline is not None:
        clock = ArrivalClock(
            spark, checkpoint, late_events_path, deadline, options.disorder_seconds
        )
    columns = ["user_name", "team", "score", "event_time", "arrived_at", "line_id"]
    return job, StreamIngestor(job, parse_game_lines(lines), columns, rejects, clock)


def _add_team_panes(
    job: StreamingJob,
    events: DataFrame,
    rule: TriggerPolicy,
    options: StreamOptions,
    sink: Sink,
) -> None:
    count_panes, time_panes = triggers.window_panes(
        events, "team", _ARRIVAL_ORDER, rule, options.disorder_seconds
    )
    job.add("teams_by_count", count_panes.transform(scores.team_records), sink)
    job.add("teams_by_time", time_panes.transform(scores.team_records), sink)


def _build_user_panes(events: DataFrame, every: int, flush: bool) -> StatefulStream:
    panes = triggers.running_panes(events, "user_name", _ARRIVAL_ORDER, every, flush)
    return panes.transform(scores.user_records)


def _make_message_formatter(name: str) -> Callable[[DataFrame], DataFrame]:
    return lambda totals: totals.withColumn(
        "message", key_value_line(name, "total_score")
    )


def _build_leaderboard_report(
    teams: DataFrame, users: DataFrame, ingestor: StreamIngestor
) -> Report:
    return Report(
        {"teams": teams, "users": users}, {"dropped_rows": 0} | ingestor.figures()
    )


def leaderboard_panes(
    spark: SparkSession,
    source: str,
    team_output: str,
    user_output: str,
    rejects: str,
    checkpoint: str,
    rule: TriggerPolicy = TriggerPolicy(),
    user_every: int = 10,
    stamped: bool = False,
    options: StreamOptions = StreamOptions(),
) -> Report:
    """Stream game logs into early, on-time and late team results, and running user totals.

    Only `stamped` logs include arrival timestamps. In plain logs no event is treated as late,
    regardless of file age or order: windows stay open until the end of input.
    """
    lines = stream_lines(spark, source, options.files_per_batch, stamped)
    deadline = (
        scores.window_close_time(rule.window_seconds, rule.lateness_seconds)
        if stamped
        else None
    )
    job, ingestor = _init_streaming_job(lines, checkpoint, rejects, options, deadline)
    team_sink = PartFolder(spark, team_output, TEAM_PANE_SCHEMA, "json")
    user_sink = PartFolder(spark, user_output, USER_PANE_SCHEMA, "json")
    if stamped:
        _add_team_panes(job, ingestor.events, rule, options, team_sink.write)
    else:
        panes = triggers.panes_until_end_of_input(
            ingestor.events, "team", _ARRIVAL_ORDER, rule
        )
        job.add("teams", panes.transform(scores.team_records), team_sink.write)
    job.add(
        "users",
        _build_user_panes(ingestor.events, user_every, flush=True),
        user_sink.write,
    )
    job.run()
    return _build_leaderboard_report(team_sink.read(), user_sink.read(), ingestor)


def leaderboard_plain(
    spark: SparkSession,
    source: str,
    team_output: str,
    user_output: str,
    rejects: str,
    checkpoint: str,
    window_seconds: int = 30,
    user_every: int = 10_000,
    stamped: bool = False,
    options: StreamOptions = StreamOptions(),
) -> Report:
    """Aggregate a bounded stream of game logs into one total per team and window, and user totals.

    No event is treated as late, so the team totals are final only at the end of input. Until then,
    the output is overwritten with the current totals whenever no input is pending.
    """
    lines = stream_lines(spark, source, options.files_per_batch, stamped)
    job, ingestor = _init_streaming_job(lines, checkpoint, rejects, options)
    windowed_df = scores.assign_fixed_windows(ingestor.events, window_seconds)
    totals = scores.sum_scores(windowed_df, "team", "window_start")
    team_sink = PartFolder(spark, team_output, TEAM_SCHEMA, "json")
    user_sink = PartFolder(spark, user_output, USER_PANE_SCHEMA, "json")
    job.add(
        "teams",
        windows.emit_at_end_of_input(totals).transform(scores.team_records),
        team_sink.write,
    )
    job.add(
        "users",
        _build_user_panes(ingestor.events, user_every, flush=True),
        user_sink.write,
    )
    job.run()
    return _build_leaderboard_report(team_sink.read(), user_sink.read(), ingestor)


def leaderboard_sliding(
    spark: SparkSession,
    source: Paths,
    team_output: str,
    user_output: str,
    rejects: str,
    window_seconds: int = 30,
    user_window_seconds: int = 30,
    user_step_seconds: int = 5,
) -> Report:
    """Sum game scores in batch by team and fixed window, and by user and sliding window."""
    line_if_rejected = when(isnull("score"), col("line"))
    parsed_df = parse_game_lines(read_lines(spark, source)).withColumn(
        "line", line_if_rejected
    )
    fixed_window_df = scores.assign_fixed_windows(accepted(parsed_df), window_seconds)
    sliding_window_df = scores.assign_sliding_windows(
        accepted(parsed_df), user_window_seconds, user_step_seconds
    )
    teams = scores.team_records(
        scores.sum_scores(fixed_window_df, "team", "window_start")
    )
    users = scores.user_records(
        scores.sum_scores(sliding_window_df, "user_name", "window_start")
    )
    users = conform_to_schema(
        users.withColumn("window_start", time_text("window_start")), USER_WINDOW_SCHEMA
    )
    with cached(parsed_df):
        num_parse_errors, _, _ = run_concurrently(
            spark,
            lambda: write_records(rejected(parsed_df, ["line"]), rejects),
            lambda: write_records(teams, team_output),
            lambda: write_records(users, user_output),
        )
    outputs = {
        "teams": read_records(spark, team_output, TEAM_SCHEMA),
        "users": read_records(spark, user_output, USER_WINDOW_SCHEMA),
    }
    return Report(outputs, {"num_parse_errors": num_parse_errors})


def leaderboard_topics(
    spark: SparkSession,
    team_topic: str,
    user_topic: str,
    rejects: str,
    topic: str | None = None,
    subscription: str | None = None,
    window_seconds: int = 5,
    user_every: int = 10,
    options: StreamOptions = UNTIL_IDLE,
) -> Report:
    """Read game messages and publish `name: total` for team windows and running user totals.

    Each team window is published once, when it closes. Events that arrive later are dropped.
    """
    source, checkpoint = open_input(
        spark, topic, subscription, team_topic, rejects, purpose=team_topic
    )
    lines = decode_messages(source.stream(options.files_per_batch))
    deadline = scores.window_close_time(window_seconds)
    job, ingestor = _init_streaming_job(lines, checkpoint, rejects, options, deadline)
    on_time_df = scores.assign_fixed_windows(ingestor.events, window_seconds).filter(
        scores.arrived_before_close()
    )
    watermarked_df = windows.with_arrival_watermark(
        on_time_df, "closes_at", options.disorder_seconds
    )
    team_totals = windows.emit_on_close(
        scores.sum_scores(watermarked_df, "team", "window_start", "closes_at")
    )
    user_totals = _build_user_panes(ingestor.events, user_every, flush=False)
    team_sink = open_topic(spark, team_topic)
    user_sink = open_topic(spark, user_topic)
    publish_once = job.without_repeats("teams", team_sink.publish)
    job.add(
        "teams", team_totals.transform(_make_message_formatter("team")), publish_once
    )
    job.add(
        "users",
        user_totals.transform(_make_message_formatter("user")),
        user_sink.publish,
    )
    job.run()
    return _build_leaderboard_report(team_sink.read(), user_sink.read(), ingestor)


def leaderboard_tables(
    spark: SparkSession,
    table: str,
    rejects: str,
    topic: str | None = None,
    subscription: str | None = None,
    rule: TriggerPolicy = TriggerPolicy(3 * MINUTE, 6 * MINUTE),
    user_every: int = 10,
    options: StreamOptions = UNTIL_IDLE,
) -> Report:
    """Read game messages and append every pane to `<table>_teams` and `<table>_users`."""
    source, checkpoint = open_input(spark, topic, subscription, rejects, purpose=table)
    lines = decode_messages(source.stream(options.files_per_batch))
    deadline = scores.window_close_time(rule.window_seconds, rule.lateness_seconds)
    job, ingestor = _init_streaming_job(lines, checkpoint, rejects, options, deadline)
    team_sink = PartTable(spark, f"{table}_teams", TEAM_SCHEMA)
    user_sink = PartTable(spark, f"{table}_users", USER_SCHEMA)
    _add_team_panes(job, ingestor.events, rule, options, team_sink.write)
    job.add(
        "users",
        _build_user_panes(ingestor.events, user_every, flush=False),
        user_sink.write,
    )
    job.run()
    return _build_leaderboard_report(team_sink.read(), user_sink.read(), ingestor)


def team_totals(
    spark: SparkSession,
    table: str,
    rejects: str,
    topic: str | None = None,
    subscription: str | None = None,
    options: StreamOptions = UNTIL_IDLE,
) -> Report:
    """Maintain all-time team totals, deduplicating redelivered game messages."""
    source, checkpoint = open_input(spark, topic, subscription, table)
    lines = decode_messages(source.stream(options.files_per_batch))
    job = StreamingJob(spark, checkpoint, options.until)
    dedup_keys = ["topic", "message_id"]
    ingestor = StreamIngestor(
        job, parse_game_lines(lines), [*dedup_keys, "team", "score"], rejects
    )
    increments = triggers.deliveries(ingestor.events, dedup_keys).transform(
        lambda messages: messages.groupBy("team").agg(
            count_if("is_new").alias("event_count"),
            F.sum(when(col("is_new"), col("score")).otherwise(0)).alias("total_score"),
            F.sum("repeats").alias("repeats_ignored"),
        )
    )
    totals_table = KeyedTable(spark, table, ["team"], EXACT_TOTAL_SCHEMA)
    job.add("totals", increments, totals_table.add).run()
    return Report({"totals": totals_table.read()}, ingestor.figures())
