"""Streaming leaderboard jobs over a directory of parsed game events in Parquet format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tallyloom.functions.times import HOUR, MINUTE, add_seconds
from tallyloom.jobs.common import Report, get_late_events_path
from tallyloom.jobs.leaderboards import TEAM_SCHEMA
from tallyloom.operators import scores
from tallyloom.operators.lateness import filter_expired_events
from tallyloom.operators.panes import TriggerPolicy
from tallyloom.sinks.keyed_table import KeyedTable
from tallyloom.sinks.parts import Part, PartFolder
from tallyloom.sources.files import stream_files
from tallyloom.streaming import triggers, windows
from tallyloom.streaming.event_watermark import EventWatermark
from tallyloom.streaming.gates import ArrivalClock
from tallyloom.streaming.periodic import CumulativeTotals, emit_closed_periods
from tallyloom.streaming.runner import StreamingJob, StreamOptions
from tallyloom.streaming.sessions import sessions

EVENT_SCHEMA = (
    "event_id bigint, user_name string, team string, score bigint, "
    "event_time timestamp, arrived_at timestamp"
)
ARRIVAL_ORDER = ("arrived_at", "event_id")

_TEAM_WINDOW = ["team", "window_start"]
_TOTALS_SCHEMA = "event_count bigint, total_score bigint"
_TEAM_TOTALS_SCHEMA = f"team string, window_start timestamp, {_TOTALS_SCHEMA}"


def _read_events(
    spark: SparkSession, source: str, options: StreamOptions, key: str
) -> DataFrame:
    events = stream_files(
        spark, source, "parquet", EVENT_SCHEMA, options.files_per_batch
    )
    return scores.filter_not_null(events, key, "score")


def _filter_late_events(
    job: StreamingJob,
    events: DataFrame,
    output: str,
    options: StreamOptions,
    deadline: Column | None = None,
) -> tuple[DataFrame, ArrivalClock]:
    """Route late and out-of-order events to a side output, and return the stream and its clock."""
    late_events_path = get_late_events_path(output)
    clock = ArrivalClock(
        job.spark, job.checkpoint, late_events_path, deadline, options.disorder_seconds
    )
    return job.share(events, gate=clock), clock


def tumbling_team_scores(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    window_seconds: int = HOUR,
    options: StreamOptions = StreamOptions(),
) -> Report:
    """Maintain team totals and emission times per fixed window. Late events are never dropped."""
    windowed = scores.assign_fixed_windows(
        _read_events(spark, source, options, "team"), window_seconds
    )
    totals = windows.emit_on_update(scores.sum_scores(windowed, *_TEAM_WINDOW))
    leaderboard = KeyedTable(spark, table, _TEAM_WINDOW, TEAM_SCHEMA)
    job = StreamingJob(spark, checkpoint, options.until)
    job.add("totals", totals.transform(scores.team_records), leaderboard.write).run()
    return Report({"board": leaderboard.read()})


def current_team_board(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    window_seconds: int = 3 * MINUTE,
    lateness_seconds: int = 6 * MINUTE,
    options: StreamOptions = StreamOptions(),
) -> Report:
    """Upsert the latest total for each team and window until the window closes."""
    events = _read_events(spark, source, options, "team")
    job = StreamingJob(spark, checkpoint, options.until)
    deadline = scores.window_close_time(window_seconds, lateness_seconds)
    events, clock = _filter_late_events(job, events, table, options, deadline)
    windowed = scores.assign_fixed_windows(events, window_seconds, lateness_seconds)
    accepted_events = windowed.filter(scores.arrived_before_close())
    totals = (
        windows.with_arrival_watermark(
            accepted_events, "closes_at", options.disorder_seconds
        )
        .groupBy(*_TEAM_WINDOW, "closes_at")
        .agg(
            count("*").alias("event_count"),
            F.sum("score").alias("total_score"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )
    leaderboard = KeyedTable(
        spark, table, _TEAM_WINDOW, f"{_TEAM_TOTALS_SCHEMA}, last_arrival timestamp"
    )
    job.add("totals", windows.emit_on_update(totals), leaderboard.write).run()
    return Report({"board": leaderboard.read()}, clock.figures())


def audited_team_board(
    spark: SparkSession,
    source: str,
    table: str,
    dropped_output: str,
    checkpoint: str,
    window_seconds: int = 5 * MINUTE,
    lateness_seconds: int = 10 * MINUTE,
    options: StreamOptions = StreamOptions(),
) -> Report:
    """Maintain team totals per window, and write events for closed windows to `dropped_output`.

    Lateness is checked independently for each event, so input order does not matter.
    """
    events = _read_events(spark, source, options, "team")
    windowed = scores.assign_fixed_windows(events, window_seconds, lateness_seconds)
    leaderboard = KeyedTable(spark, table, _TEAM_WINDOW, _TEAM_TOTALS_SCHEMA)
    dropped_sink = PartFolder(
        spark,
        dropped_output,
        f"{EVENT_SCHEMA}, window_start timestamp, overdue_ms bigint",
    )

    def process_batch(batch: DataFrame, part: Part) -> None:
        leaderboard.add(
            scores.sum_scores(
                batch.filter(scores.arrived_before_close()), *_TEAM_WINDOW
            ),
            part,
        )
        dropped_sink.write(filter_expired_events(batch), part)

    StreamingJob(spark, checkpoint, options.until).add(
        "events", windowed, process_batch
    ).run()
    outputs = {"board": leaderboard.read(), "dropped": dropped_sink.read()}
    return Report(outputs, {"dropped_rows": outputs["dropped"].count()})


def event_time_team_board(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    window_seconds: int = 5 * MINUTE,
    lateness_seconds: int = 10 * MINUTE,
    period_seconds: int = 10 * MINUTE,
    options: StreamOptions = StreamOptions(),
) -> Report:
    """Maintain team totals per window, using an event-time watermark to close windows."""
    events = _read_events(spark, source, options, "team")
    windowed = scores.assign_fixed_windows(events, window_seconds, lateness_seconds)
    watermark = EventWatermark(spark, f"{checkpoint}/watermark", period_seconds)
    leaderboard = KeyedTable(
        spark, table, _TEAM_WINDOW, f"{_TEAM_TOTALS_SCHEMA}, dropped_events bigint"
    )
    is_dropped = coalesce(col("watermark") >= col("closes_at"), lit(False))

    def process_batch(batch: DataFrame, part: Part) -> None:
        increments = (
            watermark.advance(batch, part.batch_id)
            .groupBy(*_TEAM_WINDOW)
            .agg(
                count_if(~is_dropped).alias("event_count"),
                F.sum(when(is_dropped, 0).otherwise(col("score"))).alias("total_score"),
                count_if(is_dropped).alias("dropped_events"),
            )
        )
        leaderboard.add(increments, part)

    StreamingJob(spark, checkpoint, options.until).add(
        "totals", windowed, process_batch
    ).run()
    totals = leaderboard.read()
    return Report(
        {"board": totals.filter(col("event_count") > 0).drop("dropped_events")},
        {"dropped_rows": totals.agg(F.sum("dropped_events")).first()[0] or 0},
    )


def team_pane_log(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    rule: TriggerPolicy = TriggerPolicy(),
    options: StreamOptions = StreamOptions(),
) -> Report:
    """Write every early, on-time and late pane for each team and window."""
    events = _read_events(spark, source, options, "team")
    job = StreamingJob(spark, checkpoint, options.until)
    deadline = scores.window_close_time(rule.window_seconds, rule.lateness_seconds)
    events, clock = _filter_late_events(job, events, output, options, deadline)
    count_triggered, time_triggered = triggers.window_panes(
        events, "team", ARRIVAL_ORDER, rule, options.disorder_seconds
    )
    schema = f"team string, window_start timestamp, pane_index bigint, timing string, {_TOTALS_SCHEMA}"
    sink = PartFolder(spark, output, schema)
    job.add("by_count", count_triggered, sink.write).add(
        "by_time", time_triggered, sink.write
    ).run()
    return Report({"panes": sink.read()}, clock.figures())


def top_team_boards(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    period_seconds: int = 10 * MINUTE,
    places: int = 10,
    options: StreamOptions = StreamOptions(),
) -> Report:
    """Write the top teams by cumulative score at the end of each arrival-time period."""
    events = _read_events(spark, source, options, "team")
    job = StreamingJob(spark, checkpoint, options.until)
    events, clock = _filter_late_events(job, events, output, options)
    periods = emit_closed_periods(
        events, "team", period_seconds, options.disorder_seconds
    )
    totals = CumulativeTotals(spark, f"{checkpoint}/totals", "team")
    schema = "as_of timestamp, place int, team string, total_score bigint"
    sink = PartFolder(spark, output, schema)

    def write_leaderboards(closed_periods: DataFrame, part: Part) -> None:
        top_teams = totals.leaders(closed_periods, period_seconds, places)
        sink.write(top_teams.withColumnRenamed("period_end", "as_of"), part)

    job.add("periods", periods, write_leaderboards, totals.carry).run()
    return Report({"boards": sink.read()}, clock.figures())


def sliding_user_scores(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    window_seconds: int = 30,
    step_seconds: int = 5,
    lateness_seconds: int = 30,
    options: StreamOptions = StreamOptions(),
) -> Report:
    """Maintain user totals per sliding window, counting only events that arrive before it closes.

    Each micro-batch adds its partial sums to the table, so input order does not matter.
    """
    events = _read_events(spark, source, options, "user_name")
    windowed = scores.assign_sliding_windows(
        events, window_seconds, step_seconds, lateness_seconds
    )
    schema = f"user_name string, window_start timestamp, {_TOTALS_SCHEMA}"
    totals = KeyedTable(spark, table, ["user_name", "window_start"], schema)

    def process_batch(batch: DataFrame, part: Part) -> None:
        totals.add(scores.sum_scores(batch, *totals.keys), part)

    job = StreamingJob(spark, checkpoint, options.until)
    job.add(
        "totals", windowed.filter(scores.arrived_before_close()), process_batch
    ).run()
    return Report({"totals": totals.read()})


def running_user_scores(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    every: int = 10,
    options: StreamOptions = StreamOptions(),
) -> Report:
    """Write a user's cumulative total each time `every` more events arrive for that user."""
    events = _read_events(spark, source, options, "user_name")
    panes = triggers.running_panes(events, "user_name", ARRIVAL_ORDER, every).transform(
        lambda df: df.withColumnRenamed("arrived_at", "emitted_at")
    )
    schema = (
        f"user_name string, pane_index bigint, {_TOTALS_SCHEMA}, emitted_at timestamp"
    )
    sink = PartFolder(spark, output, schema)
    StreamingJob(spark, checkpoint, options.until).add("panes", panes, sink.write).run()
    return Report({"panes": sink.read()})


def periodic_user_scores(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    period_seconds: int = 10 * MINUTE,
    options: StreamOptions = StreamOptions(),
) -> Report:
    """At the end of each arrival-time period, write cumulative totals for its active users."""
    events = _read_events(spark, source, options, "user_name")
    job = StreamingJob(spark, checkpoint, options.until)
    events, clock = _filter_late_events(job, events, output, options)
    periods = emit_closed_periods(
        events, "user_name", period_seconds, options.disorder_seconds
    )
    totals = CumulativeTotals(spark, f"{checkpoint}/totals", "user_name")
    schema = (
        "user_name string, emitted_at timestamp, new_events bigint, total_score bigint"
    )
    sink = PartFolder(spark, output, schema)

    def write_totals(closed_periods: DataFrame, part: Part) -> None:
        column_mapping = {"period_end": "emitted_at", "event_count": "new_events"}
        sink.write(
            totals.all_time(closed_periods).withColumnsRenamed(column_mapping), part
        )

    job.add("periods", periods, write_totals, totals.carry).run()
    return Report({"totals": sink.read()}, clock.figures())


def user_sessions(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    gap_seconds: int = 5 * MINUTE,
    lateness_seconds: int = 10 * MINUTE,
    options: StreamOptions = StreamOptions(),
) -> Report:
    """Write each user's play sessions once late events can no longer extend or merge them."""
    events = _read_events(spark, source, options, "user_name")
    job = StreamingJob(spark, checkpoint, options.until)
    deadline = add_seconds("event_time", lateness_seconds)
    events, clock = _filter_late_events(job, events, output, options, deadline)
    closed_sessions = sessions(
        events, "user_name", gap_seconds, lateness_seconds, options.disorder_seconds
    )
    schema = f"user_name string, session_start timestamp, session_end timestamp, {_TOTALS_SCHEMA}"
    sink = PartFolder(spark, output, schema)
    job.add("sessions", closed_sessions, sink.write).run()
    return Report({"sessions": sink.read()}, clock.figures())
