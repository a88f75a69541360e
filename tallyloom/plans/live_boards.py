"""Plans that stream `game_events` through the live leaderboard jobs, in arrival order if needed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallyloom.functions.times import HOUR
from tallyloom.jobs import live_boards as jobs
from tallyloom.jobs.common import Report
from tallyloom.plans import sql
from tallyloom.plans.common import scratch_paths
from tallyloom.sources.replay import restore_in_order
from tallyloom.sources.tables import read_table, table_path

_TEAM_EVENTS_SQL = sql.game_events("team", "score", "event_time")
_USER_EVENTS_SQL = sql.game_events("user_name", "score")
_TIMED_USER_EVENTS_SQL = sql.game_events("user_name", "score", "event_time")
_ORDER = "arrived_at, event_id"
_PERIOD_END_SQL = sql.window_start("arrived_at", 600) + " + INTERVAL 10 MINUTE"


def _read_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read only the columns a job needs, so the replay does not copy unused ones."""
    return read_table(spark, data_dir, "game_events").select(
        "arrived_at", "score", *columns
    )


def _run_replay_job(
    events: DataFrame, job: Callable[..., Report], *outputs: str
) -> DataFrame:
    """Replay events through a job in arrival order and return the last output in `outputs`."""
    replay = restore_in_order(events, "arrived_at")
    paths = scratch_paths(events.sparkSession, *outputs, "checkpoint")
    return replay.through(job, replay.folder, *paths)[outputs[-1]]


def _run_unordered_stream_job(
    spark: SparkSession, data_dir: str, job: Callable[..., Report], *outputs: str
) -> DataFrame:
    """Stream the table directly through an order-independent job and return its last output."""
    paths = scratch_paths(spark, *outputs, "checkpoint")
    return job(spark, table_path(data_dir, "game_events"), *paths)[outputs[-1]]


def team_scores_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly team totals with their window start and processing time."""
    return _run_unordered_stream_job(
        spark, data_dir, jobs.tumbling_team_scores, "board"
    )


# `processing_time` is excluded because it varies between runs.
HOURLY_TEAM_TOTALS_SQL = f"""
SELECT team, sum(score)::BIGINT AS total_score, {sql.format_timestamp("window_start")} AS window_start
FROM {sql.game_events("team", "score", "event_time", window_seconds=HOUR)} GROUP BY ALL"""


def leaderboard_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upserted totals per team and three-minute window after the stream ends."""
    events = _read_events(spark, data_dir, "team", "event_time")
    return _run_replay_job(events, jobs.current_team_board, "board")


LEADERBOARD_UPSERT_SQL = f"""
SELECT team, window_start, {sql.TOTALS}, max(arrived_at) AS last_arrival
FROM {sql.game_events("team", "score", "event_time", window_seconds=180)}
WHERE arrived_at < window_end + INTERVAL 6 MINUTE GROUP BY ALL"""


def allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events dropped for arriving ten minutes or more after their window ended."""
    dropped = _run_unordered_stream_job(
        spark, data_dir, jobs.audited_team_board, "board", "dropped"
    )
    group_cols = ("event_id", "team", "window_start", "score", "overdue_ms")
    return dropped.groupBy(*group_cols).agg(count("*").alias("copies"))


ALLOWED_LATENESS_SQL = f"""
SELECT event_id, team, window_start, score,
    (epoch_us(arrived_at) - epoch_us(window_end)) // 1000 - 600000 AS overdue_ms, count(*) AS copies
FROM {_TEAM_EVENTS_SQL} WHERE arrived_at >= window_end + INTERVAL 10 MINUTE GROUP BY ALL"""


def team_scores_event_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team totals per window, using an event-time watermark to close windows."""
    events = _read_events(spark, data_dir, "team", "event_time")
    return _run_replay_job(events, jobs.event_time_team_board, "board")


TEAM_SCORES_EVENT_WATERMARK_SQL = f"""
SELECT team, window_start, {sql.TOTALS}
FROM (
    SELECT *, max(event_time) FILTER (event_time <= arrived_at) OVER (
        ORDER BY {_PERIOD_END_SQL} RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
    ) AS watermark
    FROM {_TEAM_EVENTS_SQL})
WHERE watermark IS NULL OR watermark < window_end + INTERVAL 10 MINUTE GROUP BY ALL"""


def team_scores_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all early, on-time and late panes for each team's five-minute windows."""
    events = _read_events(spark, data_dir, "team", "event_time", "event_id")
    return _run_replay_job(events, jobs.team_pane_log, "panes")


TEAM_SCORES_PANES_SQL = (
    f"SELECT * FROM {sql.team_panes(_TEAM_EVENTS_SQL, _ORDER, 300, 600)}"
)


def live_top_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots of the all-time top ten teams, published every ten minutes."""
    events = _read_events(spark, data_dir, "team")
    return _run_replay_job(events, jobs.top_team_boards, "boards")


LIVE_TOP_TEAMS_SQL = f"""
WITH periods AS (
    SELECT team, {_PERIOD_END_SQL} AS period_end, sum(score) AS score
    FROM {sql.game_events("team", "score")} GROUP BY ALL)
SELECT as_of, (row_number() OVER (PARTITION BY as_of ORDER BY sum(score) DESC, team))::INT AS place,
    team, sum(score)::BIGINT AS total_score
FROM periods JOIN (SELECT DISTINCT period_end AS as_of FROM periods) ON period_end <= as_of
GROUP BY as_of, team QUALIFY place <= 10"""


def user_scores_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user totals per 30-second window (five-second slide, 30-second allowed lateness)."""
    return _run_unordered_stream_job(
        spark, data_dir, jobs.sliding_user_scores, "totals"
    )


USER_SCORES_SLIDING_SQL = f"""
SELECT user_name, start AS window_start, {sql.TOTALS}
FROM (
    SELECT *, {sql.window_start("event_time", 5)} - to_seconds(5 * step) AS start
    FROM {_TIMED_USER_EVENTS_SQL}, range(6) steps(step))
WHERE arrived_at < start + INTERVAL 60 SECOND GROUP BY user_name, start"""


def user_scores_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's running total, emitted after every ten events for that user."""
    events = _read_events(spark, data_dir, "user_name", "event_id")
    return _run_replay_job(events, jobs.running_user_scores, "panes")


USER_SCORES_RUNNING_SQL = (
    f"SELECT * FROM {sql.user_panes(_USER_EVENTS_SQL, _ORDER, 10, flush=False)}"
)


def user_scores_periodic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals for active users, emitted every ten minutes."""
    events = _read_events(spark, data_dir, "user_name")
    return _run_replay_job(events, jobs.periodic_user_scores, "totals")


USER_SCORES_PERIODIC_SQL = f"""
SELECT user_name, emitted_at, count(*) AS new_events,
    (sum(sum(score)) OVER (PARTITION BY user_name ORDER BY emitted_at))::BIGINT AS total_score
FROM (SELECT *, {_PERIOD_END_SQL} AS emitted_at FROM {_USER_EVENTS_SQL}) GROUP BY user_name, emitted_at"""


def user_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's play sessions, split on inactivity gaps longer than five minutes."""
    events = _read_events(spark, data_dir, "user_name", "event_time")
    return _run_replay_job(events, jobs.user_sessions, "sessions")


USER_SESSIONS_STREAM_SQL = f"""
WITH marked AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_name ORDER BY event_time)
        > INTERVAL 5 MINUTE AS after_gap
    FROM {_TIMED_USER_EVENTS_SQL} WHERE arrived_at < event_time + INTERVAL 10 MINUTE),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_name ORDER BY event_time) AS gaps
    FROM marked)
SELECT user_name, min(event_time) AS session_start, max(event_time) AS session_end, {sql.TOTALS}
FROM numbered GROUP BY user_name, gaps"""
